"""Queries on the level correction and name fix logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.analytics.report_quality import measure_correction_impact
from rollbook.jobs.corrections import correct_archive, correct_files
from rollbook.operators.corrections import (
    Matches,
    filter_by_active_flag,
    get_known_files,
    missing_files,
    get_report_names,
    route_entries,
)
from rollbook.operators.names import fix_names, resolve_fix_chains, with_full_name
from rollbook.plans.inputs import read_tables
from rollbook.schemas import REPORT_KEY
from rollbook.sinks.archive import ReportArchive
from rollbook.sinks.folders import OutputFolder
from rollbook.sinks.named_files import build_safe_path
from rollbook.sources.warehouse import read_report_rows, read_table
from rollbook.workspace import new_scratch_path


def _read_log_and_report_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, "level_corrections"),
        read_report_rows(spark, data_dir),
    ]


def correct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply active corrections to the archive and return each row's old and new level."""
    log, rows = _read_log_and_report_rows(spark, data_dir)
    output = new_scratch_path(spark, "corrections")
    corrected = correct_archive(
        log, ReportArchive(spark, f"{output}/archive", rows), output
    ).rows
    return corrected.select(
        "row_id", *REPORT_KEY, "old_level", "wks_level", "applied_seq"
    )


def correct_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply active corrections to the raw CSV reports and return the matched records."""
    log, files = read_tables(spark, data_dir, "level_corrections", "report_files")
    output = new_scratch_path(spark, "corrected-files")
    reports_uri = OutputFolder(spark, f"{output}/reports").uri()
    # File names are not guaranteed to be unique, so include file_id in the path.
    path = build_safe_path(
        reports_uri, files.center, expr("string(file_id)"), files.file_name
    )
    return correct_files(log, files.withColumn("path", path), output).rows


def correction_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's level audit trail for the full log, including archived entries."""
    return Matches.in_archive(*_read_log_and_report_rows(spark, data_dir)).trail()


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections, changed values and changed files per center in apply and dry-run modes."""
    log, rows = _read_log_and_report_rows(spark, data_dir)
    return Matches.in_archive(filter_by_active_flag(log), rows).audit(log)


def route_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each active correction to its archived report by normalized file name."""
    log, rows = read_tables(spark, data_dir, "level_corrections", "report_rows")
    entries = route_entries(
        filter_by_active_flag(log), get_known_files(get_report_names(rows))
    )
    return entries.select("seq", "center", "file_name", "report_file")


def missing_correction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active corrections whose file name is blank or not found for their center."""
    log, rows, files = read_tables(
        spark, data_dir, "level_corrections", "report_rows", "report_files"
    )
    raw_reports = files.filter("endswith(file_name, '.csv')").select(*REPORT_KEY)
    report_names = get_report_names(rows.select(*REPORT_KEY).union(raw_reports))
    return missing_files(filter_by_active_flag(log), get_known_files(report_names))


def unmatched_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active corrections whose file is archived but contains no matching student."""
    log, rows = _read_log_and_report_rows(spark, data_dir)
    return Matches.in_archive(filter_by_active_flag(log), rows).unmatched(
        get_known_files(get_report_names(rows))
    )


def ambiguous_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active corrections that match more than one report row."""
    log, rows = _read_log_and_report_rows(spark, data_dir)
    return Matches.in_archive(filter_by_active_flag(log), rows).ambiguous()


def correction_effect_on_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the level drops resolved and introduced by active corrections per center."""
    log, rows = _read_log_and_report_rows(spark, data_dir)
    return measure_correction_impact(
        rows, log, read_table(spark, data_dir, "level_codes")
    )


def apply_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived row's names with known misspellings replaced and the applied fix_seq."""
    fixed = with_full_name(
        fix_names(*read_tables(spark, data_dir, "report_rows", "name_fixes"))
    )
    return fixed.select("row_id", "first_name", "last_name", "full_name", "fix_seq")


def resolve_name_fix_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name fixes transitively to each name's final spelling, flagging cycles."""
    return resolve_fix_chains(
        *read_tables(spark, data_dir, "name_fixes", "report_rows")
    )
