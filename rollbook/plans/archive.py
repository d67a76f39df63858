"""Queries that rebuild tables from the report archive and check its data quality."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import report_quality
from rollbook.jobs import archiving, rebuilds
from rollbook.operators.history import build_corrected_facts, reconcile
from rollbook.plans.inputs import read_tables
from rollbook.schemas import REPORT_FIELDS, REPORT_KEY
from rollbook.sinks.archive import ReportArchive
from rollbook.sources.warehouse import read_report_rows, read_table
from rollbook.workspace import new_scratch_path


def _read_report_rows_and_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [read_report_rows(spark, data_dir), *read_tables(spark, data_dir, *names)]


def _create_working_archive(
    spark: SparkSession, data_dir: str, output: str
) -> ReportArchive:
    return ReportArchive(spark, f"{output}/archive", read_report_rows(spark, data_dir))


def archive_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and archive new reports, then return the archive. New rows have a null stored_id."""
    output = new_scratch_path(spark, "archiving")
    archive = _create_working_archive(spark, data_dir, output)
    files = read_tables(spark, data_dir, "report_files", "workbooks")
    new_rows = archiving.archive_reports(files, archive, output).rows.select(
        "row_id", "row_no"
    )
    stored_id_sql = "if(row_no IS NULL, row_id, NULL) AS stored_id"
    rows = archive.read().join(new_rows, "row_id", "left")
    return rows.selectExpr(
        "row_id", stored_id_sql, *REPORT_KEY, "row_no", "landed_at", *REPORT_FIELDS
    )


def archive_correction_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive new reports, persist corrections to the archive and return the progress history."""
    output = new_scratch_path(spark, "history-cycle")
    files = read_tables(spark, data_dir, "report_files", "workbooks")
    control_tables = read_tables(
        spark, data_dir, "level_corrections", "name_fixes", "level_codes"
    )
    archive = _create_working_archive(spark, data_dir, output)
    return archiving.run_history_cycle(
        files, *control_tables, archive, output
    ).progress.drop("row_id")


def rebuild_progress_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each student's level per subject and month from the corrected archive."""
    inputs = _read_report_rows_and_tables(
        spark, data_dir, "level_corrections", "name_fixes", "level_codes"
    )
    return rebuilds.rebuild_progress(*inputs, new_scratch_path(spark, "history"))


def rebuild_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student in the archive, with names fixed and dates parsed."""
    inputs = _read_report_rows_and_tables(spark, data_dir, "name_fixes")
    return rebuilds.rebuild_roster(*inputs, new_scratch_path(spark, "roster"))


def reconcile_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys where the stored progress table differs from the corrected archive."""
    inputs = _read_report_rows_and_tables(
        spark, data_dir, "level_corrections", "name_fixes", "level_codes"
    )
    return reconcile(
        build_corrected_facts(*inputs), read_table(spark, data_dir, "stored_progress")
    )


def export_ordered_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's fact rows as globally sorted CSV and return them with line numbers."""
    inputs = _read_report_rows_and_tables(spark, data_dir, "level_codes")
    return rebuilds.export_progress(*inputs, new_scratch_path(spark, "export"))


def rejected_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that cannot be loaded as facts and return them with the rejection reason."""
    inputs = read_tables(spark, data_dir, "report_rows", "level_codes")
    rejects = rebuilds.quarantine_rejects(*inputs, new_scratch_path(spark, "rejects"))
    return rejects.select("row_id", "center", "file_name", "wks_level", "reason")


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's addresses and phone numbers with their monthly validity ranges."""
    rows = read_report_rows(spark, data_dir)
    return rebuilds.write_contact_history(rows, new_scratch_path(spark, "contacts"))


def subject_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose declared subject contradicts their level, flagging key collisions."""
    return report_quality.find_subject_mismatches(read_report_rows(spark, data_dir))


def unknown_level_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest valid code for each reported level missing from the lookup table."""
    inputs = read_tables(spark, data_dir, "report_rows", "level_codes")
    return report_quality.find_unknown_levels(*inputs)


def recover_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth and enrollment dates that the loader cannot parse, recovered where possible."""
    return report_quality.recover_dates(read_report_rows(spark, data_dir))


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank fields and duplicate rows in each archived report."""
    return report_quality.profile_report_quality(read_report_rows(spark, data_dir))


def missing_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with no archived report for each center."""
    return report_quality.find_missing_months(
        read_table(spark, data_dir, "report_rows")
    )


def resent_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels and worksheet numbers that changed when a report was resubmitted."""
    return report_quality.find_resubmission_changes(
        read_table(spark, data_dir, "report_rows")
    )


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of archived reports that share most of their rows."""
    return report_quality.find_near_duplicate_reports(read_report_rows(spark, data_dir))


def approx_shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails and phone numbers frequent enough to be considered placeholders."""
    return report_quality.find_frequent_contacts(read_report_rows(spark, data_dir))
