"""History pipeline: archive new reports, apply corrections to the archive, and rebuild tables."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace

from rollbook.jobs.corrections import correct_archive
from rollbook.jobs.rebuilds import rebuild_progress, rebuild_roster
from rollbook.operators.cleaning import CleanedReports
from rollbook.operators.key_filter import prefilter_by_batch_keys
from rollbook.operators.keys import first_per_key, flag_key_exists
from rollbook.operators.ordering import with_row_number
from rollbook.schemas import REPORT_FIELDS, REPORT_KEY, REPORT_ROWS_SCHEMA
from rollbook.sinks.archive import ReportArchive
from rollbook.sinks.exports import export_all, run_concurrently
from rollbook.sources.control import with_log_headers
from rollbook.sources.reports import scan_csv_reports, scan_workbooks
from rollbook.workspace import materialize_to_parquet

_FILE_KEY = ("is_workbook", "file_id")


class NewReports(NamedTuple):
    """New archive rows with their row_no, and skipped files with the reason for each."""

    rows: DataFrame
    left_out: DataFrame


class HistoryCycleResult(NamedTuple):
    """The rebuilt progress table (None for a dry run) and the audit reports, keyed by name."""

    progress: DataFrame | None
    audits: dict[str, DataFrame]


def prepare_new_reports(
    sources: Sequence[DataFrame], archive: ReportArchive
) -> NewReports:
    """Clean the reports that are not yet archived, given DataFrames of CSV files or workbooks.

    Reports are keyed by center and file name, with `.xlsx` replaced by `.csv`. Files are
    deduplicated by that key, preferring the earliest arrival, then CSV, then the lowest file_id.
    Files for archived reports are not parsed. New row IDs continue from the archive's maximum.
    """
    received_df = archive.received()
    archived_df = materialize_to_parquet(
        received_df.groupBy(*REPORT_KEY).agg(F.max("row_id").alias("row_id"))
    )
    results = run_concurrently(
        archived_df.sparkSession,
        *(partial(_clean_new_files, df, archived_df) for df in sources)
    )
    files_df, cleaned_df = (reduce(DataFrame.unionByName, dfs) for dfs in zip(*results))
    deduped_files_df = first_per_key(
        files_df.filter("reason IS NULL"), REPORT_KEY, ("landed_at", *_FILE_KEY)
    )
    deduped_files_df = materialize_to_parquet(
        deduped_files_df.select(*_FILE_KEY, *REPORT_KEY, "landed_at")
    )
    skipped_files_df = files_df.join(
        deduped_files_df, list(_FILE_KEY), "left_anti"
    ).selectExpr(
        "file_id",
        "center",
        "sent_name AS file_name",
        "ifnull(reason, 'sent_before') AS reason",
    )
    # Materialize before sorting: the sort samples its input, which would run the cleaning twice.
    new_rows_df = materialize_to_parquet(
        cleaned_df.join(deduped_files_df, list(_FILE_KEY))
    )
    next_row_id = (archived_df.agg(F.max("row_id")).first()[0] or 0) + 1
    numbered_df = with_row_number(
        new_rows_df, (*REPORT_KEY, "row_no"), "row_id", next_row_id
    )
    return NewReports(
        numbered_df.select(*REPORT_ROWS_SCHEMA.names, "row_no"), skipped_files_df
    )


def archive_reports(
    sources: Sequence[DataFrame], archive: ReportArchive, output: str
) -> NewReports:
    """Append new reports to the archive, creating it if needed, and export `left_out_files`."""
    new_reports = prepare_new_reports(sources, archive)
    export_all(output, left_out_files=new_reports.left_out)
    if not new_reports.rows.isEmpty() or archive.received().isEmpty():
        archive.append(new_reports.rows)
    return new_reports


def run_history_cycle(
    sources: Sequence[DataFrame],
    log_df: DataFrame,
    name_fixes_df: DataFrame,
    level_codes_df: DataFrame,
    archive: ReportArchive,
    output: str,
    dry_run: bool = False,
) -> HistoryCycleResult:
    """Archive new reports, correct the archive, and write `log`, `progress_history` and `roster`.

    Matched entries are deactivated in the output `log`. It is written after the corrected levels
    are stored, and corrections are idempotent, so none are lost if the job stops at any stage.
    A dry run returns the audit reports that a real run would produce and writes nothing.
    """
    if dry_run:
        new_reports = prepare_new_reports(sources, archive)
        archive = archive.including(new_reports.rows.drop("row_no"))
    else:
        new_reports = archive_reports(sources, archive, output)
    correction_result = correct_archive(log_df, archive, output, dry_run=dry_run)
    audits = {"left_out_files": new_reports.left_out, **correction_result.audits}
    if dry_run:
        return HistoryCycleResult(None, audits)
    archive_df = archive.read()
    updated_log_df = materialize_to_parquet(correction_result.matches.retire_in(log_df))
    progress_df, *_ = run_concurrently(
        log_df.sparkSession,
        lambda: rebuild_progress(
            archive_df, None, name_fixes_df, level_codes_df, output
        ),
        lambda: rebuild_roster(archive_df, name_fixes_df, output),
        lambda: export_all(output, log=with_log_headers(updated_log_df)),
    )
    return HistoryCycleResult(progress_df, audits)


def _clean_new_files(
    files: DataFrame, archived: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each file's metadata with any skip reason, and the cleaned rows of unarchived files."""
    is_workbook = "xlsx_bytes" in files.columns
    report_name = (
        regexp_replace("file_name", r"\.xlsx\z", ".csv")
        if is_workbook
        else col("file_name")
    )
    is_workbook_col = lit(is_workbook).alias("is_workbook")
    metadata_df = files.select(
        is_workbook_col,
        "file_id",
        "center",
        report_name.alias("file_name"),
        col("file_name").alias("sent_name"),
        col("landed_at").cast("timestamp_ntz"),
    )
    flagged_df = materialize_to_parquet(
        flag_key_exists(metadata_df, archived, REPORT_KEY, "archived")
    )
    new_files_df = prefilter_by_batch_keys(
        files, flagged_df.filter("NOT archived"), ["file_id"]
    )
    cleaned_reports = CleanedReports(
        scan_workbooks(new_files_df) if is_workbook else scan_csv_reports(new_files_df)
    )
    files_without_rows_df = cleaned_reports.files_without_rows().select(
        "file_id", "reason"
    )
    skip_reason = expr("if(archived, 'already_archived', reason)")
    return (
        flagged_df.join(files_without_rows_df, "file_id", "left").withColumn(
            "reason", skip_reason
        ),
        cleaned_reports.rows().select(
            is_workbook_col, "file_id", "row_no", *REPORT_FIELDS
        ),
    )
