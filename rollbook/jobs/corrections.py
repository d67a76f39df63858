"""Jobs that apply a log of level corrections to the archive or to raw report files."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.operators.corrections import (
    ACTIVE,
    Matches,
    filter_targeted_rows,
    filter_by_active_flag,
    get_known_files,
    missing_files,
    get_report_names,
)
from rollbook.operators.headers import LEVEL_HEADER
from rollbook.operators.keys import semi_join
from rollbook.operators.report_edits import ReportEdits
from rollbook.schemas import REPORT_KEY
from rollbook.sinks.archive import ReportArchive
from rollbook.sinks.exports import export_all, run_concurrently
from rollbook.sinks.named_files import write_named_files
from rollbook.workspace import materialize_to_parquet


class CorrectionResult(NamedTuple):
    """A run's corrected rows and matches, plus its counts and audit reports keyed by name."""

    rows: DataFrame
    matches: Matches
    audits: dict[str, DataFrame]


def _build_audit_reports(
    matches: Matches,
    log_df: DataFrame,
    corrections_df: DataFrame,
    report_names_df: DataFrame,
    dry_run: bool,
) -> dict[str, DataFrame]:
    known_files_df = get_known_files(report_names_df)
    return {
        "counts": matches.audit(log_df).filter(
            f"run_mode = '{'dry_run' if dry_run else 'apply'}'"
        ),
        "missing_files": missing_files(corrections_df, known_files_df),
        "unmatched_entries": matches.unmatched(known_files_df),
        "ambiguous_entries": matches.ambiguous(),
    }


def correct_archive(
    log_df: DataFrame,
    archive: ReportArchive,
    output: str,
    flag_value: str | None = ACTIVE,
    dry_run: bool = False,
) -> CorrectionResult:
    """Apply the corrections flagged `flag_value` (all if None) and update the changed reports.

    Returns the corrected rows and the audit reports, and exports the latter under `output`.
    A dry run returns the same result without writing. Apart from listing report names, the archive
    is scanned once, for the reports that the corrections target.
    """
    corrections_df = (
        log_df if flag_value is None else filter_by_active_flag(log_df, flag_value)
    )
    archive_df = archive.read()
    report_names_df = get_report_names(archive_df)
    targeted_df = materialize_to_parquet(
        filter_targeted_rows(archive_df, report_names_df, corrections_df)
    )
    matches = Matches.in_reports(corrections_df, targeted_df)
    audits = _build_audit_reports(
        matches, log_df, corrections_df, report_names_df, dry_run
    )

    def update_changed_reports() -> None:
        changes_df = matches.winners.filter("changed")
        if not changes_df.isEmpty():
            archive.revise(
                matches.apply_to(semi_join(targeted_df, changes_df, REPORT_KEY))
            )

    if not dry_run:
        run_concurrently(
            log_df.sparkSession,
            update_changed_reports,
            lambda: export_all(output, **audits),
        )
    return CorrectionResult(matches.apply_to(archive_df), matches, audits)


def correct_files(
    log_df: DataFrame,
    files_df: DataFrame,
    output: str,
    flag_value: str | None = ACTIVE,
    dry_run: bool = False,
    level_header: str = LEVEL_HEADER,
) -> CorrectionResult:
    """Correct raw CSV reports as in `correct_archive`, overwriting each changed file at its `path`.

    Returns the edits and the audit reports. The audit reports include `unusable_files` and are
    exported before any file is modified.
    """
    corrections_df = (
        log_df if flag_value is None else filter_by_active_flag(log_df, flag_value)
    )
    reports_df = files_df.filter("endswith(file_name, '.csv')")
    report_names_df = get_report_names(reports_df)
    edits = ReportEdits(corrections_df, reports_df, report_names_df, level_header)
    audits = _build_audit_reports(
        edits.matches, log_df, corrections_df, report_names_df, dry_run
    )
    audits["unusable_files"] = edits.unusable_files()
    if not dry_run:
        export_all(output, **audits)
        write_named_files(edits.changed_files().select("path", "row_no", "text"))
    return CorrectionResult(edits.edits(), edits.matches, audits)
