"""Build tables and exports from the report archive. Each job overwrites its previous output."""

from pyspark.sql import DataFrame

from rollbook.operators import history
from rollbook.operators.facts import (
    filter_dated_rows,
    export_order,
    get_rejected_rows,
    to_facts,
)
from rollbook.operators.ordering import with_row_number
from rollbook.operators.roster import roster_order
from rollbook.schemas import FACT_COLUMNS
from rollbook.sinks.exports import export_csv
from rollbook.sinks.tables import save_table
from rollbook.sources.batches import with_batch_headers
from rollbook.workspace import materialize


def rebuild_progress(
    report_rows: DataFrame,
    correction_log: DataFrame | None,
    name_fixes: DataFrame,
    level_codes: DataFrame,
    output: str,
) -> DataFrame:
    """Write the `progress_history` table: one fact per key, after corrections and name fixes."""
    facts = history.build_corrected_facts(
        report_rows, correction_log, name_fixes, level_codes
    )
    deduplicated = history.progress_history(facts)
    return save_table(
        deduplicated, f"{output}/progress_history", dated_by="progress_date"
    )


def rebuild_roster(
    report_rows: DataFrame, name_fixes: DataFrame, output: str
) -> DataFrame:
    """Write the `roster` table, ordered by email and name."""
    roster = history.build_full_roster(report_rows, name_fixes)
    return save_table(roster.orderBy(roster_order()), f"{output}/roster")


def export_progress(
    report_rows: DataFrame, level_codes: DataFrame, output: str
) -> DataFrame:
    """Export all archive facts, uncorrected, to `progress` and return them with a `line_no`."""
    facts = to_facts(filter_dated_rows(report_rows), level_codes)
    # Sorting samples its input first, so materialize the facts to avoid computing them twice.
    facts = materialize(facts.selectExpr("row_id", "declared_subject", *FACT_COLUMNS))
    numbered = with_row_number(facts, export_order("row_id"), "line_no")
    export_csv(with_batch_headers(numbered, "progress"), f"{output}/progress")
    return numbered.selectExpr("row_id", "line_no", *FACT_COLUMNS)


def quarantine_rejects(
    report_rows: DataFrame, level_codes: DataFrame, output: str
) -> DataFrame:
    """Write rows that produce no fact to `quarantine`, with all columns and a rejection reason."""
    return save_table(
        get_rejected_rows(report_rows, level_codes), f"{output}/quarantine"
    )


def write_contact_history(report_rows: DataFrame, output: str) -> DataFrame:
    """Write dated versions of addresses and phone numbers to the `contact_history` table."""
    return save_table(
        history.build_contact_history(report_rows), f"{output}/contact_history"
    )
