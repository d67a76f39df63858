"""Export analysis results as files for users and downstream jobs."""

from datetime import date

from pyspark.sql import DataFrame

from rollbook.analytics.levels import active_level_drops
from rollbook.models.report_months import infer_report_months, redated_rows
from rollbook.operators.ordering import asc_nulls_last
from rollbook.sinks.exports import export_csv
from rollbook.sinks.tables import save_table
from rollbook.workspace import materialize

# CSV headers of the level-drop report that differ from the column names.
_DROP_HEADERS = {
    "full_name": "Full Name",
    "email": "Email",
    "subject": "Subject",
    "center": "Center",
    "progress_date": "Date",
}


def export_level_drops(progress: DataFrame, month: date, output: str) -> DataFrame:
    """Export all level drops for students active in the given month to `level_drops`."""
    drops = materialize(active_level_drops(progress, month))
    ordered = drops.orderBy(
        asc_nulls_last("full_name", "subject", "center", "progress_date", "email")
    )
    export_csv(ordered.withColumnsRenamed(_DROP_HEADERS), f"{output}/level_drops")
    return drops


def redate_reports(
    report_rows: DataFrame, level_codes: DataFrame, output: str
) -> DataFrame:
    """Write inferred report months to `report_months` and rows with changed dates to `redated_rows`."""
    months = save_table(
        infer_report_months(report_rows, level_codes), f"{output}/report_months"
    )
    save_table(redated_rows(report_rows, months), f"{output}/redated_rows")
    return months
