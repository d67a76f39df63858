"""Commands that report on the tables or rebuild them from the Parquet archive of report rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import rebuilds, reports
from rollbook.plans.catalog import named_queries
from rollbook.sinks.archive import read_archive
from rollbook.sinks.tables import progress_table, save_table
from rollbook.sources.control import read_corrections, read_level_codes, read_name_fixes
from rollbook.sources.folders import InvalidInputError


def active_level_drops(
    spark: SparkSession, progress: str, month: date, output: str
) -> None:
    """Export all level drops for students who are active in the given month."""
    reports.export_level_drops(
        progress_table(spark, progress).existing().read(), month, output
    )


def rebuild_progress_history(
    spark: SparkSession,
    archive: str,
    level_codes: str,
    output: str,
    log: str | None = None,
    name_fixes: str | None = None,
    center: str | None = None,
) -> None:
    """Rebuild the progress history, applying name fixes and any active corrections in `log`."""
    rebuilds.rebuild_progress(
        read_archive(spark, archive),
        read_corrections(spark, log, center) if log else None,
        read_name_fixes(spark, name_fixes),
        read_level_codes(spark, level_codes),
        output,
    )


def rebuild_roster(
    spark: SparkSession, archive: str, output: str, name_fixes: str | None = None
) -> None:
    """Rebuild the roster with the name fixes applied."""
    archive_df = read_archive(spark, archive)
    name_fixes_df = read_name_fixes(spark, name_fixes)
    rebuilds.rebuild_roster(archive_df, name_fixes_df, output)


def export_ordered_progress(
    spark: SparkSession, archive: str, level_codes: str, output: str
) -> None:
    """Export all progress facts as sorted CSV and quarantine source rows that produce no fact."""
    archive_df = read_archive(spark, archive)
    level_codes_df = read_level_codes(spark, level_codes)
    rebuilds.export_progress(archive_df, level_codes_df, output)
    rebuilds.quarantine_rejects(archive_df, level_codes_df, output)


def contact_history(spark: SparkSession, archive: str, output: str) -> None:
    """Write each student's address and phone number history with effective dates."""
    rebuilds.write_contact_history(read_archive(spark, archive), output)


def infer_report_months(
    spark: SparkSession, archive: str, level_codes: str, output: str
) -> dict[str, DataFrame]:
    """Infer report months that are missing or wrong in file names, and update the row dates."""
    level_codes_df = read_level_codes(spark, level_codes)
    months_df = reports.redate_reports(
        read_archive(spark, archive), level_codes_df, output
    )
    return {"redated": months_df.filter("redated")}


def query(
    spark: SparkSession, name: str, warehouse: str, output: str | None = None
) -> dict[str, DataFrame]:
    """Run a named query on a warehouse folder, and print the result or write it under `output`."""
    queries = named_queries()
    if name not in queries:
        raise InvalidInputError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, warehouse)
    if output:
        return {
            name: save_table(result_df, f"{output}/{name}").selectExpr(
                "count(*) AS stored_rows"
            )
        }
    return {name: result_df}
