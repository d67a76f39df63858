"""Apply a stream of level corrections to the report archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.functions.file_names import file_month
from rollbook.operators.corrections import (
    Matches,
    addressed,
    filter_targeted_rows,
    filter_by_active_flag,
    get_report_names,
)
from rollbook.schemas import CORRECTIONS_SCHEMA
from rollbook.sinks.tables import Table
from rollbook.streaming.runner import Journal, start_stream


def corrected_levels_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that holds one row per report row matched by a correction."""
    schema = StructType.fromDDL(
        "row_id bigint, old_level string, wks_level string,"
        " applied_seq bigint, corrections bigint, report_month date"
    )
    return Table(
        spark, f"{output_dir}/corrected_levels", schema, dated_by="report_month"
    )


def apply_corrections(
    correction_stream: DataFrame,
    report_rows: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert corrections into `corrected_levels` and write those without a match to `unmatched`.

    Active corrections are deduplicated and stored in `entries`. Each micro-batch reprocesses all
    corrections for the files it targets, so the result is independent of ordering and batching.
    """
    report_names = get_report_names(report_rows)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        entries_journal = Journal(spark, f"{output_dir}/entries")
        entries_journal.record(batch_id, batch_df)
        targeted_rows = filter_targeted_rows(report_rows, report_names, batch_df)
        matches = Matches.in_reports(
            addressed(entries_journal.read(CORRECTIONS_SCHEMA), batch_df), targeted_rows
        )
        Journal(spark, f"{output_dir}/unmatched").record(
            batch_id, matches.without_match(batch_df)
        )
        updates = matches.winners.withColumnRenamed(
            "new_level", "wks_level"
        ).withColumn("report_month", file_month("file_name"))
        corrected_levels_table(spark, output_dir).replace_keys(
            updates, updates, ["row_id"]
        )

    return start_stream(
        filter_by_active_flag(correction_stream).dropDuplicates(["seq"]),
        process_batch,
        output_dir,
        trigger_interval,
    )
