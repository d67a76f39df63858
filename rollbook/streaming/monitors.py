"""Tables maintained by streaming queries: level-drop alerts, weekly arrivals and enrollment spells.

Spark's state store keeps a small aggregate per key and emits the updated keys, whose rows in the
table are then replaced. There is no watermark: an arbitrarily late report can still change a result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lag,
    struct,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.analytics.enrollment import find_month_runs
from rollbook.analytics.tracks import track_window, filter_graded, with_previous_level
from rollbook.functions.dates import months_apart
from rollbook.functions.file_names import file_month
from rollbook.operators.facts import filter_dated_rows
from rollbook.operators.key_filter import prefilter_by_batch_keys
from rollbook.operators.keys import semi_join
from rollbook.operators.names import normalize_person_key
from rollbook.schemas import PERSON_KEY, PROGRESS_KEY, TRACK_KEY
from rollbook.sinks.tables import Table
from rollbook.streaming.runner import start_stream
from rollbook.workspace import materialize

# A report is late if it arrives at least this many calendar months after the month it covers.
LATE_AFTER_MONTHS = 2
# Months up to this far apart belong to the same spell, so one missing report does not end it.
MAX_GAP_MONTHS = 2

_CENTER_WEEK_KEY = ("center", "week_start")


def alert_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of level drops that involve at least one streamed month."""
    schema = StructType.fromDDL(
        "full_name string, email string, subject string, center string, progress_date date,"
        " lvs bigint, prev_month date, prev_lvs bigint"
    )
    return Table(spark, f"{output_dir}/alerts", schema, dated_by="progress_date")


def arrival_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of row and file counts per center and week."""
    schema = StructType.fromDDL(
        "center string, week_start date,"
        " row_count bigint, file_count bigint, undated_rows bigint, late_rows bigint"
    )
    return Table(spark, f"{output_dir}/weekly_arrivals", schema, dated_by="week_start")


def spell_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the enrollment spell table, partitioned by end month to colocate open spells."""
    schema = StructType.fromDDL(
        "first_name string, last_name string, email string,"
        " start_month date, end_month date, reported_months bigint"
    )
    return Table(spark, f"{output_dir}/spells", schema, dated_by="end_month")


def alert_on_drops(
    progress: DataFrame,
    history: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains `alerts`. Streamed rows never override a month in `history`."""
    levels_by_track = (
        filter_graded(progress)
        .groupBy(*TRACK_KEY)
        .agg(collect_set(struct("progress_date", "lvs")).alias("levels"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pruned_history = prefilter_by_batch_keys(
            filter_graded(history), batch_df, TRACK_KEY
        )
        stored_levels = semi_join(pruned_history, batch_df, TRACK_KEY).selectExpr(
            *PROGRESS_KEY, "lvs", "true AS stored"
        )
        levels = (
            stored_levels.union(
                batch_df.selectExpr(*TRACK_KEY, "inline(levels)", "false")
            )
            .groupBy(*PROGRESS_KEY)
            .agg(
                F.expr("coalesce(max(if(stored, lvs, NULL)), max(lvs)) AS lvs"),
                bool_or("stored").alias("stored"),
            )
        )
        alerts = materialize(
            with_previous_level(levels)
            .withColumn("prev_stored", lag("stored").over(track_window()))
            .filter("lvs < prev_lvs AND NOT (stored AND prev_stored)")
        )
        alert_table(batch_df.sparkSession, output_dir).replace_keys(
            batch_df, alerts, TRACK_KEY
        )

    return start_stream(levels_by_track, process_batch, output_dir, trigger_interval)


def count_arrivals(
    report_rows: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `weekly_arrivals`.

    The stream counts rows per file and stores the totals in `file_arrivals`. Aggregating that table
    gives an exact file count without collecting all of a week's file names in one state entry.
    """
    count_exprs = {
        "row_count": count("*"),
        "undated_rows": count_if(isnull("report_month")),
        "late_rows": count_if(
            months_apart("report_month", "landed_on") >= LATE_AFTER_MONTHS
        ),
    }
    counts_by_file = (
        report_rows.withColumns(
            {"report_month": file_month("file_name"), "landed_on": to_date("landed_at")}
        )
        .groupBy("center", trunc("landed_on", "week").alias("week_start"), "file_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        file_table = Table(
            spark, f"{output_dir}/file_arrivals", batch_df.schema, dated_by="week_start"
        )
        if months := file_table.replace_keys(
            batch_df, batch_df, (*_CENTER_WEEK_KEY, "file_name")
        ):
            sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
            weekly_df = (
                file_table.read(months)
                .groupBy(*_CENTER_WEEK_KEY)
                .agg(count("*").alias("file_count"), *sum_exprs)
            )
            arrival_table(spark, output_dir).write(weekly_df, replacing=months)

    return start_stream(counts_by_file, process_batch, output_dir, trigger_interval)


def track_enrollment(
    report_rows: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `spells`. Each person's state is their set of reported months."""
    months_by_person = (
        normalize_person_key(filter_dated_rows(report_rows))
        .groupBy(*PERSON_KEY)
        .agg(collect_set("report_month").alias("months"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        person_months = batch_df.withColumn("report_month", explode("months"))
        spells = materialize(find_month_runs(person_months, PERSON_KEY, MAX_GAP_MONTHS))
        spell_table(batch_df.sparkSession, output_dir).replace_keys(
            batch_df, spells, PERSON_KEY
        )

    return start_stream(months_by_person, process_batch, output_dir, trigger_interval)
