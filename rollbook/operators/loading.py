"""Insert-only load logic and dry-run previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)

from rollbook.operators.key_filter import prefilter_by_batch_keys
from rollbook.operators.keys import (
    anti_join,
    first_per_key,
    first_per_new_key,
    flag_key_exists,
    null_safe_join,
    top_n_per_key,
)
from rollbook.operators.ordering import asc_nulls_last, with_row_number
from rollbook.operators.roster import with_parsed_dates
from rollbook.schemas import PROGRESS_KEY, STUDENT_KEY

ROW_ORDER = ("row_id",)


def deduplicate_student_batch(batch: DataFrame) -> DataFrame:
    """Keep the first row in the batch for each student."""
    return first_per_key(batch, STUDENT_KEY, ROW_ORDER)


def _highest_progress_order(*tiebreakers: str) -> list[Column | str]:
    return [desc("lvs"), desc("wks_no"), *tiebreakers]


def deduplicate_progress_batch(batch: DataFrame) -> DataFrame:
    """Keep the row with the highest level, then worksheet number, for each progress key.

    Worksheet numbers are strings (`46P`, `TEST`) and sort as text. The lowest row_id breaks ties.
    """
    return first_per_key(batch, PROGRESS_KEY, _highest_progress_order(*ROW_ORDER))


def with_new_ids(df: DataFrame, students: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign sequential student ids in the given order, starting after the roster's maximum."""
    max_id = students.agg(F.max("student_id")).first()[0] or 0
    return with_row_number(df, asc_nulls_last(*order), "student_id", start=max_id + 1)


def get_new_students(
    batch: DataFrame, students: DataFrame, order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Return the materialized rows to insert into the roster, with parsed dates and new ids."""
    stored = prefilter_by_batch_keys(students, batch, STUDENT_KEY)
    new_students = first_per_new_key(batch, stored, STUDENT_KEY, asc_nulls_last(*order))
    return with_new_ids(with_parsed_dates(new_students), students, order)


def get_new_progress(
    batch: DataFrame,
    progress: DataFrame,
    order: Sequence[str] = ROW_ORDER,
    delivery_order: Sequence[str] = (),
) -> DataFrame:
    """Return the highest-progress row per new key, skipping stored keys regardless of their values.

    `order` breaks ties. If the batch contains several deliveries, the earliest by `delivery_order`
    takes precedence for each key, as if they were loaded sequentially.
    """
    if "student_id" not in batch.columns:
        batch = batch.withColumn("student_id", expr("string(NULL)"))
    stored = prefilter_by_batch_keys(progress, batch, PROGRESS_KEY)
    return first_per_new_key(
        batch, stored, PROGRESS_KEY, (*delivery_order, *_highest_progress_order(*order))
    )


def get_roster_ids(students: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each student's lowest id as roster_id, cast to string to match the progress table."""
    min_id = expr("string(min(student_id)) AS roster_id")
    return students.groupBy(*STUDENT_KEY).agg(min_id, *extra_aggs)


def get_linkable_rows(progress: DataFrame, roster_ids: DataFrame) -> DataFrame:
    """Return progress rows that have no student id but match the roster, with their roster_id."""
    return null_safe_join(
        progress.filter("student_id IS NULL"), roster_ids, STUDENT_KEY
    )


def count_linkable_rows(
    unlinked: DataFrame,
    new_rows: DataFrame,
    roster_ids: DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the `count` of stored and new rows that can be linked, with their roster_id.

    Rows are aggregated before the join by student, date and the `per` columns of `new_rows`.
    """
    group_cols = (*STUDENT_KEY, "student_id", "progress_date")
    combined = unlinked.selectExpr(*group_cols, "false AS added").unionByName(
        new_rows.selectExpr(*group_cols, *per, "true AS added"),
        allowMissingColumns=True,
    )
    return get_linkable_rows(combined.groupBy(*combined.columns).count(), roster_ids)


def fill_missing_student_ids(progress: DataFrame, roster_ids: DataFrame) -> DataFrame:
    """Fill missing student ids from `roster_ids`. Rows that already have an id bypass the join."""
    unlinked = progress.filter("student_id IS NULL").drop("student_id")
    filled = null_safe_join(
        unlinked, roster_ids, STUDENT_KEY, "left"
    ).withColumnRenamed("roster_id", "student_id")
    return progress.filter("student_id IS NOT NULL").unionByName(filled)


def compute_load_counts(
    batch: DataFrame, inserted: DataFrame, key: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count rows processed, left after deduplication, inserted and skipped.

    Counts cover the whole batch unless `per` names the columns that identify a delivery.
    """
    key_counts = batch.groupBy(*per, *key).count().select(*per, "count")
    return (
        key_counts.union(inserted.selectExpr(*per, "NULL"))
        .groupBy(*per)
        .agg(*_load_count_exprs("count", inserted="count IS NULL"))
    )


def _load_count_exprs(count_col: str, inserted: str) -> list[Column]:
    return [
        expr(f"coalesce(sum({count_col}), 0) AS processed"),
        expr(f"count({count_col}) AS after_dedupe"),
        expr(f"count_if({inserted}) AS inserted"),
        expr(f"count({count_col}) - count_if({inserted}) AS skipped"),
    ]


def preview_loads(
    student_batch: DataFrame,
    progress_batch: DataFrame,
    students: DataFrame,
    progress: DataFrame,
) -> DataFrame:
    """Return the counts for loading the student batch and then the progress batch, as a dry run."""

    def summarize_keys(
        batch: DataFrame, stored: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return (
            batch.selectExpr(*key, "1 AS sent")
            .union(prefilter_by_batch_keys(stored, batch, key).selectExpr(*key, "NULL"))
            .groupBy(*key)
            .agg(F.sum("sent").alias("count"), expr("bool_or(sent IS NULL) AS stored"))
            .filter("count > 0")
        )

    count_exprs = _load_count_exprs("count", inserted="NOT stored")
    student_counts = summarize_keys(student_batch, students, STUDENT_KEY).agg(
        lit("students").alias("table_name"),
        *count_exprs,
        expr("bigint(NULL) AS linked"),
    )
    roster = students.select(*STUDENT_KEY).union(student_batch.select(*STUDENT_KEY))
    unlinked = progress.filter("student_id IS NULL").groupBy(*STUDENT_KEY)
    candidates = summarize_keys(progress_batch, progress, PROGRESS_KEY).unionByName(
        unlinked.agg(count("*").alias("unlinked")), allowMissingColumns=True
    )
    linked_expr = "sum(coalesce(unlinked, bigint(NOT stored))) FILTER (WHERE on_roster)"
    progress_counts = flag_key_exists(candidates, roster, STUDENT_KEY, "on_roster").agg(
        lit("progress").alias("table_name"),
        *count_exprs,
        expr(f"coalesce({linked_expr}, 0) AS linked"),
    )
    return student_counts.union(progress_counts)


def classify_batch_rows(batch: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each batch row's load outcome and the id of the row kept by deduplication.

    `stored_differs` marks changed values that an insert-only load silently skips.
    """
    values = struct("wks_level", "lvs", "wks_no")
    deduplicated = deduplicate_progress_batch(batch).select(
        *PROGRESS_KEY, expr("row_id AS winner_id"), values.alias("sent")
    )
    stored_matches = (
        null_safe_join(progress, deduplicated, PROGRESS_KEY)
        .groupBy("winner_id")
        .agg(bool_or(values == col("sent")).alias("same"))
    )
    outcome_expr = """CASE
        WHEN row_id != winner_id THEN 'lost_in_batch'
        WHEN same IS NULL THEN 'inserted'
        WHEN same THEN 'stored_same'
        ELSE 'stored_differs' END AS outcome"""
    compared = deduplicated.join(stored_matches, "winner_id", "left")
    return null_safe_join(batch, compared, PROGRESS_KEY, "left").selectExpr(
        "row_id", "winner_id", outcome_expr
    )


def summarize_batches(student_batch: DataFrame, progress_batch: DataFrame) -> DataFrame:
    """Count rows, students and centers in the student batch and per month in the progress batch."""
    metrics = (
        count("*").alias("row_count"),
        count_distinct(struct(*STUDENT_KEY)).alias("students"),
        count_distinct("center").alias("centers"),
    )
    student_summary = student_batch.agg(*metrics).selectExpr(
        "'students' AS batch_name", "date(NULL) AS progress_date", "*"
    )
    monthly_summary = progress_batch.groupBy("progress_date").agg(*metrics)
    return student_summary.union(monthly_summary.selectExpr("'progress'", "*"))


def sample_for_review(
    batch: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows per center and month, deterministically for a given seed."""
    group_cols = ("center", "progress_date")
    sample_hash = xxhash64(lit(seed), "row_id")
    sampled = top_n_per_key(
        batch, group_cols, (sample_hash, "row_id"), sample_size, "pick_no"
    )
    group_sizes = batch.groupBy(*group_cols).agg(count("*").alias("group_rows"))
    return null_safe_join(sampled, group_sizes, group_cols).select(
        *group_cols,
        "pick_no",
        "group_rows",
        "row_id",
        "full_name",
        "subject",
        "wks_level",
        "wks_no",
    )


def find_unrostered_students(
    progress_batch: DataFrame, student_batch: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the students in a progress batch that the load cannot link, with their row counts.

    `name_known` is true if the name is on the roster and only the email differs.
    """
    roster = students.select(*STUDENT_KEY).union(student_batch.select(*STUDENT_KEY))
    reported = progress_batch.groupBy(*STUDENT_KEY).agg(count("*").alias("batch_rows"))
    unmatched = anti_join(reported, roster, STUDENT_KEY)
    return flag_key_exists(unmatched, roster, ["full_name"], "name_known")
