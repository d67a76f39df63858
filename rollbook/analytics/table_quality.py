"""Data quality checks on the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lead, lit, struct

from rollbook.analytics.tracks import track_window, monthly_levels
from rollbook.functions.dates import parse_date
from rollbook.functions.text import normalize_code, normalize_email
from rollbook.operators.keys import anti_join, null_safe_join
from rollbook.schemas import PROGRESS_KEY, RAW_DATE_COLUMNS, STUDENT_KEY


def check_progress(
    progress: DataFrame, students: DataFrame, level_codes: DataFrame
) -> DataFrame:
    """Count duplicate keys, incomplete rows, broken foreign keys and invalid ordinals per center.

    Each check reads only the columns it needs and pre-aggregates identical rows before joining.
    """
    results = (
        _check_keys(progress)
        .unionByName(_check_links(progress, students), allowMissingColumns=True)
        .unionByName(_check_ordinals(progress, level_codes), allowMissingColumns=True)
    )
    metrics = (name for name in results.columns if name not in PROGRESS_KEY)
    return (
        results.groupBy("center")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0)
    )


def _check_keys(progress: DataFrame) -> DataFrame:
    required_cols = ("full_name", "subject", "wks_level", "lvs", "progress_date")
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in required_cols)
    return progress.groupBy(*PROGRESS_KEY).agg(
        expr("count(*) AS row_count"),
        expr("count(*) - 1 AS surplus_rows"),
        expr(f"count_if({is_incomplete}) AS incomplete_rows"),
        expr("count_if(student_id IS NULL) AS unlinked_rows"),
    )


def _check_links(progress: DataFrame, students: DataFrame) -> DataFrame:
    student_key = struct("full_name", normalize_email("email").alias("email"))
    roster = students.select(
        expr("string(student_id) AS student_id"), student_key.alias("owner")
    )
    grouped = progress.filter("student_id IS NOT NULL").groupBy(
        "center", "student_id", *STUDENT_KEY
    )
    return (
        null_safe_join(grouped.count(), roster, ["student_id"], "left")
        .withColumn("claimant", student_key)
        .selectExpr(
            "center",
            "if(owner IS NULL, count, 0) AS dangling_rows",
            "if(owner != claimant, count, 0) AS mislinked_rows",
        )
    )


def _check_ordinals(progress: DataFrame, level_codes: DataFrame) -> DataFrame:
    code = normalize_code("wks_level")
    valid_levels = level_codes.dropna(subset=["wks_level", "lvs"]).withColumn(
        "wks_level", code
    )
    observed_levels = (
        progress.filter("lvs IS NOT NULL")
        .groupBy("center", code.alias("wks_level"), "lvs")
        .agg(count("*").alias("wrong_lvs_rows"))
    )
    return anti_join(observed_levels, valid_levels, ("wks_level", "lvs")).drop(
        "wks_level", "lvs"
    )


def find_misdated_months(progress: DataFrame, min_tracks: int = 3) -> DataFrame:
    """Find center months after which most levels drop, suggesting they belong to a later date."""
    return (
        monthly_levels(progress)
        .withColumn("next_lvs", lead("lvs").over(track_window()))
        .groupBy("center", "progress_date")
        .agg(
            count("next_lvs").alias("tracks"),
            expr("count_if(next_lvs < lvs) AS falling"),
        )
        .filter((col("tracks") >= min_tracks) & expr("2 * falling > tracks"))
        .withColumn("falling_share", expr("falling / tracks"))
    )


def find_stale_dates(students: DataFrame) -> DataFrame:
    """Find roster dates that are null or differ from the date parsed from their raw text."""
    fields = ", ".join(
        f"'{name}', {raw}, {name}" for name, raw in RAW_DATE_COLUMNS.items()
    )
    return (
        students.selectExpr(
            "student_id",
            *STUDENT_KEY,
            f"stack({len(RAW_DATE_COLUMNS)}, {fields}) AS (field_name, raw_text, stored_date)",
        )
        .withColumn("parsed_date", parse_date("raw_text"))
        .filter("parsed_date IS NOT NULL AND NOT parsed_date <=> stored_date")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, distinct count and total string length."""
    columns = df.columns
    value_counts = (
        df.selectExpr(*(f"string({name}) AS {name}" for name in columns))
        .unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholders give every column an output row even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)), lit(None), lit(0)
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("coalesce(sum(count * length(value)), 0) AS total_length"),
        )
    )
