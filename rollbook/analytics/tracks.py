"""Monthly level history per track, the input to most reports.

Rows are aggregated to one per track and month before applying window functions. Each track's window
partition then has at most one row per calendar month, regardless of duplicates in the input.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last_day, lit

from rollbook.functions.dates import month_start
from rollbook.schemas import STUDENT_KEY, TRACK_KEY


def track_window() -> WindowSpec:
    """Return a window partitioned by track and ordered by progress date."""
    return Window.partitionBy(*TRACK_KEY).orderBy("progress_date")


def in_month(month: date) -> Column:
    """Return a filter for rows dated in `month`, in a form that supports predicate pushdown."""
    first_day = lit(month.replace(day=1))
    return col("progress_date").between(first_day, last_day(first_day))


def up_to_month(month: date) -> Column:
    """Return a filter for rows dated in or before `month`."""
    return col("progress_date") <= last_day(lit(month))


def filter_attended(progress: DataFrame) -> DataFrame:
    """Keep rows with a student name and a date, truncating the date to the first of the month."""
    valid_rows = progress.filter("full_name IS NOT NULL AND progress_date IS NOT NULL")
    return valid_rows.withColumn("progress_date", month_start("progress_date"))


def filter_graded(progress: DataFrame) -> DataFrame:
    """Keep attended rows that have a level ordinal."""
    return filter_attended(progress.filter("lvs IS NOT NULL"))


def student_months(progress: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct months each student attended, optionally split by `group_cols`."""
    return (
        filter_attended(progress)
        .select(*group_cols, *STUDENT_KEY, "progress_date")
        .distinct()
    )


def monthly_levels(progress: DataFrame) -> DataFrame:
    """Aggregate to one row per track and observed month, keeping the highest `lvs`."""
    return (
        filter_graded(progress)
        .groupBy(*TRACK_KEY, "progress_date")
        .agg(F.max("lvs").alias("lvs"))
    )


def with_previous_level(levels: DataFrame) -> DataFrame:
    """Add the track's previous observed month and its level, regardless of any gap."""
    window = track_window()
    return levels.withColumns(
        {
            "prev_month": lag("progress_date").over(window),
            "prev_lvs": lag("lvs").over(window),
        }
    )


def moves(levels: DataFrame) -> DataFrame:
    """Return the transitions from `prev_lvs` to `lvs` between consecutive calendar months."""
    return with_previous_level(levels).filter(
        "add_months(prev_month, 1) = progress_date"
    )
