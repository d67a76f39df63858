"""Infer the actual month of a report from its lines, arrival time and file name.

Students progress through worksheets in order, so a line is consistent with a month if it falls
between the student's positions before and after that month. Each report is assigned the month with
the most votes from its lines, anywhere in its students' histories. The file name's month gets a
bonus that only those votes can outweigh; arrival time just breaks near-ties.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    to_date,
    when,
    xxhash64,
)

from rollbook.functions.dates import month_start, months_apart
from rollbook.functions.file_names import file_month
from rollbook.functions.text import normalize_code, normalize, subject_of_level
from rollbook.models.fitting import worksheet_fraction
from rollbook.operators.facts import get_level_ordinals
from rollbook.operators.keys import first_per_key, null_safe_join
from rollbook.schemas import REPORT_KEY
from rollbook.workspace import materialize_to_parquet

# Both bonuses are on the same scale as the fraction of a report's lines that support a month. The
# arrival bonus peaks at the month before the report landed and decays with distance from it.
_FILE_NAME_BONUS = 0.3
_ARRIVAL_BONUS = 0.2
# A line's vote for a consistent month is halved at this distance from its most likely month.
_HALF_WEIGHT_MONTHS = 4
# Lower and upper bounds on the position within a level when the worksheet number is unusable.
_LEVEL_FRACTION_BOUNDS = 0.001, 0.999


def infer_report_months(report_rows: DataFrame, level_codes: DataFrame) -> DataFrame:
    """Return each report's named_month, inferred_month, `support` and whether the months differ.

    `support` is the weighted fraction of the report's lines consistent with the inferred month.
    """
    reports = materialize_to_parquet(
        report_rows.groupBy(*REPORT_KEY)
        .agg(
            F.min("row_id").alias("report_id"),
            add_months(month_start(to_date(F.min("landed_at"))), -1).alias("due_month"),
        )
        .withColumn("named_month", file_month("file_name"))
    )
    lines = materialize_to_parquet(
        null_safe_join(
            _compute_track_positions(report_rows, level_codes),
            reports,
            REPORT_KEY,
            "left",
        )
        .select("report_id", "named_month", "track", "low", "high")
        .distinct()
    )
    is_consistent = """coalesce(high > before, true) AND coalesce(low <= after, true)
        AND coalesce(lowest BETWEEN low AND high OR highest BETWEEN low AND high, true)"""
    # Interpolate linearly within a gap. For an open-ended gap, use the month adjacent to the track.
    gap_fraction = expr(
        "ifnull(try_divide((low + high) / 2 - before, after - before), 0)"
    )
    gap_months = coalesce(months_apart("first_month", "last_month"), lit(0))
    month_offset = least(
        greatest(F.round(gap_fraction * (gap_months + 2)) - 1, lit(0)), gap_months
    )
    estimated_month = add_months(
        coalesce("first_month", "last_month"), month_offset.cast("int")
    )
    votes = materialize_to_parquet(
        null_safe_join(lines, _build_track_periods(lines), ["track"])
        .filter(is_consistent)
        .groupBy(
            "report_id", "first_month", "last_month", estimated_month.alias("likeliest")
        )
        .count()
    )
    candidates = (
        reports.selectExpr(
            "report_id", "explode(array(named_month, due_month)) AS month"
        )
        .union(votes.select("report_id", "likeliest"))
        .dropna()
        .distinct()
    )
    is_in_period = expr(
        "month BETWEEN ifnull(first_month, month) AND ifnull(last_month, month)"
    )
    distance = F.abs(months_apart("month", "likeliest"))
    weighted_vote = when(
        is_in_period, col("count") / (1 + distance / _HALF_WEIGHT_MONTHS)
    )
    candidate_votes = (
        candidates.join(votes, "report_id", "left")
        .groupBy("report_id", "month")
        .agg(F.sum(weighted_vote.otherwise(0)).alias("fitting"))
        .join(
            lines.groupBy("report_id").agg(count("*").alias("lines")),
            "report_id",
            "left",
        )
        .join(reports, "report_id")
    )
    # Smooth the denominator by 2 so the few lines of a tiny report do not dominate the score.
    score = (
        expr("coalesce(fitting / (lines + 2), 0)")
        + expr("int(month <=> named_month)") * _FILE_NAME_BONUS
        + _ARRIVAL_BONUS / (1 + F.abs(months_apart("month", "due_month")))
    )
    return first_per_key(
        candidate_votes, ["report_id"], (desc(score), desc("month"))
    ).selectExpr(
        *REPORT_KEY,
        "named_month",
        "month AS inferred_month",
        "fitting / lines AS support",
        "NOT month <=> named_month AS redated",
    )


def redated_rows(report_rows: DataFrame, inferred_months: DataFrame) -> DataFrame:
    """Return the rows of reports whose month changed, with the inferred month as report_month."""
    changes = inferred_months.filter("redated").selectExpr(
        *REPORT_KEY, "inferred_month AS report_month"
    )
    return null_safe_join(report_rows, changes, REPORT_KEY)


def _compute_track_positions(
    report_rows: DataFrame, level_codes: DataFrame
) -> DataFrame:
    normalized = report_rows.withColumn("wks_level", normalize_code("wks_level"))
    name_cols = (normalize("first_name"), normalize("last_name"))
    fraction = worksheet_fraction()
    low, high = (
        col("lvs") + coalesce(fraction, lit(bound)) for bound in _LEVEL_FRACTION_BOUNDS
    )
    return null_safe_join(
        normalized, get_level_ordinals(level_codes), ["wks_level"]
    ).select(
        *REPORT_KEY,
        xxhash64("center", *name_cols, subject_of_level("wks_level")).alias("track"),
        low.alias("low"),
        high.alias("high"),
    )


def _build_track_periods(lines: DataFrame) -> DataFrame:
    """Split each track's timeline into periods: its named months and the gaps around them.

    Each period has a first_month and last_month (null if unbounded) and the track's positions
    `before` and `after` it. Named months also have their `lowest` and `highest` position. A month
    that is out of order, or over a year from its neighbours with less than a level of progress, may
    be misdated and is treated as part of the surrounding gap.
    """
    track_window = Window.partitionBy("track").orderBy("month")
    periods_sql = """stack(3,
        true, month, month, before, after, lowest, highest,
        before IS NULL, NULL, add_months(month, -1), NULL, highest, NULL, NULL,
        NOT next_month <=> add_months(month, 1),
            add_months(month, 1), add_months(next_month, -1), lowest, after, NULL, NULL
    ) AS (is_period, first_month, last_month, before, after, lowest, highest)"""
    lag_lead_columns = {
        "before": lag("lowest").over(track_window),
        "after": lead("highest").over(track_window),
        "previous_month": lag("month").over(track_window),
        "next_month": lead("month").over(track_window),
    }
    min_gap_months = least(
        months_apart("previous_month", "month"), months_apart("month", "next_month")
    )
    is_stalled = expr("least(after - lowest, highest - before) < 1")
    return (
        lines.filter("named_month IS NOT NULL")
        .groupBy("track", col("named_month").alias("month"))
        .agg(F.min("low").alias("lowest"), F.max("high").alias("highest"))
        .withColumns(lag_lead_columns)
        .filter("coalesce(highest >= before, true) AND coalesce(lowest <= after, true)")
        .filter(~coalesce((min_gap_months > 12) & is_stalled, lit(False)))
        .withColumns(lag_lead_columns)
        .selectExpr("track", periods_sql)
        .filter("is_period")
    )
