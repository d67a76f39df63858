"""Reports on student progression through the levels."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from rollbook.analytics.tracks import (
    track_window,
    filter_graded,
    in_month,
    monthly_levels,
    moves,
    up_to_month,
    with_previous_level,
)
from rollbook.functions.dates import completed_years, month_start, months_apart
from rollbook.operators.keys import anti_join, null_safe_join, semi_join
from rollbook.schemas import STUDENT_KEY, TRACK_KEY
from rollbook.workspace import materialize, materialize_to_parquet

SUBJECTS = ("English", "Math")
# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def level_drops(progress: DataFrame) -> DataFrame:
    """Find months in which a track's level is lower than in its previous observed month."""
    return with_previous_level(monthly_levels(progress)).filter("lvs < prev_lvs")


def active_cohort(progress: DataFrame, month: date) -> DataFrame:
    """Return monthly levels through `month` for students with a level in any subject that month."""
    active = filter_graded(progress.filter(in_month(month)))
    return semi_join(
        monthly_levels(progress.filter(up_to_month(month))), active, STUDENT_KEY
    )


def active_level_drops(progress: DataFrame, month: date) -> DataFrame:
    """Find level drops through `month` for the students active in that month.

    There are far fewer drops than monthly levels, so drops are computed before the join.
    """
    drops = level_drops(progress.filter(up_to_month(month))).drop("prev_month")
    active = (
        filter_graded(progress.filter(in_month(month))).select(*STUDENT_KEY).distinct()
    )
    return null_safe_join(drops, active, STUDENT_KEY)


def find_level_spikes(progress: DataFrame) -> DataFrame:
    """Find likely typos: single-month levels outside the range of two non-decreasing neighbours."""
    return (
        with_previous_level(monthly_levels(progress))
        .withColumn("next_lvs", lead("lvs").over(track_window()))
        .filter("prev_lvs <= next_lvs AND (lvs < prev_lvs OR lvs > next_lvs)")
        .selectExpr(
            *TRACK_KEY,
            "progress_date",
            "prev_lvs",
            "lvs",
            "next_lvs",
            "if(lvs < prev_lvs, 'dip', 'peak') AS spike_kind",
        )
    )


def _build_spells(progress: DataFrame) -> DataFrame:
    spell_window = Window.partitionBy(*TRACK_KEY).orderBy("spell_no")
    return (
        with_previous_level(monthly_levels(progress))
        .withColumn("spell_no", count_if(expr("lvs != prev_lvs")).over(track_window()))
        .groupBy(*TRACK_KEY, "spell_no")
        .agg(
            F.min("progress_date").alias("start_month"),
            F.max("progress_date").alias("end_month"),
            F.max("lvs").alias("lvs"),
            count("*").alias("observed_months"),
        )
        .withColumns(
            {
                "next_lvs": lead("lvs").over(spell_window),
                "next_start": lead("start_month").over(spell_window),
            }
        )
        .withColumn("months_held", months_apart("start_month", "next_start"))
        .drop("next_start")
    )


def level_spells(progress: DataFrame) -> DataFrame:
    """Return each spell (run of observed months at one level) with its duration and next level."""
    return _build_spells(progress).drop("spell_no")


def level_durations(progress: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of the months needed to pass each level.

    A track's first spell is excluded because it may have started before the recorded history.
    """
    quantiles = percentile_approx("months_held", [0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        _build_spells(progress)
        .filter("spell_no > 0 AND next_lvs > lvs")
        .groupBy("subject", "lvs")
        .agg(
            count("*").alias("spells"),
            quantiles[0].alias("median_months"),
            quantiles[1].alias("p90_months"),
        )
    )


def find_stalled_students(
    progress: DataFrame, month: date, lookback_months: int = 6
) -> DataFrame:
    """Find tracks whose level in `month` is no higher than their baseline level.

    The baseline is the latest observation at least `lookback_months` months earlier.
    """
    in_baseline = col("progress_date") <= add_months(lit(month), -lookback_months)
    return (
        monthly_levels(progress.filter(up_to_month(month)))
        .groupBy(*TRACK_KEY)
        .agg(
            F.max(when(in_month(month), col("lvs"))).alias("lvs"),
            F.max(when(in_baseline, struct("progress_date", "lvs"))).alias("earlier"),
            count_if(~in_baseline).alias("months_attended"),
        )
        .filter("lvs <= earlier.lvs")
        .selectExpr(
            *TRACK_KEY,
            "lvs",
            "earlier.progress_date AS earlier_month",
            "earlier.lvs AS earlier_lvs",
            "months_attended",
        )
    )


def transition_matrix(progress: DataFrame) -> DataFrame:
    """Compute month-to-month level transition counts and probabilities for each subject."""
    # Each window partition has one row per destination level, not one per transition.
    total_outgoing = F.sum("moves").over(Window.partitionBy("subject", "from_lvs"))
    return (
        moves(monthly_levels(progress))
        .groupBy("subject", expr("prev_lvs AS from_lvs"), expr("lvs AS to_lvs"))
        .agg(count("*").alias("moves"))
        .withColumn("move_share", col("moves") / total_outgoing)
    )


def forecast_level_mix(progress: DataFrame, month: date, horizon: int = 6) -> DataFrame:
    """Forecast track counts per center and level, assuming no students join or leave.

    Powers of the transition matrix are computed first. The per-center counts, which grow with the
    data, are then joined to them once rather than once per month.
    """
    initial_counts = (
        monthly_levels(progress.filter(in_month(month)))
        .groupBy("center", "subject", expr("lvs AS origin"))
        .count()
    )
    transitions = materialize(
        transition_matrix(progress).selectExpr(
            "subject", "from_lvs AS origin", "to_lvs AS lvs", "move_share AS share"
        )
    )
    states = (
        initial_counts.select("subject", "origin")
        .union(transitions.select("subject", "lvs"))
        .distinct()
    )
    absorbing = anti_join(states, transitions, ("subject", "origin"))
    matrix = materialize_to_parquet(
        transitions.union(absorbing.selectExpr("*", "origin", "1D"))
    )

    next_step = matrix.selectExpr(
        "subject", "origin AS lvs", "lvs AS next_lvs", "share AS next_share"
    )
    powers = [matrix]
    while len(powers) < horizon:
        powers.append(
            materialize(
                null_safe_join(powers[-1], next_step, ("subject", "lvs"))
                .groupBy("subject", "origin", expr("next_lvs AS lvs"))
                .agg(expr("sum(share * next_share) AS share"))
            )
        )
    by_month = (
        power.withColumn("months_ahead", lit(n)) for n, power in enumerate(powers, 1)
    )
    return (
        null_safe_join(
            initial_counts, reduce(DataFrame.union, by_month), ("subject", "origin")
        )
        .groupBy("center", "subject", "months_ahead", "lvs")
        .agg(expr("sum(count * share) AS expected_tracks"))
    )


def _linked_levels(progress: DataFrame) -> DataFrame:
    linked = progress.dropna(subset=["student_id", "progress_date", "lvs"])
    return linked.withColumnRenamed("student_id", "id_text")


def _with_id_text(students: DataFrame, *columns: str) -> DataFrame:
    return students.selectExpr("string(student_id) AS id_text", "student_id", *columns)


def current_levels(students: DataFrame, progress: DataFrame) -> DataFrame:
    """Return every roster student with their latest progress date and level in each subject."""
    latest = (
        _linked_levels(progress)
        .groupBy("id_text")
        .pivot("subject", list(SUBJECTS))
        .agg(F.max(struct("progress_date", "lvs")))
    )
    roster = _with_id_text(students, "full_name", "center")
    return roster.join(latest, "id_text", "left").selectExpr(
        "student_id",
        "full_name",
        "center",
        "English.progress_date AS english_date",
        "English.lvs AS english_lvs",
        "Math.progress_date AS math_date",
        "Math.lvs AS math_lvs",
    )


def level_percentiles_by_age(progress: DataFrame, students: DataFrame) -> DataFrame:
    """Compute the percentile of each student's monthly level within its subject and age group.

    One age group can cover much of the table, so a histogram is used to avoid sorting its rows.
    """
    monthly = (
        _linked_levels(progress)
        .groupBy(
            "id_text", "subject", month_start("progress_date").alias("progress_date")
        )
        .agg(F.max("lvs").alias("lvs"))
    )
    age = completed_years("dob", "progress_date").alias("age")
    levels = materialize(
        null_safe_join(monthly, _with_id_text(students, "dob"), ["id_text"])
        .filter("dob <= progress_date")
        .select("student_id", "subject", "progress_date", age, "lvs")
    )
    peer_window = Window.partitionBy("subject", "age")
    cumulative_count = F.sum("count").over(peer_window.orderBy("lvs"))
    histogram = (
        levels.groupBy("subject", "age", "lvs")
        .count()
        .withColumn("peers", F.sum("count").over(peer_window))
        .withColumn("share_at_or_below", cumulative_count / col("peers"))
        .drop("count")
    )
    return null_safe_join(levels, histogram, ("subject", "age", "lvs"), "left")
