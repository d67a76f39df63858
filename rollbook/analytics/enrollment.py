"""Reports on enrollment, retention, transfers and absences.

As in `tracks`, rows are reduced to one per student and month before applying window functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    sequence,
    year,
)

from rollbook.analytics.tracks import filter_attended, student_months
from rollbook.functions.dates import months_apart
from rollbook.functions.text import normalize_code, normalize_email
from rollbook.operators.facts import filter_dated_rows
from rollbook.operators.keys import key_hash
from rollbook.operators.names import normalize_person_key
from rollbook.operators.ordering import with_lag
from rollbook.schemas import PERSON_KEY, STUDENT_KEY

ABSENT = "A"
# HyperLogLog sketches have 2 ** _SKETCH_BITS registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def _latest_month(progress: DataFrame) -> Column:
    return filter_attended(progress).agg(F.max("progress_date")).scalar()


def find_month_runs(
    months: DataFrame, key_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Group each key's distinct report months into runs, split where more than `max_gap` apart."""
    window = Window.partitionBy(*key_cols).orderBy("report_month")
    is_new_run = add_months("month_before", max_gap) < col("report_month")
    return (
        months.withColumn("month_before", lag("report_month").over(window))
        .withColumn("run_no", count_if(is_new_run).over(window))
        .groupBy(*key_cols, "run_no")
        .agg(
            F.min("report_month").alias("start_month"),
            F.max("report_month").alias("end_month"),
            count("*").alias("reported_months"),
        )
        .drop("run_no")
    )


def enrollment_flow(progress: DataFrame) -> DataFrame:
    """Count new, continuing, returning and departed students for each center and month."""
    window = Window.partitionBy("center", *STUDENT_KEY).orderBy("progress_date")
    return (
        student_months(progress, "center")
        .withColumn("month_before", lag("progress_date").over(window))
        .groupBy("center", "progress_date")
        .agg(
            expr("count(*) AS active"),
            expr("count_if(month_before IS NULL) AS joined"),
            expr("count_if(add_months(month_before, 1) = progress_date) AS continuing"),
        )
        # Emit the active count as the next month's expected count, as that month may have no rows.
        .selectExpr(
            "center",
            "stack(2, progress_date, active, joined, continuing, 0L,"
            " add_months(progress_date, 1), 0L, 0L, 0L, active)"
            " AS (progress_date, active, joined, continuing, expected)",
        )
        .filter(col("progress_date") <= _latest_month(progress))
        .groupBy("center", "progress_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("active", "joined", "continuing")),
            expr("sum(active - joined - continuing) AS returned"),
            expr("sum(expected - continuing) AS departed"),
        )
    )


def cohort_retention(progress: DataFrame) -> DataFrame:
    """Compute monthly retention, with students grouped into cohorts by first month attended."""
    first_month = F.min("progress_date").over(Window.partitionBy(*STUDENT_KEY))
    months_since = months_apart("cohort_month", "progress_date").alias("months_since")
    return (
        student_months(progress)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .count()
        .groupBy("cohort_month")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(months_since, count))) AS by_month"
            )
        )
        .withColumn("latest", _latest_month(progress))
        .withColumn(
            "months_since",
            explode(sequence(lit(0), months_apart("cohort_month", "latest"))),
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "by_month[0] AS cohort_size",
            "coalesce(by_month[months_since], 0) AS retained",
        )
        .withColumn("retention", expr("retained / cohort_size"))
    )


def center_transfers(progress: DataFrame) -> DataFrame:
    """Pair each student's consecutive center enrollments. `gap_months` <= 0 means they overlap."""
    enrollments = (
        filter_attended(progress.dropna(subset=["email", "center"]))
        .groupBy("full_name", normalize_email("email").alias("email"), "center")
        .agg(
            expr(
                "struct(min(progress_date) AS came, max(progress_date) AS went, center) stay"
            )
        )
    )
    return (
        with_lag(enrollments, STUDENT_KEY, ["stay"], "stay")
        .filter("previous IS NOT NULL")
        .selectExpr(
            *STUDENT_KEY,
            "previous.stay.center AS from_center",
            "center AS to_center",
            "previous.stay.went AS left_month",
            "stay.came AS joined_month",
        )
        .withColumn("gap_months", months_apart("left_month", "joined_month"))
    )


def absence_streaks(report_rows: DataFrame, min_months: int = 2) -> DataFrame:
    """Find runs of months with all of a person's rows marked absent, and whether they returned."""
    key_cols = ("center", *PERSON_KEY)
    last_present = F.max(expr("if(absent, NULL, report_month)")).over(
        Window.partitionBy(*key_cols)
    )
    absences = (
        normalize_person_key(filter_dated_rows(report_rows))
        .groupBy(*key_cols, "report_month")
        .agg(bool_and(normalize_code("status_code").eqNullSafe(ABSENT)).alias("absent"))
        .withColumn("last_present", last_present)
        .filter("absent")
    )
    return (
        find_month_runs(absences, (*key_cols, "last_present"), max_gap=1)
        .filter(col("reported_months") >= min_months)
        .selectExpr(
            *key_cols,
            "start_month",
            "end_month",
            "int(reported_months) AS absent_months",
            "coalesce(last_present > end_month, false) AS came_back",
        )
    )


def estimate_active_students(progress: DataFrame) -> DataFrame:
    """Estimate distinct students per center and year, merging HyperLogLog sketches for totals."""
    grains = lit(["center_year", "center", "year", "all"])
    return (
        filter_attended(progress)
        .groupBy("center", year("progress_date").alias("progress_year"))
        .agg(hll_sketch_agg(key_hash(STUDENT_KEY), _SKETCH_BITS).alias("sketch"))
        .cube("center", "progress_year")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("students"),
        )
        .select("grain", "center", "progress_year", "students")
    )
