"""Models for starting level placement, level forecasting and learner segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    isnotnull,
    lag,
    lit,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rollbook.analytics.levels import SUBJECTS
from rollbook.analytics.tracks import filter_graded, monthly_levels
from rollbook.functions.dates import month_start, months_apart
from rollbook.models.fitting import predict_number, with_features, worksheet_fraction
from rollbook.schemas import TRACK_KEY
from rollbook.workspace import materialize

_FORECAST_FEATURES = {
    "english": "subject = 'English'",
    "way through the level": "coalesce(fraction, 0.5)",
    "level": "least(greatest(lvs, 0), 30)",
    "near the last level": "least(greatest(lvs - 22, 0), 5)",
    "gain per month so far": "least(greatest((lvs - first_lvs) / (months_on + 3), 0), 1)",
    "length of history": "months_on / (months_on + 3)",
    "dip": "least(recent_best - lvs, 30)",
    "jump": "least(greatest(lvs - prev_lvs - 1, 0), 30)",
}
# Ages outside _PLAUSIBLE_AGE_RANGE are set to null and therefore imputed as 0.
_PLACEMENT_FEATURES = {
    "english": "subject = 'English'",
    "age unknown": "age IS NULL",
    "age": "age",
    "age in english": "age * int(subject = 'English')",
    "years at school": "greatest(age - 6, 0)",
    "years as a teenager": "greatest(age - 13, 0)",
}
_PLAUSIBLE_AGE_RANGE = (2, 20)


def forecast_levels(
    progress: DataFrame, as_of_month: date, horizon: int = 6
) -> DataFrame:
    """Forecast the level `horizon` months ahead for each track observed in `as_of_month`.

    Training only uses rows through `as_of_month`. actual_lvs is the level at the horizon, if known.
    """
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("month_no")
    max_position = F.max(struct("lvs", worksheet_fraction().alias("fraction"))).alias(
        "furthest"
    )
    examples = (
        filter_graded(progress)
        .groupBy(
            *TRACK_KEY,
            months_apart(lit(as_of_month), "progress_date").alias("month_no"),
        )
        .agg(max_position)
        .select("*", "furthest.*")
        .withColumns(
            {
                "prev_lvs": lag("lvs").over(track_window),
                "first_lvs": first("lvs").over(track_window),
                "months_on": col("month_no") - first("month_no").over(track_window),
                "recent_best": F.max("lvs").over(track_window.rowsBetween(-2, 0)),
                "actual_lvs": F.max("lvs").over(
                    track_window.rangeBetween(horizon, horizon)
                ),
            }
        )
        .withColumn("training", isnotnull("actual_lvs") & (col("month_no") <= -horizon))
        .filter("training OR month_no = 0")
    )
    examples = with_features(examples, _FORECAST_FEATURES).selectExpr(
        *TRACK_KEY,
        "lvs",
        "actual_lvs",
        "actual_lvs - lvs AS gain",
        "training",
        "features",
    )
    return predict_number(examples, "gain", "expected_gain", default=0).selectExpr(
        *TRACK_KEY, "lvs", "actual_lvs", "lvs + expected_gain AS predicted_lvs"
    )


def predict_placement(
    students: DataFrame, progress: DataFrame, enrolled_from: date
) -> DataFrame:
    """Predict starting levels for enrollments since `enrolled_from`, training on earlier ones."""
    enrolled = students.filter(
        "dob IS NOT NULL AND enrollment_date IS NOT NULL"
    ).select(
        "student_id",
        expr("string(student_id) AS id_text"),
        month_start("enrollment_date").alias("month"),
        expr("datediff(enrollment_date, dob) / 365.25D AS age"),
        (col("enrollment_date") < lit(enrolled_from)).alias("training"),
    )
    levels = (
        progress.filter(isnotnull("lvs") & col("subject").isin(*SUBJECTS))
        .withColumnRenamed("student_id", "id_text")
        .groupBy("id_text", "subject", month_start("progress_date").alias("month"))
        .agg(F.max("lvs").alias("start_lvs"))
    )
    age = col("age")
    examples = levels.join(enrolled, ["id_text", "month"]).withColumn(
        "age", when(age.between(*_PLAUSIBLE_AGE_RANGE), age)
    )
    examples = with_features(examples, _PLACEMENT_FEATURES).select(
        "student_id", "subject", "start_lvs", "training", "features"
    )
    predictions = predict_number(examples, "start_lvs", "predicted_lvs", default=1)
    return predictions.withColumn("predicted_lvs", greatest("predicted_lvs", lit(1.0)))


def cluster_tracks_by_pace(
    progress: DataFrame, num_clusters: int = 4, min_months: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster tracks of at least `min_months` by standardized starting level, pace and length."""
    feature_cols = ("start_lvs", "observed_months", "pace")
    level_gain = expr("max_by(lvs, progress_date) - min_by(lvs, progress_date)")
    elapsed_months = months_apart(F.min("progress_date"), F.max("progress_date"))
    tracks = materialize(
        monthly_levels(progress)
        .groupBy(*TRACK_KEY)
        .agg(
            min_by("lvs", "progress_date").alias("start_lvs"),
            count("*").alias("observed_months"),
            try_divide(level_gain, elapsed_months).alias("pace"),
        )
        .filter(col("observed_months") >= min_months)
    )
    stddevs = tracks.agg(*map(stddev_pop, feature_cols)).first()
    scaled_features = {
        name: f"{name} / {stddev}D"
        for name, stddev in zip(feature_cols, stddevs)
        if stddev
    }
    if not scaled_features:
        return tracks.withColumn("segment", lit(0))
    examples = with_features(tracks, scaled_features)
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(examples).transform(examples).drop("features")
