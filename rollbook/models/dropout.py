"""Predict which students are at risk of dropping out."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    coalesce,
    col,
    expr,
    first,
    lag,
    lead,
    lit,
    monthname,
    row_number,
    split,
    struct,
    try_divide,
)

from rollbook.analytics.tracks import filter_attended
from rollbook.functions.dates import months_apart
from rollbook.functions.text import normalize
from rollbook.models.fitting import (
    predict_probability,
    with_features,
    worksheet_fraction,
)
from rollbook.schemas import STUDENT_KEY

# A student is considered a dropout after this many months without an attendance record.
DROPOUT_INACTIVE_MONTHS = 3

# To avoid leakage, features only use data available as of the example's month.
_FEATURES = {
    "months attended": "ln(months_attended)",
    "newcomer": "months_attended <= 5",
    "level": "least(greatest(position, 0), 30)",
    "several subjects": "several_subjects",
    "did no worksheets": "position = last_position",
    "recent pace": "least(greatest(coalesce(recent_pace, 0.3), 0), 0.8)",
    "overall pace": "least(greatest(coalesce(overall_pace, 0.3), 0), 0.8)",
}


def predict_dropout_risk(
    progress: DataFrame, train_end: date, score_start: date, score_end: date
) -> DataFrame:
    """Train on months through `train_end` and predict `risk` for each scored student-month.

    `dropped_out` is the label as observed in the available data. Features cover attendance, level,
    pace, seasonality and tokens from the teacher's notes.
    """
    score_start_month = score_start.year * 12 + score_start.month
    if (
        score_start_month
        < train_end.year * 12 + train_end.month + DROPOUT_INACTIVE_MONTHS
    ):
        raise ValueError(
            "The training outcomes would reach beyond the first scored month."
        )
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("progress_date")
    observation = struct("progress_date", "position")
    month = col("progress_date")
    history = (
        filter_attended(progress)
        .groupBy(*STUDENT_KEY, "progress_date")
        .agg(
            F.max(col("lvs") + coalesce(worksheet_fraction(), lit(0.5))).alias(
                "position"
            ),
            expr("min(subject) != max(subject) AS several_subjects"),
            F.max("notes").alias("notes"),
        )
        .withColumns(
            {
                "months_attended": row_number().over(student_window),
                "last_position": lag("position").over(student_window),
                "recent": first(observation).over(student_window.rowsBetween(-3, 0)),
                "overall": first(observation).over(student_window),
                "next_month": lead(month).over(student_window),
            }
        )
        .withColumn("training", month <= lit(train_end))
        .filter(col("training") | month.between(score_start.replace(day=1), score_end))
    )
    pace_columns = {
        f"{span}_pace": try_divide(
            expr(f"position - {span}.position"),
            months_apart(f"{span}.progress_date", month),
        )
        for span in ("recent", "overall")
    }
    is_retained = col("next_month") <= add_months(month, DROPOUT_INACTIVE_MONTHS)
    tags = array_append(split(normalize("notes"), " "), monthname(month))
    examples = history.withColumns(
        {
            **pace_columns,
            "tags": tags,
            "dropped_out": ~coalesce(is_retained, lit(False)),
        }
    )
    examples = with_features(examples, _FEATURES, tags="tags").select(
        *STUDENT_KEY, "progress_date", "dropped_out", "training", "features"
    )
    return predict_probability(examples, "dropped_out", "risk")
