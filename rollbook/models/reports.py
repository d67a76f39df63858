"""Models that detect incorrect levels and classify columns in the centers' reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    when,
    xxhash64,
)

from rollbook.functions.text import normalize_code, normalize, strip, subject_initial
from rollbook.models.fitting import predict_probability, predict_class, with_features
from rollbook.operators.facts import filter_dated_rows, get_level_ordinals
from rollbook.operators.headers import with_roles
from rollbook.operators.history import get_corrected_rows
from rollbook.operators.keys import null_safe_join
from rollbook.sources.reports import explode_records
from rollbook.workspace import materialize

_LEVEL_FEATURES = {
    "no level": "coalesce(wks_level, '') = ''",
    "unknown code": "lvs IS NULL",
    "code of the other subject": "lower(left(wks_level, 1)) != nullif(initial, '')",
    "below the month before": "lvs < prev_lvs",
    "above the month after": "lvs > next_lvs",
    "dip between rising months": "lvs < prev_lvs AND prev_lvs <= next_lvs",
    "peak between rising months": "lvs > next_lvs AND prev_lvs <= next_lvs",
    "leap from the month before": "lvs > prev_lvs + 1",
    "leap to the month after": "next_lvs > lvs + 1",
    "same as a neighbour": "lvs IN (prev_lvs, next_lvs)",
    "latest month": "next_lvs IS NULL",
}

COLUMN_CLASSES = ["rest", "declared_subject", "email", "tel", "wks_level", "wks_no"]
# A column's features are the fractions of its cells that match each of these patterns.
_CELL_PATTERNS = {
    "subject": r"(?i)\A(?:e|m|english|math)\z",
    "letter or two": r"\A\p{L}{1,2}\z",
    "email": "@",
    "phone": r"\A(?:[ ().+-]*+\d){10,12}\z",
    "level code": r"(?i)\A[em][a-z](?:\d{1,2}[a-z]?|[a-z])\z",
    "number with a letter": r"\A\d{1,3}\p{L}\z",
    "one digit": r"\A\d\z",
    "small number": r"\A\d{2,3}\z",
    "date": r"\A\d++[/-]\d++[/-]\d",
    "words": r"\p{L}{3}",
}
_MIN_CELLS = 5


def score_suspect_levels(
    report_rows: DataFrame, log: DataFrame, level_codes: DataFrame, score_start: date
) -> DataFrame:
    """Score rows from `score_start` onward with `suspicion`, the probability of an incorrect level.

    The correction log only supplies the label. The features compare a level with the lookup table,
    the declared subject and the student's adjacent months.
    """
    initial = subject_initial("declared_subject")
    track_key = xxhash64(
        "center", normalize("first_name"), normalize("last_name"), initial
    )
    is_corrected = isnotnull("applied_seq") & (
        normalize("old_level") != normalize("wks_level")
    )
    labeled_rows = filter_dated_rows(get_corrected_rows(report_rows, log)).select(
        "row_id",
        "report_month",
        track_key.alias("track"),
        initial.alias("initial"),
        normalize_code("old_level").alias("wks_level"),
        is_corrected.alias("corrected"),
    )
    rows = materialize(
        null_safe_join(
            labeled_rows, get_level_ordinals(level_codes), ["wks_level"], "left"
        )
    )
    track_window = Window.partitionBy("track").orderBy("report_month")
    adjacent_levels = (
        rows.filter("lvs IS NOT NULL")
        .groupBy("track", "report_month")
        .agg(F.max("lvs").alias("lvs"))
        .withColumn("prev_lvs", lag("lvs").over(track_window))
        .withColumn("next_lvs", lead("lvs").over(track_window))
        .drop("lvs")
    )
    examples = with_features(
        null_safe_join(rows, adjacent_levels, ("track", "report_month"), "left"),
        _LEVEL_FEATURES,
    )
    is_training = (col("report_month") < lit(score_start)).alias("training")
    return predict_probability(
        examples.select("row_id", "corrected", is_training, "features"),
        "corrected",
        "suspicion",
    )


def predict_column_roles(scan: DataFrame, score_start: date) -> DataFrame:
    """Backtest the `predict_unknown_roles` model: train on earlier files and score later ones.

    Only includes columns with enough cells and a header recognised by a rule.
    """
    labeled_columns = _build_column_examples(
        scan.filter("report_month IS NOT NULL")
    ).filter("teaches")
    return _predict_roles(labeled_columns, col("report_month") < lit(score_start))


def predict_unknown_roles(scan: DataFrame) -> DataFrame:
    """Use cell values to predict the role of each non-empty column that matches no header rule."""
    columns = _build_column_examples(scan).filter("teaches OR column_role IS NULL")
    return _predict_roles(columns, col("teaches")).drop("column_role")


def _build_column_examples(scan: DataFrame) -> DataFrame:
    """Return each non-empty column's pattern match rates (`shares`) and header role, if any."""
    match_rates = (
        avg(col("cell").rlike(pattern).cast("int"))
        for pattern in _CELL_PATTERNS.values()
    )
    role = get("roles", "column_no")
    known_role = (
        when(
            (role != get("named_roles", "column_no")) | role.isin("dropped", "other"),
            None,
        )
        .when(role.isin(COLUMN_CLASSES), role)
        .otherwise("rest")
    )
    is_training_eligible = expr(
        f"count(*) >= {_MIN_CELLS} AND column_role IS NOT NULL AS teaches"
    )
    return (
        explode_records(materialize(with_roles(scan)))
        .filter("row_no > 0")
        .selectExpr(
            "*", "posexplode(slice(cells, 1, size(roles))) AS (column_no, cell)"
        )
        .filter("cell IS NOT NULL")
        .withColumns({"cell": strip("cell"), "column_role": known_role})
        .groupBy("file_id", "column_no", "column_role", "report_month")
        .agg(is_training_eligible, array(*match_rates).alias("shares"))
    )


def _predict_roles(columns: DataFrame, is_training: Column) -> DataFrame:
    features = {name: f"shares[{n}]" for n, name in enumerate(_CELL_PATTERNS)}
    examples = with_features(columns, features).select(
        "file_id", "column_no", "column_role", is_training.alias("training"), "features"
    )
    return predict_class(examples, "column_role", COLUMN_CLASSES, "predicted_role")
