"""Fit linear models on the examples flagged as `training` and score the remaining examples."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, when

from rollbook.functions.text import regexp_extract_or_null
from rollbook.workspace import materialize

WORKSHEETS_PER_LEVEL = 120

_REG_PARAM = 0.005
_TAG_BUCKETS = 512


def worksheet_fraction(wks_no: str = "wks_no") -> Column:
    """Convert a worksheet number like `46P` to a fraction of its level (0-1), null if invalid."""
    number = regexp_extract_or_null(wks_no, r"\A\s*(\d{1,3})(?!\d)").try_cast("int")
    return when(number <= WORKSHEETS_PER_LEVEL, number / WORKSHEETS_PER_LEVEL)


def with_features(
    examples: DataFrame, features: Mapping[str, str], tags: str | None = None
) -> DataFrame:
    """Add a `features` vector from named SQL expressions (nulls as 0) and optional hashed tags."""
    features_sql = ", ".join(
        f"coalesce(double({expr}), 0)" for expr in features.values()
    )
    numeric_vector = array_to_vector(F.expr(f"array({features_sql})"))
    if tags is None:
        return examples.withColumn("features", numeric_vector)
    sized_vector = numeric_vector.alias(
        "numbers", metadata={"ml_attr": {"num_attrs": len(features)}}
    )
    hasher = HashingTF(
        inputCol=tags, outputCol="hashed", numFeatures=_TAG_BUCKETS, binary=True
    )
    assembler = VectorAssembler(inputCols=["numbers", "hashed"], outputCol="features")
    hashed_df = hasher.transform(examples.select("*", sized_vector))
    return assembler.transform(hashed_df).drop("numbers", "hashed")


def _split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    return examples.filter("training"), examples.filter("NOT training").drop("training")


def _fit_and_classify(
    train_df: DataFrame, label: Column, score_df: DataFrame
) -> DataFrame:
    classifier = LogisticRegression(
        labelCol="_label", regParam=_REG_PARAM, maxIter=50, tol=1e-4
    )
    return classifier.fit(
        train_df.withColumn("_label", label.cast("double"))
    ).transform(score_df)


def predict_probability(
    examples: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the probability that the boolean label is true, or 0.5 if there is no training data."""
    train_df, score_df = _split(examples)
    if train_df.isEmpty():
        return score_df.withColumn(output_col, lit(0.5)).drop("features")
    label = col(label_col)
    probability = vector_to_array("probability")[1].alias(output_col)
    return (
        _fit_and_classify(train_df, label, score_df)
        .select(*score_df.columns, probability)
        .drop("features")
    )


def predict_class(
    examples: DataFrame, label_col: str, classes: list[str], output_col: str
) -> DataFrame:
    """Add the predicted class, or the first of `classes` if there is no training data."""
    train_df, score_df = _split(examples)
    if train_df.isEmpty():
        return score_df.withColumn(output_col, lit(classes[0])).drop("features")
    label_index = array_position(lit(classes), col(label_col)) - 1
    prediction = get(lit(classes), col("prediction").cast("int")).alias(output_col)
    return (
        _fit_and_classify(train_df, label_index, score_df)
        .select(*score_df.columns, prediction)
        .drop("features")
    )


def predict_number(
    examples: DataFrame, label_col: str, output_col: str, default: float
) -> DataFrame:
    """Add the linear regression prediction, or `default` if there is no training data."""
    train_df, score_df = _split(examples)
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        constant = float(default if min_label is None else min_label)
        return score_df.withColumn(output_col, lit(constant)).drop("features")
    regression = LinearRegression(
        labelCol=label_col, predictionCol=output_col, regParam=_REG_PARAM
    )
    return regression.fit(train_df).transform(score_df).drop("features")
