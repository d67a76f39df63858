"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All stages
but the last preserve their input columns. Null text passes through every filter unchanged and is
packed as an empty string. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, size, struct, when

from rollbook.llm.decontamination import with_leaks
from rollbook.llm.jaccard_join import JaccardJoin
from rollbook.llm.queries import (
    TOXICITY_THRESHOLD,
    read_documents,
    sequence_layout,
    toxicity_model,
)
from rollbook.llm.steps import settle
from rollbook.llm.substring_dedup import remove_duplicate_spans
from rollbook.llm.toxicity import toxicity_score
from rollbook.sources.warehouse import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return docs.filter(
        toxicity_score("text", toxicity_model(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest doc_id) per near-duplicate cluster, plus all rows with a null doc_id."""
    return JaccardJoin(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in an earlier document, dropping fully duplicated documents.

    `n_chars` is recomputed when the text changes. Rows with a null doc_id are left unchanged.
    """
    is_unchanged = size("spans") == 0
    deduped = remove_duplicate_spans(_nest_other_columns(docs)).withColumn(
        "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length)
        deduped = deduped.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unnest_other_columns(
        deduped.filter("NOT exists(spans, s -> s.end - s.start = n_bytes)"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark table in `sf_dir`."""
    checked = with_leaks(
        _nest_other_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unnest_other_columns(checked.filter(size("leaks") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all documents into training sequences."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so that operator output cannot overwrite them."""
    other_columns = struct(*(col(f"`{name}`") for name in docs.drop("text").columns))
    n_bytes = octet_length("text").alias("n_bytes")
    return docs.select("doc_id", "text", n_bytes, other_columns.alias("others"))


def _unnest_other_columns(nested: DataFrame, original: DataFrame) -> DataFrame:
    return nested.select("text", "others.*").select(
        *(f"`{name}`" for name in original.columns)
    )
