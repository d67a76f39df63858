"""Run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents`, `labels` (doc_id, toxic), `benchmark` (item_id, text) and `pages`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline_outer

from rollbook.llm.chunks import read_tokenizer
from rollbook.llm.decontamination import with_leaks
from rollbook.llm.jaccard_join import JaccardJoin
from rollbook.llm.licenses import find_licenses
from rollbook.llm.lm_scoring import score_texts, train_language_model
from rollbook.llm.packing import pack_pieces, tokenize_and_split
from rollbook.llm.quality import evaluate_corpus
from rollbook.llm.substring_dedup import remove_duplicate_spans
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity_model
from rollbook.llm.url_filters import apply_url_rules, create_rules_df
from rollbook.operators.partitioning import ensure_min_partitions
from rollbook.sources.warehouse import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with enough partitions to use all cores, even from a single small file."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether doc_id hashes to the given fold. A null doc_id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(docs, read_tokenizer(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels, holding out one fifth of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(5, 0))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return sequence_layout(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    score = toxicity_score("text", toxicity_model(spark, data_dir))
    return (
        read_documents(spark, data_dir)
        .select("doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the span of its best match."""
    docs = with_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = "get(leaks, int(array_position(leaks.similarity, array_max(leaks.similarity))) - 1)"
    return docs.selectExpr(
        "doc_id", "size(leaks) AS n_items", f"{best_match} AS closest"
    ).selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "closest.item_id",
        "coalesce(closest.similarity, 0) AS similarity",
        "closest.start",
        "closest.end",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on `URL_RULES` and the decisions for its aliases."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license detected in a document, or one row with nulls if it has none."""
    matches = read_documents(spark, data_dir).select(
        "doc_id", find_licenses("text").alias("found")
    )
    return matches.select("doc_id", inline_outer("found"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits within `TOKEN_LIMIT`."""
    docs = read_documents(spark, data_dir)
    tokenizer = read_tokenizer(COUNTING_TOKENIZER)
    return count_tokens(docs, tokenizer, TOKEN_LIMIT).drop("fitting_text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected using heuristics and out-of-fold perplexity."""
    return evaluate_corpus(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on six of seven folds, flagging the held-out fold."""
    docs = read_documents(spark, data_dir)
    scores = score_texts(docs, train_language_model(docs.filter(~_in_fold(7, 2))))
    return scores.select(
        "doc_id", _in_fold(7, 2).alias("held_out"), *scores.columns[1:]
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spans removed as duplicates of earlier documents and hash the remaining text."""
    return remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
