"""Exact similarity joins that generate candidate pairs with equi-joins on signatures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, levenshtein, when

from rollbook.operators.keys import null_safe_join
from rollbook.operators.partitioning import force_repartition
from rollbook.workspace import materialize

MAX_EDITS = 2
# Deletion variants grow quadratically with length, so longer strings use three-segment signatures.
_MAX_DELETION_TEXT_LENGTH = 40
# Up to this block size, pairwise comparison is cheaper than generating signatures.
_SMALL_BLOCK_THRESHOLD = 16
# Floating-point tolerance, so pairs exactly at the threshold are not dropped.
_EPSILON = 1e-9


def edit_signatures(column: str) -> Column:
    """Return hash signatures such that strings within edit distance 2 share at least one.

    Two such strings become equal after deleting up to two characters from each. Long strings use
    cheaper segment signatures: two edits leave one third of the shorter string intact, shifted by
    at most two positions. Lengths near the cutoff get both signature types so no pair is missed.
    """
    length_sql = f"length({column})"
    deletion_variant_sql = f"substr({column}, 1, i - 1) || substr({column}, i + 1, j - i - 1) || substr({column}, j + 1)"
    deletion_hashes_sql = f"""
        flatten(transform(sequence(1, {length_sql} + 1), i ->
            transform(sequence(i + 1, {length_sql} + 2), j -> xxhash64({deletion_variant_sql}))))"""
    segment_hashes_sql = f"""
        flatten(flatten(transform(sequence(int(({length_sql} - 2) div 3), int({length_sql} div 3)), width ->
            transform(sequence(0, 2), part -> transform(sequence(-2, 2), shift ->
                xxhash64(part, substr({column}, greatest(part * width + shift, 0) + 1, width)))))))"""
    return expr(
        f"""array_union(
            if({length_sql} <= {_MAX_DELETION_TEXT_LENGTH}, {deletion_hashes_sql}, array()),
            if({length_sql} > {_MAX_DELETION_TEXT_LENGTH - MAX_EDITS}, {segment_hashes_sql}, array()))"""
    )


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Find all same-block pairs within edit distance 2, given distinct (block, text) rows.

    Returns block, text_a, text_b (text_a < text_b) and distance. Large blocks only compare strings
    that share a signature, which distributes any block across the cluster without missing pairs.
    """
    block_sizes = texts.groupBy("block").count().filter("count > 1")
    signatures = when(
        col("count") > _SMALL_BLOCK_THRESHOLD, edit_signatures("text")
    ).otherwise(expr("array(0L)"))
    # Exploding signatures multiplies the rows, so input size must not determine the task count.
    repartitioned = force_repartition(
        null_safe_join(texts, block_sizes, ["block"]), "block", "text"
    )
    signature_rows = repartitioned.select(
        "block", "text", explode(signatures).alias("signature")
    )
    right_rows = signature_rows.withColumnRenamed("text", "text_b").hint("merge")
    return (
        signature_rows.withColumnRenamed("text", "text_a")
        .join(right_rows, ["signature", "block"])
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter("text_a < text_b AND distance >= 0")
        .drop("signature")
        .distinct()
    )


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return (set_a, set_b, similarity) for all set pairs with Jaccard similarity >= threshold.

    `members` has one row per set_id and item, with the set's size. Items are ordered by ascending
    frequency. Similar sets have a known minimum overlap, so their rarest shared item falls in a
    prefix of both, and only the prefixes need to be joined (prefix filtering, as in Xiao,
    Wang, Lin and Yu, 2008). The most frequent items sort last and generate no candidate pairs.
    """
    item_frequencies = (
        members.groupBy("item").agg(count("*").alias("holders")).filter("holders > 1")
    )
    shared_items = materialize(null_safe_join(members, item_frequencies, ["item"]))
    candidates = _find_prefix_candidates(shared_items, threshold)
    left_items = null_safe_join(
        candidates, shared_items.selectExpr("set_id AS set_a", "item"), ["set_a"]
    )
    return (
        left_items.join(
            shared_items.selectExpr("set_id AS set_b", "item"), ["set_b", "item"]
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(expr("count(*) / (size_a + size_b - count(*)) AS similarity"))
        .filter(col("similarity") >= threshold)
        .drop("size_a", "size_b")
    )


def _find_prefix_candidates(shared_items: DataFrame, threshold: float) -> DataFrame:
    def get_frequency_cutoff(min_overlap: float) -> Column:
        """Return the highest item frequency whose suffix covers at least this fraction of a set."""
        return F.max(
            when(col("share_from_here") >= min_overlap - _EPSILON, col("holders"))
        )

    frequency_window = Window.partitionBy("set_id").orderBy(desc("holders"))
    cutoffs = (
        shared_items.groupBy("set_id", "size", "holders")
        .count()
        .withColumn(
            "share_from_here", F.sum("count").over(frequency_window) / col("size")
        )
        .groupBy("set_id")
        .agg(
            get_frequency_cutoff(threshold).alias("as_larger"),
            get_frequency_cutoff(2 * threshold / (1 + threshold)).alias("as_smaller"),
        )
    )
    items_with_cutoffs = null_safe_join(shared_items, cutoffs, ["set_id"])
    smaller_set_prefixes = items_with_cutoffs.filter("holders <= as_smaller")
    larger_set_prefixes = items_with_cutoffs.filter("holders <= as_larger")
    return (
        smaller_set_prefixes.selectExpr("item", "set_id AS set_a", "size AS size_a")
        .join(
            larger_set_prefixes.selectExpr("item", "set_id AS set_b", "size AS size_b"),
            "item",
        )
        .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .filter(expr("size_a / size_b") >= threshold)
        .drop("item")
        .distinct()
    )
