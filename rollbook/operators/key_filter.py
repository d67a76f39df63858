"""Bloom filters that identify definitely new keys without reading the stored table.

The filter is a blocked Bloom filter stored as a table of 64-bit words. Each key sets a few bits in
one word, so building is an aggregation, probing is a join, and no machine holds the whole filter.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from rollbook.operators.keys import key_hash

# Together these give a false positive rate of about 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7
# Broadcast limits for `prefilter_by_batch_keys` (eight bytes per entry), and the load factor at
# which a Bloom filter is no longer effective.
_MAX_BROADCAST_HASHES = 1_000_000
_MAX_BROADCAST_WORDS = 8_000_000
_MAX_KEYS_PER_WORD = 16


def _with_bloom_mask(df: DataFrame, key: Sequence[str], num_words: int) -> DataFrame:
    bit_exprs = (
        f"shiftleft(1L, int((_hash >> {6 * n}) & 63))" for n in range(_BITS_PER_KEY)
    )
    return df.withColumns(
        {
            "word_no": pmod(key_hash(key, seed=1), lit(num_words)),
            "_hash": key_hash(key, seed=2),
        }
    ).withColumn("_mask", expr(" | ".join(bit_exprs)))


def build_bloom_filter(
    df: DataFrame, key: Sequence[str], num_words: int | None = None
) -> DataFrame:
    """Build a Bloom filter with one row per non-zero word: word_no, bits and total `words`."""
    num_words = num_words or max(1, ceil(df.count() / _KEYS_PER_WORD))
    return (
        _with_bloom_mask(df, key, num_words)
        .groupBy("word_no")
        .agg(
            bit_or("_mask").alias("bits"), lit(num_words).cast("bigint").alias("words")
        )
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `maybe_stored`, which is true for all keys in the filter and rare false positives."""
    size_row = bloom_filter.select("words").first()
    return (
        _with_bloom_mask(df, key, size_row.words if size_row else 1)
        .join(bloom_filter.drop("words"), "word_no", "left")
        .withColumn("maybe_stored", expr("(bits & _mask) <=> _mask"))
        .drop("word_no", "bits", "_hash", "_mask")
    )


def prefilter_by_batch_keys(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Return a superset of the stored rows whose key is in the batch, without shuffling them.

    Broadcasts either the batch's key hashes or a Bloom filter, depending on `batch_size` in rows.
    If the batch is too large for either, all stored rows are returned.
    """
    return split_by_batch_keys(stored, batch, key, batch_size)[0]


def split_by_batch_keys(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    batch_size: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches for the batch's keys and definite non-matches.

    See `prefilter_by_batch_keys` for how possible matches are selected.
    """

    def split(
        df: DataFrame, lookup: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        parts = (
            df.join(broadcast(lookup), condition, how)
            for how in ("left_semi", "left_anti")
        )
        return tuple(part.drop("word_no", "_hash", "_mask") for part in parts)

    batch_size = batch.count() if batch_size is None else batch_size
    if batch_size <= _MAX_BROADCAST_HASHES:
        hashes = batch.select(key_hash(key).alias("_hash"))
        return split(stored, hashes, key_hash(key) == col("_hash"))
    if batch_size > _MAX_BROADCAST_WORDS * _MAX_KEYS_PER_WORD:
        return stored, stored.limit(0)
    num_words = min(ceil(batch_size / _KEYS_PER_WORD), _MAX_BROADCAST_WORDS)
    bloom_filter = build_bloom_filter(batch, key, num_words).selectExpr(
        "word_no AS _word_no", "bits AS _bits"
    )
    condition = expr("word_no = _word_no AND (_bits & _mask) = _mask")
    return split(_with_bloom_mask(stored, key, num_words), bloom_filter, condition)
