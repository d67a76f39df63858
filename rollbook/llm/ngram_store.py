"""Look up score contributions from the part of a backoff model that exceeds executor memory.

A text's log probability is a sum with one term for each of its n-grams in the model: the n-gram's
gain over backing off. Scoring with the resident (in-memory) n-grams and adding the gains of the
stored ones therefore gives the full model's score, regardless of how the model is split.
A stored word is first scored as RARE, then the RARE class gains are replaced with its own.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rint, xxhash64

from rollbook.llm.arrays import HashSet, SortedHashes, rebatch_arrays, mix, segment_sums
from rollbook.llm.ngrams import (
    GAIN_UNIT,
    IN_EXCERPTS,
    IN_TEXTS,
    BackoffModel,
    Level,
    ngram_hashes,
    pack_pair_keys,
    resident_keys,
    sum_by_sorted_key,
)
from rollbook.llm.shards import (
    RECORDS_PER_BATCH,
    Feed,
    look_up,
    make_records,
    shard_count,
)
from rollbook.llm.steps import (
    Batches,
    Columns,
    interim_steps,
    map_batches,
    settle,
    share,
)
from rollbook.llm.texts import text_slices
from rollbook.llm.vocabulary import (
    RARE,
    START,
    ExcerptBatch,
    any_in_trigram,
    extract_excerpts,
    iter_excerpt_slices,
)
from rollbook.operators.keys import flag_key_exists, null_safe_join

_REQUESTS_PER_SHARD = 2**22
_STORED_DTYPE = np.dtype(
    [("shard", "u4"), ("third", "i4"), ("key", "i8"), ("gain", "i4")]
)
_REQUEST_DTYPE = np.dtype(
    [("shard", "u4"), ("third", "i4"), ("key", "i8"), ("owner", "i8")]
)
_RESPONSE_DTYPE = np.dtype([("shard", "u4"), ("owner", "i8"), ("gain", "i8")])


def row_key() -> Column:
    """Return a hash of doc_id and text that identifies a row and its duplicates."""
    return xxhash64("doc_id", xxhash64("text")).alias("row_key")


def with_stored_gain(
    scored: DataFrame, docs: DataFrame, model: BackoffModel, rare_log_prob: Column
) -> DataFrame:
    """Add `gain`, the log10 factor by which stored words and n-grams change a text's probability.

    `scored` must contain doc_id, `row_key` and `n_tokens` for every row of `docs`. `rare_log_prob`
    is the log10 probability of a word within the RARE class, given its training `count`.
    """
    spark = docs.sparkSession
    n_stored = sum(model.stored.sizes[p] for p in (IN_TEXTS, IN_EXCERPTS))
    if not n_stored and not model.vocabulary.stored_words:
        return scored.withColumn("gain", lit(0.0))
    ambiguous_ids = settle(
        scored.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )

    def with_owner(df: DataFrame) -> DataFrame:
        # IDs compress far better than hashes, so use row_key only for null or duplicate doc_ids.
        flagged = flag_key_exists(df, ambiguous_ids, ["doc_id"], "owner")
        return flagged.withColumn("owner", expr("if(owner, row_key, bigint(doc_id))"))

    texts = with_owner(docs.select("doc_id", "text", row_key())).select("owner", "text")
    n_tokens = scored.agg(F.sum("n_tokens")).first()[0] or 0
    shards = max(
        shard_count(spark, n_stored), shard_count(spark, n_tokens, _REQUESTS_PER_SHARD)
    )
    with interim_steps(spark) as materialize:
        partial_gains = _partial_gains(texts, model, rare_log_prob, shards)
        gain_sums = materialize(
            partial_gains.groupBy("owner").agg(F.sum("gain").alias("gain"))
        )
    # Duplicate rows each request the same gains, so divide by the number of copies.
    gains = gain_sums.join(with_owner(scored).groupBy("owner").count(), "owner").select(
        "owner", (col("gain") / col("count") * GAIN_UNIT).alias("gain")
    )
    return (
        null_safe_join(with_owner(scored), gains, ["owner"], "left")
        .fillna(0.0, ["gain"])
        .drop("owner")
    )


def _partial_gains(
    texts: DataFrame, model: BackoffModel, rare_log_prob: Column, shards: int
) -> DataFrame:
    """Return (owner, gain) rows that sum to the total gain of each owner's texts.

    The two n-gram subsets are looked up sequentially, so only one's requests are on disk at a time.
    """
    spark = texts.sparkSession
    partitioner = _NgramPartitioner(model, shards)
    gain_dfs = []

    def fetch_gains(subset: str, requests: Feed) -> DataFrame:
        table = model.stored.feed(subset, dtype=_STORED_DTYPE).addressed(
            partitioner.home
        )
        responses = look_up(
            table, requests, partial(_lookup_gains, shards), _RESPONSE_DTYPE, shards
        )
        return settle(responses.to_rows(_sum_by_owner, "owner long, gain long"))

    if model.stored.sizes[IN_TEXTS]:
        gain_dfs.append(
            fetch_gains(
                IN_TEXTS, Feed(texts, partitioner.text_requests, _REQUEST_DTYPE)
            )
        )
    word_gain = rint(col("gain") - rare_log_prob / GAIN_UNIT).cast("int")
    words = model.stored_words.select("word", "id", word_gain.alias("gain"))
    excerpts = extract_excerpts(
        texts, model.split, share(spark, model.vocabulary), words
    )
    if model.stored.sizes[IN_EXCERPTS]:
        gain_dfs.append(
            fetch_gains(
                IN_EXCERPTS,
                Feed(excerpts, partitioner.excerpt_requests, _REQUEST_DTYPE),
            )
        )
    adjust = partial(
        _adjust_rare_word_gains, share(spark, _GainLookup(model.rare_ngrams.toArrow()))
    )
    gain_dfs.append(
        map_batches(
            excerpts.filter("found IS NOT NULL"), adjust, "owner long, gain long"
        )
    )
    return reduce(DataFrame.union, gain_dfs)


class _NgramPartitioner:
    """Co-partition stored n-grams and their lookup requests.

    A trigram is partitioned by its bigram prefix, so one request retrieves both. If the prefix is
    frequent enough to be resident, all three words form the partition key. Resident n-grams are
    never requested.
    """

    def __init__(self, model: BackoffModel, shards: int):
        self._split = model.split
        self._resident = model.resident
        self._shards = shards

    def home(self, stored: np.ndarray) -> np.ndarray:
        """Return the shard ID of each stored n-gram."""
        return self._shard(
            stored["key"], stored["third"], self._is_resident(stored["key"])
        )

    def text_requests(self, batches: Batches) -> Iterator[np.ndarray]:
        """Build a lookup request for each resident word pair where the resident model backs off.

        If the next word is RARE, only the bigram is requested; an excerpt covers the trigram.
        """

        def iter_requests() -> Iterator[np.ndarray]:
            vocabulary = self._resident.value.vocabulary
            for texts, rows in text_slices(batches):
                ids, bounds = vocabulary.framed_ids(self._split(texts), closed=True)
                in_text = (ids[1:-1] != START) | (ids[2:] != START)
                is_rare = ids == RARE
                owner = np.repeat(rows["owner"].to_numpy(), np.diff(bounds))
                ids[is_rare] = START
                yield self._missing(
                    ids, owner, in_text & ~is_rare[:-2] & ~is_rare[1:-1]
                )

        return rebatch_arrays(iter_requests(), RECORDS_PER_BATCH)

    def excerpt_requests(self, batches: Batches) -> Iterator[np.ndarray]:
        """Build lookup requests for trigrams containing a word that was scored as RARE."""

        def iter_requests() -> Iterator[np.ndarray]:
            for batch in iter_excerpt_slices(batches):
                excerpts = ExcerptBatch(batch)
                owner = np.repeat(batch["owner"].to_numpy(), np.diff(excerpts.bounds))
                yield self._missing(
                    excerpts.ids, owner, any_in_trigram(excerpts.read == RARE)
                )

        return rebatch_arrays(iter_requests(), RECORDS_PER_BATCH)

    def _missing(
        self, ids: np.ndarray, owner: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        idx = np.flatnonzero(is_candidate)
        keys = pack_pair_keys(ids[idx], ids[idx + 1])
        third = ids[idx + 2]
        is_resident = self._is_resident(keys)
        missing = ~is_resident
        missing[is_resident] = ~self._is_resident(keys[is_resident], third[is_resident])
        keys, third = keys[missing], third[missing]
        shard = self._shard(keys, third, is_resident[missing])
        return make_records(
            _REQUEST_DTYPE,
            key=keys,
            third=third,
            shard=shard,
            owner=owner[idx[missing]],
        )

    def _is_resident(
        self, keys: np.ndarray, third: np.ndarray | int = START
    ) -> np.ndarray:
        return self._resident.value.index(_all_keys).has(resident_keys(keys, third))

    def _shard(
        self, keys: np.ndarray, third: np.ndarray, is_resident: np.ndarray
    ) -> np.ndarray:
        return (
            mix(ngram_hashes(keys, np.where(is_resident, third, START))) % self._shards
        )


class _GainLookup:
    """A lookup table of n-gram gains. Missing n-grams have zero gain."""

    def __init__(self, ngrams: np.ndarray | Columns):
        keys, third, gains = (
            np.asarray(ngrams[name]) for name in ("key", "third", "gain")
        )
        # Append a zero sentinel, since a lookup miss returns index -1.
        self._index = SortedHashes(ngram_hashes(keys, third))
        self._gains = np.append(gains, 0)

    def of(self, keys: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Return each bigram's gain, plus the trigram's gain where `third` is not START."""
        bigram_idx, trigram_idx = (
            self._index.find(ngram_hashes(keys, last)) for last in (START, third)
        )
        return self._gains[bigram_idx] + (third != START) * self._gains[trigram_idx]


def _adjust_rare_word_gains(
    rare: Broadcast[_GainLookup], batches: Batches
) -> Iterator[Columns]:
    """Yield each text's stored-word gains, minus the gains from scoring those words as RARE."""
    for batch in iter_excerpt_slices(batches):
        excerpts = ExcerptBatch(batch)
        idx = np.flatnonzero(any_in_trigram(excerpts.ids != excerpts.read))
        true_gains, applied_gains = (
            rare.value.of(pack_pair_keys(ids[idx], ids[idx + 1]), ids[idx + 2])
            for ids in (excerpts.ids, excerpts.read)
        )
        adjustment = segment_sums(
            true_gains - applied_gains, np.searchsorted(idx, excerpts.bounds)
        )
        yield {"owner": batch["owner"], "gain": batch["gain"].to_numpy() + adjustment}


def _all_keys(levels: list[Level]) -> HashSet:
    return HashSet(*(level.keys for level in levels[1:]))


def _lookup_gains(
    shards: int, stored: np.ndarray, asked: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    lookup = _GainLookup(stored)
    for requests in asked:
        gain = lookup.of(requests["key"], requests["third"])
        nonzero_idx = np.flatnonzero(gain)
        sums = _sum_by_owner(
            {"owner": requests["owner"][nonzero_idx], "gain": gain[nonzero_idx]}
        )
        yield make_records(_RESPONSE_DTYPE, shard=mix(sums["owner"]) % shards, **sums)


def _sum_by_owner(records: np.ndarray | Columns) -> Columns:
    order = np.argsort(records["owner"], stable=True)
    owner, gain, _ = sum_by_sorted_key(records["owner"][order], records["gain"][order])
    return {"owner": owner, "gain": gain}
