"""Count word trigrams over a corpus in Spark and estimate a smoothed backoff model.

Counts, totals and discounts are computed over the full corpus, so the model grows with the data.
The most frequent words and n-grams are broadcast to every executor ("resident"); the rest stay in
tables queried by `ngram_store` ("stored"). Words with a count below `min_word_count` map to RARE.

Tables identify an n-gram by `key` (its first two word ids, packed) and `third` (START for bigrams).
Resident keys use `WORD_BITS` bits per word, with the last word in the most significant bits.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log10

from rollbook.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    rebatch_arrays,
    mix,
    segment_ids,
    runs,
    stable_argsort,
)
from rollbook.llm.shards import (
    RECORDS_PER_BATCH,
    Feed,
    BucketedRecords,
    Piles,
    Shards,
    shuffle_union,
    make_records,
    shard_count,
)
from rollbook.llm.steps import (
    Batches,
    Columns,
    find_cutoff,
    interim_steps,
    map_batches,
    settle,
    share,
)
from rollbook.llm.texts import Texts, text_slices
from rollbook.llm.vocabulary import (
    END,
    RARE,
    START,
    WORD_BITS,
    WORD_MASK,
    ExcerptBatch,
    Tokenizer,
    Vocabulary,
    any_in_trigram,
    extract_excerpts,
    iter_excerpt_slices,
    build_vocabulary,
)

PAIR_MASK = 2 ** (2 * WORD_BITS) - 1
# Stored gains are integer multiples of this unit, so sums do not depend on aggregation order.
GAIN_UNIT = 2.0**-20
# Buckets for stored n-grams: those with only resident words, and those with RARE or a stored word.
IN_TEXTS, IN_EXCERPTS = "in texts", "in excerpts"

_ID_BITS = 32
_ID_MASK = 2**_ID_BITS - 1
_FIRST = f"(key & {_ID_MASK})"
_SECOND = f"shiftright(key, {_ID_BITS})"

_TOKENS_PER_BATCH = 3 * 2**19
# Bucket names by n-gram order. An n-gram is "common" if its first two words are resident.
_COMMON_BUCKETS = {2: "common bigrams", 3: "common trigrams"}
_UNCOMMON_BUCKETS = {2: "uncommon bigrams", 3: "uncommon trigrams"}
_SPLIT = "split"
_WORD_SUMS = "word sums"
_TALLIES = "tallies"
_RESIDENT = "resident"
_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])
_TRIGRAM_DTYPE = np.dtype(
    [(name, "u4") for name in ("shard", "last", "middle", "first", "count")]
)
_NGRAM_DTYPE = np.dtype(
    [("shard", "u4"), ("third", "i4"), ("key", "i8"), ("count", "i8"), ("seen", "i8")]
)
_NGRAM_WITH_WORDS_DTYPE = np.dtype(
    [*_NGRAM_DTYPE.descr, ("unigram", "f8"), ("total", "i8"), ("backoff", "f8")]
)
_GAIN_FIELDS = [("key", "i8"), ("third", "i4"), ("gain", "i4")]
_WEIGHTED_DTYPE = np.dtype(
    [*_GAIN_FIELDS, ("log_probability", "f4"), ("log_backoff", "f4")]
)


@dataclass(frozen=True)
class ModelSize:
    """Broadcast size limits and minimum counts for words and higher-order n-grams.

    Words beyond `resident_words` and n-grams beyond `resident_ngrams` are looked up in tables;
    neither limit affects scores.
    """

    resident_words: int = 2**18
    resident_ngrams: int = 2**21
    min_word_count: int = 2
    min_ngram_count: int = 2

    def __post_init__(self):
        if self.resident_words + RARE >= WORD_MASK:
            raise ValueError(f"At most {WORD_MASK - RARE - 1} words can be resident.")


@dataclass(frozen=True)
class Level:
    """N-grams of a single order, sorted by key, with log10 probabilities and backoff weights."""

    keys: np.ndarray
    log_probabilities: np.ndarray
    log_backoffs: np.ndarray

    def __getstate__(self) -> dict[str, tuple[np.dtype, list[bytes]]]:
        """Compress the arrays when pickling, since every executor stores broadcasts on disk."""
        state = {}
        for name, values in vars(self).items():
            planes = values.view(np.uint8).reshape(-1, values.itemsize).T
            state[name] = values.dtype, [
                zstandard.compress(plane.tobytes(), 1) for plane in planes
            ]
        return state

    def __setstate__(self, state: dict[str, tuple[np.dtype, list[bytes]]]) -> None:
        for name, (dtype, compressed) in state.items():
            planes = [
                np.frombuffer(zstandard.decompress(plane), np.uint8)
                for plane in compressed
            ]
            vars(self)[name] = np.stack(planes, axis=1).ravel().view(dtype)


@dataclass(frozen=True)
class ResidentModel:
    """The frequent words, bigrams and trigrams that are broadcast to every executor."""

    vocabulary: Vocabulary
    levels: list[Level]
    _indexes: dict = field(default_factory=dict)

    def index[Index](self, builder: Callable[[list[Level]], Index]) -> Index:
        """Lazily build an index over the levels on the worker, caching only the most recent one."""
        if builder not in self._indexes:
            self._indexes.clear()
            self._indexes[builder] = builder(self.levels)
        return self._indexes[builder]


@dataclass(frozen=True)
class BackoffModel:
    """A broadcast resident model plus tables with the `gain` of all other n-grams and words.

    A gain is the change in a text's log10 probability, in `GAIN_UNIT`, from including one of its
    n-grams in the model. Bigram and word gains include the backoff weight applied to the next word,
    and word gains are relative to RARE. `rare_ngrams` holds the gains of resident n-grams that
    contain RARE; these must be subtracted when RARE resolves to a stored word.
    """

    split: Tokenizer
    vocabulary: Vocabulary
    resident: Broadcast[ResidentModel]
    stored: Piles
    stored_words: DataFrame
    rare_ngrams: DataFrame


@dataclass(frozen=True)
class _SmoothingParams:
    """Per-order discounts and resident word statistics for converting counts to probabilities."""

    discounts: np.ndarray
    words: dict[str, np.ndarray]

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        """Subtract the discounts for the given n-gram order from `counts`."""
        return counts - self.discounts[order][np.minimum(counts, 3)]

    def of_words(
        self, column: str, word_ids: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        """Look up `column` for each word id, reading stored words' values from `records`."""
        return np.where(
            word_ids > WORD_MASK,
            records[column],
            self.words[column].take(word_ids, mode="clip"),
        )

    def bigrams(self, context_ids: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Return the probability of each record's last word given the preceding word."""
        return self.discounted(records["count"], 2) / self.of_words(
            "total", context_ids, records
        )


def pack_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a single 64-bit key."""
    return second.astype(np.int64) << _ID_BITS | first


def unpack_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys created by `pack_pair_keys` into their two ids."""
    return keys & _ID_MASK, keys >> _ID_BITS


def ngram_hashes(keys: np.ndarray, third: np.ndarray | int = START) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    return mix(keys).view(np.int64) + third


def resident_keys(keys: np.ndarray, third: np.ndarray | int = START) -> np.ndarray:
    """Return each n-gram's `Level` lookup key. N-grams with a stored word never match a level."""
    first, second, third = (
        np.minimum(ids, WORD_MASK, dtype=np.int64)
        for ids in (*unpack_pair_keys(keys), third)
    )
    return (third << WORD_BITS | second) << WORD_BITS | first


def count_words(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the `count` of each distinct `word`, identified by its hash."""

    def count_hashes(hashes: np.ndarray) -> Columns:
        hashes.sort()
        starts, counts = runs(hashes)
        return {"word": hashes[starts].view(np.int64), "count": counts}

    def count_partition(batches: Batches) -> Iterator[Columns]:
        hashes = (tokenizer(texts).hashes for texts, _ in text_slices(batches))
        return map(count_hashes, rebatch_arrays(hashes, 2 * _TOKENS_PER_BATCH))

    partial_counts = map_batches(
        docs.select("text"), count_partition, "word long, count long"
    )
    return settle(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def estimate_backoff_model(
    docs: DataFrame,
    tokenizer: Tokenizer,
    word_counts: DataFrame,
    size: ModelSize,
    kneser_ney: bool,
) -> BackoffModel:
    """Estimate a trigram backoff model with three discounts per n-gram order.

    With `kneser_ney`, lower-order n-grams use continuation counts (distinct preceding words), as in
    modified Kneser-Ney (Chen and Goodman, 1998). Otherwise they use raw occurrence counts.
    """
    spark = docs.sparkSession
    with interim_steps(spark) as retain:
        vocabulary, stored_word_ids = build_vocabulary(
            word_counts, docs.count(), size.min_word_count, size.resident_words
        )
        counts = _count_ngrams(
            docs,
            tokenizer,
            vocabulary,
            stored_word_ids,
            size.min_ngram_count,
            kneser_ney,
        )
        histograms = settle(
            counts.feed(_TALLIES)
            .fields("third int, key long, count long")
            .groupBy(col("third").alias("length"), col("key").alias("value"))
            .agg(F.sum("count").alias("rows"))
        )
        word_stats, smoothing = _smooth_words(
            counts, histograms.filter("length > 0"), vocabulary
        )
        smoothing_bc = share(spark, smoothing)

        # An n-gram is never more frequent than its sub-grams, so if it is resident, they are too.
        max_stored_count = find_cutoff(
            histograms.filter("length = 0").drop("length"), size.resident_ngrams
        )
        # START START is never predicted, but is the context of every first word.
        num_texts = vocabulary.counts[END]
        start_bigram = spark.range(1, numPartitions=1).selectExpr(
            "1L AS count", f"{num_texts}L AS seen"
        )
        feeds = _with_stored_words(counts, [2, 3], word_stats, "total", "backoff")
        feeds.append(Feed.of_columns(start_bigram, _NGRAM_WITH_WORDS_DTYPE))
        num_ngrams = sum(
            counts.sizes[bucket]
            for bucket in (*_COMMON_BUCKETS.values(), *_UNCOMMON_BUCKETS.values())
        )
        weighted = _shuffle_by(itemgetter("key"), feeds, num_ngrams).to_piles(
            lambda records: _compute_shard_weights(
                smoothing_bc.value, max_stored_count, records
            ),
            _WEIGHTED_DTYPE,
            retain,
        )
        schema = (
            "key long, third int, gain int, log_probability float, log_backoff float"
        )
        resident_ngrams = retain(weighted.feed(_RESIDENT).fields(schema))
        unigrams = smoothing.words["unigram"]
        backoffs = smoothing.words["backoff"]
        gain = log10(expr("unigram * backoff") / float(unigrams[RARE] * backoffs[RARE]))
        word_gains = word_stats.select("id", (gain / GAIN_UNIT).alias("gain"))
        stored_words = retain(stored_word_ids.join(word_gains.hint("merge"), "id"))
    return BackoffModel(
        tokenizer,
        vocabulary,
        share(
            spark,
            ResidentModel(
                vocabulary, _build_resident_levels(resident_ngrams, unigrams, backoffs)
            ),
        ),
        stored=weighted,
        stored_words=stored_words,
        rare_ngrams=resident_ngrams.filter("gain != 0").select("key", "third", "gain"),
    )


def _smooth_words(
    counts: Piles, histograms: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, _SmoothingParams]:
    """Compute smoothing parameters and each word's `unigram`, `backoff` and context `total`."""
    partial_sums = _shuffle_by(
        itemgetter("key"), [counts.feed(_WORD_SUMS)], counts.sizes[_WORD_SUMS]
    )
    word_sums = settle(
        partial_sums.to_rows(_sum_word_counts, "id long, count long, total long")
    )
    count_of_counts = np.zeros((4, 5))
    num_frequent = 0
    total = 0
    for order, count, num_rows in histograms.collect():
        count_of_counts[order, count] = num_rows
    unigram_histogram = word_sums.groupBy(expr("least(count, 5)")).agg(
        F.count("*"), F.sum("count")
    )
    for count, num_rows, count_sum in unigram_histogram.collect():
        total += count_sum
        if count < 5:
            count_of_counts[1, count] = num_rows
        else:
            num_frequent = num_rows
    discounts = np.array(
        [_estimate_discounts(histogram) for histogram in count_of_counts]
    )
    total_discount = discounts[1] @ [
        *count_of_counts[1][:3],
        count_of_counts[1][3:].sum() + num_frequent,
    ]
    floor_prob = (total_discount / total if total else 1) / (
        len(vocabulary.counts) + vocabulary.stored_words - 1
    )
    discount = lit(discounts[1].tolist())[expr("int(least(count, 3))")]
    unigram = (col("count") - discount) / max(total, 1) + float(floor_prob)
    word_stats = word_sums.select("id", "total", unigram.alias("unigram"))

    def collect_resident_params(df: DataFrame, **defaults: float) -> _SmoothingParams:
        resident_stats = (
            df.filter(col("id") < WORD_MASK).select("id", *defaults).toArrow()
        )
        columns = {
            name: np.full(len(vocabulary.counts), value)
            for name, value in defaults.items()
        }
        for name, column in columns.items():
            column[resident_stats["id"].to_numpy()] = resident_stats[name].to_numpy()
        return _SmoothingParams(discounts, columns)

    smoothing_bc = share(
        word_sums.sparkSession, collect_resident_params(word_stats, unigram=floor_prob)
    )
    word_stats = _with_backoffs(
        word_stats, _with_stored_words(counts, [2], word_stats), smoothing_bc
    )
    return word_stats, collect_resident_params(
        word_stats, unigram=floor_prob, total=1, backoff=1.0
    )


def _sum_word_counts(records: np.ndarray) -> Columns:
    records = records.take(stable_argsort(records["key"]))
    ids, counts, _ = sum_by_sorted_key(records["key"], records["count"])
    _, totals, _ = sum_by_sorted_key(records["key"], records["seen"])
    return {"id": ids, "count": counts, "total": np.maximum(totals, 1)}


def _with_stored_words(
    counts: Piles, orders: list[int], word_stats: DataFrame, *context_columns: str
) -> list[Feed]:
    """Join the second word's `unigram` and the penultimate word's columns; 0 for resident words."""

    def join_word_stats(df: DataFrame, id_expr: str, *columns: str) -> DataFrame:
        # Avoid skew from frequent words by giving resident words spread-out keys that never match.
        df = df.withColumn("id", expr(f"if({id_expr} > {WORD_MASK}, {id_expr}, -key)"))
        stored_stats = word_stats.filter(col("id") > WORD_MASK).select("id", *columns)
        return df.join(stored_stats.hint("merge"), "id", "left").drop("id")

    common, uncommon = (
        [buckets[order] for order in orders]
        for buckets in (_COMMON_BUCKETS, _UNCOMMON_BUCKETS)
    )
    feeds = [counts.feed(*common, dtype=_NGRAM_WITH_WORDS_DTYPE)]
    if any(counts.sizes[bucket] for bucket in uncommon):
        ngrams = counts.feed(*uncommon).fields(
            "key long, third int, count long, seen long"
        )
        joined = join_word_stats(ngrams, _SECOND, "unigram")
        if context_columns:
            joined = join_word_stats(
                joined, f"if(third = {START}, {_FIRST}, {_SECOND})", *context_columns
            )
        feeds.append(Feed.of_columns(joined.fillna(0), _NGRAM_WITH_WORDS_DTYPE))
    return feeds


def _with_backoffs(
    word_stats: DataFrame, bigrams: list[Feed], smoothing_bc: Broadcast
) -> DataFrame:
    """Add each word's backoff weight, computed over all bigrams that start with it."""

    def sum_by_context(records: np.ndarray) -> Columns:
        smoothing, (first, second) = smoothing_bc.value, unpack_pair_keys(
            records["key"]
        )
        sort_idx = stable_argsort(first)
        starts, _ = runs(first[sort_idx])
        return {
            "id": first[sort_idx[starts]],
            "taken": np.add.reduceat(
                smoothing.discounted(records["count"], 2)[sort_idx], starts
            ),
            "below": np.add.reduceat(
                smoothing.of_words("unigram", second, records)[sort_idx], starts
            ),
        }

    schema = "id long, taken double, below double"
    partial_sums = reduce(
        DataFrame.union, (feed.to_rows(sum_by_context, schema) for feed in bigrams)
    )
    sums = partial_sums.groupBy("id").agg(
        F.sum("taken").alias("taken"), F.sum("below").alias("below")
    )
    backoff = "coalesce((1 - taken / total) / greatest(1 - below, 1e-12), 1) AS backoff"
    return settle(
        word_stats.join(sums.hint("merge"), "id", "left").selectExpr(
            *word_stats.columns, backoff
        )
    )


def _backoffs(observed_mass: np.ndarray, lower_order_mass: np.ndarray) -> np.ndarray:
    """Compute backoff weights from the mass of each context's successors at orders n and n - 1."""
    return (1 - observed_mass) / np.maximum(1 - lower_order_mass, 1e-12)


def _shuffle_by(
    key_fn: Callable[[np.ndarray], np.ndarray], feeds: list[Feed], num_records: int
) -> Shards:
    """Hash-partition by word or bigram key. A key has at most one record per word and shard."""
    num_shards = shard_count(feeds[0].rows.sparkSession, num_records, RECORDS_PER_BATCH)
    sharded_feeds = [
        feed.addressed(lambda records: mix(key_fn(records)) % num_shards)
        for feed in feeds
    ]
    return shuffle_union(sharded_feeds, num_shards)


def _suffix_keys(records: np.ndarray) -> np.ndarray:
    """Return the packed key of each n-gram's last two words."""
    keys, third = records["key"], records["third"]
    return np.where(third == START, keys, pack_pair_keys(keys >> _ID_BITS, third))


def _split_by_order(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split records into bigrams sorted by key and trigrams sorted by (key, third)."""
    is_bigram = records["third"] == START
    bigrams = records.compress(is_bigram)
    trigrams = records.compress(~is_bigram)
    sort_idx = np.lexsort((trigrams["third"], trigrams["key"]))
    return bigrams.take(np.argsort(bigrams["key"])), trigrams.take(sort_idx)


def _compute_shard_weights(
    smoothing: _SmoothingParams, max_stored_count: int, records: np.ndarray
) -> BucketedRecords:
    bigrams, trigrams = _split_by_order(records)
    keys, third, occurrences = (
        np.append(bigrams[name], trigrams[name]) for name in ("key", "third", "seen")
    )
    context_idx = SortedHashes(bigrams["key"]).find(trigrams["key"])
    trigram_probs = (
        smoothing.discounted(trigrams["seen"], 3) / bigrams["seen"][context_idx]
    )
    suffix_probs = smoothing.bigrams(trigrams["key"] >> _ID_BITS, trigrams)
    backoffs = _backoffs(
        *(
            np.bincount(context_idx, probs, len(keys))
            for probs in (trigram_probs, suffix_probs)
        )
    )
    first, second = unpack_pair_keys(bigrams["key"])
    ngram_probs = np.append(smoothing.bigrams(first, bigrams), trigram_probs)
    context_backoffs = np.append(
        smoothing.of_words("backoff", first, bigrams), backoffs[context_idx]
    )
    backoff_probs = context_backoffs * np.append(
        smoothing.of_words("unigram", second, bigrams), suffix_probs
    )
    gains = np.rint(
        np.log10(ngram_probs * backoffs / backoff_probs) / GAIN_UNIT
    ).astype(np.int32)
    ids = np.array([*unpack_pair_keys(keys), third], np.int32)
    all_words_resident = (ids < WORD_MASK).all(axis=0)
    has_rare = (ids == RARE).any(axis=0)
    is_resident = (occurrences > max_stored_count) & all_words_resident | (
        ids == START
    ).all(axis=0)
    weighted = make_records(
        _WEIGHTED_DTYPE,
        key=keys,
        third=third,
        gain=np.where(is_resident & ~has_rare, 0, gains),
        log_probability=np.where(is_resident, _log10(ngram_probs), 0),
        log_backoff=np.where(is_resident, _log10(backoffs), 0),
    )
    in_texts = all_words_resident & ~has_rare
    yield _RESIDENT, weighted.compress(is_resident)
    yield IN_TEXTS, weighted.compress(~is_resident & in_texts)
    yield IN_EXCERPTS, weighted.compress(~is_resident & ~in_texts)


def _build_resident_levels(
    ngrams: DataFrame, unigrams: np.ndarray, backoffs: np.ndarray
) -> list[Level]:
    key_expr = f"(bigint(third) * {2**WORD_BITS} + {_SECOND}) * {2**WORD_BITS} + {_FIRST} AS key"
    table = (
        ngrams.selectExpr(key_expr, "log_probability", "log_backoff")
        .toArrow()
        .sort_by("key")
    )
    keys, log_probabilities, log_backoffs = (
        column.to_numpy() for column in table.columns
    )
    num_bigrams = np.searchsorted(keys, PAIR_MASK, "right")
    return [
        Level(
            np.arange(len(unigrams), dtype=np.int32), _log10(unigrams), _log10(backoffs)
        ),
        Level(
            keys[:num_bigrams],
            log_probabilities[:num_bigrams],
            log_backoffs[:num_bigrams],
        ),
        Level(keys[num_bigrams:], log_probabilities[num_bigrams:], log_backoffs[:0]),
    ]


def _log10(values: np.ndarray) -> np.ndarray:
    return np.log10(values).astype(np.float32)


def _count_of_counts(order: int, counts: np.ndarray) -> np.ndarray:
    """Build histogram records for the n-grams of this order with counts of 0 through 4."""
    histogram = np.bincount(np.minimum(counts, 5), minlength=6)[:5]
    return make_records(_NGRAM_DTYPE, key=np.arange(5), third=order, count=histogram)


def _estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, using defaults if estimation fails."""
    if histogram[1:].all():
        counts = np.arange(1, 4)
        scale = histogram[1] / (histogram[1] + 2 * histogram[2])
        discounts = counts - (counts + 1) * scale * histogram[2:] / histogram[1:-1]
        if (discounts > 0).all():
            return np.append(0, discounts)
    return _FALLBACK_DISCOUNTS


def _count_ngrams(
    docs: DataFrame,
    tokenizer: Tokenizer,
    vocabulary: Vocabulary,
    stored_words: DataFrame,
    min_count: int,
    kneser_ney: bool,
) -> Piles:
    """Count bigrams and trigrams into bucketed (key, third, count, seen) records.

    In n-gram records, `count` is the smoothing count of the last two words and `seen` is the number
    of occurrences. The other records are partial aggregates. `_WORD_SUMS` holds each word's count
    and the total count of bigrams starting with it. `_TALLIES` holds histograms of small counts
    (key) per order (third); order 0 is the occurrence histogram of n-grams with only resident words.

    Trigrams of resident words are counted from the full texts, and all others from the excerpts.
    Trigrams are partitioned by their last word. To limit skew, the partition key also includes the
    middle word if the last word is hot, and the first word if both are hot.
    """
    spark = docs.sparkSession
    docs = docs.select("text")
    num_shards = shard_count(spark, vocabulary.tokens, _TOKENS_PER_BATCH)
    is_hot = vocabulary.counts[RARE + 1 :] > vocabulary.tokens / num_shards / 16
    hot_words = RARE + 1 + np.count_nonzero(is_hot)
    vocabulary_bc = share(spark, vocabulary)

    def assign_shards(records: np.ndarray) -> np.ndarray:
        keys = records["last"].astype(np.int64)
        hot_idx = np.flatnonzero(keys < hot_words)
        first = records["first"][hot_idx]
        middle = records["middle"][hot_idx]
        keys[hot_idx] = ngram_hashes(
            pack_pair_keys(middle, keys[hot_idx]), first * (middle < hot_words)
        )
        return mix(keys) % num_shards

    def extract_trigram_keys(texts: Texts) -> np.ndarray:
        ids, _ = vocabulary_bc.value.framed_ids(tokenizer(texts))
        mask = (ids[2:] != START) & ~any_in_trigram(ids == RARE)
        return ((ids[2:] << WORD_BITS | ids[1:-1]) << WORD_BITS | ids[:-2])[mask]

    def count_trigram_keys(keys: np.ndarray) -> np.ndarray:
        keys.sort()
        starts, counts = runs(keys)
        records = make_records(_TRIGRAM_DTYPE, count=counts)
        distinct_keys = keys[starts]
        for position, name in enumerate(("first", "middle", "last")):
            records[name] = distinct_keys >> position * WORD_BITS & WORD_MASK
        return records

    def count_text_trigrams(batches: Batches) -> Iterator[np.ndarray]:
        key_arrays = (extract_trigram_keys(texts) for texts, _ in text_slices(batches))
        return map(count_trigram_keys, rebatch_arrays(key_arrays, _TOKENS_PER_BATCH))

    def extract_excerpt_trigrams(excerpts: ExcerptBatch) -> np.ndarray:
        ids = excerpts.ids
        starts = np.flatnonzero(
            (ids[2:] != START) & any_in_trigram(excerpts.read == RARE)
        )
        return make_records(
            _TRIGRAM_DTYPE,
            first=ids[starts],
            middle=ids[starts + 1],
            last=ids[starts + 2],
            count=1,
        )

    def aggregate_trigrams(records: np.ndarray) -> np.ndarray:
        distinct, counts = _sum_trigrams(records)
        distinct["count"] = counts
        return distinct

    def count_excerpt_trigrams(batches: Batches) -> Iterator[np.ndarray]:
        record_arrays = (
            extract_excerpt_trigrams(ExcerptBatch(batch))
            for batch in iter_excerpt_slices(batches)
        )
        return map(aggregate_trigrams, rebatch_arrays(record_arrays, RECORDS_PER_BATCH))

    excerpts = extract_excerpts(
        docs, tokenizer, vocabulary_bc, stored_words.select("word", "id")
    )
    feeds = [
        Feed(docs, count_text_trigrams, _TRIGRAM_DTYPE),
        Feed(excerpts, count_excerpt_trigrams, _TRIGRAM_DTYPE),
    ]
    shuffled = shuffle_union(
        [feed.addressed(assign_shards) for feed in feeds], num_shards
    )
    counts = shuffled.to_piles(
        partial(_aggregate_shard, hot_words, min_count, kneser_ney), _NGRAM_DTYPE
    )
    partial_counts = _shuffle_by(
        _suffix_keys, [counts.feed(_SPLIT)], counts.sizes[_SPLIT]
    )
    return counts + partial_counts.to_piles(
        partial(_merge_split_bigrams, min_count, kneser_ney), _NGRAM_DTYPE
    )


def _sum_trigrams(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams, sorted by (last, middle, first), and their summed counts."""
    keys = pack_pair_keys(records["middle"], records["last"])
    sort_idx = np.argsort(keys)
    keys = pack_pair_keys(
        records["first"][sort_idx], segment_ids(runs(keys[sort_idx])[1])
    )
    secondary_sort_idx = np.argsort(keys)
    sort_idx = sort_idx[secondary_sort_idx]
    starts, _ = runs(keys[secondary_sort_idx])
    distinct = records.take(sort_idx[starts])
    return distinct, np.add.reduceat(records["count"][sort_idx], starts, dtype=np.int64)


def _aggregate_shard(
    hot_words: int, min_count: int, kneser_ney: bool, records: np.ndarray
) -> BucketedRecords:
    """Aggregate one shard. Bigrams that span shards go to `_SPLIT` along with their trigrams."""
    records, counts = _sum_trigrams(records)
    bigrams, occurrences, continuation_counts = sum_by_sorted_key(
        pack_pair_keys(records["middle"], records["last"]), counts
    )
    middle, last = unpack_pair_keys(bigrams)
    is_complete = np.maximum(last, middle) >= hot_words
    bigram_counts = continuation_counts if kneser_ney else occurrences

    last_ids, last_counts, _ = sum_by_sorted_key(
        last, is_complete * (1 if kneser_ney else occurrences)
    )
    # With raw counts a word starts as many bigrams as it ends, and a shard has few distinct last words.
    context_ids = middle if kneser_ney else np.where(last == END, START, last)
    word_ids, inverse_idx = np.unique(
        np.append(context_ids, last_ids), return_inverse=True
    )
    word_counts, totals = np.zeros((2, len(word_ids)), np.int64)
    np.add.at(totals, inverse_idx[: len(middle)], bigram_counts)
    word_counts[inverse_idx[len(middle) :]] = last_counts
    yield _WORD_SUMS, _select_count_records(
        word_counts + totals > 0, word_ids, START, word_counts, totals
    )
    yield _TALLIES, np.append(
        _count_of_counts(2, bigram_counts[is_complete]), _count_of_counts(3, counts)
    )

    frequent_idx = np.flatnonzero(counts >= min_count)
    records = records.take(frequent_idx)
    counts = counts[frequent_idx]
    suffix_idx = segment_ids(continuation_counts)[frequent_idx]
    trigram_columns = (
        pack_pair_keys(records["first"], records["middle"]),
        records["last"],
    )
    is_suffix_complete = is_complete[suffix_idx]
    suffix_counts = (is_complete * bigram_counts)[suffix_idx]
    yield _SPLIT, _select_count_records(
        ~is_suffix_complete, *trigram_columns, suffix_counts, counts
    )
    yield _SPLIT, _select_count_records(
        ~is_complete, bigrams, START, bigram_counts, occurrences
    )
    yield from _bucket_ngrams(
        2,
        _select_count_records(
            is_complete & (occurrences >= min_count),
            bigrams,
            START,
            bigram_counts,
            occurrences,
        ),
    )
    yield from _bucket_ngrams(
        3,
        _select_count_records(
            is_suffix_complete, *trigram_columns, suffix_counts, counts
        ),
    )


def _merge_split_bigrams(
    min_count: int, kneser_ney: bool, records: np.ndarray
) -> BucketedRecords:
    """Merge partial counts of bigrams that span shards and attach the totals to their trigrams."""
    partial_counts, trigrams = _split_by_order(records)
    bigrams, counts, _ = sum_by_sorted_key(
        partial_counts["key"], partial_counts["count"]
    )
    _, occurrences, _ = sum_by_sorted_key(partial_counts["key"], partial_counts["seen"])
    word_ids, word_occurrences, continuation_counts = sum_by_sorted_key(
        bigrams >> _ID_BITS, occurrences
    )
    suffix_counts = counts[np.searchsorted(bigrams, _suffix_keys(trigrams))]
    trigram_columns = (
        trigrams["key"],
        trigrams["third"],
        suffix_counts,
        trigrams["seen"],
    )
    yield _WORD_SUMS, _select_count_records(
        continuation_counts > 0,
        word_ids,
        START,
        continuation_counts if kneser_ney else word_occurrences,
        0,
    )
    yield _TALLIES, _count_of_counts(2, counts)
    yield from _bucket_ngrams(
        2,
        _select_count_records(
            occurrences >= min_count, bigrams, START, counts, occurrences
        ),
    )
    yield from _bucket_ngrams(
        3, _select_count_records(trigrams["seen"] >= min_count, *trigram_columns)
    )


def _select_count_records(mask: np.ndarray, *columns: np.ndarray | int) -> np.ndarray:
    """Build records from the key, third, count and seen columns for the rows selected by `mask`."""
    selected_idx = np.flatnonzero(mask)
    fields = (np.broadcast_to(column, len(mask))[selected_idx] for column in columns)
    return make_records(
        _NGRAM_DTYPE, **dict(zip(("key", "third", "count", "seen"), fields))
    )


def _bucket_ngrams(order: int, ngrams: np.ndarray) -> BucketedRecords:
    """Route fully aggregated n-grams of one order to buckets and emit an occurrence histogram."""
    is_common = np.maximum(*unpack_pair_keys(ngrams["key"])) < WORD_MASK
    occurrences = ngrams["seen"][is_common & (ngrams["third"] < WORD_MASK)]
    distinct_counts, frequencies = np.unique(occurrences, return_counts=True)
    yield _TALLIES, make_records(_NGRAM_DTYPE, key=distinct_counts, count=frequencies)
    yield _COMMON_BUCKETS[order], ngrams.compress(is_common)
    yield _UNCOMMON_BUCKETS[order], ngrams.compress(~is_common)


def sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by pre-sorted keys and return the distinct keys, summed counts and group sizes."""
    starts, sizes = runs(keys)
    return (
        keys[starts],
        np.diff(lengths_to_offsets(counts)[np.append(starts, len(keys))]),
        sizes,
    )
