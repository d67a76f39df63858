"""Assign an ID to every word that meets a minimum corpus frequency, regardless of vocabulary size.

The most frequent words are broadcast to every executor, and a pass over the texts encodes all
others as RARE. Non-broadcast words that have an ID are stored in a table. A lookup restores their
IDs in excerpts, which contain only the context around RARE words, to avoid shuffling full texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    rebatch_arrays,
    mix,
    concat_ranges,
    runs,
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
    collect_most_frequent,
    settle,
)
from rollbook.llm.texts import (
    Texts,
    Words,
    to_binary_array,
    from_binary_array,
    row_slices,
    text_slices,
)

START, END, RARE = 0, 1, 2
# Three broadcast word IDs pack into one int64. WORD_MASK is reserved; stored word IDs are above it.
WORD_BITS = 21
WORD_MASK = 2**WORD_BITS - 1

_STORED_WORD_DTYPE = np.dtype(
    [("shard", "u4"), ("id", "i4"), ("word", "i8"), ("gain", "i4")]
)
_REQUEST_DTYPE = np.dtype(
    [("shard", "u4"), ("place", "i4"), ("number", "i8"), ("word", "i8")]
)
_RESPONSE_DTYPE = np.dtype([*_REQUEST_DTYPE.descr[:-1], ("id", "i4"), ("gain", "i4")])

Tokenizer = Callable[[Texts], Words]


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast words, with IDs starting after RARE, and corpus-wide totals."""

    words: SortedHashes
    counts: np.ndarray
    stored_words: int
    rare_words: int
    tokens: int

    def ids(self, words: Words) -> np.ndarray:
        """Return each word's ID, or RARE if it is not in the broadcast vocabulary."""
        return self.words.find(words.hashes) + (RARE + 1)

    def framed_ids(
        self, words: Words, closed: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's IDs padded as START, START, ..., END, and the per-text offsets.

        If `closed` is set, append another START so that every bigram begins a trigram.
        """
        offsets = lengths_to_offsets(words.counts + 3 + closed)
        padded_ids = np.full(offsets[-1], START)
        padded_ids[concat_ranges(offsets[:-1] + 2, words.counts)] = self.ids(words)
        padded_ids[offsets[1:] - 1 - closed] = END
        return padded_ids, offsets


def build_vocabulary(
    word_counts: DataFrame, num_texts: int, min_count: int, max_broadcast_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Build the vocabulary to broadcast and a (word, count, id) DataFrame of the stored words."""
    num_tokens, num_distinct = word_counts.agg(
        expr("coalesce(sum(count), 0)"), count("*")
    ).first()
    eligible = word_counts.filter(col("count") >= min_count)
    top_words = collect_most_frequent(eligible, max_broadcast_words)
    order = np.lexsort((top_words["word"], -top_words["count"]))
    stored_words = (
        eligible.filter(col("count") < int(top_words["count"].min()))
        if len(order)
        else eligible
    )

    num_shards = shard_count(word_counts.sparkSession, num_distinct)
    stored_words = stored_words.withColumn(
        "shard", expr(f"int(pmod(word, {num_shards}))")
    )
    sizes, occurrences = np.zeros((2, num_shards), np.int64)
    for shard, *totals in (
        stored_words.groupBy("shard").agg(count("*"), F.sum("count")).collect()
    ):
        sizes[shard], occurrences[shard] = totals
    offsets = lengths_to_offsets(sizes) + WORD_MASK
    if offsets[-1] >= 2**31:
        raise OverflowError(f"The ids of {sizes.sum()} words do not fit in 31 bits.")
    rank_in_shard = row_number().over(Window.partitionBy("shard").orderBy("word"))
    ids = lit(offsets.tolist())[col("shard")] + rank_in_shard

    num_rare_tokens = num_tokens - top_words["count"].sum() - occurrences.sum()
    vocabulary = Vocabulary(
        SortedHashes(top_words["word"][order]),
        np.append([0, num_texts, num_rare_tokens], top_words["count"][order]),
        stored_words=int(sizes.sum()),
        rare_words=num_distinct - len(order) - int(sizes.sum()),
        tokens=num_tokens + num_texts,
    )
    return vocabulary, settle(stored_words.select("word", "count", ids.alias("id")))


def any_in_trigram(mask: np.ndarray) -> np.ndarray:
    """Return whether each sliding window of three mask elements contains a true value."""
    return mask[:-2] | mask[1:-1] | mask[2:]


def extract_excerpts(
    docs: DataFrame,
    tokenize: Tokenizer,
    vocabulary: Broadcast[Vocabulary],
    stored_words: DataFrame,
) -> DataFrame:
    """Replace each text with the packed 32-bit `ids` within two positions of a RARE word.

    Texts without RARE words are dropped. `stored_words` has columns word, id and optionally gain.
    `found` packs the resolved IDs of the text's RARE words, up to the last stored word, and `gain`
    is the sum of their gains. Both are null if the text has no stored words.
    """
    passthrough = docs.drop("text").schema

    def build_excerpts(batches: Batches) -> Iterator[Columns]:
        for texts, rows in text_slices(batches):
            words = tokenize(texts)
            ids, offsets = vocabulary.value.framed_ids(words, closed=True)
            context_idx = np.flatnonzero(
                any_in_trigram(any_in_trigram(np.pad(ids == RARE, 2)))
            )
            rare_idx = np.flatnonzero(ids[ids >= RARE] == RARE)
            rare_offsets = np.searchsorted(rare_idx, words.bounds)
            yield {name: rows[name] for name in passthrough.names} | {
                "ids": to_binary_array(
                    np.searchsorted(context_idx, offsets),
                    ids[context_idx].astype(np.int32),
                ),
                "asked": to_binary_array(rare_offsets, words.hashes[rare_idx]),
                "n_asked": np.diff(rare_offsets),
            }

    schema = StructType(
        [*passthrough, *StructType.fromDDL("ids binary, asked binary, n_asked long")]
    )
    rows = map_batches(docs, build_excerpts, schema).filter("n_asked > 0")
    if not (num_stored := vocabulary.value.stored_words):
        null_columns = "binary(NULL) AS found", "bigint(NULL) AS gain"
        return settle(rows.selectExpr(*passthrough.names, "ids", *null_columns))
    with interim_steps(docs.sparkSession) as persist_result:
        excerpts = settle(rows.withColumn("number", monotonically_increasing_id()))
        matches = settle(_look_up_stored_words(excerpts, stored_words, num_stored))
        joined = excerpts.join(matches.hint("merge"), "number", "left")
        return persist_result(joined.select(*passthrough.names, "ids", "found", "gain"))


def _look_up_stored_words(
    excerpts: DataFrame, stored_words: DataFrame, stored: int
) -> DataFrame:
    """Return `number`, `found` and `gain` for each excerpt that contains a stored word."""
    num_requests = excerpts.agg(F.sum("n_asked")).first()[0] or 0
    num_shards = shard_count(excerpts.sparkSession, max(num_requests, stored))

    def iter_requests(batches: Batches) -> Iterator[np.ndarray]:
        slices = (
            batch[rows] for batch in batches for rows in row_slices(batch["asked"])
        )
        return rebatch_arrays(map(_build_word_requests, slices), RECORDS_PER_BATCH)

    def shard_by_word(records: np.ndarray) -> np.ndarray:
        return mix(records["word"]) % num_shards

    table = Feed.of_columns(stored_words, _STORED_WORD_DTYPE).addressed(shard_by_word)
    requests = Feed(
        excerpts.select("number", "asked"), iter_requests, _REQUEST_DTYPE
    ).addressed(shard_by_word)
    responses = look_up(
        table,
        requests,
        partial(_resolve_word_requests, num_shards),
        _RESPONSE_DTYPE,
        num_shards,
    )
    return responses.to_rows(
        _group_responses_by_excerpt, "number long, found binary, gain long"
    )


def _build_word_requests(excerpts: pa.RecordBatch) -> np.ndarray:
    offsets, words = from_binary_array(excerpts["asked"], np.int64)
    counts = np.diff(offsets)
    excerpt_ids = np.repeat(excerpts["number"].to_numpy(), counts)
    return make_records(
        _REQUEST_DTYPE, word=words, number=excerpt_ids, place=concat_ranges(0, counts)
    )


def _resolve_word_requests(
    shards: int, stored: np.ndarray, asked: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    index = SortedHashes(stored["word"])
    for requests in asked:
        positions = index.find(requests["word"])
        requests = requests.compress(positions >= 0)
        words = stored.take(positions[positions >= 0])
        yield make_records(
            _RESPONSE_DTYPE,
            shard=mix(requests["number"]) % shards,
            place=requests["place"],
            number=requests["number"],
            id=words["id"],
            gain=words["gain"],
        )


def _group_responses_by_excerpt(answers: np.ndarray) -> Columns:
    answers = answers.take(np.argsort(answers["number"], stable=True))
    starts, sizes = runs(answers["number"])
    offsets = lengths_to_offsets(np.maximum.reduceat(answers["place"], starts) + 1)
    ids = np.full(offsets[-1], RARE, np.int32)
    ids[np.repeat(offsets[:-1], sizes) + answers["place"]] = answers["id"]
    return {
        "number": answers["number"][starts],
        "found": to_binary_array(offsets, ids),
        "gain": np.add.reduceat(answers["gain"], starts, dtype=np.int64),
    }


def iter_excerpt_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Iterate over a task's `extract_excerpts` rows in slices to keep intermediate arrays small."""
    return (batch[rows] for batch in batches for rows in row_slices(batch["ids"]))


class ExcerptBatch:
    """A batch of `extract_excerpts` rows, with IDs before (`read`) and after (`ids`) the lookup."""

    def __init__(self, batch: pa.RecordBatch):
        self.bounds, raw_ids = from_binary_array(batch["ids"], np.int32)
        resolved_offsets, resolved_ids = from_binary_array(batch["found"], np.int32)
        rare_idx = np.flatnonzero(raw_ids == RARE)
        rare_starts = np.searchsorted(rare_idx, self.bounds[:-1])
        self.read = raw_ids.astype(np.int64)
        self.ids = raw_ids.astype(np.int64)
        self.ids[rare_idx[concat_ranges(rare_starts, np.diff(resolved_offsets))]] = (
            resolved_ids
        )
