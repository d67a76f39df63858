"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Windows and benchmark items are compared as multisets of word shingles, ignoring case and
punctuation. Shingles are down-weighted by the number of items that contain them, so instructions
shared across items do not count as contamination. Multi-index hashing finds candidate fingerprints
within a Hamming radius, and each candidate pair is then verified exactly.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_sort, col, concat, lit, pmod, xxhash64

from rollbook.llm.arrays import (
    InvertedIndex,
    SortedHashes,
    lengths_to_offsets,
    mix,
    concat_ranges,
)
from rollbook.llm.steps import Batches, Columns, map_batches, settle, total_text_bytes
from rollbook.llm.texts import (
    Texts,
    to_list_array,
    row_slices,
    make_text_udf,
    text_slices,
)

_MAX_WEIGHT = 16
_CARRIED = "_shared_shingles"
_CARRIED_TYPE = "array<struct<shingle long, weight byte>>"
_WINDOWS_PER_SEARCH = 256
_NUM_BLOCKS = 6
_MATCH_DTYPE = np.dtype(
    [
        ("item", "i8"),
        ("similarity", "f8"),
        ("distance", "i4"),
        ("start", "i8"),
        ("end", "i8"),
    ]
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for matching a document window to a benchmark item.

    A window matches if its 64-bit fingerprint is within Hamming distance `radius` of the item's and
    the weighted Jaccard similarity of their `width`-word shingles is at least `threshold`. An exact
    copy has distance 0; at a similarity of 0.75, about one pair in 10,000 exceeds 23 bits.

    Each pass over the documents uses about `bytes_per_pass` bytes of the benchmark and the weights
    of about `shingles_per_pass` shared shingles. Both limit broadcast size and do not affect results.
    """

    width: int = 5
    threshold: float = 0.75
    radius: int = 23
    bytes_per_pass: int = 2**24
    shingles_per_pass: int = 2**20


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add or replace the `leaks` column with the best window for each item found in the text.

    `benchmark` needs an integer item_id column and a text column. Each leak contains item_id,
    similarity, distance, and the window's start and end byte offsets. Ties go to the first window.
    A text shorter than an item is treated as a single window. Null texts never match, nor do texts
    or items shorter than one shingle. Items are deduplicated. Each row is evaluated independently,
    regardless of its other columns.
    """
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_passes = max(ceil(total_text_bytes(items) / settings.bytes_per_pass), 1)
    weight_shards = _shared_shingles(items, settings)
    weights = next(weight_shards)
    empty_weights = array().cast(_CARRIED_TYPE)
    docs, items = (df.withColumn(_CARRIED, empty_weights) for df in (docs, items))
    # The first shard is broadcast with every search. Weights from the rest are attached per row.
    for shard in weight_shards:
        docs, items = (
            _attach_weights(df, shard, settings.width) for df in (docs, items)
        )
    for pass_idx in range(num_passes):
        pass_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_idx
        )
        leaks = _find_leaks(docs, _ItemIndex(pass_items.toArrow(), weights, settings))
        if pass_idx:
            docs, leaks = settle(docs), concat("leaks", leaks)
        docs = docs.withColumn("leaks", array_sort(leaks))
    return docs.drop(_CARRIED)


def _shared_shingles(
    items: DataFrame, settings: LeakSettings
) -> Iterator["_ShingleWeights"]:
    """Yield the weights of shingles that occur in multiple items, in one or more shards.

    A shingle's weight decreases with the logarithm of the number of items that contain it.
    """

    def extract_distinct_shingles(batches: Batches) -> Iterator[Columns]:
        for texts, _ in text_slices(batches):
            shingles, _, item_idx = texts.plain_words().grams(settings.width)
            yield {"shingle": np.unique([item_idx, shingles.view(np.int64)], axis=1)[1]}

    counts = (
        map_batches(items, extract_distinct_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    shared = settle(counts.filter("count > 1"))
    num_shards = max(ceil(shared.count() / settings.shingles_per_pass), 1)
    for shard_idx in range(num_shards):
        shard = shared.filter(
            pmod(xxhash64("shingle"), lit(num_shards)) == shard_idx
        ).toArrow()
        weights = np.ceil(_MAX_WEIGHT / (1 + np.log2(shard["count"].to_numpy())))
        yield _ShingleWeights(shard["shingle"].to_numpy(), weights)


def _attach_weights(df: DataFrame, shard: "_ShingleWeights", width: int) -> DataFrame:
    """Append the shard's weights for each row's shingles to that row's attached weights."""
    broadcast_shard = df.sparkSession.sparkContext.broadcast(shard)

    def look_up_weights(texts: Texts) -> Columns:
        shingles, _, text_idx = texts.plain_words().grams(width)
        weights = broadcast_shard.value.of(shingles)
        hits = np.flatnonzero(weights < _MAX_WEIGHT)
        columns = {"shingle": shingles[hits].view(np.int64), "weight": weights[hits]}
        return {
            "found": to_list_array(
                np.searchsorted(text_idx[hits], range(len(texts) + 1)), columns
            )
        }

    row_weights = make_text_udf(look_up_weights, f"found {_CARRIED_TYPE}")("text")[
        "found"
    ]
    return settle(df.withColumn(_CARRIED, concat(_CARRIED, row_weights)))


def _find_leaks(docs: DataFrame, index: "_ItemIndex") -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    search_udf = make_text_udf(
        lambda texts, row_weights: {
            "leaks": broadcast_index.value.search(texts, row_weights)
        },
        "leaks array<struct<item_id long, similarity double, distance int, start long, end long>>",
    )
    return search_udf("text", _CARRIED)["leaks"]


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each range of shingles by a weighted majority vote on each bit."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum((2 * bits.view(np.int8) - 1) * weights[:, None], axis=0, out=votes[1:])
    return np.packbits(votes[stops] > votes[starts], axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Index for finding all fingerprints in a group that lie within a Hamming radius.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Two fingerprints that differ in at
    most r bits differ in at most r // m bits in one of their m blocks, so a search probes every
    such combination of bit flips in each block of the query.
    """

    def __init__(self, fingerprints: np.ndarray, group_ids: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        bit_offsets = [64 * block // _NUM_BLOCKS for block in range(_NUM_BLOCKS + 1)]
        self._shifts = np.array(bit_offsets[:-1], np.uint64)
        self._masks = (2 ** np.diff(bit_offsets) - 1).astype(np.uint64)
        self._blocks, self._changes = np.array(
            [
                (block, sum(1 << bit for bit in bits))
                for block, (low, high) in enumerate(pairwise(bit_offsets))
                for num_flips in range(radius // _NUM_BLOCKS + 1)
                for bits in combinations(range(high - low), num_flips)
            ]
        ).T
        self._index = InvertedIndex(
            self._keys(fingerprints, group_ids[:, None]).ravel()
        )

    def _keys(
        self, fingerprints: np.ndarray, group_ids: np.ndarray | int
    ) -> np.ndarray:
        block_values = (fingerprints[:, None] >> self._shifts & self._masks).view(
            np.int64
        )
        return (group_ids * _NUM_BLOCKS + np.arange(_NUM_BLOCKS)) << 16 | block_values

    def near(
        self, fingerprints: np.ndarray, group_id: int
    ) -> Iterator[tuple[int, int, int]]:
        """Return (query index, match index, distance) for each pair within the radius."""
        probes = self._keys(fingerprints, group_id)[:, self._blocks] ^ self._changes
        query_idx, match_idx = self._index.matches(probes.ravel())
        query_idx = query_idx // len(self._changes)
        match_idx = match_idx // _NUM_BLOCKS
        distances = np.bitwise_count(
            fingerprints[query_idx] ^ self._fingerprints[match_idx]
        )
        matches = np.stack([query_idx, match_idx, distances], axis=1)[
            distances <= self._radius
        ]
        return iter(sorted(set(map(tuple, matches.tolist()))))


class _ShingleWeights:
    """Weights of distinct shingles, layered over `base`. Unknown shingles get `_MAX_WEIGHT`."""

    def __init__(
        self, shingles: np.ndarray, weights: np.ndarray, base: Self | None = None
    ):
        self._shingles = SortedHashes(shingles)
        self._others = base
        self._weights = np.append(weights, _MAX_WEIGHT).astype(np.int8)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the weight of each shingle."""
        weights = self._weights[self._shingles.find(shingles)]
        return (
            np.minimum(weights, self._others.of(shingles)) if self._others else weights
        )

    def plus(self, row_weights: pa.Array) -> "_ShingleWeights":
        """Return these weights combined with the weights attached to a batch of rows."""
        entries = row_weights.flatten()
        if not len(entries):
            return self
        shingles, first_idx = np.unique(
            entries.field("shingle").to_numpy(), return_index=True
        )
        return _ShingleWeights(
            shingles, entries.field("weight").to_numpy()[first_idx], self
        )


class _ItemIndex:
    """A subset of the benchmark items, indexed by fingerprint and size in shingles."""

    def __init__(
        self, items: pa.Table, weights: _ShingleWeights, settings: LeakSettings
    ):
        self._weights, self._settings = weights, settings
        self._ids = items["item_id"].combine_chunks()
        item_texts = items["text"].combine_chunks()
        self._shingles, _, item_idx = (
            Texts(item_texts).plain_words().grams(settings.width)
        )
        sizes = np.bincount(item_idx, minlength=len(item_texts))
        self._bounds = lengths_to_offsets(sizes)
        self._sizes = sorted(set(sizes.tolist()) - {0})
        fingerprints = np.zeros(len(item_texts), np.uint64)
        weights = weights.plus(items[_CARRIED].combine_chunks())
        for rows in row_slices(item_texts):
            starts = self._bounds[:-1][rows]
            stops = self._bounds[1:][rows]
            fingerprints[rows] = self._fingerprints(
                self._shingles, weights, starts, stops
            )
        self._near = HammingIndex(fingerprints, sizes, settings.radius)
        # For each shingle, store a bitmask of the sizes (modulo 64) of the items that contain it.
        distinct, inverse = np.unique(self._shingles, return_inverse=True)
        self._known = SortedHashes(distinct)
        self._size_bits = np.zeros(len(distinct), np.uint64)
        np.bitwise_or.at(
            self._size_bits, inverse, 1 << (sizes[item_idx] % 64).view(np.uint64)
        )

    def search(self, texts: Texts, row_weights: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        words = texts.plain_words()
        width = self._settings.width
        shingles, word_idx, text_idx = words.grams(width)
        weights = self._weights.plus(row_weights)
        best_matches: dict[tuple[int, int], tuple] = {}
        for size, starts, stops in self._windows(shingles, weights, text_idx):
            fingerprints = self._fingerprints(shingles, weights, starts, stops)
            for window, item, distance in self._near.near(fingerprints, size):
                start, stop = starts[window], stops[window]
                similarity, row = (
                    self._similarity(shingles[start:stop], weights, item),
                    text_idx[start],
                )
                best_similarity = (
                    best_matches[row, item][1] if (row, item) in best_matches else 0
                )
                if (
                    similarity >= self._settings.threshold
                    and similarity > best_similarity
                ):
                    span = (
                        words.starts[word_idx[start]],
                        words.ends[word_idx[stop - 1] + width - 1],
                    )
                    best_matches[row, item] = (
                        item,
                        similarity,
                        distance,
                        *(span - texts.starts[row]),
                    )
        keys = sorted(best_matches)
        leaks = np.array([best_matches[key] for key in keys], _MATCH_DTYPE)
        columns = {"item_id": self._ids.take(leaks["item"].copy())}
        columns |= {name: leaks[name].copy() for name in _MATCH_DTYPE.names[1:]}
        return to_list_array(
            np.searchsorted([row for row, _ in keys], range(len(texts) + 1)), columns
        )

    def _windows(
        self, shingles: np.ndarray, weight_lookup: _ShingleWeights, text_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of candidate windows as (item size, starts, stops).

        A window can only reach the threshold if at least that fraction of its weight comes from
        shingles found in items of its size. Other windows are pruned before fingerprinting.
        """
        shingle_idx = self._known.find(shingles)
        hits = np.flatnonzero(shingle_idx >= 0)
        size_bits = self._size_bits[shingle_idx[hits]]
        size_mask = int(np.bitwise_or.reduce(size_bits))
        offsets = lengths_to_offsets(np.bincount(text_idx))
        for size in (size for size in self._sizes if size_mask >> size % 64 & 1):
            size_hits = hits[size_bits >> size % 64 & 1 == 1]
            lower = offsets[text_idx[size_hits]]
            upper = offsets[text_idx[size_hits] + 1]
            positions = _covered_positions(
                np.maximum(size_hits - size + 1, lower),
                np.minimum(size_hits + size, upper),
            )
            text_starts = offsets[text_idx[positions]]
            text_stops = offsets[text_idx[positions] + 1]
            stops = np.minimum(positions + size, text_stops)
            stop_idx = np.searchsorted(positions, stops)
            weights = weight_lookup.of(shingles[positions])
            cum_total = lengths_to_offsets(weights)
            cum_shared = lengths_to_offsets(weights * np.isin(positions, size_hits))
            is_complete = (
                stop_idx - np.arange(len(positions)) == stops - positions
            ) & ((stops - positions == size) | (positions == text_starts))
            can_match = cum_shared[stop_idx] - cum_shared[:-1] >= np.floor(
                self._settings.threshold * (cum_total[stop_idx] - cum_total[:-1])
            )
            starts = positions[is_complete & can_match]
            stops = stops[is_complete & can_match]
            for batch_start in range(0, len(starts), _WINDOWS_PER_SEARCH):
                batch = slice(batch_start, batch_start + _WINDOWS_PER_SEARCH)
                yield size, starts[batch], stops[batch]

    def _fingerprints(
        self,
        shingles: np.ndarray,
        weights: _ShingleWeights,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        positions = _covered_positions(starts, stops)
        shingles = shingles[positions]
        start_idx = np.searchsorted(positions, starts)
        return compute_simhashes(
            shingles, weights.of(shingles), start_idx, start_idx + stops - starts
        )

    def _similarity(
        self, window: np.ndarray, weight_lookup: _ShingleWeights, item: int
    ) -> float:
        item_shingles = self._shingles[self._bounds[item] : self._bounds[item + 1]]
        combined = np.append(window, item_shingles)
        weights = weight_lookup.of(combined).tolist()
        weight_by_shingle = dict(zip(combined.tolist(), weights))
        intersection = Counter(window.tolist()) & Counter(item_shingles.tolist())
        overlap = sum(
            weight_by_shingle[shingle] * count
            for shingle, count in intersection.items()
        )
        return overlap / (sum(weights) - overlap)


def _covered_positions(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the distinct positions covered by the ranges. Starts and stops must both be sorted."""
    disjoint_starts = np.maximum(starts, np.append(0, stops[:-1]))
    return concat_ranges(disjoint_starts, stops - disjoint_starts)
