"""Vectorized NumPy utilities for processing rows within a partition."""

from collections.abc import Iterable, Iterator

import numpy as np

LOW_32_MASK = np.uint64(2**32 - 1)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat((starts - offsets[:-1]).astype(dtype, copy=False), lengths)
    positions += np.arange(offsets[-1], dtype=dtype)
    return positions


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, returning 0 for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty], dtype=sums.dtype
    )
    return sums


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort by the low 32 bits, using a plain sort, which is several times faster."""
    packed = keys.astype(np.uint64) << 32
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= LOW_32_MASK
    return packed.view(np.int64)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Requires seven bytes of padding after the last span."""
    blocks = sliding_uint64_view(data)
    hashes = mix(blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = concat_ranges(1, tail_counts) << 3
    tail_blocks = blocks[starts[span_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_ids] - offsets, mode="clip"
    )
    np.add.at(
        hashes, span_ids, mix(tail_blocks + offsets.view(np.uint64) * _GOLDEN_RATIO_64)
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int, step: int = 1) -> np.ndarray:
    """Return an order-dependent hash of each n-gram of input hashes spaced `step` apart."""
    count = max(len(hashes) - (ngram_size - 1) * step, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(step, ngram_size * step, step):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


def rebatch_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `min_size` elements; the last may be smaller.

    No reference to a yielded batch is kept, so a caller using `map` holds only one at a time.
    """
    buffer, count = [], 0

    def flush() -> np.ndarray:
        batch = np.concatenate(buffer)
        buffer.clear()
        return batch

    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            count = 0
            yield flush()
    if count:
        yield flush()


class HashSet:
    """A set of distinct integer keys, stored as a sorted array of their hashes.

    The high bits of a hash select its slot. Hashes are uniform, so a lookup takes a probe or two.
    """

    def __init__(self, *keys: np.ndarray):
        self._arrange(map(mix, keys))

    def _arrange(self, hashes: Iterable[np.ndarray]) -> None:
        self._hashes = np.concatenate([*hashes, [~np.uint64(0)]])
        self._hashes.sort()
        bits = max(len(self).bit_length(), 16)
        self._shift = 64 - bits
        self._slot_starts = np.zeros(2**bits + 1, np.int32)
        slots = (self._hashes[:-1] >> self._shift).view(np.int64)
        np.add.at(self._slot_starts[1:], slots, np.int32(1))
        np.cumsum(self._slot_starts, dtype=np.int32, out=self._slot_starts)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which keys are in the set."""
        return self._search(keys)[0]

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_hashes = mix(keys)
        positions = self._slot_starts.take(
            (query_hashes >> self._shift).view(np.int64)
        ).astype(np.int64)
        probed_hashes = self._hashes.take(positions)
        pending = np.flatnonzero(probed_hashes < query_hashes)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            probed_hashes[pending] = next_hashes = self._hashes.take(next_positions)
            pending = pending[next_hashes < query_hashes[pending]]
        return probed_hashes == query_hashes, positions


class SortedHashes(HashSet):
    """A `HashSet` that also maps each key to its index in the original array."""

    def __init__(self, keys: np.ndarray):
        self.__setstate__({"hashes": mix(keys)})

    def __getstate__(self) -> dict[str, np.ndarray]:
        """Serialize only the hashes, in original key order; they take under half the index's size."""
        hashes = np.empty(len(self), np.uint64)
        hashes[self._places[:-1]] = self._hashes[:-1]
        return {"hashes": hashes}

    def __setstate__(self, state: dict[str, np.ndarray]) -> None:
        hashes = state["hashes"]
        self._places = np.append(np.argsort(hashes).astype(np.int32), np.int32(-1))
        self._arrange([hashes])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original array, or -1 if it is absent."""
        is_present, positions = self._search(keys)
        return self._places.take(np.where(is_present, positions, -1)).astype(np.int64)


class InvertedIndex:
    """An index from each key to all of its positions in an array."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._starts, self._counts = runs(keys[self._order])
        self._distinct = SortedHashes(keys[self._order[self._starts]])

    def matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `keys` and in the indexed array for every matching pair."""
        run_ids = self._distinct.find(keys)
        query_indices = np.flatnonzero(run_ids >= 0)
        counts = self._counts[run_ids[query_indices]]
        return (
            np.repeat(query_indices, counts),
            self._order[concat_ranges(self._starts[run_ids[query_indices]], counts)],
        )
