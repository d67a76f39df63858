"""Flat-array representations of texts and their words, processed in row slices.

Slices never split a text, so task memory depends on the longest text, not on the partition size.
Words are compared by 64-bit hashes of their bytes.
"""

import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from rollbook.llm.arrays import (
    lengths_to_offsets,
    hash_ngrams,
    segment_ids,
    concat_ranges,
    runs,
    hash_spans,
)
from rollbook.llm.steps import Batches, Columns, prepare_workers

_SLICE_BYTES = 2**19
_ROW_OVERHEAD = 16
_SPACE = ord(" ")


def _make_translation_table(separators: str, fold_case: bool) -> bytes:
    uppercase = string.ascii_uppercase if fold_case else ""
    replacements = " " * len(separators) + uppercase.lower()
    return bytes.maketrans((separators + uppercase).encode(), replacements.encode())


_CASE_SENSITIVE_TABLE = _make_translation_table(string.whitespace, fold_case=False)
_LOWERCASE_TABLE = _make_translation_table(string.whitespace, fold_case=True)
_ALPHANUMERIC_TABLE = _make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), fold_case=True
)


@cache
def _make_two_byte_table() -> np.ndarray:
    """Map the code point of each two-byte character to its replacement in `Texts.plain_words`."""
    table = np.full((0x800, 2), _SPACE, np.uint8)
    for character in map(chr, range(0x80, 0x800)):
        if unicodedata.category(character)[0] in "LMN":
            lower = character.lower().encode()
            table[ord(character)] = list(
                lower if len(lower) == 2 else character.encode()
            )
    return table


class Texts:
    """Texts packed into one byte array, with newlines before, between and after them."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.binary()).fill_null(b"")
        text_list = pa.ListArray.from_arrays([0, len(column)], column)
        self.raw = b"\n%b\n%b" % (
            pc.binary_join(text_list, b"\n")[0].as_buffer(),
            b"\n" * 8,
        )
        self.data = np.frombuffer(self.raw, np.uint8)
        self.lengths = pc.binary_length(column).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.lengths + 1)
        self.starts = self.ends - self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def bounds_among(self, positions: np.ndarray) -> np.ndarray:
        """Return offsets that group sorted byte positions by text, trailing newline included."""
        return np.searchsorted(positions, np.append(1, self.ends + 1))

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        return Words(
            self, np.frombuffer(self.raw.translate(_CASE_SENSITIVE_TABLE), np.uint8)
        )

    def folded_words(self) -> "Words":
        """Split the texts like `words`, lowercasing A-Z."""
        return Words(
            self, np.frombuffer(self.raw.translate(_LOWERCASE_TABLE), np.uint8)
        )

    def plain_words(self) -> "Words":
        """Split on whitespace and punctuation, lowercasing Latin, Greek and Cyrillic letters."""
        data = np.frombuffer(
            bytearray(self.raw.translate(_ALPHANUMERIC_TABLE)), np.uint8
        )
        lead_idx = np.flatnonzero(data & 0xE0 == 0xC0)
        code_points = (data[lead_idx].astype(np.int64) & 0x1F) << 6 | data[
            lead_idx + 1
        ] & 0x3F
        is_valid = data[lead_idx + 1] & 0xC0 == 0x80
        data[lead_idx], data[lead_idx + 1] = (
            _make_two_byte_table().take(code_points * is_valid, axis=0).T
        )
        # Treat U+2000 to U+203F (typographic spaces, dashes and quotes) as separators.
        punct_idx = np.flatnonzero(data == 0xE2)
        data[punct_idx[data[punct_idx + 1] == 0x80, None] + np.arange(3)] = _SPACE
        return Words(self, data)


class Words:
    """The words in a slice of texts. Text i spans word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Texts, data: np.ndarray):
        self.data = data
        self.inside = data != _SPACE
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.lengths = self.ends - self.starts
        self.bounds = texts.bounds_among(self.starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, first word index and text index of every n-gram within a text."""
        counts = np.maximum(self.counts - n + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return hash_ngrams(self.hashes, n)[starts], starts, segment_ids(counts)


def row_slices(column: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into contiguous row slices of about `slice_bytes` bytes."""
    row_bytes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD
    )
    num_slices = max(round(row_bytes.sum() / slice_bytes), 1)
    for start, count in zip(
        *runs(
            (np.cumsum(row_bytes) - row_bytes) * num_slices // max(row_bytes.sum(), 1)
        )
    ):
        yield slice(start, start + count)


def text_slices(
    batches: Batches, slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Yield the packed `text` column and the source rows for each slice of a task's batches."""
    for batch in batches:
        for rows in row_slices(batch["text"], slice_bytes):
            yield Texts(batch["text"][rows]), batch[rows]


def make_text_udf(
    func: Callable[..., Columns], fields: str, slice_bytes: int = _SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct.

    `func` receives a slice of `Texts` and the matching slices of the extra columns, and returns
    the struct's `fields`.
    """
    prepare_workers(SparkSession.active())

    def process_batch(text: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = (
            func(Texts(text[rows]), *(column[rows] for column in extra_columns))
            for rows in row_slices(text, slice_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return arrow_udf(process_batch, f"struct<{fields}>")


def to_list_array(offsets: np.ndarray, values: np.ndarray | Columns) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`. Named columns become structs."""
    if not isinstance(values, np.ndarray):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack `values` into a binary array, split at `offsets` given in elements, not bytes."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a `to_binary_array` column into offsets and values. Nulls are treated as empty."""
    column = column.fill_null(b"")
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return lengths_to_offsets(lengths), np.frombuffer(
        b"".join(column.to_pylist()), dtype
    )
