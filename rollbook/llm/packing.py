"""Pack tokenized documents into training sequences with bounded-space online best-fit packing."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from rollbook.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from rollbook.llm.chunks import CHUNK_SLICE_BYTES
from rollbook.llm.encoding import Encoder
from rollbook.llm.steps import Batches, Columns, map_batches, settle
from rollbook.llm.texts import to_binary_array, text_slices


class OpenBins:
    """Track up to `limit` partially filled bins. Bitmap bit f is set if a bin has f free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free: dict[int, list[int]] = {}
        self._bits = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return (bin id, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}."
            )
        if candidate_bits := self._bits >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bits))
            self._by_free.setdefault(free_space - length, []).append(bin_id)
            self._bits |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bits ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    `tokenizer` is a definition from `read_tokenizer`. Returns doc_id, piece (zero-based), start
    (token offset in the document), length, and `ids` as little-endian uint32 values. Null text is
    treated as empty and yields only the EOS token. Duplicate rows and rows with a null doc_id are
    processed normally; other columns are ignored.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for texts, rows in text_slices(batches, CHUNK_SLICE_BYTES):
            token_ids, token_counts = encoder_bc.value.encode(texts, eos_id)
            piece_counts = -(-token_counts // capacity)
            text_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[text_idx] - piece_idx * capacity, capacity
            )
            yield {
                "doc_id": rows["doc_id"].take(text_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(
                    lengths_to_offsets(lengths), token_ids.astype("<u4", copy=False)
                ),
            }

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 4096,
    lane_size: int = 12_288,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, preserving other columns.

    Pieces are hashed into groups of about `lane_size`, so each group reflects the corpus's length
    distribution regardless of input order. Each group streams through `OpenBins` longest first,
    with ties broken by doc_id and piece. The result does not depend on the number of tasks.
    """
    pieces = settle(pieces.drop("sequence_id", "offset"))
    num_groups = max(ceil(pieces.count() / lane_size), 1)
    group_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_groups))
    # Each group's partition key is the first id of its reserved sequence id range.
    sorted_pieces = (
        pieces.withColumns(
            {"sequence_id": shiftleft(group_id, 32), "offset": lit(0).cast("long")}
        )
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "piece")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        current_base_id = bins = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for base_id, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if base_id != current_base_id:
                    current_base_id = base_id
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(base_id + bin_id)
                offsets.append(offset)
            columns: dict[str, pa.Array | list] = dict(
                zip(batch.column_names, batch.columns)
            )
            yield columns | {"sequence_id": sequence_ids, "offset": offsets}

    return map_batches(sorted_pieces, pack_partition, sorted_pieces.schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `ids` per sequence_id and collect the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
