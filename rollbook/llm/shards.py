"""Repartition large numbers of small records, such as one per word of a corpus.

Shuffling one row per record would cost several times the corpus size. Instead, each row holds a
compressed block of records for a single shard, and each shard maps to one Spark partition.
Records are NumPy structured arrays whose `shard` field identifies the target shard.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.llm.arrays import (
    LOW_32_MASK,
    lengths_to_offsets,
    rebatch_arrays,
    mix,
    runs,
    stable_argsort,
)
from rollbook.llm.steps import Batches, Columns, map_batches, settle
from rollbook.llm.texts import Texts, text_slices

RECORDS_PER_SHARD = 2**20
RECORDS_PER_BATCH = RECORDS_PER_SHARD // 2
# Fields required by `shuffle_by_key` and `filter_duplicate_keys`.
KEYED_FIELDS = [("shard", "u4"), ("key", "u8"), ("count", "u4"), ("doc_id", "i8")]
_FAN_OUT = 2048
# Approximate number of records to compress before yielding their blocks to Spark.
_SERIALIZE_BATCH_SIZE = 50_000

Producer = Callable[[Batches], Iterable[np.ndarray]]
BucketedRecords = Iterator[tuple[str, np.ndarray]]


class Feed(NamedTuple):
    """A DataFrame and a function that converts each of its partitions to records of `dtype`."""

    rows: DataFrame
    produce: Producer
    dtype: np.dtype

    @classmethod
    def of_columns(cls, df: DataFrame, dtype: np.dtype) -> "Feed":
        """Create a feed with one record per row, mapping columns to fields by name."""

        def produce(batches: Batches) -> Iterator[np.ndarray]:
            chunks = (
                make_records(
                    dtype,
                    **{name: batch[name].to_numpy() for name in batch.column_names},
                )
                for batch in batches
            )
            return rebatch_arrays(chunks, RECORDS_PER_BATCH)

        return cls(df, produce, dtype)

    def addressed(self, partitioner: Callable[[np.ndarray], np.ndarray]) -> "Feed":
        """Return a feed of the same records with `shard` assigned by `partitioner`."""
        produce = self.produce

        def assign_shards(records: np.ndarray) -> np.ndarray:
            records["shard"] = partitioner(records)
            return records

        return self._replace(
            produce=lambda batches: map(assign_shards, produce(batches))
        )

    def to_rows(
        self, transform: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying `transform` to each batch of records."""
        produce = self.produce
        return map_batches(
            self.rows, lambda batches: map(transform, produce(batches)), schema
        )

    def fields(self, schema: str) -> DataFrame:
        """Return one row per record, selecting the fields named in `schema`."""
        return self.to_rows(np.asarray, schema)


@dataclass(frozen=True)
class Piles:
    """Named buckets of records, materialized as compressed blocks between two shuffles."""

    blocks: DataFrame
    dtype: np.dtype
    sizes: Counter[str]

    def __add__(self, other: "Piles") -> "Piles":
        return Piles(
            self.blocks.union(other.blocks), self.dtype, self.sizes + other.sizes
        )

    def feed(self, *names: str, dtype: np.dtype | None = None) -> Feed:
        """Return a feed of the named buckets. Converting to `dtype` keeps the common fields."""
        source_dtype = self.dtype
        target_dtype = self.dtype if dtype is None else dtype
        common_fields = [
            name for name in source_dtype.names if name in target_dtype.names
        ]

        def convert(records: np.ndarray) -> np.ndarray:
            return make_records(
                target_dtype, **{name: records[name] for name in common_fields}
            )

        def produce(batches: Batches) -> Iterator[np.ndarray]:
            rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
            chunks = (
                records
                for row in rows
                for records in _deserialize_records([row], source_dtype)
            )
            return rebatch_arrays(
                chunks if target_dtype == source_dtype else map(convert, chunks),
                RECORDS_PER_BATCH,
            )

        return Feed(
            self.blocks.filter(col("pile").isin(*names)).select("block"),
            produce,
            target_dtype,
        )


def shard_count(
    spark: SparkSession, num_records: float, per_shard: int = RECORDS_PER_SHARD
) -> int:
    """Return a shard count high enough to keep shards small and use every core."""
    return max(ceil(num_records / per_shard), 2 * spark.sparkContext.defaultParallelism)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


@dataclass(frozen=True)
class Shards:
    """Records partitioned by shard. Transforms are called once per non-empty shard."""

    blocks: DataFrame
    dtype: np.dtype

    def to_rows(
        self, transform: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying `transform` to each shard's records."""
        dtype = self.dtype
        return map_batches(
            self.blocks,
            lambda batches: map(transform, _deserialize_records(batches, dtype)),
            schema,
        )

    def to_piles(
        self,
        transform: Callable[[np.ndarray], BucketedRecords],
        dtype: np.dtype,
        materialize: Callable[[DataFrame], DataFrame] = settle,
    ) -> Piles:
        """Apply `transform` to each shard and write the resulting buckets with `materialize`."""
        source_dtype = self.dtype

        def serialize_buckets(batches: Batches) -> Iterator[Columns]:
            compressor = zstandard.ZstdCompressor(level=1)
            for name, records in chain.from_iterable(
                map(transform, _deserialize_records(batches, source_dtype))
            ):
                for offset in range(0, len(records), _SERIALIZE_BATCH_SIZE):
                    chunk = records[offset : offset + _SERIALIZE_BATCH_SIZE]
                    yield {
                        "pile": [name],
                        "size": [len(chunk)],
                        "block": [_serialize_records(chunk, compressor)],
                    }

        blocks_df = materialize(
            map_batches(
                self.blocks, serialize_buckets, "pile string, size long, block binary"
            )
        )
        return Piles(
            blocks_df,
            dtype,
            Counter(dict(blocks_df.groupBy("pile").sum("size").collect())),
        )

    def redeal(
        self,
        transform: Callable[[np.ndarray], np.ndarray],
        dtype: np.dtype,
        num_shards: int,
    ) -> "Shards":
        """Apply `transform` to each shard and reshuffle the resulting records."""
        source_dtype = self.dtype
        return shuffle_records(
            self.blocks,
            lambda batches: map(transform, _deserialize_records(batches, source_dtype)),
            dtype,
            num_shards,
        )


def shuffle_records(
    df: DataFrame,
    produce: Producer,
    dtype: np.dtype,
    num_shards: int,
    fan_out: int = _FAN_OUT,
) -> Shards:
    """Apply `produce` to each partition and shuffle its records into `num_shards` shards.

    With more shards than `fan_out`, blocks would be too small to compress well, so an extra
    shuffle first routes the records to groups of shards.
    """
    blocks_df = _build_shuffle_blocks(Feed(df, produce, dtype), num_shards, fan_out)
    return Shards(blocks_df.repartitionById(num_shards, col("target")), dtype)


def shuffle_union(feeds: list[Feed], num_shards: int) -> Shards:
    """Shuffle the union of several feeds with the same dtype, as in `shuffle_records`."""
    blocks_df = reduce(
        DataFrame.union,
        (_build_shuffle_blocks(feed, num_shards, _FAN_OUT) for feed in feeds),
    )
    return Shards(blocks_df.repartitionById(num_shards, col("target")), feeds[0].dtype)


def look_up(
    table: Feed,
    requests: Feed | list[Feed],
    resolve: Callable[[np.ndarray, Iterator[np.ndarray]], Iterable[np.ndarray]],
    dtype: np.dtype,
    num_shards: int,
) -> Shards:
    """Co-partition requests with a lookup table, apply `resolve` and shuffle its results.

    Each task holds its table shard in memory and streams the requests, so a hot key's requests
    never have to fit in memory.
    """
    feeds = [requests] if isinstance(requests, Feed) else requests
    table_dtype = table.dtype
    request_dtype = feeds[0].dtype

    def resolve_partition(batches: Batches) -> Iterable[np.ndarray]:
        table_batches = []
        for batch in batches:
            num_table_rows = batch["asks"].false_count
            table_batches.append(batch[:num_table_rows])
            if num_table_rows < len(batch):
                request_batches = chain([batch[num_table_rows:]], batches)
                request_records = (
                    records
                    for chunk in request_batches
                    for records in _deserialize_records([chunk], request_dtype)
                )
                return resolve(
                    next(
                        _deserialize_records(table_batches, table_dtype),
                        np.zeros(0, table_dtype),
                    ),
                    request_records,
                )
        return ()

    tagged_dfs = (
        _build_shuffle_blocks(feed, num_shards, _FAN_OUT).withColumn(
            "asks", lit(feed is not table)
        )
        for feed in (table, *feeds)
    )
    blocks_df = reduce(DataFrame.union, tagged_dfs)
    copartitioned_df = blocks_df.repartitionById(
        num_shards, col("target")
    ).sortWithinPartitions("asks")
    return shuffle_records(copartitioned_df, resolve_partition, dtype, num_shards)


def _build_shuffle_blocks(feed: Feed, num_shards: int, fan_out: int) -> DataFrame:
    """Serialize a feed into blocks whose `target` column holds their records' shard."""
    df, produce, dtype = feed
    if num_shards <= fan_out:
        return _blocks(df, produce)
    group_size = isqrt(num_shards)

    def route_to_group(shard_ids: np.ndarray) -> np.ndarray:
        return (
            shard_ids
            - shard_ids % group_size
            + TaskContext.get().partitionId() % group_size
        )

    intermediate_df = _blocks(df, produce, route_to_group).repartitionById(
        num_shards + group_size, col("target")
    )
    return _blocks(
        intermediate_df, lambda batches: _deserialize_records(batches, dtype)
    )


def _blocks(
    df: DataFrame,
    produce: Producer,
    route: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    def serialize_batch(records: np.ndarray) -> Iterator[Columns]:
        compressor = zstandard.ZstdCompressor(level=1)
        targets = route(records["shard"])
        order = stable_argsort(targets)
        starts, _ = runs(targets[order])
        targets = targets[order[starts]]
        indices_by_target = np.split(order, starts[1:])
        for first, count in zip(*runs(starts // _SERIALIZE_BATCH_SIZE)):
            chunks = (
                records.take(indices)
                for indices in indices_by_target[first : first + count]
            )
            yield {
                "target": targets[first : first + count],
                "block": [_serialize_records(chunk, compressor) for chunk in chunks],
            }

    def serialize_partition(batches: Batches) -> Iterator[Columns]:
        # A loop variable would keep each batch of records in memory while the next is produced.
        return chain.from_iterable(map(serialize_batch, produce(batches)))

    return map_batches(df, serialize_partition, "target int, block binary")


def _text_width(dtype: np.dtype) -> int:
    """Return the size of a leading byte-array field, or 0. It compresses best left contiguous."""
    return dtype[0].itemsize if dtype[0].shape else 0


def _serialize_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress records, splitting numeric fields into byte planes to group similar bytes."""
    byte_matrix = records.view(np.uint8).reshape(len(records), -1)
    text_width = _text_width(records.dtype)
    stream = compressor.compressobj(records.nbytes)
    chunks = []
    for plane in (
        byte_matrix[:, :text_width],
        *np.ascontiguousarray(byte_matrix[:, text_width:].T),
    ):
        chunks.append(stream.compress(plane.ravel()))
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def _deserialize_records(batches: Batches, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Yield all records of a partition as one array, or nothing if the partition is empty."""
    decompress = zstandard.ZstdDecompressor().decompress
    text_width = _text_width(dtype)
    blocks = [block for batch in batches for block in batch["block"].to_pylist()]
    offsets = lengths_to_offsets(
        [zstandard.frame_content_size(block) // dtype.itemsize for block in blocks]
    )
    byte_matrix = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for block, chunk in zip(blocks, np.split(byte_matrix, offsets[1:-1])):
        text, planes = np.split(
            np.frombuffer(decompress(block), np.uint8), [len(chunk) * text_width]
        )
        chunk[:, :text_width] = text.reshape(len(chunk), text_width)
        chunk[:, text_width:] = planes.reshape(-1, len(chunk)).T
    if blocks:
        yield byte_matrix.view(dtype).ravel()


def shuffle_by_key(
    docs: DataFrame,
    extract: Callable[[Texts, pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    num_shards: int,
) -> Shards:
    """Extract records with `KEYED_FIELDS` from all texts and shuffle for `filter_duplicate_keys`.

    Only the first record per key in a batch goes to the key's shard, carrying the batch's `count`
    for that key. The rest are known duplicates and are partitioned by document to avoid skew. Keys
    are hashed to 32 bits per shard, so a few distinct keys may collide but equal keys stay equal.
    """

    def produce(batches: Batches) -> Iterator[np.ndarray]:
        extracted = (
            extract(texts, rows) for texts, rows in text_slices(batches, 2**18)
        )
        for records in rebatch_arrays(extracted, RECORDS_PER_SHARD):
            hashes = mix(records["key"])
            shard_ids = (hashes >> 32) % num_shards
            records["key"] = keys = shard_ids << 32 | hashes & LOW_32_MASK
            order = stable_argsort(keys)
            starts, sizes = runs(keys[order])
            counts = np.zeros(len(records), np.uint32)
            counts[order[starts]] = sizes
            duplicate_idx = np.flatnonzero(counts == 0)
            shard_ids[duplicate_idx] = (
                mix(records["doc_id"][duplicate_idx]) % num_shards
            )
            records["count"], records["shard"] = counts, shard_ids
            yield records

    # Sort so that a retried task produces the same batches.
    return shuffle_records(
        docs.sortWithinPartitions("doc_id", "text"), produce, dtype, num_shards
    )


def filter_duplicate_keys(records: np.ndarray) -> np.ndarray:
    """Return the records of a shard whose key occurs more than once in the whole corpus.

    `count` is set to the key's total on one record per key, and to 0 on the others.
    """
    counted_idx = np.flatnonzero(records["count"])
    counted_idx = counted_idx[stable_argsort(records["key"][counted_idx])]
    starts, sizes = runs(records["key"][counted_idx])
    cumulative_counts = np.cumsum(records["count"][counted_idx], dtype=np.int64)
    totals = np.diff(cumulative_counts[starts + sizes - 1], prepend=0)
    is_duplicate = records["count"] == 0
    is_duplicate[counted_idx[np.repeat(totals > 1, sizes)]] = True
    records["count"] = 0
    records["count"][counted_idx[starts[totals > 1]]] = np.minimum(
        totals[totals > 1], 2**32 - 1
    )
    return records.compress(is_duplicate)
