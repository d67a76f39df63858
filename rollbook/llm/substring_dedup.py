"""Remove substrings that occur in an earlier document, using a depth-limited suffix radix sort.

Sorting all suffixes by their first `length` bytes groups exactly the duplicate windows. Most
suffixes become unique well before that depth, so the sort has two stages:

1. The leading digit of a suffix is its window's anchor (minimizer): the lowest hash of any
   substring about half the window's length. Equal windows have equal anchors and adjacent windows
   usually share one, so this stage shuffles one small record per run of windows, and no text.
   Runs with a unique anchor need no further processing.
2. The remaining runs are shuffled with their bytes to their anchor's shard and ordered by MSD
   radix sort. Hashes are only used for partitioning; equality is checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline

from rollbook.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    sliding_uint64_view,
    rebatch_arrays,
    hash_ngrams,
    mix,
    segment_ids,
    concat_ranges,
    runs,
    segment_sums,
    sliding_min,
    hash_spans,
    stable_argsort,
)
from rollbook.llm.shards import (
    KEYED_FIELDS,
    shuffle_records,
    shuffle_by_key,
    make_records,
    shard_count,
    filter_duplicate_keys,
)
from rollbook.llm.steps import (
    Batches,
    Columns,
    collect_most_frequent,
    settle,
    total_text_bytes,
)
from rollbook.llm.texts import (
    Texts,
    to_binary_array,
    to_list_array,
    make_text_udf,
    text_slices,
)

_WINDOWS_PER_SNIPPET = 27
_WINDOWS_PER_SHARD = 2**21
_SNIPPETS_PER_BATCH = 2**18
_MAX_HOT_ANCHORS = 2**20

# A run is `size` consecutive windows of a text, the first at byte offset `start`.
_RUN_DTYPE = np.dtype([*KEYED_FIELDS, ("start", "i4"), ("size", "i4")])
_CANDIDATE_DTYPE = np.dtype([("anchor", "u4"), ("start", "i4"), ("size", "i4")])
# `version` is a hash of the text that distinguishes rows with the same doc_id.
_LOCATION_FIELDS = [
    ("shard", "u4"),
    ("doc_id", "i8"),
    ("version", "i4"),
    ("start", "i4"),
    ("size", "i4"),
]


def remove_duplicate_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a `length`-byte window that also occurs under a smaller doc_id.

    Returns all input rows with these columns added, replacing any of the same name: `spans`, the
    maximal removed ranges as byte offsets (start, end); `kept_bytes`, the remaining bytes; and
    `kept_text`, the remaining text without partially removed UTF-8 characters.

    Windows are matched against the original input and never cross documents. Duplicates within a
    single document are kept. Null text is treated as empty. Rows that share a doc_id are each
    evaluated on their own text and are not deduplicated against each other. Rows with a null
    doc_id are left intact and excluded from matching.
    """
    kept_bytes_udf = make_text_udf(
        partial(_remove_spans, whole_characters=False), "kept binary"
    )
    kept_text_udf = make_text_udf(
        partial(_remove_spans, whole_characters=True), "kept binary"
    )
    spans_df = find_duplicate_spans(docs, length)
    join_condition = (docs["doc_id"] == spans_df["doc_id"]) & (
        F.hash(docs["text"]) == spans_df["version"]
    )
    other_columns = [docs[f"`{name}`"] for name in docs.drop("spans").columns]
    spans = coalesce(spans_df["spans"], array()).alias("spans")
    return (
        docs.join(spans_df, join_condition, "left")
        .select(*other_columns, spans)
        .withColumn("kept_bytes", kept_bytes_udf("text", "spans")["kept"])
        .withColumn("kept_text", kept_text_udf("text", "spans")["kept"].cast("string"))
    )


def find_duplicate_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return doc_id, version and `spans` for each text that `remove_duplicate_spans` changes."""
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    expected_runs = 2 * total_text_bytes(docs) / (length - _anchor_bytes(length) + 2)
    num_run_shards = shard_count(spark, expected_runs)

    def find_candidate_runs(records: np.ndarray) -> np.ndarray:
        return _partition_by_document(filter_duplicate_keys(records), num_run_shards)

    candidates_df = settle(
        shuffle_by_key(
            docs, partial(_split_anchor_runs, length), _RUN_DTYPE, num_run_shards
        )
        .redeal(find_candidate_runs, _RUN_DTYPE, num_run_shards)
        .to_rows(
            partial(
                _group_runs_by_document, max(expected_runs / num_run_shards / 64, 16)
            ),
            "doc_id long, runs binary, windows long, hot array<struct<anchor: long, count: long>>",
        )
    )
    num_snippet_shards = shard_count(
        spark, candidates_df.agg(F.sum("windows")).first()[0] or 0, _WINDOWS_PER_SHARD
    )
    hot_anchors = collect_most_frequent(
        candidates_df.select(inline("hot")), _MAX_HOT_ANCHORS
    )["anchor"]
    hot_anchors_bc = spark.sparkContext.broadcast(SortedHashes(hot_anchors))
    snippet_dtype = np.dtype(
        [
            ("bytes", "u1", (length + _WINDOWS_PER_SNIPPET - 1,)),
            *_LOCATION_FIELDS,
            ("repeated", "?"),
        ]
    )

    def produce_snippets(batches: Batches) -> Iterator[np.ndarray]:
        snippets = (
            _extract_snippets(
                texts,
                rows,
                length,
                hot_anchors_bc.value,
                snippet_dtype,
                num_snippet_shards,
            )
            for texts, rows in text_slices(batches)
        )
        return (
            _strip_duplicate_payloads(batch, num_snippet_shards)
            for batch in rebatch_arrays(snippets, _SNIPPETS_PER_BATCH)
        )

    def locate_duplicates(records: np.ndarray) -> np.ndarray:
        return _partition_by_document(
            _find_shard_duplicates(records, length), num_run_shards
        )

    # Sort so that a retried task produces the same slices.
    candidate_docs = (
        docs.join(candidates_df.select("doc_id", "runs"), "doc_id")
        .withColumn("version", F.hash("text"))
        .sortWithinPartitions("doc_id", "version")
    )
    return settle(
        shuffle_records(
            candidate_docs, produce_snippets, snippet_dtype, num_snippet_shards
        )
        .redeal(locate_duplicates, np.dtype(_LOCATION_FIELDS), num_run_shards)
        .to_rows(
            partial(_merge_spans, length),
            "doc_id long, version int, spans array<struct<start: long, end: long>>",
        )
    )


def group_equal_windows(
    data: np.ndarray, offsets: np.ndarray, depth: int, group_ids: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` bytes and return the duplicates' offsets and group IDs.

    Each pass refines the current groups by as many additional bytes as fit in one integer with
    the group ID, then drops suffixes that have become unique. If the suffixes are already grouped,
    `group_ids` must be in ascending order.
    """
    blocks = sliding_uint64_view(data)
    group_ids = np.full(len(offsets), group_ids, np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(offsets):
        width = min(depth - sorted_depth, (64 - int(group_ids[-1]).bit_length()) // 8)
        keys = blocks[sorted_depth:][offsets].byteswap(inplace=True)
        keys >>= 64 - 8 * width
        keys |= group_ids << (8 * width % 64)
        # After the first pass the keys are nearly sorted, which favors the stable sort.
        order = np.argsort(keys, stable=sorted_depth > 0)
        keys = keys.take(order)
        is_boundary = np.ones(len(offsets) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
        offsets = offsets.take(order[is_duplicate])
        group_ids = np.cumsum(is_boundary[:-1][is_duplicate], dtype=np.uint64)
        sorted_depth += width
    return offsets, group_ids


def _later(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group contains a smaller doc_id."""
    starts, sizes = runs(group_ids)
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)


def _anchor_bytes(length: int) -> int:
    return 8 * max(length // 16, 1)


def _split_anchor_runs(length: int, texts: Texts, rows: pa.RecordBatch) -> np.ndarray:
    """Split each text into runs of consecutive windows that share an anchor."""
    ngram_hashes = hash_ngrams(
        mix(sliding_uint64_view(texts.data)), _anchor_bytes(length) // 8, step=8
    )
    anchors = sliding_min(ngram_hashes, length - _anchor_bytes(length) + 1)
    stops = np.maximum(texts.ends - length + 1, texts.starts)
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[texts.starts] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    first_idx = np.searchsorted(boundaries, texts.starts)
    counts = np.searchsorted(boundaries, stops) - first_idx
    run_idx = concat_ranges(first_idx, counts)
    text_idx = segment_ids(counts)
    starts = boundaries[run_idx]
    return make_records(
        _RUN_DTYPE,
        key=anchors[starts],
        doc_id=rows["doc_id"].to_numpy()[text_idx],
        start=starts - texts.starts[text_idx],
        size=boundaries[run_idx + 1] - starts,
    )


def _partition_by_document(records: np.ndarray, num_shards: int) -> np.ndarray:
    records["shard"] = mix(records["doc_id"]) % num_shards
    return records


def _group_runs_by_document(hot_count: float, records: np.ndarray) -> Columns:
    records = records.take(stable_argsort(records["start"]))
    records = records.take(np.argsort(records["doc_id"], stable=True))
    candidates = make_records(
        _CANDIDATE_DTYPE,
        anchor=mix(records["key"]) >> 32,
        start=records["start"],
        size=records["size"],
    )
    starts, sizes = runs(records["doc_id"])
    offsets = lengths_to_offsets(sizes)
    hot_idx = np.flatnonzero(records["count"] > hot_count)
    return {
        "doc_id": records["doc_id"][starts],
        "runs": to_binary_array(offsets, candidates),
        "windows": segment_sums(records["size"], offsets),
        "hot": to_list_array(
            np.searchsorted(hot_idx, offsets),
            {
                "anchor": candidates["anchor"][hot_idx],
                "count": records["count"][hot_idx],
            },
        ),
    }


def _extract_snippets(
    texts: Texts,
    rows: pa.RecordBatch,
    length: int,
    hot_anchors: SortedHashes,
    dtype: np.dtype,
    num_shards: int,
) -> np.ndarray:
    """Extract a slice's candidate windows as snippet records that include their bytes."""
    blobs = rows["runs"].to_pylist()
    candidates = np.frombuffer(b"".join(blobs), _CANDIDATE_DTYPE)
    text_idx = segment_ids(
        np.array([len(blob) // _CANDIDATE_DTYPE.itemsize for blob in blobs])
    )
    # Rows that share a doc_id also receive each other's runs, which may be out of bounds.
    sizes = np.clip(
        texts.lengths[text_idx] - length + 1 - candidates["start"],
        0,
        candidates["size"],
    )
    # A common phrase anchors many distinct windows; partition each by its own hash to avoid skew.
    is_hot = hot_anchors.find(candidates["anchor"]) >= 0
    max_windows = np.where(is_hot, 1, _WINDOWS_PER_SNIPPET)
    snippet_counts = -(-sizes // max_windows)
    run_idx = segment_ids(snippet_counts)
    offsets_in_run = concat_ranges(0, snippet_counts) * max_windows[run_idx]
    text_idx = text_idx[run_idx]
    starts = candidates["start"][run_idx] + offsets_in_run
    sizes = np.minimum(sizes[run_idx] - offsets_in_run, max_windows[run_idx])
    offsets = texts.starts[text_idx] + starts
    partition_keys = mix(candidates["anchor"])[run_idx]
    hot_mask = is_hot[run_idx]
    partition_keys[hot_mask] = mix(
        hash_spans(texts.data, offsets[hot_mask], np.full(hot_mask.sum(), length))
    )

    width = dtype["bytes"].shape[0]
    payload = sliding_window_view(np.pad(texts.data, (0, width)), width)[offsets]
    payload *= np.tri(width + 1, width, -1, np.uint8).take(sizes + length - 1, axis=0)
    return make_records(
        dtype,
        bytes=payload,
        shard=partition_keys % num_shards,
        doc_id=rows["doc_id"].to_numpy()[text_idx],
        version=rows["version"].to_numpy()[text_idx],
        start=starts,
        size=sizes,
    )


def _mark_duplicates(snippets: np.ndarray) -> None:
    """Set `repeated` on each snippet that has an exact duplicate under a smaller doc_id."""
    unmarked_idx = np.flatnonzero(~snippets["repeated"])
    width = snippets.dtype["bytes"].shape[0]
    unmarked_idx = unmarked_idx[stable_argsort(snippets["size"][unmarked_idx])]
    offsets, group_ids = group_equal_windows(
        snippets.view(np.uint8),
        unmarked_idx * snippets.itemsize,
        width,
        snippets["size"][unmarked_idx],
    )
    matched_idx = offsets // snippets.itemsize
    snippets["repeated"][
        matched_idx[_later(group_ids, snippets["doc_id"][matched_idx])]
    ] = True


def _strip_duplicate_payloads(snippets: np.ndarray, num_shards: int) -> np.ndarray:
    """Replace duplicate snippets with location-only records, partitioned by document.

    This way a shard receives one copy of each payload per batch.
    """
    _mark_duplicates(snippets)
    duplicates = snippets.compress(snippets["repeated"])
    offsets = lengths_to_offsets(duplicates["size"])
    first_idx, counts = runs(
        duplicates["doc_id"], duplicates["version"], duplicates["start"] - offsets[:-1]
    )
    locations = _partition_by_document(duplicates.take(first_idx), num_shards)
    locations["bytes"], locations["size"] = (
        0,
        offsets[first_idx + counts] - offsets[first_idx],
    )
    return np.concatenate([snippets.compress(~snippets["repeated"]), locations])


def _find_shard_duplicates(snippets: np.ndarray, length: int) -> np.ndarray:
    """Return the locations of a shard's windows that also occur under a smaller doc_id."""
    _mark_duplicates(snippets)
    unmarked_idx = np.flatnonzero(~snippets["repeated"])
    marked_idx = np.flatnonzero(snippets["repeated"])
    offsets = concat_ranges(
        unmarked_idx * snippets.itemsize, snippets["size"][unmarked_idx]
    )
    offsets, group_ids = group_equal_windows(snippets.view(np.uint8), offsets, length)
    offsets = np.sort(
        offsets[
            _later(group_ids, snippets["doc_id"].take(offsets // snippets.itemsize))
        ]
    )
    starts, sizes = runs(offsets - np.arange(len(offsets)))
    matched_idx, offsets_in_snippet = np.divmod(offsets[starts], snippets.itemsize)
    source_idx = np.append(matched_idx, marked_idx)
    return make_records(
        np.dtype(_LOCATION_FIELDS),
        doc_id=snippets["doc_id"][source_idx],
        version=snippets["version"][source_idx],
        start=snippets["start"][source_idx]
        + np.pad(offsets_in_snippet, (0, len(marked_idx))),
        size=np.append(sizes, snippets["size"][marked_idx]),
    )


def _merge_spans(length: int, places: np.ndarray) -> Columns:
    places = places.take(np.lexsort((places["version"], places["doc_id"])))
    first_idx, counts = runs(places["doc_id"], places["version"])
    # Store the text index in the high bits so that spans from different texts never merge.
    starts = segment_ids(counts) << 32 | places["start"]
    starts, ends = np.sort(starts), np.sort(starts + places["size"] + (length - 1))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = starts[np.append(0, gaps + 1)]
    ends = ends[np.append(gaps, -1)]
    return {
        "doc_id": places["doc_id"][first_idx],
        "version": places["version"][first_idx],
        "spans": to_list_array(
            lengths_to_offsets(np.bincount(starts >> 32)),
            {"start": starts % 2**32, "end": ends % 2**32},
        ),
    }


def _remove_spans(texts: Texts, spans: pa.Array, whole_characters: bool) -> Columns:
    counts = spans.value_lengths().to_numpy()
    flat_spans = spans.flatten()
    offsets = np.repeat(texts.starts, counts)
    starts, ends = (
        flat_spans.field(name).to_numpy() + offsets for name in ("start", "end")
    )
    if whole_characters:
        is_continuation_byte = ~texts.character_starts()
        for _ in range(3):
            starts -= is_continuation_byte[starts] & (starts > offsets)
            ends += is_continuation_byte[ends]
        starts[1:] = np.maximum(starts[1:], ends[:-1])
    # Dropped and kept ranges alternate, starting with the line feed before the first text.
    boundaries = np.sort(np.concatenate([texts.starts, starts, ends, texts.ends]))
    keep_mask = np.repeat(
        np.arange(len(boundaries)) % 2 == 1, np.diff(boundaries, prepend=0)
    )
    sizes = texts.lengths - segment_sums(ends - starts, lengths_to_offsets(counts))
    return {
        "kept": to_binary_array(
            lengths_to_offsets(sizes), texts.data[: len(keep_mask)][keep_mask]
        )
    }
