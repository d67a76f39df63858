"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A corpus does not fit in one tree, so prefix filtering first groups documents into candidate blocks
(neighbourhoods) with no false negatives. When shingles are globally ordered, rarest first, two
similar sets share several prefix shingles. Documents that share a prefix shingle are assigned to
the neighbourhood keyed by their smallest doc_id, the leader. Each task indexes a neighbourhood in a
`CountTree` and verifies the candidate pairs that its bounds do not prune.

Neighbourhoods too large for one task are split into chunks, which are compared pairwise. Each unit
of work, either one chunk or a pair of chunks, is a cell.
"""

import string
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sha2,
    struct,
)

from rollbook.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    rebatch_arrays,
    hash_ngrams,
    concat_ranges,
    runs,
)
from rollbook.llm.count_tree import CountTree, meets_jaccard_threshold
from rollbook.llm.shards import (
    KEYED_FIELDS,
    shuffle_by_key,
    make_records,
    shard_count,
    filter_duplicate_keys,
)
from rollbook.llm.steps import (
    Batches,
    Columns,
    map_batches,
    collect_most_frequent,
    settle,
    total_text_bytes,
)
from rollbook.llm.texts import Texts, make_text_udf, text_slices
from rollbook.operators.graphs import find_connected_components
from rollbook.operators.key_filter import prefilter_by_batch_keys
from rollbook.operators.keys import first_per_key, null_safe_join

_BYTES_PER_WORD = 6
_SHINGLES_PER_BATCH = 2**21
_MAX_COMMON_SHINGLES = 2**19
# Prefixes are sized so that similar sets share one prefix shingle per this much minimum overlap.
_OVERLAP_PER_WITNESS = 8
# Fixed per-document overhead, added to the shingle count when sizing chunks.
_DOCUMENT_WEIGHT = 250
_POSTING_DTYPE = np.dtype([*KEYED_FIELDS, ("size", "i4")])
_CELL_KEY = ("leader", "low", "high")

Cell = tuple[int, np.ndarray, list[np.ndarray]]


class JaccardJoin:
    """Self-join of documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text's shingle set contains its
    distinct `width`-word n-grams, or one shingle of all its words if it is shorter. Null texts,
    texts without words and rows with a null doc_id never match. Rows with the same doc_id are
    treated as one document, which can match through any of its texts. Other columns are ignored.
    `chunk_weight` is the approximate number of shingles per chunk and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        chunk_weight: int = 500_000,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._docs = docs
        self._width = width
        self._chunk_weight = chunk_weight
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        valid_docs = docs.select(col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        members = self._neighbourhoods(valid_docs)
        has_words = btrim("text", lit(string.whitespace)) != ""
        candidates = prefilter_by_batch_keys(valid_docs, members, ["doc_id"]).filter(
            has_words
        )
        candidates = settle(candidates.withColumn("digest", sha2("text", 256)))
        originals = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("original_id")
        )
        self._texts = candidates.select("doc_id", "text")
        digests = candidates.drop("text").join(members, "doc_id", "left_semi")
        self._originals = settle(
            null_safe_join(digests, originals, ["digest"]).drop("digest")
        )
        deduplicated = self._originals.filter("doc_id = original_id")
        self._members = settle(
            self._chunked(members.join(deduplicated, "doc_id", "left_semi"))
        )

    def copies(self) -> DataFrame:
        """Return doc_id and original_id for exact duplicates of a text with a smaller doc_id."""
        return self._originals.filter("doc_id != original_id").distinct()

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct texts as doc_id, the larger other_id, and similarity.

        Each text is identified by its smallest doc_id. Use `copies` to get its exact duplicates.
        """
        cells = self._meeting(self._members.withColumn("joined", lit(False)))
        schema = "doc_id long, other_id long, similarity double"
        matches = self._map_cells(cells, partial(_links, self._threshold), schema)
        return matches.groupBy("doc_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (the smallest connected doc_id)."""
        width = self._width
        size_udf = make_text_udf(
            lambda texts: {"n": np.diff(_build_shingle_sets(texts, width)[1])}, "n long"
        )
        sizes = self._docs.select("doc_id", size_udf("text")["n"].alias("n_shingles"))
        return sizes.join(self._followers(), "doc_id", "left").withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest doc_id in each component."""
        root_docs = self._docs.filter("doc_id IS NOT NULL").join(
            self._followers(), "doc_id", "left_anti"
        )
        row_structs = root_docs.select("doc_id", struct("*").alias("row"))
        deduplicated = first_per_key(
            row_structs, ["doc_id"], [F.hash("row.text")]
        ).select("row.*")
        return self._docs.filter("doc_id IS NULL").unionByName(deduplicated)

    def _neighbourhoods(self, docs: DataFrame) -> DataFrame:
        """Return (leader, doc_id, size) memberships. Any two matching documents share a leader."""
        spark = docs.sparkSession
        width = self._width
        threshold = self._threshold
        broadcast_common = spark.sparkContext.broadcast(_CommonShingles(docs, width))
        prefix_fraction = 1 - threshold + threshold / _OVERLAP_PER_WITNESS
        num_shards = shard_count(
            spark, total_text_bytes(docs) / _BYTES_PER_WORD * prefix_fraction
        )

        def build_prefix_postings(texts: Texts, batch: pa.RecordBatch) -> np.ndarray:
            shingles, offsets = _build_shingle_sets(
                texts, width, broadcast_common.value
            )
            sizes = np.diff(offsets)
            min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
            prefix_lengths = (
                sizes - min_overlaps + -(-min_overlaps // _OVERLAP_PER_WITNESS)
            )
            return make_records(
                _POSTING_DTYPE,
                key=shingles[concat_ranges(offsets[:-1], prefix_lengths)],
                doc_id=np.repeat(batch["doc_id"].to_numpy(), prefix_lengths),
                size=np.repeat(sizes, prefix_lengths),
            )

        def keep_shared_postings(records: np.ndarray) -> Columns:
            records = filter_duplicate_keys(records)
            return {name: records[name].copy() for name in ("key", "doc_id", "size")}

        shuffled = shuffle_by_key(
            docs, build_prefix_postings, _POSTING_DTYPE, num_shards
        )
        postings = settle(
            shuffled.to_rows(keep_shared_postings, "key long, doc_id long, size int")
        )
        leaders = postings.groupBy("key").agg(F.min("doc_id").alias("leader"))
        members = (
            null_safe_join(postings, leaders, ["key"])
            .groupBy("leader", "doc_id")
            .agg(F.min("size").alias("size"), count("*").alias("shared"))
        )
        return settle(self._without_stray_contacts(members))

    def _without_stray_contacts(self, members: DataFrame) -> DataFrame:
        """Prune memberships caused by incidental overlap, such as a quoted line or two.

        Matching documents share a minimum number of prefix shingles. If each drops fewer than half
        that number, at least one remains to place both in the same neighbourhood.
        """
        num, denom = self._threshold.as_integer_ratio()
        min_match_size = f"((min(size) OVER own * {num}L + {denom - 1}) div {denom})"
        min_overlap = f"(({min_match_size} * {num} + {denom - 1}) div {denom})"
        return members.sparkSession.sql(
            f"""SELECT leader, doc_id, size FROM (
                SELECT *, ceil({min_overlap} / {_OVERLAP_PER_WITNESS}) AS needed,
                    sum(shared) OVER own AS total, sum(shared) OVER weakest_first AS given_up
                FROM {{members}}
                WINDOW own AS (PARTITION BY doc_id),
                    weakest_first AS (PARTITION BY doc_id ORDER BY shared, leader)
            ) WHERE total >= needed AND 2 * given_up >= needed""",
            members=members,
        )

    def _chunks_for(self, condition: str = "true") -> Column:
        weight = f"sum(if({condition}, size + {_DOCUMENT_WEIGHT}L, 0))"
        return expr(f"int(ceil({weight} / {self._chunk_weight}))")

    def _chunked(self, members: DataFrame) -> DataFrame:
        """Add each neighbourhood's chunk count as `chunks` and drop singleton neighbourhoods."""
        totals = members.groupBy("leader").agg(
            self._chunks_for().alias("chunks"), count("*").alias("members")
        )
        return null_safe_join(
            members, totals.filter("members > 1").drop("members"), ["leader"]
        )

    def _followers(self) -> DataFrame:
        """Return doc_id and component_id for documents connected to a smaller doc_id.

        Components are first computed within each chunk, then repeatedly among their roots for as
        long as that halves a neighbourhood's chunk count. This keeps the work linear for large
        groups of near-duplicates. Finally, chunks are compared pairwise, skipping pairs that lie
        entirely within the neighbourhood's largest component.
        """
        oversized = self._members.filter("chunks > 1")
        roots = self._connect(self._apart(self._members, 0))
        edge_dfs = [self._originals.toDF("a", "b"), roots.select("doc_id", "root")]
        if not oversized.isEmpty():
            labelled = oversized.join(roots, ["leader", "doc_id"])
            while not (root_members := self._shrunk(labelled)).isEmpty():
                roots = self._connect(self._apart(root_members, len(edge_dfs)))
                edge_dfs.append(roots.select("doc_id", "root"))
                root_mapping = roots.join(
                    root_members, ["leader", "doc_id"]
                ).selectExpr(
                    "leader", "doc_id AS root", "root AS top", "chunks AS fewer"
                )
                labelled = settle(
                    labelled.join(root_mapping, ["leader", "root"], "left")
                    .withColumns(
                        {"root": coalesce("top", "root"), "chunks": col("fewer")}
                    )
                    .drop("top", "fewer")
                )
            counts = labelled.groupBy("leader", "root").count().groupBy("leader")
            largest = counts.agg(
                F.max(struct("count", "root"))["root"].alias("largest")
            )
            is_in_largest = expr("root = largest AS joined")
            flagged = null_safe_join(labelled, largest, ["leader"]).select(
                "*", is_in_largest
            )
            edge_dfs.append(
                self._connect(self._meeting(settle(flagged))).select("doc_id", "root")
            )
        edges = reduce(DataFrame.union, edge_dfs).filter("a != b")
        nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
        non_roots = find_connected_components(nodes, edges).filter("node != group_id")
        return non_roots.selectExpr("node AS doc_id", "group_id AS component_id")

    def _shrunk(self, labelled: DataFrame) -> DataFrame:
        """Return the roots of neighbourhoods whose roots fit in at most half as many chunks."""
        roots = labelled.filter("doc_id = root").withColumnRenamed("chunks", "before")
        rechunked = self._chunked(roots).filter("2 * chunks <= before")
        return settle(rechunked.select("leader", "doc_id", "size", "chunks"))

    @staticmethod
    def _apart(members: DataFrame, seed: int) -> DataFrame:
        """Hash-partition members into chunks, with one cell per chunk."""
        chunk = f"pmod(xxhash64({seed}, doc_id), chunks)"
        return members.selectExpr(
            "leader", "doc_id", f"{chunk} AS low", f"{chunk} AS high"
        )

    def _meeting(self, members: DataFrame) -> DataFrame:
        """Create a cell for each pair of chunks, unless both contain already `joined` members."""
        totals = members.groupBy("leader").agg(
            self._chunks_for("NOT joined").alias("loose"),
            self._chunks_for("joined").alias("bound"),
        )
        chunk = (
            "if(joined, loose + pmod(hash(doc_id), bound), pmod(hash(doc_id), loose))"
        )
        return (
            null_safe_join(members, totals.filter("loose > 0"), ["leader"])
            .withColumn("chunk", expr(chunk))
            .withColumn(
                "other", expr("explode(sequence(0, loose + if(joined, 0, bound) - 1))")
            )
            .selectExpr(
                "leader",
                "doc_id",
                "least(chunk, other) AS low",
                "greatest(chunk, other) AS high",
            )
        )

    def _connect(self, cells: DataFrame) -> DataFrame:
        """Return leader, doc_id and root (the smallest connected doc_id within the cell)."""
        schema = "leader long, doc_id long, root long"
        return settle(
            self._map_cells(
                cells, partial(_find_component_roots, self._threshold), schema
            )
        )

    def _map_cells(
        self, cells: DataFrame, cell_func: Callable[[Cell], np.ndarray], schema: str
    ) -> DataFrame:
        width = self._width

        def process_partition(batches: Batches) -> Iterator[Columns]:
            for records in rebatch_arrays(
                map(cell_func, _read_cells(batches, width)), 2**14
            ):
                yield {name: records[name].copy() for name in records.dtype.names}

        cells = settle(cells)
        texts = (
            prefilter_by_batch_keys(self._texts, cells, ["doc_id"])
            .repartition("doc_id")
            .distinct()
        )
        rows = texts.join(cells, "doc_id").repartition(*_CELL_KEY)
        return map_batches(
            rows.sortWithinPartitions(*_CELL_KEY, "doc_id"), process_partition, schema
        )


class _CommonShingles:
    """The shingles with the highest document frequency, estimated from repeats within batches.

    These sort last so that boilerplate does not create neighbourhoods. The ordering does not affect
    which pairs match.
    """

    def __init__(self, docs: DataFrame, width: int):
        def count_frequent_shingles(batches: Batches) -> Iterator[Columns]:
            shingle_sets = (
                _build_shingle_sets(texts, width)[0]
                for texts, _ in text_slices(batches)
            )
            for shingles in rebatch_arrays(shingle_sets, _SHINGLES_PER_BATCH):
                shingles.sort()
                repeats = shingles[2:][shingles[2:] == shingles[:-2]]
                starts, counts = runs(repeats)
                yield {"shingle": repeats[starts].view(np.int64), "count": counts + 2}

        partial_counts = map_batches(
            docs.select("text"), count_frequent_shingles, "shingle long, count long"
        )
        counts = settle(
            partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
        )
        common = collect_most_frequent(counts, _MAX_COMMON_SHINGLES)
        self._shingles = SortedHashes(common["shingle"])
        self._ranks = np.minimum(64 + 5 * np.log2(common["count"]), 255).astype(
            np.uint8
        )

    def ranked(self, shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode a sort rank in the top byte of each hash.

        Longer shingles sort first because they are rarely shared by chance.
        """
        ranks = np.maximum(63 - lengths, 0)
        common_idx = self._shingles.find(shingles)
        ranks[common_idx >= 0] = self._ranks[common_idx[common_idx >= 0]]
        return ranks.view(np.uint64) << 56 | shingles >> 8


def _build_shingle_sets(
    texts: Texts, width: int, common: _CommonShingles | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = texts.folded_words()
    # Zero-pad each text so that one shorter than `width` words still produces a shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    word_positions = concat_ranges(padded_offsets[:-1], words.counts)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(padded_offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[word_positions] = words.hashes
    shingles = hash_ngrams(hashes, width)[starts]
    if common:
        lengths = np.zeros(padded_offsets[-1], np.int64)
        lengths[word_positions] = words.lengths
        cum_lengths = lengths_to_offsets(lengths)
        shingles = common.ranked(
            shingles, cum_lengths[starts + width] - cum_lengths[starts]
        )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    keep_mask = np.ones(len(shingles) + 1, bool)
    keep_mask[1:-1] = shingles[1:] != shingles[:-1]
    keep_mask[offsets] = True
    return shingles[keep_mask[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _read_cells(batches: Batches, width: int) -> Iterator[Cell]:
    """Yield (leader, doc_ids, shingle sets) for each cell. Rows must be sorted by cell key."""
    current_key, doc_ids, sets = None, [], []
    for texts, batch in text_slices(batches):
        shingles, offsets = _build_shingle_sets(texts, width)
        keys = zip(*(batch[name].to_pylist() for name in _CELL_KEY))
        for key, doc_id, (start, stop) in zip(
            keys, batch["doc_id"].to_pylist(), pairwise(offsets)
        ):
            if key != current_key and sets:
                yield current_key[0], np.array(doc_ids), sets
                doc_ids, sets = [], []
            current_key = key
            doc_ids.append(doc_id)
            sets.append(shingles[start:stop])
    if sets:
        yield current_key[0], np.array(doc_ids), sets


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    combined = np.concatenate([left, right])
    combined.sort()
    return int(np.count_nonzero(combined[1:] == combined[:-1]))


def _links(threshold: Fraction, cell: Cell) -> np.ndarray:
    _, doc_ids, sets = cell
    matches = []
    for a, b in CountTree(sets).candidates(threshold, lambda *_: False):
        overlap = _intersection_size(sets[a], sets[b])
        total_size = len(sets[a]) + len(sets[b])
        if doc_ids[a] != doc_ids[b] and meets_jaccard_threshold(
            overlap, total_size, threshold
        ):
            matches.append((*sorted(doc_ids[[a, b]]), overlap / (total_size - overlap)))
    return np.array(
        matches, [("doc_id", "i8"), ("other_id", "i8"), ("similarity", "f8")]
    )


def _find_component_roots(threshold: Fraction, cell: Cell) -> np.ndarray:
    """Find connected components within a cell, verifying only pairs that are not yet connected."""
    leader, doc_ids, sets = cell
    roots = doc_ids.copy()

    def in_same_component(left: np.ndarray, right: np.ndarray) -> bool:
        return (roots[left] == roots[right[0]]).all() and (
            roots[right] == roots[left[0]]
        ).all()

    for a, b in CountTree(sets).candidates(threshold, in_same_component):
        min_root, max_root = sorted((roots[a], roots[b]))
        total_size = len(sets[a]) + len(sets[b])
        if min_root != max_root and meets_jaccard_threshold(
            _intersection_size(sets[a], sets[b]), total_size, threshold
        ):
            roots[roots == max_root] = min_root
    first_idx, _ = runs(doc_ids)
    dtype = np.dtype([("doc_id", "i8"), ("root", "i8"), ("leader", "i8")])
    return make_records(
        dtype, doc_id=doc_ids[first_idx], root=roots[first_idx], leader=leader
    )
