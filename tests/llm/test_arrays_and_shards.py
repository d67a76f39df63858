"""Tests for the helpers shared by all corpus operators."""

import pickle
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from rollbook.llm.arrays import (
    HashSet,
    InvertedIndex,
    SortedHashes,
    rebatch_arrays,
    mix,
    sliding_min,
)
from rollbook.llm.shards import (
    KEYED_FIELDS,
    Feed,
    shuffle_records,
    shuffle_by_key,
    look_up,
    make_records,
    filter_duplicate_keys,
)
from rollbook.llm.steps import interim_steps, collect_most_frequent, share
from rollbook.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of


def test_word_counts_and_hashes_match_regex_tokenizer():
    @settings(max_examples=60, deadline=None, database=None)
    @given(st.lists(st.none() | st.text("aAé \n\x00\x0b", max_size=40), max_size=5))
    def check_tokenization(texts):
        words = Texts(pa.array(texts + EDGE_CASE_TEXTS)).folded_words()
        expected = [words_of(text, fold=True) for text in texts + EDGE_CASE_TEXTS]
        assert words.counts.tolist() == list(map(len, expected))
        all_words = sum(expected, [])
        hashes = words.hashes.tolist()
        assert (
            len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
        )

    check_tokenization()


def test_plain_words_ignore_case_and_punctuation():
    words = Texts(
        pa.array(["«ÉCOLE», “Привет”—it’s 2.0!", "école привет it s 2 0"])
    ).plain_words()
    assert words.counts.tolist() == [6, 6]
    assert words.hashes[:6].tolist() == words.hashes[6:].tolist()


def test_lookups_find_exactly_the_stored_keys():
    keys = np.random.default_rng(0).permutation(400_000)
    positions = SortedHashes(keys[:200_000]).find(keys)
    assert positions.tolist() == [*range(200_000), *[-1] * 200_000]
    for index in (SortedHashes(keys[:200_000]), SortedHashes(keys[:0])):
        assert (pickle.loads(pickle.dumps(index)).find(keys) == index.find(keys)).all()
    assert SortedHashes(keys[:0]).find(keys[:2]).tolist() == [-1, -1]
    query_indices, match_indices = InvertedIndex(np.array([7, 3, 7])).matches(
        np.array([3, 5, 7])
    )
    assert list(zip(query_indices, match_indices)) == [(0, 1), (2, 0), (2, 2)]
    assert sliding_min(keys[:99], 27).tolist() == [
        min(keys[i : i + 27]) for i in range(73)
    ]


def test_hash_set_contains_keys_from_all_input_arrays():
    keys = np.random.default_rng(0).permutation(300_000)
    is_member = HashSet(keys[:150_000], keys[:0], keys[150_000:200_000]).has(keys)
    assert is_member.tolist() == [True] * 200_000 + [False] * 100_000


def test_worker_releases_each_batch_before_building_the_next(spark):
    dtype = np.dtype([("shard", "u4"), ("alive", "i8")])

    def produce_records(batches):
        batch_refs = []

        def track_batch(records):
            batch_refs.append(weakref.ref(records))
            return records

        rows = (row for batch in batches for row in batch["id"])
        chunks = (
            make_records(dtype, alive=[sum(ref() is not None for ref in batch_refs)])
            for _ in rows
        )
        return map(track_batch, rebatch_arrays(chunks, 2))

    shards = shuffle_records(spark.range(6, numPartitions=1), produce_records, dtype, 1)
    rows = shards.to_rows(
        lambda records: {"alive": records["alive"].tolist()}, "alive long"
    ).collect()
    assert [row.alive for row in rows] == [0] * 6


def test_named_outputs_round_trip_records_packed_into_few_rows(spark):
    dtype = np.dtype([("shard", "u4"), ("id", "i8")])
    feed = Feed.of_columns(spark.range(400_000), dtype).addressed(
        lambda records: records["id"] % 2
    )

    def split_by_id(records):
        yield "low", records[records["id"] < 5]
        yield "high", records[records["id"] >= 5]
        yield "none", records[:0]

    outputs = shuffle_records(*feed, 2).to_piles(split_by_id, dtype)
    assert outputs.sizes == {"low": 5, "high": 399_995} and outputs.blocks.count() <= 10
    high_ids = outputs.feed("high", "none").fields("id long").toArrow()["id"]
    assert sorted(high_ids.to_pylist()) == list(range(5, 400_000))
    widened_feed = outputs.feed("low", dtype=np.dtype([("id", "i8"), ("more", "i4")]))
    assert sorted(widened_feed.fields("id long, more int").collect()) == [
        (n, 0) for n in range(5)
    ]


def test_broadcast_is_destroyed_when_its_interim_steps_scope_exits(spark):
    def read_on_executor(broadcast):
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: broadcast.value)
            .collect()
        )

    with interim_steps(spark):
        with interim_steps(spark):
            inner = share(spark, "inner")
        outer = share(spark, "outer")
        with pytest.raises(Py4JJavaError, match="destroyed"):
            read_on_executor(inner)
        assert read_on_executor(outer) == ["outer"]
    with pytest.raises(Py4JJavaError, match="destroyed"):
        read_on_executor(outer)
    assert read_on_executor(share(spark, "lasting")) == ["lasting"]


def test_shuffle_with_limited_fan_out_routes_records_to_their_shards(spark):
    dtype = np.dtype([("shard", "u4"), ("value", "i8")])

    def produce_records(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield make_records(dtype, value=values, shard=values % 7)

    shards = shuffle_records(
        spark.range(500, numPartitions=3), produce_records, dtype, 7, fan_out=2
    )
    df = shards.to_rows(
        lambda records: {"held": [sorted(records["value"])]}, "held array<long>"
    )
    assert sorted(row.held for row in df.collect()) == [
        list(range(n, 500, 7)) for n in range(7)
    ]


def test_lookup_streams_hot_key_requests_in_batches(spark):
    dtype = np.dtype([("shard", "u4"), ("value", "i8")])

    def make_feed(num_records, num_shards):
        def produce_records(batches):
            for values in (batch["id"].to_numpy() for batch in batches):
                yield make_records(dtype, value=mix(values), shard=values % num_shards)

        return Feed(spark.range(num_records, numPartitions=3), produce_records, dtype)

    def count_requests(table, request_batches):
        return (
            make_records(dtype, value=[len(batch)], shard=len(table))
            for batch in request_batches
        )

    responses = look_up(
        make_feed(2, 1), make_feed(3_000_000, 2), count_requests, dtype, 3
    )
    rows = responses.to_rows(
        lambda records: {
            "entries": records["shard"].tolist(),
            "requests": records["value"].tolist(),
        },
        "entries long, requests long",
    ).collect()
    totals = {
        n: sum(row.requests for row in rows if row.entries == n) for n in range(3)
    }
    assert totals == {0: 1_500_000, 1: 0, 2: 1_500_000}
    assert max(row.requests for row in rows) < 750_000


def test_hot_key_is_counted_without_shard_skew(spark):
    dtype = np.dtype(KEYED_FIELDS)
    docs = documents(spark, ((n, f"hot own{n} pair{n // 2}") for n in range(3000)))

    def extract_word_records(texts, batch):
        words = texts.words()
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)
        return make_records(dtype, key=words.hashes, doc_id=doc_ids)

    def summarize_shard(records):
        return {
            "size": [len(records)],
            "counts": [filter_duplicate_keys(records)["count"].tolist()],
        }

    shuffled = shuffle_by_key(docs, extract_word_records, dtype, 8)
    shards = shuffled.to_rows(
        summarize_shard, "size long, counts array<long>"
    ).collect()
    assert max(shard.size for shard in shards) < 1.25 * 9000 / 8
    assert Counter(n for shard in shards for n in shard.counts) == {
        3000: 1,
        2: 1500,
        0: 4499,
    }


def test_collect_most_frequent_drops_ties_that_exceed_limit(spark):
    counts = spark.createDataFrame(
        [(1, 9), (2, 5), (3, 5), (4, 1)], "key long, count long"
    )
    assert collect_most_frequent(counts, 2)["key"].tolist() == [1]
    assert sorted(collect_most_frequent(counts, 3)["key"]) == [1, 2, 3]
