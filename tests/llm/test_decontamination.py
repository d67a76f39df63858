"""Tests for benchmark leak detection, checked against brute-force window-to-item comparison."""

from collections import Counter
from math import ceil, log2

import numpy as np
import pytest
from pyspark.sql.functions import inline, lit

from rollbook.llm.decontamination import HammingIndex, LeakSettings, with_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def shingles_of(text):
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("radius", [0, 5, 17, 18, 23])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    kinds = np.arange(300) % 2
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 21]) for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected_pairs = np.argwhere((distances <= radius) & (kinds == 1))
    actual = HammingIndex(fingerprints, kinds, radius).near(queries, 1)
    assert list(actual) == [(a, b, distances[a, b]) for a, b in expected_pairs]


@pytest.mark.parametrize("bytes_per_pass", [2**24, 2000])
def test_leaks_are_independent_of_pass_size(spark, bytes_per_pass):
    passages = [generate_text(n, 20) for n in range(9)]
    items = [
        f"{passages[n]} {generate_text(n + 20, 30)} {passages[n + 1]}" for n in range(8)
    ]
    texts = [
        f"{generate_text(-n, n)} {replace_random_words(items[n % 8], n, n % 3)}"
        for n in range(24)
    ]
    texts += [
        f"{item.rsplit(' ', 8)[0]} {passages[n - 3]}" for n, item in enumerate(items)
    ]
    docs = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    multi_pass_settings = LeakSettings(
        bytes_per_pass=bytes_per_pass, shingles_per_pass=40
    )
    actual, expected = (
        with_leaks(docs, benchmark(spark, enumerate(items)), settings)
        for settings in (multi_pass_settings, LeakSettings())
    )
    assert actual.columns == ["doc_id", "text", "leaks"]
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert actual.filter("exists(leaks, leak -> leak.similarity < 1)").count() > 10


def test_multi_pass_leaks_match_brute_force(spark):
    preamble = generate_text(0, 12)
    items = [f"{preamble} {generate_text(n, 8 * n)}" for n in range(1, 11)] + [
        generate_text(11, 5)
    ]
    copies = (replace_random_words(items[n % 11], n, n % 3) for n in range(33))
    texts = [
        f"{generate_text(-n, n)} {copy} {generate_text(n + 50, 9)}"
        for n, copy in enumerate(copies)
    ]
    texts += [
        f"{preamble} {generate_text(99, 30)}",
        items[8].rsplit(" ", 4)[0],
        " ".join(items[:3]),
    ]
    item_freq = Counter(shingle for item in items for shingle in set(shingles_of(item)))

    def sum_weights(bag):
        return sum(
            n * ceil(16 / (1 + log2(item_freq[shingle] or 1)))
            for shingle, n in bag.items()
        )

    expected = {}
    for doc_id, doc_shingles in enumerate(map(shingles_of, texts)):
        for item_id, item_bag in enumerate(
            Counter(shingles_of(item)) for item in items
        ):
            starts = range(max(len(doc_shingles) - item_bag.total(), 0) + 1)
            windows = (Counter(doc_shingles[i : i + item_bag.total()]) for i in starts)
            similarity = max(
                sum_weights(window & item_bag) / sum_weights(window | item_bag)
                for window in windows
            )
            if similarity >= 0.75:
                expected[doc_id, item_id] = similarity

    settings = LeakSettings(radius=23, bytes_per_pass=2000)
    docs = documents(spark, enumerate(texts))
    docs = with_leaks(docs, benchmark(spark, enumerate(items)), settings)
    leaks = docs.select("doc_id", inline("leaks")).collect()
    assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == expected
    assert min(expected.values()) < 0.9


def test_default_radius_finds_near_duplicates_at_similarity_threshold(spark):
    items = [generate_text(n, 39).split() for n in range(500)]
    copies = (" ".join([*words[:19], "changed", *words[20:]]) for words in items)
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    leaks = with_leaks(documents(spark, enumerate(copies)), benchmark_df).select(
        inline("leaks")
    )
    assert sorted(row[:2] for row in leaks.collect()) == [(n, 0.75) for n in range(500)]


def test_detects_reformatted_item_at_end_of_long_text(spark):
    item = generate_text(1, 20)
    long_text = generate_text(2, 50_000)
    reformatted = item.upper().replace(" ", ",\n")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        *[(None, f"{long_text} {reformatted}")] * 2,
    ]
    benchmark_df = benchmark(
        spark,
        [(7, item), (7, item), (8, None), (9, "one"), (None, generate_text(3, 9))],
    )
    docs = documents(spark, rows).withColumn("leaks", lit("clash"))
    leaks = with_leaks(docs, benchmark_df).select("doc_id", inline("leaks")).collect()
    start = len(long_text.encode()) + 1
    assert (
        list(map(tuple, leaks))
        == [(None, 7, 1.0, 0, start, start + len(reformatted.encode()))] * 2
    )
