"""Tests for substring deduplication against a brute-force index of all byte windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollbook.llm.substring_dedup import group_equal_windows, remove_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def reference_substring_dedup(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[offset : offset + length]] < doc_id:
                duplicate_mask[offset : offset + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, removed in zip(data, duplicate_mask) if not removed
        )
        yield doc_id, sum(removed for removed, _ in groupby(duplicate_mask)), kept_bytes


def test_radix_sort_groups_duplicate_windows_in_order():
    data = np.random.default_rng(0).integers(254, 256, 3000, np.uint8)
    offsets, groups = group_equal_windows(data, np.arange(2900), 13)
    windows = [data[offset : offset + 13].tobytes() for offset in range(2900)]
    counts = Counter(windows)
    assert [windows[offset] for offset in offsets] == sorted(
        w for w in windows if counts[w] > 1
    )
    assert len(set(groups)) == len(
        {(group, windows[offset]) for group, offset in zip(groups, offsets)}
    )


@pytest.mark.parametrize("length", [50, 11])
def test_span_removal_matches_brute_force(spark, length):
    rng = random.Random(1)
    passage = generate_text(1, 80)
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        generate_text(3, 500) + long_text[-300:],
        "ab" * 900,
        "ba" * 40,
    ]
    texts += [
        f"{generate_text(n, 9)}#{passage[n : n + 40 + n % 20]}#{generate_text(-n, 9)}"
        for n in range(9, 90)
    ]
    texts += [
        f"{generate_text(n, 6)} a line that very many share. {generate_text(n % 7, 6)}"
        for n in range(400)
    ]
    texts += [replace_random_words(passage, n, n % 3) for n in range(90)]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(9)]
    rng.shuffle(texts)
    rows = [(n * 2**33 - 2**40, text) for n, text in enumerate(texts)]
    rows += [
        (None, passage),
        (5, passage),
        (5, passage),
        (5, "other " + passage[:70]),
        (5, "x"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"spans": lit("old"), "version": lit("mine")}
    )
    actual = remove_duplicate_spans(docs_df, length).collect()
    assert {row.version for row in actual} == {"mine"}
    assert Counter(
        (row.doc_id, len(row.spans), row.kept_bytes) for row in actual
    ) == Counter(reference_substring_dedup(rows, length))


def test_kept_text_drops_partial_utf8_characters(spark):
    shared = "x" * 25 + "y" * 25
    docs_df = documents(spark, [(1, f"aé{shared}éb"), (2, f"cũ{shared}èd")])
    row = remove_duplicate_spans(docs_df).filter("doc_id = 2").first()
    assert (row.kept_bytes, row.kept_text) == (b"c\xc5\xa8d", "cd")
