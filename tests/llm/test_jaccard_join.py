"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm.count_tree import CountTree
from rollbook.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)


def get_shingles(text):
    words = words_of(text, fold=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def linked(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def corpus():
    base_text = generate_text(1, 120)
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "words two",
        generate_text(2, 30_000),
    ]
    texts += [
        replace_random_words(texts[-1], 0, 300),
        base_text.upper(),
        base_text.replace(" ", "\n"),
        *[base_text] * 30,
    ]
    texts += [replace_random_words(base_text, n, 1 + n % 4) for n in range(70)]
    texts += [" ".join(numbered_words[start : start + 39]) for start in range(0, 60, 5)]
    texts += [
        " ".join(numbered_words[start : start + 38]) for start in range(120, 140, 5)
    ]
    texts += [
        f"{generate_text(3, 40)} {generate_text(n, 3 + n % 30)}" for n in range(10, 60)
    ]
    random.Random(0).shuffle(texts)
    return {n - 20: text for n, text in enumerate(texts)}


def test_count_tree_prunes_candidates_without_missing_similar_pairs():
    rng = np.random.default_rng(0)
    pools = [
        rng.integers(0, 2**63, size, np.uint64) for size in (1, 5, 40, 41, 200, 900)
    ]
    arrays = [rng.choice(p, max(len(p) * 6 // 7, 1), replace=False) for p in pools * 15]
    pairs = list(CountTree(arrays).candidates(Fraction(3, 4), lambda *_: False))
    unique_pairs = {tuple(sorted(pair)) for pair in pairs}
    sets = [set(arr.tolist()) for arr in arrays]
    assert len(unique_pairs) == len(pairs) < 700
    assert unique_pairs >= {
        (a, b) for a, b in combinations(range(90), 2) if linked(sets[a], sets[b])
    }


@pytest.mark.parametrize("chunk_weight", [500_000, 5_000])
def test_pairs_and_connected_components_match_brute_force(spark, chunk_weight):
    texts = corpus()
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = {
        (a, b) for a, b in combinations(texts, 2) if linked(shingles[a], shingles[b])
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for min_root, max_root in (sorted((roots[a], roots[b])) for a, b in edges):
        roots.update(
            {doc_id: min_root for doc_id, root in roots.items() if root == max_root}
        )

    join = JaccardJoin(documents(spark, texts.items()), chunk_weight=chunk_weight)
    expected = [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in texts]
    assert sorted(map(tuple, join.components().collect())) == expected
    exact_duplicates = dict(join.copies().collect())
    assert set(exact_duplicates) == {b for a, b in edges if texts[a] == texts[b]}
    assert sorted(map(tuple, join.pairs().collect())) == [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in sorted(edges)
        if a not in exact_duplicates and b not in exact_duplicates
    ]
