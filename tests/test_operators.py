"""Test the generic operators against brute-force implementations on edge-case inputs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rollbook.analytics.centers import pace_effects
from rollbook.operators.graphs import find_connected_components, resolve_chains
from rollbook.operators.ordering import (
    with_row_number,
    rank_descending,
    with_suffix_min,
    with_lag,
)
from rollbook.operators.similarity import find_similar_texts, find_similar_sets
from rollbook.schemas import PROGRESS_SCHEMA
from tests.support.plain_rules import components, edit_distance
from tests.support.tables import make_fact, create_df, session_without_coalescing


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(-5000, 5000), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:390]),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    result_df = find_connected_components(
        spark.createDataFrame(zip(nodes), "node long"), edges_df
    )
    expected = [
        (node, min(group), len(group))
        for node, group in components(nodes, edges).items()
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = [(n, n + 1) for n in range(33)] + [(50, 51), (51, 52), (52, 53), (53, 51)]
    result_df = resolve_chains(spark.createDataFrame(edges, "node long, target long"))
    expected = [(n, 33, 33 - n, False) for n in range(33)]
    assert sorted(result_df.collect()) == expected + [
        (n, None, None, True) for n in range(50, 54)
    ]


def test_find_similar_texts_matches_brute_force_across_lengths(spark):
    rng = random.Random(11)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [1, 3, 12, *range(36, 45), 90]
    originals = ["".join(rng.choices("abé😀", k=length)) for length in lengths]
    texts = sorted({apply_random_edits(text) for text in originals for _ in range(16)})
    rows = [("large", text) for text in texts] + [("small", text) for text in texts[:9]]
    expected = [
        (block_a, a, b, distance)
        for (block_a, a), (block_b, b) in combinations(rows, 2)
        if block_a == block_b
        and abs(len(a) - len(b)) <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]
    result_df = find_similar_texts(
        spark.createDataFrame(rows, "block string, text string")
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_find_similar_sets_matches_brute_force_jaccard(spark):
    rng = random.Random(11)
    sets = [{0, *rng.sample(range(12), rng.randint(1, 9))} for _ in range(80)]
    members = [(n, len(items), item) for n, items in enumerate(sets) for item in items]
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "set_id int, size int, item int"), 0.6
    )
    actual = [
        (min(a, b), max(a, b), similarity) for a, b, similarity in result_df.collect()
    ]
    assert sorted(actual) == [pair for pair in pairs if pair[2] >= 0.6]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = (
        session_without_coalescing(spark)
        .range(1000)
        .selectExpr("(id * 37) % 1000 AS value")
    )
    result_df = with_row_number(df, ["value"], "n", start=5)
    assert result_df.rdd.getNumPartitions() > 1
    assert result_df.collect() == [(value, value + 5) for value in range(1000)]


@pytest.mark.parametrize("block", ["seq div 50000", None])
def test_lag_spans_blocks_and_preserves_nulls(spark, block):
    rng = random.Random(11)
    positions = sorted(rng.sample(range(-500_000, 500_000), 40))
    rows = [("key", position, rng.choice([None, "a", "b"])) for position in positions]
    df = session_without_coalescing(spark).createDataFrame(
        rows, "k string, seq long, v string"
    )
    result_df = with_lag(df, ["k"], ["seq"], "v", block and expr(block)).orderBy("seq")
    assert [row.previous for row in result_df.collect()] == [None] + [
        (row[2],) for row in rows[:-1]
    ]


def test_suffix_min_spans_partitions(spark):
    rng = random.Random(11)
    values = [
        rng.randrange(99) if rng.random() < 0.05 else None for _ in range(190)
    ] + [None] * 10
    df = session_without_coalescing(spark).createDataFrame(
        enumerate(values), "n long, v long"
    )
    expected = [
        min((v for v in values[n:] if v is not None), default=None) for n in range(200)
    ]
    assert [
        row.v for row in sorted(with_suffix_min(df, ["n"], "v").collect())
    ] == expected


def test_rank_descending_spans_buckets_and_handles_ties(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, "g"]), rng.randint(-20, 20) / 4) for _ in range(120)]
    result_df = rank_descending(
        spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "r", 1.5
    )
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_pace_effects_match_exact_ridge_solution_with_over_1000_levels(spark):
    rng = random.Random(11)
    centers = [None, "North", "South"]
    transitions = [(rng.randrange(3), n % 1100, rng.randint(0, 3)) for n in range(1500)]
    rows = [
        make_fact(f"Kid{n}", month, lvs, center=centers[center])
        for n, (center, level, gain) in enumerate(transitions)
        for month, lvs in ((1, level), (2, level + gain))
    ]
    center, level, gain = np.array(transitions).T
    design = np.hstack([np.eye(3)[center], np.eye(1100)[level]])
    ridge = design.T @ design + 10 * np.eye(1103)
    effects = np.linalg.solve(ridge, design.T @ (gain - gain.mean()))
    result_df = pace_effects(create_df(spark, PROGRESS_SCHEMA, rows))
    actual = {row.center: row.adjusted_gain for row in result_df.collect()}
    assert [actual[name] for name in centers] == pytest.approx(
        gain.mean() + effects[:3], abs=1e-9
    )
