"""Tests for the toxicity model's gradients and its accuracy on unseen texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollbook.llm.recurrent import forward, init_weights
from rollbook.llm.toxicity import toxicity_score, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def with_insults(text, seed, suffixes):
    """Insert two synthetic insults, each the stem "zygr" plus a randomly chosen suffix."""
    rng, words = random.Random(seed), text.split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), "zygr" + rng.choice(suffixes))
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 2, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    gradients, d_inputs = forward(weights, inputs, mask, learning=True)[1](np.ones(2))
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        baseline = forward(weights, inputs, mask)[0].sum()
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        delta = forward(weights, inputs, mask)[0].sum() - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_detects_unseen_insult_variants_at_any_position(spark):
    clean = [generate_text(n, 10 + n % 150) for n in range(400)]
    toxic = [
        with_insults(text, n, ["a", "ot", "ish"])
        for n, text in enumerate(clean[250:300])
    ]
    rows = [
        *enumerate(clean[:250] + toxic),
        (0, clean[0]),
        (None, "no id"),
        (900, None),
    ]
    label_rows = [(n, int(n >= 250)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (900, 1),
        (0, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = train_toxicity_model(
        documents(spark, rows).withColumn("toxic", lit(1)), labels_df
    )

    long_text = generate_text(-1, 30_000)
    eval_clean = [*clean[300:], *EDGE_CASE_TEXTS, long_text, "x" * 100_000]
    eval_toxic = [
        with_insults(text, n, ["umbo", "EL!"]) for n, text in enumerate(clean[300:350])
    ]
    docs_df = documents(
        spark, enumerate([*eval_clean, *eval_toxic, long_text + " zygra"])
    )
    scored_df = docs_df.select("doc_id", toxicity_score("text", model))
    scores = [score for _, score in sorted(scored_df.collect())]
    assert 0 == min(scores) <= max(scores[: len(eval_clean)]) < 0.5
    assert 0.5 <= min(scores[len(eval_clean) :]) <= max(scores) <= 1
