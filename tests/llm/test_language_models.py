"""Tests for both n-gram models, checked against a dict-based recursive backoff reference model."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from rollbook.llm.lm_scoring import score_texts, train_language_model
from rollbook.llm.ngrams import ModelSize
from rollbook.llm.quality import (
    QualityRules,
    evaluate_corpus,
    evaluate_quality,
    train_perplexity_model,
)
from rollbook.workspace import get_shared_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of

START = "start mark"
END = "end mark"
RARE = "rare word"


class ReferenceModel:
    def __init__(self, tokenized_texts, min_count, kneser_ney):
        self.words = Counter(word for words in tokenized_texts for word in words)
        self.known = {word for word, count in self.words.items() if count >= min_count}
        raw_counts = Counter(
            ngram for words in tokenized_texts for ngram in self.trigrams(words)
        )
        counts, self.shares = raw_counts, defaultdict(dict)
        for order in (3, 2, 1):
            context_totals = Counter()
            discounts = self.discounts(counts)
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
            suffix_counts = Counter()
            continuation_counts = Counter(ngram[1:] for ngram in counts)
            for ngram, count in counts.items():
                suffix_counts[ngram[1:]] += raw_counts[ngram]
                if raw_counts[ngram] >= min_count or order == 1:
                    prob = (count - discounts[min(count, 3) - 1]) / context_totals[
                        ngram[:-1]
                    ]
                    self.shares[ngram[:-1]][ngram[-1]] = prob
            raw_counts, counts = suffix_counts, (
                continuation_counts if kneser_ney else suffix_counts
            )
        self.backoff = cache(self.backoff)

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return estimates
        return 0.5, 1, 1.5

    def trigrams(self, words):
        tokens = [
            START,
            START,
            *(word if word in self.known else RARE for word in words),
            END,
        ]
        return zip(tokens, tokens[1:], tokens[2:])

    def backoff(self, context):
        leftover_mass = 1 - sum(self.shares[context].values())
        if not context:
            return leftover_mass / (len(self.known) + 2)
        return leftover_mass / (
            1 - sum(self.chance(context[1:], word) for word in self.shares[context])
        )

    def chance(self, context, word):
        discounted_prob = self.shares[context].get(word, 0)
        if not context:
            return discounted_prob + self.backoff(())
        return discounted_prob or self.backoff(context) * self.chance(context[1:], word)

    def score(self, words):
        return sum(
            log10(self.chance(ngram[:2], ngram[2])) for ngram in self.trigrams(words)
        )


def generate_markov_text(seed, num_words, vocab_size=60):
    """Generate text from a Markov chain in which each word has only a few likely successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(num_words):
        state = (state * 7 + int(rng.expovariate(0.6)) + 1) % vocab_size
        words.append(
            f"{'Ww'[state % 2]}{state}"
            if rng.random() < 0.98
            else generate_text(seed, 1)
        )
    return " ".join(words)


@pytest.mark.parametrize(
    ("min_count", "resident"), [(1, 2**21), (3, 2**21), (1, 300), (3, 0)]
)
def test_automaton_scores_match_backoff_formula(spark, min_count, resident):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(n, n % 70) for n in range(150)),
    ]
    rows = [
        *enumerate(
            [*train_texts, generate_markov_text(-1, 3000), generate_text(1, 50)]
        ),
        (None, "w1 new"),
    ]
    rows += [(-1, generate_text(7, 1)), (-2, generate_markov_text(-2, 40))] * 2
    size = ModelSize(
        resident_ngrams=resident, min_word_count=min_count, min_ngram_count=min_count
    )
    model = train_language_model(documents(spark, enumerate(train_texts)), size)
    actual = score_texts(
        documents(spark, rows).withColumn("score", lit("clash")), model
    ).collect()

    reference = ReferenceModel(
        [words_of(text, fold=True) for text in train_texts], min_count, False
    )
    counts = reference.words + Counter({END: len(train_texts)})
    texts = dict(rows)
    oov_total = (
        sum(n + 1 for word, n in reference.words.items() if word not in reference.known)
        + 1
    )
    for context in [(START, START), ("w1", "w8"), ("w2", RARE)]:
        assert sum(
            reference.chance(context, w) for w in {*reference.known, END, RARE}
        ) == pytest.approx(1)
    assert len(actual) == len(rows)
    for row in actual:
        words = words_of(texts[row.doc_id], fold=True)
        token_counts = [counts[token] for token in [*words, END]]
        unigram_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        oov_score = sum(
            log10((counts[w] + 1) / oov_total)
            for w in words
            if w not in reference.known
        )
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-12)
        assert row.score == pytest.approx(reference.score(words) + oov_score, rel=1e-5)


def test_rows_with_duplicate_or_null_ids_look_up_ngrams_independently(spark):
    texts = [generate_markov_text(n, 10 + n) for n in range(60)]
    unique_id_docs = documents(spark, enumerate(texts))
    model = train_language_model(unique_id_docs, ModelSize(resident_ngrams=20))
    expected = {
        row.n_tokens: row.score for row in score_texts(unique_id_docs, model).collect()
    }
    rows = [(0, texts[0]), *zip([None, 7] * 30, texts[:30] * 2)]
    actual = score_texts(documents(spark, rows), model).collect()
    assert (
        sum(len(level.keys) for level in model.ngrams.resident.value.levels[1:]) <= 21
    )
    assert len(actual) == len(rows)
    assert all(row.score == pytest.approx(expected[row.n_tokens]) for row in actual)
    assert score_texts(documents(spark, []), model).isEmpty()


def test_small_vocabulary_keeps_exact_counts_and_beats_unigrams_on_held_out_text(spark):
    train_texts = [generate_markov_text(n, 80) for n in range(200)]
    model = train_language_model(
        documents(spark, enumerate(train_texts)), ModelSize(50, 300)
    )
    row = score_texts(
        documents(spark, [(1, generate_markov_text(999, 500))]), model
    ).first()
    train_vocab = {word for text in train_texts for word in words_of(text, fold=True)}
    assert len(model.ngrams.vocabulary.words) <= 50
    assert row.n_known == 1 + sum(
        word in train_vocab
        for word in words_of(generate_markov_text(999, 500), fold=True)
    )
    assert row.score > 0.8 * row.base_score


@pytest.mark.parametrize(
    "sizes", [(0, 2**21, 2, 2), (25, 2**21, 2, 2), (40, 100, 1, 1)]
)
def test_scores_are_independent_of_in_memory_vocabulary_size(spark, sizes):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(n, n % 70) for n in range(150)),
    ]
    rows = [
        *enumerate([*train_texts, generate_markov_text(-1, 3000), generate_text(1, 50)])
    ]
    rows += [
        (None, generate_markov_text(-3, 30)),
        (-2, generate_markov_text(-2, 40)),
    ] * 2
    model = train_language_model(
        documents(spark, enumerate(train_texts)), ModelSize(*sizes)
    )
    actual = score_texts(documents(spark, rows), model).collect()

    reference = ReferenceModel(
        [words_of(text, fold=True) for text in train_texts], sizes[-1], False
    )
    counts = reference.words + Counter({END: len(train_texts)})
    texts = dict(rows)
    oov_total = (
        sum(n + 1 for word, n in reference.words.items() if word not in reference.known)
        + 1
    )
    assert len(model.ngrams.vocabulary.words) <= sizes[0] < len(reference.known)
    assert len(actual) == len(rows)
    for row in actual:
        words = words_of(texts[row.doc_id], fold=True)
        token_counts = [counts[token] for token in [*words, END]]
        unigram_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        oov_score = sum(
            log10((counts[w] + 1) / oov_total)
            for w in words
            if w not in reference.known
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-12)
        assert row.score == pytest.approx(reference.score(words) + oov_score, rel=1e-5)


@pytest.mark.parametrize(
    "sizes", [(0, 2**21, 2, 2), (60, 50, 2, 2), (250, 2**21, 2, 32)]
)
def test_quality_filter_is_independent_of_in_memory_vocabulary_size(spark, sizes):
    texts = [
        *(generate_markov_text(n, 40, 300) for n in range(200)),
        *(generate_text(n, 40) for n in range(40)),
    ]
    # Synthetic gibberish.
    gibberish = " ".join(f"junk{n}" for n in range(40))
    lang = when(col("doc_id") < 205, "narrow")
    docs = documents(
        spark, enumerate([gibberish, *texts, *EDGE_CASE_TEXTS])
    ).withColumn("lang", lang)
    actual, expected = (
        sorted(evaluate_quality(docs, train_perplexity_model(docs, size)).collect())
        for size in (ModelSize(*sizes), ModelSize(2**18, 2**21, *sizes[2:]))
    )
    assert {row.kept for row in expected if not row.base_failed} == {True, False}
    for row, expected_row in zip(actual, expected, strict=True):
        assert row.perplexity == pytest.approx(expected_row.perplexity, rel=1e-5)
        assert row.kept == expected_row.kept


@pytest.mark.parametrize("resident", [2**21, 200])
def test_perplexity_matches_kneser_ney_with_per_language_thresholds(spark, resident):
    markov_texts = [generate_markov_text(n, 40, 300) for n in range(300)]
    random_texts = [generate_text(n, 40) for n in range(60)]
    boilerplate = " ".join(f"form{n}" for n in range(200))
    texts = [
        *markov_texts,
        *random_texts,
        generate_text(999, 41),
        *[boilerplate] * 9,
        *EDGE_CASE_TEXTS,
    ]
    lang = when(~col("doc_id").between(300, 359), "narrow")
    docs = documents(spark, enumerate(texts)).withColumns(
        {"lang": lang, "kept": lit("clash")}
    )
    model = train_perplexity_model(docs, ModelSize(resident_ngrams=resident))
    actual = sorted(
        evaluate_quality(docs, model, QualityRules(spreads_below=4)).collect()
    )

    reference = ReferenceModel([words_of(text) for text in texts], 2, True)
    for row, words in zip(actual, map(words_of, texts), strict=True):
        oov_count = sum(word not in reference.known for word in words)
        score = reference.score(words) - oov_count * log10(
            len(reference.words) - len(reference.known) + 1
        )
        assert log10(row.perplexity) == pytest.approx(
            -score / (len(words) + 1), rel=1e-4
        )
    for lang in ("narrow", None):
        lang_rows = [row for row in actual if row.lang == lang and not row.base_failed]
        q1, median, q3 = np.percentile(
            [log10(row.perplexity) for row in lang_rows], [25, 50, 75]
        )
        bounds = 10 ** (median + np.array([-4, 3]) * max(q3 - q1, 0.15))
        assert all(row[-2:] == pytest.approx(bounds, rel=0.02) for row in lang_rows)
        assert all(
            row.kept == (row[-2] <= row.perplexity <= row[-1]) for row in lang_rows
        )
        assert np.mean([row.kept for row in lang_rows]) > 0.9
    gibberish_row, boilerplate_row = actual[360:362]
    assert not any(
        (
            gibberish_row.kept,
            gibberish_row.base_failed,
            boilerplate_row.kept,
            boilerplate_row.base_failed,
        )
    )
    assert gibberish_row.perplexity > gibberish_row.max_perplexity
    assert boilerplate_row.perplexity < boilerplate_row.min_perplexity


def test_perplexity_model_learns_word_order_of_phrase_seen_twice(spark):
    phrase = [f"form{n}" for n in range(20)]
    texts = [*(generate_markov_text(n, 40) for n in range(50)), *[" ".join(phrase)] * 2]
    model = train_perplexity_model(documents(spark, enumerate(texts)))
    docs = documents(spark, enumerate(map(" ".join, (phrase, phrase[::-1]))))
    forward, backward = sorted(
        evaluate_quality(docs.withColumn("lang", lit("en")), model).collect()
    )
    assert 10 * forward.perplexity < backward.perplexity


def test_evaluate_corpus_scores_texts_out_of_fold(spark):
    # Synthetic gibberish and boilerplate.
    gibberish = " ".join(
        random.Random(0).sample(words_of(generate_markov_text(-1, 200, 300)), 200)
    )
    boilerplate = " ".join(f"form{n}" for n in range(200))
    normal_texts = [generate_markov_text(n, 150, 300) for n in range(400)]
    texts = [
        *[gibberish] * 40,
        *(f"{boilerplate} {n}" for n in range(20)),
        *normal_texts,
        *normal_texts[:9],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts)).withColumn("lang", lit("en"))
    actual = sorted(
        evaluate_corpus(docs, rules=QualityRules(spreads_below=4)).collect()
    )

    folds = dict(docs.select("text", pmod(xxhash64("text"), lit(2))).collect())
    models = [
        ReferenceModel([words_of(t) for t in texts if folds[t] != n], 2, True)
        for n in (0, 1)
    ]
    for row, text in zip(actual, texts, strict=True):
        reference, words = models[folds[text]], words_of(text)
        oov_count = sum(word not in reference.known for word in words)
        score = reference.score(words) - oov_count * log10(
            len(reference.words) - len(reference.known) + 1
        )
        assert log10(row.perplexity) == pytest.approx(
            -score / (len(words) + 1), rel=1e-4
        )
    assert all(row.perplexity > row.max_perplexity for row in actual[:40])
    assert all(row.perplexity < row.min_perplexity for row in actual[40:60])
    assert np.mean([row.kept for row in actual[60:] if not row.base_failed]) > 0.9


def test_models_handle_empty_training_data(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("en"))
    assert evaluate_quality(empty_df, train_perplexity_model(empty_df)).isEmpty()
    row = score_texts(
        documents(spark, [(1, "two words")]), train_language_model(empty_df)
    ).first()
    assert row[1:] == (3, 0, 0, 0, pytest.approx(3 * log10(0.5)))


def test_scoring_cleans_up_intermediate_counts_and_excerpts(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "notes.txt").write_text("someone else's")
    docs = documents(session, enumerate(generate_markov_text(n, 40) for n in range(60)))
    model = train_language_model(docs, ModelSize(20, 20))
    assert len(score_texts(docs, model).collect()) == 60
    remaining_columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert (
        "log_backoff" in remaining_columns
        and not {"seen", "ids", "found"} & remaining_columns
    )
    tables = (pq.read_table(file).to_pydict() for file in tmp_path.rglob("*.parquet"))
    output_names = {name for table in tables for name in table.get("pile", ())}
    assert output_names == {"resident", "in texts", "in excerpts"}
    assert (tmp_path / "notes.txt").exists()
