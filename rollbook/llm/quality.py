"""Filter documents by count-based heuristics and perplexity under a model trained on the corpus.

Gibberish has much higher perplexity than typical text in its language, and templated text much
lower. The model is a modified Kneser-Ney trigram model stored in sorted arrays of n-gram hashes.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log10,
    percentile,
    pmod,
    xxhash64,
)

from rollbook.llm.arrays import (
    SortedHashes,
    mix,
    segment_ids,
    runs,
    segment_sums,
    hash_spans,
)
from rollbook.llm.ngram_store import row_key, with_stored_gain
from rollbook.llm.ngrams import (
    BackoffModel,
    Level,
    ModelSize,
    ResidentModel,
    count_words,
    estimate_backoff_model,
)
from rollbook.llm.steps import Columns, interim_steps, settle
from rollbook.llm.texts import Texts, Words, make_text_udf
from rollbook.llm.vocabulary import RARE, START, WORD_BITS, Vocabulary
from rollbook.operators.keys import null_safe_join

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_REPEAT_WIDTH = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Each language's log perplexity bounds are `spreads_above` interquartile ranges (IQRs) above its
    median and `spreads_below` IQRs below it. The IQR is floored at `least_spread` so that small
    deviations do not cause rejections in a language with very low variance.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spreads_above: float = 3.0
    spreads_below: float = 8.0
    least_spread: float = 0.15


class HashedNgrams:
    """Hash index over the resident (broadcast) n-grams of a backoff model."""

    def __init__(self, levels: list[Level]):
        self._bigrams, self._trigrams = (
            SortedHashes(level.keys) for level in levels[1:]
        )
        # Append a sentinel entry for lookup misses.
        self._probabilities = [
            np.pad(level.log_probabilities, (0, 1)) for level in levels
        ]
        self._backoffs = [np.pad(level.log_backoffs, (0, 1)) for level in levels]

    def log_perplexities(self, words: Words, vocabulary: Vocabulary) -> np.ndarray:
        """Return the negative mean log10 probability of each text's words and end token."""
        ids, offsets = vocabulary.framed_ids(words)
        keys = ids[1:] << WORD_BITS | ids[:-1]
        bigram_idx = self._bigrams.find(keys)
        backoff_scores = self._backoffs[0][ids[:-1]] + self._probabilities[0][ids[1:]]
        scores = np.where(
            bigram_idx < 0, backoff_scores, self._probabilities[1][bigram_idx]
        )[1:]
        scores += self._backoffs[1][bigram_idx[:-1]]
        candidates = np.flatnonzero((bigram_idx[1:] >= 0) & (bigram_idx[:-1] >= 0))
        trigram_idx = self._trigrams.find(
            keys[candidates + 1] << WORD_BITS | ids[candidates]
        )
        scores[candidates[trigram_idx >= 0]] = self._probabilities[2][
            trigram_idx[trigram_idx >= 0]
        ]
        scores[ids[2:] == RARE] -= np.log10(vocabulary.rare_words + 1)
        scores[ids[2:] == START] = 0
        return -segment_sums(np.pad(scores, (2, 0)), offsets) / (words.counts + 1)


def evaluate_corpus(
    docs: DataFrame,
    size: ModelSize = ModelSize(),
    rules: QualityRules = QualityRules(),
    num_folds: int = 2,
) -> DataFrame:
    """Run `evaluate_quality` on every row using an out-of-fold model.

    Each fold is scored by a model trained on the other folds and has its own perplexity bounds.
    Folds are assigned by text hash, so exact duplicates cannot leak into training, while variants
    of a template still spread across folds. Each text is used for training `num_folds - 1` times.
    """
    if num_folds < 2:
        raise ValueError(
            "It takes at least two folds to leave a text out of its model."
        )
    fold_col = pmod(xxhash64("text"), lit(num_folds))
    fold_results = []
    for fold in range(num_folds):
        with interim_steps(docs.sparkSession) as retain:
            model = train_perplexity_model(docs.filter(fold_col != fold), size)
            fold_results.append(
                retain(evaluate_quality(docs.filter(fold_col == fold), model, rules))
            )
    return reduce(DataFrame.union, fold_results)


def train_perplexity_model(
    docs: DataFrame, size: ModelSize = ModelSize()
) -> BackoffModel:
    """Train a Kneser-Ney model on `text`. All words below `min_word_count` are equally likely.

    The model memorizes texts seen twice in training; use `evaluate_corpus` to avoid that leakage.
    """
    return estimate_backoff_model(
        docs, Texts.words, count_words(docs, Texts.words), size, kneser_ney=True
    )


def evaluate_quality(
    docs: DataFrame, model: BackoffModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and apply `rules` to each (doc_id, text, lang) row.

    Words are split on ASCII whitespace. Returns doc_id, n_words, word_chars (code points in words),
    n_symbols (count of `#*$%&|<>`), n_dup_lines (non-blank lines that duplicate an earlier line),
    n_repeat_words (words covered by 5-grams repeated in the text), base_failed (too short or too
    repetitive), kept, lang, perplexity, min_perplexity and max_perplexity.

    Perplexity bounds are computed per language from rows that pass the base rules, and are null if
    none do. A null lang forms its own group, and null text has no words. Duplicate rows and rows
    with a null doc_id are processed normally; other columns are ignored.
    """
    resident_bc = model.resident
    metrics_udf = make_text_udf(
        lambda texts: _compute_text_metrics(texts, resident_bc.value),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "surprise double",
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = settle(
        docs.select(
            "doc_id", "lang", row_key(), metrics_udf("text").alias("found")
        ).selectExpr(
            "doc_id", "found.*", "lang", "row_key", "found.n_words + 1 AS n_tokens"
        )
    )
    rare_log_prob = -log10(lit(model.vocabulary.rare_words + 1))
    scored_docs = settle(
        with_stored_gain(metrics, docs, model, rare_log_prob)
        .withColumn("surprise", expr("surprise - gain / n_tokens"))
        .drop("row_key", "n_tokens", "gain")
        .withColumn("base_failed", too_short | too_repetitive)
    )
    # Round to a few thousand distinct values to bound the exact percentile's aggregation state.
    quartiles = percentile(F.round("surprise", 3), [0.25, 0.5, 0.75])
    iqr = greatest(quartiles[2] - quartiles[0], lit(rules.least_spread))
    bounds_by_lang = (
        scored_docs.filter("NOT base_failed")
        .groupBy("lang")
        .agg(
            (quartiles[1] - rules.spreads_below * iqr).alias("lowest"),
            (quartiles[1] + rules.spreads_above * iqr).alias("highest"),
        )
    )
    return null_safe_join(
        scored_docs, settle(bounds_by_lang), ["lang"], "left"
    ).selectExpr(
        *scored_docs.drop("surprise", "lang").columns,
        "NOT base_failed AND surprise BETWEEN lowest AND highest AS kept",
        "lang",
        "pow(10, surprise) AS perplexity",
        "pow(10, lowest) AS min_perplexity",
        "pow(10, highest) AS max_perplexity",
    )


def _compute_text_metrics(texts: Texts, model: ResidentModel) -> Columns:
    words = texts.words()
    symbol_positions = np.flatnonzero(
        np.frombuffer(texts.raw.translate(_IS_SYMBOL), bool)
    )
    num_continuation_bytes = np.diff(
        texts.bounds_among(np.flatnonzero(~texts.character_starts()))
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.bounds)
        - num_continuation_bytes,
        "n_symbols": np.diff(texts.bounds_among(symbol_positions)),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words),
        "surprise": model.index(HashedNgrams).log_perplexities(words, model.vocabulary),
    }


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    nonblank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, newlines)))
    starts = newlines[nonblank_idx] + 1
    line_counts = np.diff(texts.bounds_among(starts))
    hashes = hash_spans(texts.data, starts, newlines[nonblank_idx + 1] - starts)
    text_idx = segment_ids(line_counts)
    distinct_idx, _ = runs(text_idx, hashes[np.lexsort((hashes, text_idx))])
    return line_counts - np.bincount(text_idx[distinct_idx], minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, starts, text_idx = words.grams(_REPEAT_WIDTH)
    hashes += mix(np.arange(len(words.counts)))[text_idx]
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    duplicate_starts = starts[
        SortedHashes(duplicates[runs(duplicates)[0]]).find(hashes) >= 0
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[duplicate_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return segment_sums(is_repeated, words.bounds)
