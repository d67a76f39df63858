"""Score texts with a trigram language model that is compiled into a weighted backoff automaton."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log10, posexplode

from rollbook.llm.arrays import SortedHashes, segment_sums
from rollbook.llm.ngram_store import row_key, with_stored_gain
from rollbook.llm.ngrams import (
    PAIR_MASK,
    BackoffModel,
    Level,
    ModelSize,
    ResidentModel,
    count_words,
    estimate_backoff_model,
)
from rollbook.llm.steps import Columns, settle
from rollbook.llm.texts import Texts, to_list_array, make_text_udf
from rollbook.llm.vocabulary import END, RARE, WORD_BITS, WORD_MASK

_ROOT_STATE = 0
_SEGMENT_LENGTH = 32


class BackoffAutomaton:
    """A weighted automaton with one state per context and one arc per n-gram.

    If a state has no arc for a word, its backoff weight is added and a failure transition drops the
    oldest word from the context. The root is the empty context and has an arc for every word.
    """

    def __init__(self, levels: list[Level]):
        words, bigrams, trigrams = levels
        word_states = np.arange(1, 1 + len(words.keys), dtype=np.int32)
        bigram_states = (
            np.arange(len(bigrams.keys), dtype=np.int32) + word_states[-1] + 1
        )
        prefix_states = bigram_states[
            np.searchsorted(bigrams.keys, trigrams.keys & PAIR_MASK)
        ]
        suffix_states = bigram_states[
            np.searchsorted(bigrams.keys, trigrams.keys >> WORD_BITS)
        ]
        root_failures = np.full(1 + len(words.keys), _ROOT_STATE, np.int32)
        self._failures = np.append(
            root_failures, word_states[bigrams.keys >> WORD_BITS]
        )
        self._failure_weights = np.concatenate(
            [[0], words.log_backoffs, bigrams.log_backoffs], dtype=np.float32
        )

        sources = np.append(word_states[bigrams.keys & WORD_MASK], prefix_states)
        last_words = (level.keys >> WORD_BITS * n for n, level in enumerate(levels))
        labels = np.concatenate([ids.astype(np.int32) for ids in last_words])
        self._root_arcs = len(words.keys)
        self._arcs = SortedHashes(
            sources.astype(np.int64) << WORD_BITS | labels[len(words.keys) :]
        )
        self._weights = np.concatenate([level.log_probabilities for level in levels])
        self._targets = np.concatenate([word_states, bigram_states, suffix_states])
        self._targets[labels == END] = bigram_states[0]
        # Redirect arcs to skip states with no outgoing arcs and a zero backoff weight.
        is_skippable = self._failure_weights == 0
        is_skippable[sources] = False
        for _ in levels[1:]:
            arcs_to_redirect = np.flatnonzero(is_skippable[self._targets])
            self._targets[arcs_to_redirect] = self._failures[
                self._targets[arcs_to_redirect]
            ]

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state; return the next states and the words' log10 probabilities."""
        arcs, weights = words.copy(), np.zeros(len(words))
        pending = np.flatnonzero(states != _ROOT_STATE)
        states = states[pending].astype(np.int64)
        while len(pending):
            arc_indices = self._arcs.find(states << WORD_BITS | words[pending])
            is_missing = arc_indices < 0
            arcs[pending[~is_missing]] = arc_indices[~is_missing] + self._root_arcs
            pending = pending[is_missing]
            states = states[is_missing]
            weights[pending] += self._failure_weights[states]
            states = self._failures[states].astype(np.int64)
            pending = pending[states != _ROOT_STATE]
            states = states[states != _ROOT_STATE]
        return self._targets[arcs], weights + self._weights[arcs]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream of END-terminated texts.

        Traversal is vectorized across fixed-length segments. The state depends only on the last two
        tokens, so a two-token overlap gives the same result as a single sequential pass.
        """
        padded = np.pad(
            tokens, (2, -len(tokens) % _SEGMENT_LENGTH), constant_values=END
        )
        columns = sliding_window_view(padded, _SEGMENT_LENGTH + 2)[
            ::_SEGMENT_LENGTH
        ].T.copy()
        states = np.full(columns.shape[1], _ROOT_STATE)
        weights = np.empty(columns.shape)
        for position, words in enumerate(columns):
            states, weights[position] = self.step(states, words)
        return weights[2:].T.ravel()[: len(tokens)]


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram model used to build the automaton, and a DataFrame of all training word counts."""

    ngrams: BackoffModel
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame, size: ModelSize = ModelSize(resident_words=2**19)
) -> LanguageModel:
    """Train a model on the `text` column, including duplicate rows. Null text is treated as empty.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one END token is appended per text.
    With no training rows, END and an unknown word are equally likely.
    """
    word_counts = count_words(docs, Texts.folded_words)
    # Kneser-Ney's lower orders are designed for unseen n-grams and estimate pruned ones poorly.
    ngrams = estimate_backoff_model(
        docs, Texts.folded_words, word_counts, size, kneser_ney=False
    )
    return LanguageModel(ngrams, word_counts)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for each row.

    `score` is the text's log10 probability under the model, and `base_score` is the same under an
    add-one smoothed unigram model. Gains are added for stored words and n-grams that are missing
    from the automaton. Words too rare for the model are joined to their exact training counts and
    split the RARE class probability in proportion to count + 1. Null text is scored as END alone.
    Duplicate rows and rows with a null doc_id are scored normally; other columns are ignored.
    """
    vocabulary = model.ngrams.vocabulary
    resident = model.ngrams.resident
    score_udf = make_text_udf(
        lambda texts: _score_with_automaton(texts, resident.value),
        "n_tokens long, n_known long, log_counts double, walked double, rare array<long>",
    )
    udf_results = docs.select("doc_id", row_key(), score_udf("text").alias("found"))
    resident_scores = settle(udf_results.select("doc_id", "row_key", "found.*"))
    # Duplicate rows share a row_key and inflate the sums, so divide by the number of copies.
    rare_stats = (
        resident_scores.select("row_key", posexplode("rare").alias("place", "word"))
        .join(model.word_counts, "word", "left")
        .groupBy("row_key")
        .agg(
            expr("count(count) div count_if(place = 0) AS rare_known"),
            expr("sum(log10(count + 1)) / count_if(place = 0) AS rare_log_counts"),
        )
    )
    train_tokens = vocabulary.tokens
    vocab_size = len(vocabulary.words) + vocabulary.stored_words
    n_distinct = vocab_size + vocabulary.rare_words + bool(vocabulary.counts[END])
    base_log_total = log10(lit(train_tokens + n_distinct + 1))
    rare_log_total = log10(
        lit(int(vocabulary.counts[RARE]) + vocabulary.rare_words + 1)
    )
    rare_log_counts = coalesce("rare_log_counts", lit(0.0))
    base_score = col("log_counts") + rare_log_counts - col("n_tokens") * base_log_total
    scored = resident_scores.withColumn("n_rare", F.size("rare")).drop("rare")
    score = (
        col("walked") + col("gain") + rare_log_counts - col("n_rare") * rare_log_total
    )
    with_gain = with_stored_gain(
        scored, docs, model.ngrams, expr("log10(count + 1)") - rare_log_total
    )
    return with_gain.join(rare_stats, "row_key", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
    )


def _score_with_automaton(texts: Texts, resident: ResidentModel) -> Columns:
    automaton = resident.index(BackoffAutomaton)
    vocabulary = resident.vocabulary
    words = texts.folded_words()
    ids = vocabulary.ids(words)
    rare_idx = np.flatnonzero(ids == RARE)
    tokens = np.insert(ids, words.bounds[1:], END)
    bounds = words.bounds + np.arange(len(texts) + 1)
    counts = vocabulary.counts[tokens] * (tokens != RARE)
    return {
        "n_tokens": words.counts + 1,
        "n_known": segment_sums(counts > 0, bounds),
        "log_counts": segment_sums(np.log10(counts + 1), bounds),
        "walked": segment_sums(automaton.traverse(tokens), bounds),
        "rare": to_list_array(
            np.searchsorted(rare_idx, words.bounds),
            words.hashes[rare_idx].view(np.int64),
        ),
    }
