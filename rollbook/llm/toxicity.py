"""Score texts for toxicity with a recurrent network over word and character n-gram embeddings.

Each text is split into overlapping windows of words. The network assigns each window a non-negative
score, and the top-k window scores are summed to score the text. This keeps a short insult in a long
text from being averaged out, while still letting several borderline words add up.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from rollbook.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    mix,
    segment_ids,
    concat_ranges,
    runs,
    hash_spans,
)
from rollbook.llm.recurrent import Adam, forward, init_weights, sigmoid
from rollbook.llm.texts import Texts, row_slices, make_text_udf

# The embedding table starts with hash buckets for the n-grams of a space-padded word: its 4-byte
# n-grams and a few longer prefixes. Next comes one out-of-vocabulary row, then the vocabulary.
_NGRAM_BUCKETS = 2**19
_NGRAM_BYTES = 4
_SHORTEST_BEGINNING, _BEGINNINGS = 6, 4
_SLICE_BYTES = 2**21
_WINDOWS_PER_MATMUL = 512
_TEXTS_PER_LABEL_AND_STEP = 16
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.005
_TOP_K_WINDOWS = 4
# Baseline log odds for a text with no evidence of toxicity.
_NON_TOXIC_LOGIT = -4.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters and training sample limits.

    The sample has at most `texts_per_label` texts per label, each at most `longest_text` bytes.
    """

    texts_per_label: int = 3000
    longest_text: int = 16_384
    vocabulary: int = 100_000
    embedding: int = 8
    hidden: int = 12
    window: int = 32
    stride: int = 24
    steps: int = 150
    seed: int = 0


class ToxicityModel:
    """A recurrent toxicity classifier with word and character n-gram embeddings."""

    def __init__(self, vocabulary: np.ndarray, settings: ToxicitySettings):
        self.settings = settings
        self.vocabulary = SortedHashes(vocabulary)
        num_embeddings = _NGRAM_BUCKETS + 1 + len(vocabulary)
        self.embeddings = np.zeros((num_embeddings, settings.embedding), np.float32)
        rng = np.random.default_rng(settings.seed)
        self.weights = init_weights(2 * settings.embedding, settings.hidden, rng)

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        windows = _Windows(texts, self)
        top_windows, logits = windows.worst()
        return _pool_window_logits(logits, windows.text[top_windows], len(texts))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1, evaluating all windows regardless of text length.

    The score depends only on the text, and is 0 if the text is null or has no words.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: {"score": broadcast_model.value.scores(texts)},
        "score double",
        _SLICE_BYTES,
    )
    return score_udf(text)["score"]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a bounded sample of the documents that `labels` marks as `toxic` (1) or not (0).

    Sampling depends only on the IDs and the seed. Null IDs, labels and texts are dropped. Rows are
    deduplicated by doc_id, taking the maximum label and the maximum text. If there is no training
    data, the model classifies nothing as toxic.
    """
    sample = _sample_training_data(docs, labels, settings)
    texts = sample["text"].combine_chunks()
    targets = sample["toxic"].to_numpy()
    model = ToxicityModel(_common_words(texts, settings.vocabulary), settings)
    if len(texts):
        model.embeddings[:, 0] = 4 * _estimate_trigger_probabilities(
            texts, targets, model
        )
        _fit(model, texts, targets)
    return model


class _Windows:
    """Sliding windows over a batch of texts, with one embedding vector per distinct word."""

    def __init__(self, texts: Texts, model: ToxicityModel):
        self._model = model
        self._words = texts.plain_words()
        words = self._words
        window_size = model.settings.window
        stride = model.settings.stride
        encoded = pa.array(words.hashes).dictionary_encode()
        self._tokens = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[self._tokens] = np.arange(len(self._tokens))
        self._word_rows = (
            model.vocabulary.find(words.hashes[unique_idx]) + _NGRAM_BUCKETS + 1
        )
        self._gram_rows, self._gram_counts = _char_ngram_ids(
            words.data, words.starts[unique_idx] - 1, words.lengths[unique_idx] + 2
        )
        self._gram_starts = lengths_to_offsets(self._gram_counts)[:-1]

        # Shift the last window back to align it with the end of the text.
        max_offsets = np.maximum(words.counts - window_size, 0)
        window_counts = (words.counts > 0) + -(-max_offsets // stride)
        self.text = segment_ids(window_counts)
        offsets = np.minimum(
            concat_ranges(0, window_counts) * stride, max_offsets[self.text]
        )
        self._starts = words.bounds[self.text] + offsets
        self._vectors = None

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, embedding row) pairs as two parallel arrays."""
        text_keys = segment_ids(self._words.counts) << 32
        counts = self._gram_counts[self._tokens]
        ngram_pairs = np.repeat(text_keys, counts) | self._grams_of(self._tokens)
        pairs = np.sort(
            np.append(ngram_pairs, text_keys | self._word_rows[self._tokens])
        )
        return np.divmod(pairs[runs(pairs)[0]], 2**32)

    def worst(self) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows and return the indices and logits of the top k for each text."""
        logits = np.empty(len(self.text), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_MATMUL):
            batch = slice(start, start + _WINDOWS_PER_MATMUL)
            _, inputs, mask = self._inputs(batch)
            logits[batch], _ = forward(self._model.weights, inputs, mask)
        starts, counts = runs(self.text)
        top_windows = np.lexsort((-logits, self.text))[
            concat_ranges(starts, counts.clip(max=_TOP_K_WINDOWS))
        ]
        return top_windows, logits[top_windows]

    def learn(self, targets: np.ndarray, optimizer: Adam, pace: float) -> None:
        """Take one gradient descent step on the log loss, scaling the learning rates by `pace`."""
        top_windows, _ = self.worst()
        tokens, inputs, mask = self._inputs(top_windows)
        logits, backward = forward(self._model.weights, inputs, mask, learning=True)
        errors = (
            _pool_window_logits(logits, self.text[top_windows], len(targets)) - targets
        ) / len(targets)
        d_logits = errors[self.text[top_windows]].astype(np.float32) * sigmoid(logits)
        gradients, d_inputs = backward(d_logits)
        optimizer.step(gradients, pace * _NETWORK_RATE)
        valid_tokens = tokens[tokens >= 0]
        counts = self._gram_counts[tokens[tokens >= 0]]
        d_words, d_ngrams = np.hsplit(pace * _EMBEDDING_RATE * d_inputs[tokens >= 0], 2)
        d_ngrams = np.repeat(
            d_ngrams / np.sqrt(counts, dtype=np.float32)[:, None], counts, axis=0
        )
        np.subtract.at(self._model.embeddings, self._word_rows[valid_tokens], d_words)
        np.subtract.at(self._model.embeddings, self._grams_of(valid_tokens), d_ngrams)

    def _grams_of(self, tokens: np.ndarray) -> np.ndarray:
        return self._gram_rows[
            concat_ranges(self._gram_starts[tokens], self._gram_counts[tokens])
        ]

    def _inputs(
        self, windows: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows' bidirectional tokens, embeddings and mask of non-padding steps."""
        if self._vectors is None:
            embeddings = self._model.embeddings
            ngram_vectors = np.add.reduceat(
                embeddings.take(self._gram_rows, axis=0), self._gram_starts
            )
            ngram_vectors /= np.sqrt(self._gram_counts, dtype=np.float32)[:, None]
            vectors = np.hstack(
                [embeddings.take(self._word_rows, axis=0), ngram_vectors]
            )
            self._vectors = np.pad(vectors, ((0, 1), (0, 0)))
        steps = np.arange(self._model.settings.window)[:, None]
        mask = steps < self._words.counts[self.text[windows]]
        tokens = np.where(
            mask, self._tokens.take(self._starts[windows] + steps, mode="clip"), -1
        )
        tokens = np.stack([tokens, tokens[::-1]], axis=1)
        return tokens, self._vectors.take(tokens, axis=0), mask


def _pool_window_logits(
    logits: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Pool the top-k window logits into one toxicity probability per text."""
    evidence = np.bincount(text_ids, np.logaddexp(0, logits), num_texts)
    return sigmoid(_NON_TOXIC_LOGIT + evidence) * (
        np.bincount(text_ids, minlength=num_texts) > 0
    )


def _char_ngram_ids(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding rows of each byte span's n-grams, and the n-gram count per span."""
    sliding_counts = np.maximum(lengths - _NGRAM_BYTES + 1, 1)
    counts = sliding_counts + np.clip(lengths - _SHORTEST_BEGINNING, 0, _BEGINNINGS)
    span_ids = segment_ids(counts)
    positions = concat_ranges(0, counts)
    prefix_idx = positions - sliding_counts[span_ids]
    widths = np.where(prefix_idx < 0, _NGRAM_BYTES, _SHORTEST_BEGINNING + prefix_idx)
    hashes = hash_spans(
        data,
        starts[span_ids] + positions * (prefix_idx < 0),
        widths.clip(max=lengths[span_ids]),
    )
    return mix(hashes).view(np.int64) & (_NGRAM_BUCKETS - 1), counts


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    doc_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    negatives, positives = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64(lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.texts_per_label)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .filter(octet_length("text") <= settings.longest_text)
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )


def _common_words(texts: pa.Array, limit: int) -> np.ndarray:
    hashes = [Texts(texts[rows]).plain_words().hashes for rows in row_slices(texts)]
    words, counts = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True
    )
    return words[
        np.argsort(-counts, stable=True)[: min(limit, np.count_nonzero(counts > 1))]
    ]


def _estimate_trigger_probabilities(
    texts: pa.Array, targets: np.ndarray, model: ToxicityModel
) -> np.ndarray:
    """Estimate the probability that each word or n-gram alone makes a text toxic.

    Used to initialize the embeddings. With one label for hundreds of words, gradient descent tends
    to memorize rare words instead of finding the few predictive ones. Fitting a noisy-OR model by
    expectation maximization lets the predictive features explain away the rest.
    """
    num_features = len(model.embeddings)
    doc_freq = np.zeros(num_features)
    text_parts = []
    feature_parts = []
    for rows in row_slices(texts):
        text_ids, feature_ids = _Windows(Texts(texts[rows]), model).features()
        doc_freq += np.bincount(feature_ids, minlength=num_features)
        is_positive = targets[rows][text_ids] == 1
        text_parts.append((text_ids[is_positive] + rows.start).astype(np.int32))
        feature_parts.append(feature_ids[is_positive].astype(np.int32))
    text_ids = np.concatenate(text_parts)
    feature_ids = np.concatenate(feature_parts)
    toxic_doc_freq = np.bincount(feature_ids, minlength=num_features)
    is_candidate = (toxic_doc_freq > 1) & (
        toxic_doc_freq >= doc_freq * np.sqrt(targets.mean())
    )
    text_ids = text_ids[is_candidate[feature_ids]]
    feature_ids = (np.cumsum(is_candidate) - 1)[feature_ids[is_candidate[feature_ids]]]

    # A pseudocount of two non-toxic texts per feature favors features with more support.
    probs = np.full(np.count_nonzero(is_candidate), 0.01)
    support = doc_freq[is_candidate] + 2
    for _ in range(200):
        text_probs = 1 - 0.999 * np.exp(
            np.bincount(text_ids, np.log1p(-probs)[feature_ids])
        )
        probs *= (
            np.bincount(feature_ids, 1 / text_probs[text_ids], len(probs)) / support
        )
    all_probs = np.zeros(num_features)
    all_probs[is_candidate] = probs
    return all_probs


def _fit(model: ToxicityModel, texts: pa.Array, targets: np.ndarray) -> None:
    rng = np.random.default_rng(model.settings.seed)
    optimizer = Adam(model.weights)
    class_rows = [
        np.flatnonzero(targets == label) for label in (0, 1) if label in targets
    ]
    for step in range(model.settings.steps):
        batch = np.concatenate(
            [rng.choice(rows, _TEXTS_PER_LABEL_AND_STEP) for rows in class_rows]
        )
        windows = _Windows(Texts(texts.take(batch)), model)
        if len(windows.text):
            windows.learn(
                targets[batch], optimizer, pace=1 - step / model.settings.steps
            )
