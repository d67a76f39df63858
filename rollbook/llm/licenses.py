"""Find license notices and texts in documents.

Templates are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003) in an inverted
index. When enough of a template's fingerprints match a text near the same offset (diagonal), a
banded word-level alignment verifies the match. Matching ignores case, punctuation and line breaks.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession

from rollbook.llm.arrays import (
    InvertedIndex,
    SortedHashes,
    hash_ngrams,
    segment_ids,
    runs,
)
from rollbook.llm.license_texts import Template, common_templates
from rollbook.llm.texts import Texts, Words, make_text_udf

_NGRAM_WORDS = 3
_MAX_WINNOW_WIDTH = 4
_MATCH_SCORE, _EDIT_COST = 2, 1
_MAX_TEMPLATE_BYTES = 2**25
_LICENSE_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_licenses(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.7,
) -> Column:
    """Return license matches in text order: license, coverage, and start and end byte offsets.

    Coverage is the fraction of a template's words matched by the alignment. When matches overlap,
    the highest alignment score wins, with ties broken by higher coverage and then template order.
    Null or empty text returns an empty array, and long texts are never truncated. Templates must
    have at least three words and default to `common_templates`.
    """
    index = _TemplateIndex(
        common_templates() if templates is None else templates, min_coverage
    )
    broadcast_index = SparkSession.active().sparkContext.broadcast(index)
    search_udf = make_text_udf(
        lambda texts: {"found": broadcast_index.value.search(texts)},
        "found array<struct<license string, coverage double, start long, end long>>",
    )
    return search_udf(text)["found"]


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of size `width`."""
    min_offsets = sliding_window_view(hashes, width).argmin(axis=1)
    return np.unique(min_offsets + np.arange(len(min_offsets)))


class Alignment(NamedTuple):
    """A local alignment with its score, text span and bitmask of matched template words."""

    score: int = 0
    start: int = 0
    stop: int = 0
    matched: int = 0


@lru_cache(maxsize=1024)
def align(template: tuple[int, ...], text: tuple[int, ...]) -> Alignment:
    """Return the best banded Smith-Waterman alignment.

    If the text is n words longer than the template, template word i can match text words i to i + n.
    """
    width = len(text) - len(template) + 1
    best = Alignment()
    prev_row = [Alignment()] * (width + 1)
    for row, word in enumerate(template):
        curr_row = [Alignment()] * (width + 1)
        for offset in range(width):
            edited = max(prev_row[offset], prev_row[offset + 1], curr_row[offset - 1])
            if edited.score > _EDIT_COST:
                curr_row[offset] = edited._replace(score=edited.score - _EDIT_COST)
            if text[row + offset] == word:
                score, start, _, match_mask = prev_row[offset]
                start = start if score else row + offset
                stop = row + offset + 1
                extended = Alignment(
                    score + _MATCH_SCORE, start, stop, match_mask | 1 << row
                )
                curr_row[offset], best = max(curr_row[offset], extended), max(
                    best, extended
                )
        prev_row = curr_row
    return best


class _Match(NamedTuple):
    rank: tuple[int, float, int]
    template: int
    coverage: float
    start: int
    stop: int


class _TemplateIndex:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        texts, keyword_texts = (
            Texts(
                pa.array(
                    [getattr(template, name) for template in templates], pa.string()
                )
            )
            for name in ("text", "key_words")
        )
        words = texts.plain_words()
        if not templates or words.counts.min() < _NGRAM_WORDS:
            raise ValueError(
                f"Give at least one template, and {_NGRAM_WORDS} words in each."
            )
        if len(texts.data) > _MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"One scan takes at most {_MAX_TEMPLATE_BYTES} bytes of templates."
            )
        self._names = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._vocabulary = SortedHashes(np.unique(words.hashes))
        self._templates = self._numbered(words)
        keyword_ids = self._numbered(keyword_texts.plain_words())
        self._required = [
            set(kw) & set(ids) for kw, ids in zip(keyword_ids, self._templates)
        ]
        self._bands = np.clip(words.counts // 8, 2, 32)

        fingerprints, positions = [], []
        for word_hashes in np.split(words.hashes, words.bounds[1:-1]):
            ngrams = hash_ngrams(word_hashes, _NGRAM_WORDS)
            # Use a narrower window for short notices so they retain enough fingerprints.
            positions.append(
                winnow(ngrams, min(max(len(ngrams) // 4, 1), _MAX_WINNOW_WIDTH))
            )
            fingerprints.append(ngrams[positions[-1]])
        counts = np.array([len(selected) for selected in positions])
        self._index = InvertedIndex(np.concatenate(fingerprints))
        self._owners = segment_ids(counts)
        self._places = np.concatenate(positions)
        # Require half the fingerprints expected at min_coverage if words are missing at random.
        self._needed = np.maximum(counts * min_coverage**_NGRAM_WORDS // 2, 1)

    def _numbered(self, words: Words) -> list[tuple[int, ...]]:
        ids_per_text = np.split(self._vocabulary.find(words.hashes), words.bounds[1:-1])
        return [tuple(ids.tolist()) for ids in ids_per_text]

    def search(self, texts: Texts) -> pa.Array:
        """Return the non-overlapping license matches for each text, ordered by start offset."""
        words = texts.plain_words()
        covered = np.zeros(len(words.starts), bool)
        results = [[] for _ in range(len(texts))]
        for match in sorted(self._matches(words)):
            if not covered[match.start : match.stop].any():
                covered[match.start : match.stop] = True
                row = np.searchsorted(words.bounds, match.start, "right") - 1
                span = (
                    words.starts[match.start],
                    words.ends[match.stop - 1],
                ) - texts.starts[row]
                results[row].append(
                    (self._names[match.template], match.coverage, *span)
                )
        return pa.array(
            [sorted(row, key=lambda m: m[2]) for row in results],
            pa.list_(_LICENSE_MATCH_TYPE),
        )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return (text index, template index, diagonal) where enough fingerprint hits cluster."""
        hashes, offsets, text = words.grams(_NGRAM_WORDS)
        ngram, entry = self._index.matches(hashes)
        hits = np.stack(
            [text[ngram], self._owners[entry], offsets[ngram] - self._places[entry]]
        )
        text, template, diagonal = hits = hits[:, np.lexsort(hits[::-1])]
        cluster_ids = np.cumsum(np.diff(diagonal, prepend=0) > self._bands[template])
        starts, sizes = runs(text, template, cluster_ids)
        has_enough_hits = sizes >= self._needed[template[starts]]
        return zip(*hits[:, (starts + sizes // 2)[has_enough_hits]].tolist())

    def _matches(self, words: Words) -> Iterator[_Match]:
        word_ids = self._vocabulary.find(words.hashes)
        for text, template, diagonal in self._candidates(words):
            template_words, band = self._templates[template], int(self._bands[template])
            low = diagonal - band
            high = diagonal + len(template_words) + band
            start = max(low, words.bounds[text])
            stop = min(high, words.bounds[text + 1])
            window = (
                [-1] * (start - low)
                + word_ids[start:stop].tolist()
                + [-1] * (high - stop)
            )
            if not self._required[template].issubset(window):
                continue
            # Mask words absent from the template so identical notices hit the alignment cache.
            word_set = set(template_words)
            best = align(
                template_words,
                tuple(word if word in word_set else -1 for word in window),
            )
            matched = [
                word for i, word in enumerate(template_words) if best.matched >> i & 1
            ]
            coverage = len(matched) / len(template_words)
            if coverage >= self._min_coverage and self._required[template].issubset(
                matched
            ):
                rank = -best.score, -coverage, template
                yield _Match(
                    rank, template, coverage, low + best.start, low + best.stop
                )
