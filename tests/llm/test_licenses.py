"""Tests for license detection in text."""

import random
from functools import cache

import numpy as np
import pytest

from rollbook.llm.license_texts import Template, common_templates
from rollbook.llm.licenses import align, find_licenses, winnow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def scan(spark, texts, **options):
    docs = documents(spark, enumerate(texts))
    matches_df = docs.select("doc_id", find_licenses("text", **options))
    return [row[1] for row in sorted(matches_df.collect())]


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(0, 2**63, 1000), 4)
    assert (
        np.diff(positions, prepend=-1, append=1000).max() <= 4 and len(positions) < 450
    )


@pytest.mark.parametrize("seed", range(5))
def test_wide_band_alignment_matches_full_smith_waterman(seed):
    rng = random.Random(seed)
    template, text = (tuple(rng.choices(range(4), k=size)) for size in (14, 18))

    @cache
    def score_cell(i, j):
        if not i or not j:
            return 0
        diagonal = score_cell(i - 1, j - 1) + (
            2 if template[i - 1] == text[j - 1] else -1
        )
        return max(0, diagonal, score_cell(i - 1, j) - 1, score_cell(i, j - 1) - 1)

    best_score = max(score_cell(i, j) for i in range(15) for j in range(19))
    assert align(template, (-1,) * 14 + text + (-1,) * 14).score == best_score


def test_each_template_matches_only_its_own_license(spark):
    templates = common_templates()
    texts = [
        f"{generate_text(n, 20)}\n{t.text.upper()}\n{generate_text(-n, 20)}"
        for n, t in enumerate(templates)
    ]
    for template, text, matches in zip(
        templates, texts, scan(spark, texts), strict=True
    ):
        assert [(match.license, match.coverage) for match in matches] == [
            (template.license, 1)
        ]
        span = text.encode()[matches[0].start : matches[0].end].decode()
        assert span == template.text.upper().strip("\n./")


def test_handles_edited_partial_and_repeated_license_texts(spark):
    mit_text = max((t.text for t in common_templates() if t.license == "MIT"), key=len)
    words = replace_random_words(mit_text, 1, 16).split()
    texts = [
        " ".join(
            [*words[:60], "three", "added", "words", *words[60:100], *words[104:]]
        ),
        f"{generate_text(1, 60_000)} Released under the MIT License."
        + " All rights reserved." * 2,
        " ".join(mit_text.split()[:60]),
        "Licensed under the Other License. Some rights reserved.",
        *EDGE_CASE_TEXTS,
    ]
    (edited_match,), notice_matches, *other_matches = scan(spark, texts)
    assert edited_match.license == "MIT" and 0.85 < edited_match.coverage < 0.91
    assert [match.license for match in notice_matches] == [
        "MIT",
        *["All-Rights-Reserved"] * 2,
    ]
    assert not any(other_matches)
    assert scan(spark, []) == []
    custom_matches = scan(
        spark,
        ["Only for use in class!"],
        templates=[Template("Own", "for use in class")],
    )
    assert list(map(tuple, custom_matches[0])) == [("Own", 1, 5, 21)]
