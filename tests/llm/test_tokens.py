"""Tests for sequence packing and prefix token counts against unchunked tokenizer output."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rollbook.llm.chunks import read_tokenizer
from rollbook.llm.packing import (
    OpenBins,
    pack_pieces,
    assemble_sequences,
    tokenize_and_split,
)
from rollbook.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from rollbook.llm.token_counts import count_tokens, prefix_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

_FRAGMENTS = [
    *" \n\t  'lrvest.1é日😀",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
    "\x1c",
]


def edge_case_texts():
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(_FRAGMENTS, k=25)) for _ in range(150)]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 60),
        "a" * 200,
        "Unbelievably international" * 4,
    ]


def make_encoder(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bins_use_best_fit_and_evict_fullest_first():
    bins = OpenBins(10, limit=2)
    placements = [bins.place(length) for length in (6, 8, 1, 5, 1, 10, 3, 5)]
    assert placements == [
        (0, 0),
        (1, 0),
        (1, 8),
        (2, 0),
        (0, 6),
        (3, 0),
        (0, 7),
        (2, 5),
    ]
    with pytest.raises(ValueError):
        bins.place(11)


def test_packing_preserves_all_documents_with_high_utilization(spark):
    tokenizer_json = read_tokenizer(PACKING_TOKENIZER)
    texts = [*edge_case_texts(), generate_text(2, 9000), "a " * 63, "a " * 64]
    rows = [
        *enumerate(texts + [generate_text(n, n % 25) for n in range(500)]),
        (None, "no id"),
    ]
    rows += [(-1, "twice"), (-1, "twice")]
    docs_df = documents(spark, rows).withColumn("length", lit("clash"))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_json, 64),
        64,
        open_bins=256,
        lane_size=600,
    )
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df).collect()

    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    encode = make_encoder(tokenizer_json)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == 64 * piece.piece
        actual[piece.doc_id] += ids_by_sequence[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    for doc_id, text in rows:
        expected[doc_id] += [*encode(text), 0]
    assert actual == expected
    sizes = list(map(len, ids_by_sequence.values()))
    assert max(sizes) == 64 and sum(sizes) == sum(map(len, expected.values()))
    assert sum(sizes) > 0.98 * 64 * len(sizes)


def test_prefix_counts_match_tokenizer(spark):
    tokenizer_json = read_tokenizer(COUNTING_TOKENIZER)
    texts = edge_case_texts()
    docs_df = documents(spark, enumerate(texts))
    encode = make_encoder(tokenizer_json)
    counts_by_doc = dict(prefix_counts(docs_df, tokenizer_json).collect())
    for row in count_tokens(docs_df, tokenizer_json, 9).collect():
        text = texts[row.doc_id] or ""
        counts = [len(encode(text[:size])) for size in range(len(text) + 1)]
        assert counts_by_doc[row.doc_id] == counts, repr(text)
        prefix_len = max(size for size, count in enumerate(counts) if count <= 9)
        full_text_stats = len(text.encode()), counts[-1], counts[-1] > 9
        assert row[1:] == (
            *full_text_stats,
            prefix_len,
            counts[prefix_len],
            text[:prefix_len],
        )


def test_count_tokens_handles_long_texts_duplicates_and_empty_tables(spark):
    tokenizer_json = read_tokenizer(COUNTING_TOKENIZER)
    rows = [
        (1, generate_text(1, 40_000)),
        (2, "xy" * 100_000),
        (3, "again"),
        (3, "again"),
        (None, "b"),
    ]
    docs_df = documents(spark, rows).withColumn("found", lit(1))
    encode = make_encoder(tokenizer_json)
    actual = (
        count_tokens(docs_df, tokenizer_json, 512)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (n, len(encode(text))) for n, text in rows
    )
    assert count_tokens(docs_df.limit(0), tokenizer_json, 512).isEmpty()
    with pytest.raises(ValueError):
        count_tokens(docs_df, read_tokenizer(PACKING_TOKENIZER), 512)
