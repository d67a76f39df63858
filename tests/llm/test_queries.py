"""Tests for the corpus queries and pipeline, using the sample tables and synthetic cases."""

import os
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from rollbook.llm import queries, queries_sql
from rollbook.llm.chunks import read_tokenizer
from rollbook.llm.steps import settle
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_tokens import make_encoder


def folder(scale="sf0.001"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def sql(statement, scale="sf0.001"):
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "benchmark", "pages"):
            conn.read_parquet(f"{folder(scale)}/{name}.parquet").create_view(name)
        return sorted(conn.sql(statement).fetchall())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS),
        (queries.url_verdicts, queries_sql.WINNING_URL_RULES),
    ],
    ids=["components", "quality", "urls"],
)
def test_leading_columns_match_reference_sql(spark, query, statement):
    expected = sql(statement)
    assert (
        sorted(row[: len(expected[0])] for row in query(spark, folder()).collect())
        == expected
    )


def test_removed_repeats_hashes_deduplicated_text(spark):
    rows = sql("SELECT doc_id, text FROM documents")
    sizes = [len(text.encode()) for _, text in rows]
    assert sorted(map(tuple, queries.removed_repeats(spark, folder()).collect())) == [
        (doc_id, size, size - len(kept_bytes), n_spans, sha256(kept_bytes).hexdigest())
        for size, (doc_id, n_spans, kept_bytes) in zip(
            sizes, reference_substring_dedup(rows, 50)
        )
    ]


def test_packed_pieces_include_token_id_checksum(spark):
    encode = make_encoder(read_tokenizer(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in sql("SELECT doc_id, text FROM documents"):
        token_ids = np.array([*encode(text), 0], "<u4")
        for piece, piece_ids in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, piece, 2048 * piece, len(piece_ids), zlib.crc32(piece_ids))
            )
    actual = queries.packed_sequences(spark, folder()).collect()
    assert sorted(row[:5] for row in actual) == expected


def test_toxicity_accuracy_and_recall_on_held_out_labels(spark):
    labels = dict(sql("SELECT doc_id, toxic FROM labels", "sf0.1"))
    rows = queries.toxicity_scores(spark, folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([label == predicted for label, predicted in pairs]) > 0.97
    # The recall threshold is lower because about 1 in 14 texts labelled toxic has no insult.
    assert np.mean([predicted for label, predicted in pairs if label]) > 0.85


def test_contamination_licenses_and_train_split_on_sample_documents(spark):
    leaks_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    leaks_df = (
        queries.benchmark_leaks(spark, folder("sf0.01"))
        .filter("contaminated")
        .select("doc_id")
    )
    assert sorted(map(tuple, leaks_df.collect())) == sql(leaks_sql, "sf0.01")
    license_sql = "SELECT doc_id FROM documents WHERE text SIMILAR TO '(?s).*(ed under|rights res).*'"
    matches_df = (
        queries.license_matches(spark, folder()).dropna().select("doc_id").distinct()
    )
    assert sorted(map(tuple, matches_df.collect())) == sql(license_sql)
    scores = queries.language_model_scores(spark, folder()).collect()
    train_tokens = sum(
        row.n_tokens for row in scores if zlib.crc32(b"%d" % row.doc_id) % 7 != 2
    )
    assert {row.train_tokens for row in scores} == {train_tokens}


def test_each_stage_removes_only_expected_documents(spark):
    (benchmark_text,) = sql("SELECT text FROM benchmark", "sf0.01")[0]
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    rows = [
        (1, original),
        # Synthetic toxic text.
        (
            2,
            f"{generate_text(3, 20)} stupid idiot worthless moron {generate_text(4, 20)}",
        ),
        (3, replace_random_words(original, 0, 2)),
        (4, f"{generate_text(5, 80)}|{passage}"),
        (5, f"{passage}|{generate_text(6, 80)}"),
        (6, passage),
        (7, f"{generate_text(7, 50)} {benchmark_text} {generate_text(8, 50)}"),
        *[(8, "a repeated row")] * 2,
        (9, None),
        (10, ""),
        (None, original),
    ]
    colliding_cols = {
        name: lit(name) for name in ("spans", "leaks", "others", "row", "component_id")
    }
    n_chars = length("text").cast("long")
    docs_df = documents(spark, rows).withColumns({"n_chars": n_chars, **colliding_cols})
    input_dtypes, removed_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, previous_df = settle(stage(spark, docs_df, folder("sf0.01"))), docs_df
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids.append(sorted(row.doc_id for row in removed_df.collect()))
        assert docs_df.dtypes == input_dtypes
    assert removed_ids == [[2], [3, 8], [6], [7]]
    output_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert output_by_id[5][1:3] == (
        f"|{generate_text(6, 80)}",
        len(generate_text(6, 80)) + 1,
    )
    assert all(
        row.text == dict(rows)[doc_id]
        for doc_id, row in output_by_id.items()
        if doc_id != 5
    )
    assert all(row[3:] == tuple(colliding_cols) for row in output_by_id.values())
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder("sf0.01"))
    assert {row.doc_id for row in packed_df.collect()} == set(output_by_id)


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        queries.near_duplicate_components,
        queries.license_matches,
        queries.token_counts,
        queries.quality_verdicts,
        queries.removed_repeats,
        queries.language_model_scores,
    ],
)
def test_edge_case_rows_are_preserved_and_duplicates_get_equal_results(
    spark, tmp_path, query
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 150_000), "z" * 30_000]),
        (None, generate_text(2, 30)),
    ]
    rows += [(-1, generate_text(2, 30))] * 2
    doc_ids, texts = zip(*rows)
    colliding_cols = "count found key length offset score size start version word n_tokens kept".split()
    columns = {
        name: pa.nulls(len(rows), pa.string()) for name in ("lang", *colliding_cols)
    }
    table = pa.table({"doc_id": doc_ids, "text": texts, **columns})
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(Path(folder()) / name)

    result = query(spark, str(tmp_path)).drop("sequence_id", "offset").collect()
    actual = [row for row in result if row.asDict().get("piece", 0) == 0]
    assert Counter(row.doc_id for row in actual) == Counter(doc_ids)
    first, second = (row for row in actual if row.doc_id == -1)
    assert first == pytest.approx(second)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder()}/{name}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
