"""Tests that table writes, exports, backups and database changes are atomic and lose no data."""

from datetime import date

import pytest
from rollbook.jobs.loads import plan_progress
from rollbook.schemas import PROGRESS_SCHEMA, STUDENTS_SCHEMA
from rollbook.sinks.exports import export_csv
from rollbook.sinks.named_files import build_safe_path, write_named_files
from rollbook.sinks.tables import progress_table
from tests.support.compare import read_exported_records, read_visible_files
from tests.support.stops import Stopped, inject_failure_after
from tests.support.tables import make_fact, create_df, write_file, stored, student

_EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "a\r\nb",
    "\r",
    '"',
    '""',
    '\\"',
    "#a",
    "\\N",
    "😀,",
    "x" * 40_000,
]


@pytest.mark.parametrize("moves_allowed", range(6))
def test_interrupted_write_is_atomic(spark, tmp_path, moves_allowed):
    path = str(tmp_path / "progress")
    initial_rows = [make_fact("Old", 1), make_fact("Old", 2)]
    progress_table(spark, path).replace(create_df(spark, PROGRESS_SCHEMA, initial_rows))
    inject_failure_after(moves_allowed, tmp_path / "progress")
    new_df = create_df(
        spark, PROGRESS_SCHEMA, [make_fact("New", month) for month in (1, 2, 3)]
    )
    with pytest.raises(Stopped):
        progress_table(spark, path).write(new_df, replacing=[202601])
    progress_table(spark, path)
    committed_rows = [
        ("New", 202601),
        ("New", 202602),
        ("New", 202603),
        ("Old", 202602),
    ]
    unchanged_rows = [("Old", 202601), ("Old", 202602)]
    assert stored(path, "first_name", "month") == (
        committed_rows if moves_allowed else unchanged_rows
    )


def test_linking_skips_already_linked_partitions(spark, tmp_path):
    months = [{"progress_date": date(2023 + n // 12, n % 12 + 1, 1)} for n in range(36)]
    base_rows = make_fact("Pat", 1, student_id="7"), make_fact("Sam", 1)
    rows = [row | month for row in base_rows for month in months]
    table = progress_table(spark, str(tmp_path))
    table.replace(create_df(spark, PROGRESS_SCHEMA, rows))
    # Corrupt the files on purpose: reading them would fail, and rewriting them would repair them.
    linked_files = list(tmp_path.glob("month=*/has_link=1/part-*"))
    for path in linked_files:
        path.write_text("unreadable")
    students_df = create_df(spark, STUDENTS_SCHEMA, [student("Sam", student_id=8)])
    load = plan_progress(
        create_df(spark, PROGRESS_SCHEMA, []), table, students_df, order=()
    )
    load.commit()
    assert load.counts["linked"] == 36 and not list(
        tmp_path.glob("month=*/has_link=0/part-*")
    )
    assert [path.read_text() for path in linked_files] == ["unreadable"] * 36


def test_seed_rows_are_visible_until_month_is_overwritten_and_never_copied(
    spark, tmp_path
):
    seed_df = create_df(
        spark,
        PROGRESS_SCHEMA,
        [make_fact("Old", 1), make_fact("Old", 2), make_fact("Old", 3)],
    )
    new_df = create_df(
        spark, PROGRESS_SCHEMA, [make_fact("New", 1), make_fact("New", 2)]
    )
    progress_table(spark, str(tmp_path), seed_df).write(
        new_df, replacing=[202602, 202603]
    )
    assert stored(tmp_path, "first_name") == [("New",), ("New",)]
    rows = progress_table(spark, str(tmp_path), seed_df).read().collect()
    actual = sorted((row.first_name, row.progress_date.month) for row in rows)
    assert actual == [("New", 1), ("New", 2), ("Old", 1)]


def test_truncated_table_does_not_fall_back_to_seed(spark, tmp_path):
    seed_df = create_df(spark, PROGRESS_SCHEMA, [make_fact("Pat", 1)])
    progress_table(spark, str(tmp_path), seed_df).replace(seed_df.limit(0))
    assert progress_table(spark, str(tmp_path), seed_df).read().isEmpty()


def test_write_rejects_table_with_unknown_columns(spark, tmp_path):
    spark.range(1).write.parquet(path := str(tmp_path / "other"))
    with pytest.raises(ValueError, match="would lose"):
        progress_table(spark, path).write(
            create_df(spark, PROGRESS_SCHEMA, [make_fact("Pat", 1)])
        )


def test_export_overwrites_only_previous_export(spark, tmp_path):
    write_file(tmp_path / "notes.txt", "keep")
    export_csv(spark.range(5), str(tmp_path))
    export_csv(spark.range(1), str(tmp_path))
    assert read_exported_records(tmp_path) == [{"id": "0"}]
    assert read_visible_files(tmp_path)["notes.txt"] == b"keep"


def test_named_files_preserve_row_order_and_prevent_path_traversal(spark, tmp_path):
    chunks_df = spark.createDataFrame(
        [("..", "../x", 1, "b"), ("..", "../x", 0, "a")]
    ).toDF("center", "name", "row_no", "text")
    path = build_safe_path(f"file:{tmp_path}/out", chunks_df.center, chunks_df.name)
    assert write_named_files(chunks_df.withColumn("path", path)) == 1
    assert [file.read_text() for file in (tmp_path / "out").glob("*/*")] == ["ab"]
