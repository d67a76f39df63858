"""Tests for reading CSV text, workbooks, folders and control files."""

import random
import re

import pyarrow as pa
import pytest
from rollbook.sources.csv_records import csv_blocks, parse_csv_records
from rollbook.sources.folders import csv_files
from rollbook.sources.long_files import read_blocks
from tests.support.files import csv_text, workbook
from tests.support.tables import write_file


def test_parse_csv_records_round_trips_csv_writer_output(spark):
    rng = random.Random(5)

    def make_random_field():
        return "".join(rng.choices('a ,"\n\r\\é😀', k=rng.randrange(5))) or None

    files = [
        [[make_random_field() for _ in range(rng.randint(1, 5))] for _ in range(6)]
        for _ in range(200)
    ]
    files.append([["long", '",\n' * 200_000], ["wide"] * 20_000])
    files.append(
        [
            ["many blocks"],
            *(
                ["\ufeff", make_random_field(), make_random_field()]
                for _ in range(12_000)
            ),
        ]
    )
    texts = [
        (file_id, csv_text(*records, newline="\r\n"))
        for file_id, records in enumerate(files)
    ]
    actual = parse_csv_records(
        csv_blocks(spark.createDataFrame(texts, ["file_id", "csv_text"]))
    ).collect()
    assert {(row.file_id, row.row_no): row.fields for row in actual} == {
        (file_id, row_no): record
        for file_id, file in enumerate(files)
        for row_no, record in enumerate(file)
    }


def test_folder_scan_includes_special_character_names_and_empty_files(spark, tmp_path):
    write_file(tmp_path / "Café + 100%" / "E+M 100%20 (1).csv", "é")
    write_file(tmp_path / "South CSV" / "empty.csv", "")
    write_file(tmp_path / "South CSV" / "_X JAN 021526.csv", "a")
    write_file(tmp_path / "South CSV" / "_SUCCESS", "")
    files_df = csv_files(spark, [str(tmp_path)], centers={"South CSV": "South"})
    assert sorted(files_df.select("center", "file_name", "csv_text").collect()) == [
        ("Café + 100%", "E+M 100%20 (1).csv", "é"),
        ("South", "_X JAN 021526.csv", None),
        ("South", "empty.csv", ""),
    ]


def test_streamed_read_matches_whole_file_records(spark, tmp_path):
    rng = random.Random(7)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")

    def make_random_field():
        return "".join(rng.choices('a ,"\n\r\\é😀', k=rng.randrange(6))) or None

    records = [
        ["a", "b"],
        *(
            [make_random_field(), make_random_field(), make_random_field()]
            for _ in range(3500)
        ),
    ]
    text = csv_text(*records, newline="\r\n")
    write_file(tmp_path / "1 + 1% [a].csv", f"\ufeff{text}\r\n\n5'2\" tall,x")
    write_file(tmp_path / "latin.csv", "é\n".encode("latin-1"))
    blocks_df = read_blocks(session, str(tmp_path), whole_up_to=0)
    actual = (
        parse_csv_records(blocks_df)
        .select("is_utf8", "header_line", "row_no", "fields")
        .collect()
    )
    expected = enumerate([*records, ["5'2\" tall", "x"]])
    assert sorted(map(tuple, actual))[1:] == [
        (True, "a,b", *record) for record in expected
    ]
    assert min(actual).is_utf8 is False


def test_large_file_splits_are_parsed_without_shuffling_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    # Synthetic edge cases: fields that span several input splits, and unterminated quotes.
    multiline_field = '"' + 'a ""b"",\n\n' * 250
    rows = "".join(f'{n},"x\ny"\r\n\n' for n in range(300))
    write_file(
        tmp_path / "tall.csv",
        "\n" * 1500
        + f'{multiline_field}",h\r\n{rows}{multiline_field}",z\n{"w" * 2500}\n{multiline_field}.',
    )
    write_file(tmp_path / "blank.csv", "\n" * 1500)
    streamed_df, whole_file_df = (
        read_blocks(session, str(tmp_path), whole_up_to=n) for n in (0, 2**20)
    )
    actual, expected = (
        sorted(
            parse_csv_records(blocks_df)
            .select("row_no", "header_line", "line")
            .collect()
        )
        for blocks_df in (streamed_df, whole_file_df)
    )
    assert actual == expected
    # After an unterminated quote, each of the 251 non-empty lines is a separate record.
    assert len(actual) == 303 + 251
    assert streamed_df.filter("first_row = 0").count() == 2
    plan = streamed_df._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(
        r"RepartitionByExpression \[file_id#\w+\].*\n.* AS line#", plan
    )
