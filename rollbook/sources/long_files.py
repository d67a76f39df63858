"""Read CSV files of any size, such as batches and logs that grow with the number of centers.

Spark's text reader streams each split of a large file line by line. Whether a split starts inside a
quoted field depends on the preceding splits, so a first pass summarizes each split for both cases.
Only these summaries are processed sequentially; all splits are then parsed into blocks in parallel.
"""

import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, regexp_replace, row_number

from rollbook.sources.csv_records import RECORDS_PER_BLOCK, csv_blocks
from rollbook.sources.folders import csv_files

# Files up to this size are read as a single value, which produces the same blocks faster.
_MAX_WHOLE_FILE_BYTES = 2**24

_FIELDS_BEFORE_LAST = rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+'
_ENDS_IN_QUOTES = re.compile(_FIELDS_BEFORE_LAST + rb'"(?:[^"]++|"")*+\Z')
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def read_blocks(
    spark: SparkSession, *paths: str, whole_up_to: int = _MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Recursively read files into the `csv_blocks` format. No task loads an entire large file."""
    files = csv_files(spark, paths)
    small_file_blocks = csv_blocks(files.filter(col("length") <= whole_up_to))
    large_files = files.filter(col("length") > whole_up_to).drop("csv_text")
    if not (large_file_paths := get_escaped_paths(large_files)):
        return small_file_blocks
    lines = spark.read.text(large_file_paths, lineSep="\n")
    escaped_path_sql = "replace(replace(_metadata.file_path, ':///', ':/'), '+', '%2B')"
    blocks = _split_into_blocks(
        lines.selectExpr(
            f"xxhash64(url_decode({escaped_path_sql})) AS file_id",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS size",
            "binary(value) AS line",
        )
    )
    return small_file_blocks.unionByName(
        blocks.join(large_files, "file_id").repartition("file_id", "first_row")
    )


def get_escaped_paths(files: DataFrame) -> list[str]:
    """Collect the file paths, escaping glob characters so that readers treat them literally."""
    return [
        _GLOB_CHARACTERS.sub(r"\\\g<0>", row.path)
        for row in files.select("path").collect()
    ]


def with_row_ids(rows: DataFrame, files: DataFrame, id_column: str) -> DataFrame:
    """Replace file_id and row_no with a single ID that orders rows by path and record number."""
    file_index = (row_number().over(Window.orderBy("path")) - 1).cast("long")
    return (
        rows.join(files.select("file_id", file_index.alias("_part")), "file_id")
        .selectExpr(f"shiftleft(_part, 32) + row_no AS {id_column}", "*")
        .drop("file_id", "row_no", "_part")
    )


def _split_into_blocks(lines: DataFrame) -> DataFrame:
    # Tasks call only these nested functions, so executors do not need this package installed.
    def iter_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Iterator[bytes]]]:
        rows = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        for split, split_rows in groupby(
            chain.from_iterable(rows), key=lambda row: row[:-1]
        ):
            yield split, (row[-1] for row in split_rows)

    def scan_line(line: bytes, in_quotes: bool) -> tuple[bool, bool]:
        """Return whether the line starts a record and whether it ends inside a quoted field."""
        starts_record = not in_quotes and line not in (b"", b"\r")
        if b'"' in line:
            in_quotes = bool(_ENDS_IN_QUOTES.match(b'"' + line if in_quotes else line))
        return starts_record, in_quotes

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, split_lines in iter_splits(batches):
            quote_states = [False, True]
            record_counts = [0, 0]
            for line in split_lines:
                for initial_state in (0, 1):
                    starts_record, quote_states[initial_state] = scan_line(
                        line, quote_states[initial_state]
                    )
                    record_counts[initial_state] += starts_record
            yield pa.record_batch(
                [[split], [quote_states], [record_counts]],
                ["split", "quoted", "records"],
            )

    def iter_chunks(
        split_lines: Iterator[bytes], in_quotes: bool, record_count: int
    ) -> Iterator[tuple[int, list]]:
        """Yield (first_row, lines) chunks. Headers and records spanning splits get their own."""
        first_row = record_count - in_quotes
        block = []
        record_lines = []
        emit_separately = in_quotes or not record_count
        for line in split_lines:
            starts_record, ends_in_quotes = scan_line(line, in_quotes)
            if starts_record or in_quotes:
                record_lines.append(line + b"\n")
            in_quotes = ends_in_quotes
            record_count = record_count + starts_record
            if record_lines and not in_quotes:
                block.append(b"".join(record_lines))
                record_lines = []
                if emit_separately or len(block) == RECORDS_PER_BLOCK:
                    yield first_row, block
                    first_row = record_count
                    block = []
                    emit_separately = False
        if block or not record_count:
            yield first_row, block
        if record_lines:
            yield record_count - 1, record_lines

    def chunk_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_id, start, size), split_lines in iter_splits(batches):
            in_quotes, record_count, unclosed_row = broadcast_states.value[
                file_id, start, size
            ]
            for first_row, parts in iter_chunks(split_lines, in_quotes, record_count):
                text = b"".join(parts)
                text = text[:-1] if first_row == unclosed_row else text
                columns = [file_id], [first_row], [start], [text]
                yield pa.record_batch(
                    list(columns), ["file_id", "first_row", "start", "text"]
                )

    def build_blocks(df: DataFrame) -> DataFrame:
        text_sql = "array_join(sort_array(collect_list(struct(start, string(text) AS text))).text, '')"
        return (
            df.mapInArrow(
                chunk_splits, "file_id long, first_row long, start long, text binary"
            )
            .groupBy("file_id", "first_row")
            .agg(expr(text_sql).alias("text"))
        )

    summary_schema = "split array<long>, quoted array<boolean>, records array<long>"
    split_states = _resolve_split_states(
        lines.mapInArrow(summarize_splits, summary_schema).collect()
    )
    broadcast_states = lines.sparkSession.sparkContext.broadcast(split_states)
    header_split_offsets = {
        start
        for (_, start, _), (in_quotes, prior_records, _) in split_states.items()
        if prior_records <= in_quotes
    }
    headers = (
        build_blocks(lines.filter(col("start").isin(header_split_offsets)))
        .filter("first_row = 0")
        .select("file_id", regexp_replace("text", r"\r?\n?\z", "").alias("header_line"))
    )
    return (
        build_blocks(lines)
        .join(broadcast(headers), "file_id")
        .selectExpr(
            "file_id",
            "header_line",
            "first_row",
            "text",
            "is_valid_utf8(text) AS is_utf8",
        )
    )


def _resolve_split_states(
    summaries: list[Row],
) -> dict[tuple, tuple[bool, int, int | None]]:
    """Return each split's initial quote state and the number of records that start before it.

    If a file ends with an unclosed quote, its last split also gets that record's row number.
    """
    split_states = {}
    for _, file_summaries in groupby(
        sorted(summaries), key=lambda summary: summary.split[0]
    ):
        in_quotes, record_count = False, 0
        for split, ends_in_quotes, split_counts in file_summaries:
            split_states[tuple(split)] = state = in_quotes, record_count, None
            in_quotes, record_count = (
                ends_in_quotes[in_quotes],
                record_count + split_counts[in_quotes],
            )
        if in_quotes:
            split_states[tuple(split)] = *state[:2], record_count - 1
    return split_states
