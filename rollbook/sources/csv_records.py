"""Parse CSV files into numbered records, using each file's own header.

Spark's CSV reader applies one header to all files, pads short records and has no line numbers.
Reports need per-file headers, unpadded records and line numbers, so records and fields are parsed
with regular expressions in the JVM. Possessive quantifiers keep matching linear and avoid stack
overflows for any field length.

Files are first split into blocks of records, each with a copy of the file's header. This lets many
tasks parse a large file in parallel and avoids a join between headers and records.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from rollbook.functions.text import ColumnLike, null_to_empty, strip
from rollbook.operators.partitioning import ensure_min_partitions

BYTE_ORDER_MARK = "\ufeff"
RECORDS_PER_BLOCK = 1_000

# Files up to this size form a single block, regardless of record count.
_SMALL_FILE_BYTES = 100_000
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BLOCK_PATTERN = rf"(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{RECORDS_PER_BLOCK}}}+"


def split_records(text: ColumnLike) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_raw_fields(line: ColumnLike) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_QUOTED_PATTERN}[^,]*+),"), 1
    )


def fields_of(line: ColumnLike) -> Column:
    """Parse a record into unquoted strings. Empty fields become null; others are kept verbatim."""
    return transform(split_raw_fields(line), _unquote_field)


def quote_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it if needed. Null becomes an empty field."""
    quote_char = lit('"')
    quoted = concat(quote_char, replace(value, quote_char, lit('""')), quote_char)
    return when(value.rlike('[",\r\n]'), quoted).otherwise(null_to_empty(value))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def with_header_line(files: DataFrame) -> DataFrame:
    """Strip the BOM from `csv_text`; add `is_utf8` and `header_line` (the first record, if any)."""
    text = col("csv_text")
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return files.withColumns(
        {"csv_text": without_bom, "is_utf8": is_valid_utf8(text)}
    ).withColumn("header_line", regexp_extract(text, _RECORD_PATTERN, 0))


def csv_blocks(files: DataFrame) -> DataFrame:
    """Split each file's `csv_text` into one or more blocks with header_line, first_row and text.

    The header is row 0 and belongs to the first block. Other columns are preserved. In a large
    scan, only the blocks of large files are shuffled.
    """
    is_large = octet_length("csv_text") > _SMALL_FILE_BYTES
    small_files = with_header_line(
        ensure_min_partitions(files.filter(~is_large | isnull("csv_text")), "file_id")
    )
    block_texts = regexp_extract_all("csv_text", lit(_BLOCK_PATTERN), 0)
    large_file_blocks = (
        with_header_line(files.filter(is_large))
        .select("*", posexplode_outer(block_texts).alias("block_no", "text"))
        .withColumn("first_row", expr(f"coalesce(block_no, 0L) * {RECORDS_PER_BLOCK}"))
        .drop("csv_text", "block_no")
        .repartition("file_id", "first_row")
    )
    return large_file_blocks.unionByName(
        small_files.withColumnRenamed("csv_text", "text").withColumn(
            "first_row", expr("0L")
        )
    )


def parse_csv_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with `row_no`, the raw `line` and parsed `fields`."""
    return (
        blocks.select("*", posexplode(split_records("text")).alias("row_no", "line"))
        .withColumns(
            {"row_no": expr("first_row + row_no"), "fields": fields_of("line")}
        )
        .drop("text", "first_row")
    )


def with_column_mapping(
    files: DataFrame, resolve_column: Callable[[Column], Column]
) -> DataFrame:
    """Replace `header_line` with the trimmed `header` names and their target `columns`.

    `resolve_column` returns the column name for a header, or null if there is none. Both arrays
    are null for a file without records.
    """
    header = transform(
        fields_of("header_line"), lambda name: strip(null_to_empty(name))
    )
    return (
        files.withColumn("header", when(expr("header_line != ''"), header))
        .withColumn("columns", transform("header", resolve_column))
        .drop("header_line")
    )


def extract_named_fields(blocks: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse data records and add the requested columns, using the blocks' `columns` mapping.

    If several headers map to one column, the leftmost is used. Absent columns and missing fields
    are null.
    """
    indices_sql = ", ".join(
        f"int(array_position(columns, '{name}')) - 1" for name in column_names
    )
    return (
        parse_csv_records(blocks.withColumn("_places", expr(f"array({indices_sql})")))
        .filter("row_no > 0")
        .withColumns(
            {
                name: expr(f"get(fields, _places[{i}])")
                for i, name in enumerate(column_names)
            }
        )
        .drop("_places")
    )
