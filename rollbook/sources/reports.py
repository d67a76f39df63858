"""Monthly reports, sent as CSV or as workbooks, brought into one shape.

A scan has one row per block of a file's records, and at least one for every file:

- file_id, center, file_name and report_month describe the file;
- header holds the cells of its row 0;
- records holds the cells of the block's rows, which are numbered from first_row;
- reason says why a file gave no records, and is null for the others.

A row's cells end with the last one that has a value.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    endswith,
    expr,
    isnull,
    lit,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.functions.file_names import file_month
from rollbook.operators.partitioning import ensure_min_partitions
from rollbook.sources import xlsx
from rollbook.sources.csv_records import (
    csv_blocks,
    fields_of,
    split_records,
    with_header_line,
)

FILE_COLUMNS = ("file_id", "center", "file_name")
REPORT_SHEET = "S"
# Four banner rows precede the header.
HEADER_ROW = 5


def scan_csv_reports(files: DataFrame, december_fix: bool = True) -> DataFrame:
    """Parse the `csv_text` of files with a `.csv` extension, preserving other columns."""
    return _parse_blocks(
        csv_blocks(_mask_content_by_extension(files, "csv_text", ".csv")), december_fix
    )


def scan_csv_headers(files: DataFrame) -> DataFrame:
    """Like `scan_csv_reports` without the data records, for checks that need only headers."""
    headers = with_header_line(
        _mask_content_by_extension(files, "csv_text", ".csv")
    ).drop("csv_text")
    return _parse_blocks(
        headers.selectExpr("*", "header_line AS text", "0L AS first_row"), True
    )


def scan_workbooks(
    files: DataFrame, sheet: str = REPORT_SHEET, header_row: int = HEADER_ROW
) -> DataFrame:
    """Parse the report sheet from the `xlsx_bytes` of files with an `.xlsx` extension.

    A corrupt workbook or missing sheet is reported in `reason` and does not fail the job.
    """
    workbooks = _mask_content_by_extension(files, "xlsx_bytes", ".xlsx").select(
        *FILE_COLUMNS, "xlsx_bytes"
    )
    decode = partial(xlsx.decode_workbooks, sheet=sheet, header_row=header_row)
    blocks = ensure_min_partitions(workbooks, "file_id").mapInArrow(
        decode, from_arrow_schema(xlsx.SCHEMA)
    )
    is_hidden_sql = "reason = 'not_xlsx' AND endswith(file_name, '.xlsx')"
    reason = expr(f"if({is_hidden_sql}, 'hidden_name', reason)")
    return blocks.withColumns(
        {"reason": reason, "report_month": file_month("file_name")}
    )


def select_files(scan: DataFrame) -> DataFrame:
    """Return one row per scanned file."""
    return scan.where("first_row = 0")


def explode_records(scan: DataFrame) -> DataFrame:
    """Return one row per scanned record, with its row_no and cells."""
    # A non-outer explode makes Spark add an empty-array filter, which would parse each block twice.
    return (
        scan.select("*", posexplode_outer("records").alias("row_no", "cells"))
        .where("row_no IS NOT NULL")
        .withColumn("row_no", expr("first_row + row_no"))
        .drop("records", "first_row")
    )


def _mask_content_by_extension(
    files: DataFrame, content_column: str, extension: str
) -> DataFrame:
    has_extension = endswith("file_name", lit(extension))
    return files.withColumn(content_column, when(has_extension, col(content_column)))


def _parse_cells(lines: Column) -> Column:
    def drop_trailing_nulls(fields: Column) -> Column:
        value_positions = transform(
            fields, lambda field, i: when(isnull(field), 0).otherwise(i + 1)
        )
        return F.slice(fields, 1, array_max(value_positions))

    return transform(transform(lines, fields_of), drop_trailing_nulls)


def _parse_blocks(blocks: DataFrame, december_fix: bool) -> DataFrame:
    reason = """CASE
        WHEN NOT endswith(file_name, '.csv') THEN 'not_csv'
        WHEN header_line IS NULL THEN 'hidden_name'
        WHEN NOT is_utf8 THEN 'not_utf8'
        WHEN header_line = '' THEN 'no_header' END"""
    header_line, text = (
        when(col("is_utf8"), col(name)) for name in ("header_line", "text")
    )
    return blocks.withColumns(
        {
            "report_month": file_month("file_name", december_fix),
            "header": _parse_cells(array(header_line))[0],
            "records": _parse_cells(split_records(text)),
            "reason": expr(reason),
        }
    ).drop("header_line", "text", "is_utf8")
