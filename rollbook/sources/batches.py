"""Schemas, validation and parsing for roster and progress batch CSV files."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    ilike,
    inline,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import DateType, LongType

from rollbook.functions.dates import parse_iso_date
from rollbook.functions.numbers import coerce_integer, parse_integer
from rollbook.functions.text import is_blank, look_up
from rollbook.operators.headers import (
    BIRTH_HEADER,
    ENROLLMENT_HEADER,
    LEVEL_HEADER,
    NUMBER_HEADER,
    PHONE_HEADERS,
)
from rollbook.operators.partitioning import ensure_min_partitions
from rollbook.schemas import build_string_schema
from rollbook.sources.csv_records import extract_named_fields, with_column_mapping
from rollbook.sources.folders import STRICT_CSV_OPTIONS, InvalidInputError
from rollbook.sources.long_files import read_blocks, with_row_ids
from rollbook.workspace import materialize, materialize_to_parquet

# Allowed headers for each batch kind, mapped to their target columns.
HEADERS = {
    "students": {
        "First Name": "first_name",
        "Last Name": "last_name",
        "Full Name": "full_name",
        BIRTH_HEADER: "dob_raw",
        "Address": "address",
        **dict.fromkeys(PHONE_HEADERS, "tel"),
        "Source": "source_file",
        "Email": "email",
        ENROLLMENT_HEADER: "enrollment_date_raw",
        "Center": "center",
    },
    "progress": {
        "First Name": "first_name",
        "Last Name": "last_name",
        "Full Name": "full_name",
        "Email": "email",
        "Subject": "subject",
        LEVEL_HEADER: "wks_level",
        "lvs": "lvs",
        NUMBER_HEADER: "wks_no",
        "Notes": "notes",
        "Date": "progress_date",
        "Center": "center",
        "Student ID": "student_id",
    },
}
REQUIRED_HEADERS = {
    "students": ("Full Name", "Email"),
    "progress": tuple(
        name for name in HEADERS["progress"] if name not in ("Notes", "Student ID")
    ),
}

Aliases = Mapping[str, str] | None

_FILE_COLUMNS = ("file_id", "kind", "file_name")
_KNOWN_KIND_PREDICATE = f"kind IN {tuple(HEADERS)}"
_BLOCK_COLUMNS = ("first_row", "text", "is_utf8", "header", "columns", "violations")
_MAX_ERRORS_IN_MESSAGE = 10


def _get_batch_columns(*kinds: str) -> list[str]:
    return list(
        dict.fromkeys(column for kind in kinds for column in HEADERS[kind].values())
    )


def with_batch_headers(df: DataFrame, kind: str) -> DataFrame:
    """Select this batch kind's columns and rename them to the headers its loader accepts."""
    header_by_column = {
        column: header for header, column in reversed(HEADERS[kind].items())
    }
    present_columns = [
        column for column in _get_batch_columns(kind) if column in df.columns
    ]
    return df.selectExpr(
        *(f"{column} AS `{header_by_column[column]}`" for column in present_columns)
    )


def with_validated_header(files: DataFrame, aliases: Aliases = None) -> DataFrame:
    """Replace `header_line` with the parsed `header`, its target `columns` and its `violations`.

    `aliases` maps alternative header names to their canonical names.
    """
    column_by_header = {
        f"{kind}:{header}": column
        for kind, headers in HEADERS.items()
        for header, column in headers.items()
    }

    def resolve_alias(header: Column) -> Column:
        return coalesce(look_up(header, aliases), header) if aliases else header

    def resolve_column(header: Column) -> Column:
        return look_up(concat_ws(":", "kind", resolve_alias(header)), column_by_header)

    return (
        with_column_mapping(files, resolve_column)
        .withColumn("header", transform("header", resolve_alias))
        .withColumn("violations", _header_violations_expr())
    )


def get_header_violations(validated_files: DataFrame) -> DataFrame:
    """Return one row per file and header violation, with `problem` and `header_text`."""
    return validated_files.filter(f"{_KNOWN_KIND_PREDICATE} AND is_utf8").select(
        *_FILE_COLUMNS, inline("violations")
    )


class BatchFiles:
    """Validate and parse batch files.

    Takes the `csv_blocks` output for files with file_id, kind, file_name and landed_at columns.
    """

    def __init__(self, blocks: DataFrame, aliases: Aliases = None):
        self._blocks = materialize_to_parquet(with_validated_header(blocks, aliases))
        first_blocks = self._blocks.filter("first_row = 0")
        self.files = first_blocks.drop(*_BLOCK_COLUMNS)
        self._violations = get_header_violations(first_blocks)

    def undecodable(self) -> DataFrame:
        """Return the files that cannot be read or decoded, with the reason."""
        reason = "if(is_utf8 IS NULL, 'hidden_name', 'not_utf8') AS reason"
        return (
            self._blocks.filter("is_utf8 IS NOT TRUE")
            .selectExpr(*_FILE_COLUMNS, reason)
            .distinct()
        )

    def _text_rows(self) -> DataFrame:
        """Return the data records of files with a valid header, with all fields as strings."""
        valid_blocks = self._blocks.filter(
            f"{_KNOWN_KIND_PREDICATE} AND size(violations) = 0"
        )
        return extract_named_fields(
            ensure_min_partitions(valid_blocks, "file_id", "first_row"),
            _get_batch_columns(*HEADERS),
        )

    @cached_property
    def _typed_rows(self) -> DataFrame:
        """Parsed records, cached. Invalid records have a `reason` and the raw line in `detail`."""
        typed_columns = {
            "lvs": parse_integer("lvs"),
            "progress_date": parse_iso_date("progress_date"),
        }
        reason = (
            when(expr("size(fields) != size(header)"), "field_count")
            .when(isnotnull("lvs") & isnull(typed_columns["lvs"]), "bad_lvs")
            .when(
                isnotnull("progress_date") & isnull(typed_columns["progress_date"]),
                "bad_date",
            )
        )
        rows = self._text_rows().withColumn("reason", reason).withColumns(typed_columns)
        error_exprs = "reason", "if(reason IS NULL, NULL, line) AS detail"
        return materialize_to_parquet(
            rows.selectExpr(
                *_FILE_COLUMNS,
                "landed_at",
                "row_no",
                *error_exprs,
                *_get_batch_columns(*HEADERS),
            )
        )

    def faults(self) -> DataFrame:
        """Return all validation errors, with the file columns, row_no, reason and detail."""
        invalid_records = self._typed_rows.filter("reason IS NOT NULL")
        unknown_kind_files = self.files.filter(f"NOT {_KNOWN_KIND_PREDICATE}")
        return (
            invalid_records.select(*_FILE_COLUMNS, "row_no", "reason", "detail")
            .union(
                self._violations.selectExpr(
                    *_FILE_COLUMNS, "0", "problem", "header_text"
                )
            )
            .union(
                self.undecodable().selectExpr(*_FILE_COLUMNS, "NULL", "reason", "NULL")
            )
            .union(
                unknown_kind_files.selectExpr(
                    *_FILE_COLUMNS, "NULL", "'unknown_kind'", "kind"
                )
            )
        )

    @cached_property
    def refusals(self) -> DataFrame:
        """One row per rejected file, with its first validation error."""
        first_error = expr("min(struct(row_no, reason, detail)) AS fault")
        return materialize(
            self.faults()
            .groupBy(*_FILE_COLUMNS)
            .agg(first_error)
            .select(*_FILE_COLUMNS, "fault.*")
        )

    def staged(self, kind: str) -> DataFrame:
        """Return typed rows from accepted files of one kind, with file_id, row_no and landed_at."""
        rows = self._typed_rows.filter(col("kind") == kind)
        accepted_rows = rows.join(self.refusals, "file_id", "left_anti")
        return accepted_rows.select(
            "file_id", "row_no", "landed_at", *_get_batch_columns(kind)
        )

    def salvaged(self) -> DataFrame:
        """Leniently parse all rows of decodable progress files that have a valid header.

        `usable` is false where a required value is missing, and `fields` keeps the raw record.
        """
        has_blank_field = exists(array("full_name", "subject", "wks_level"), is_blank)
        return (
            self._text_rows()
            .filter("kind = 'progress'")
            .join(self.undecodable(), "file_id", "left_anti")
            .withColumns(
                {
                    "lvs": coerce_integer("lvs"),
                    "progress_date": parse_iso_date("progress_date"),
                }
            )
            .withColumn(
                "usable",
                expr("lvs IS NOT NULL AND progress_date IS NOT NULL")
                & ~has_blank_field,
            )
            .selectExpr(
                "file_id", "row_no", *_get_batch_columns("progress"), "usable", "fields"
            )
        )

    def require_valid_headers(self) -> None:
        """Raise `InvalidInputError` if any header is invalid."""
        _raise_on_errors(self._violations)

    def require_all_accepted(self) -> None:
        """Raise `InvalidInputError` if any file, header or record is invalid."""
        if not self.refusals.isEmpty():
            _raise_on_errors(self.faults())


def _header_violations_expr() -> Column:
    required_entries = ", ".join(
        f"'{kind}', array{names}" for kind, names in REQUIRED_HEADERS.items()
    )
    header_checks = {
        "missing": f"array_except(map({required_entries})[kind], header)",
        "unknown": "filter(header, (name, n) -> columns[n] IS NULL)",
        "repeated": "filter(header, (name, n) -> array_position(columns, columns[n]) <= n)",
    }
    violations_sql = " || ".join(
        f"transform({names_sql}, name -> struct('{problem}' AS problem, name AS header_text))"
        for problem, names_sql in header_checks.items()
    )
    no_header_sql = "array(struct('no_header' AS problem, string(NULL) AS header_text))"
    return expr(
        f"if(header IS NULL, {no_header_sql}, array_distinct({violations_sql}))"
    )


def _raise_on_errors(errors: DataFrame) -> None:
    errors = errors.drop("file_id", "kind")
    if error_count := errors.count():
        sorted_errors = errors.orderBy(*errors.columns)
        examples = [
            str(row.asDict()) for row in sorted_errors.take(_MAX_ERRORS_IN_MESSAGE)
        ]
        heading = (
            f"Batch refused. The first {len(examples)} of its {error_count} faults:"
        )
        raise InvalidInputError("\n".join([heading, *examples]), sorted_errors)


def with_kind(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Add a `kind` column, inferred from the file or folder name prefix unless `kind` is given."""
    inferred_kinds = (
        when(ilike(column, lit(f"{prefix}%")), inferred_kind)
        for column in ("file_name", "center")
        for prefix, inferred_kind in (("student", "students"), ("progress", "progress"))
    )
    return files.withColumn(
        "kind", coalesce(lit(kind), *inferred_kinds, lit("unknown"))
    )


def read_batch_files(
    spark: SparkSession, path: str, kind: str | None = None, aliases: Aliases = None
) -> BatchFiles:
    """Read the batch files at a path. If `kind` is omitted, `with_kind` infers it per file."""
    return BatchFiles(with_kind(read_blocks(spark, path), kind), aliases)


def read_batch(
    spark: SparkSession, path: str, kind: str, aliases: Aliases = None
) -> DataFrame:
    """Read one batch (a file or a folder of part files) as typed rows, with row_id as sort key.

    Any invalid header, value or encoding rejects the whole batch with `InvalidInputError`.
    """
    batch = read_batch_files(spark, path, kind, aliases)
    batch.require_all_accepted()
    return materialize_to_parquet(
        with_row_ids(batch.staged(kind).drop("landed_at"), batch.files, "row_id")
    )


def read_by_position(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read a CSV file, mapping columns by position and ignoring the names in its header row."""
    schema = build_string_schema(column_names, lvs=LongType(), progress_date=DateType())
    return spark.read.schema(schema).options(**STRICT_CSV_OPTIONS).csv(path)
