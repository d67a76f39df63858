"""Apply level corrections to raw CSV reports, preserving their headers and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    col,
    concat,
    expr,
    flatten,
    isnull,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from rollbook.functions.text import look_up, normalize
from rollbook.operators.corrections import Matches, filter_targeted_rows, name_variants
from rollbook.operators.headers import LEVEL_HEADER
from rollbook.operators.keys import semi_join
from rollbook.sources.csv_records import (
    BYTE_ORDER_MARK,
    csv_blocks,
    parse_csv_records,
    extract_named_fields,
    quote_field,
    split_raw_fields,
    with_column_mapping,
)
from rollbook.workspace import materialize, materialize_to_parquet

_FIELDS = ("declared_subject", "first_name", "last_name", "whole_name", "wks_level")


def _has_column(column: str) -> Column:
    return array_position("columns", column) > 0


class ReportEdits:
    """Compute the edits that correction entries make to their target CSV files.

    Only targeted files are parsed. All required data is materialized on construction,
    so the files can be overwritten while the results are still in use. `names` is the result of
    `get_report_names` for the files.
    """

    def __init__(
        self,
        entries: DataFrame,
        files: DataFrame,
        names: DataFrame,
        level_header: str = LEVEL_HEADER,
    ):
        header_to_column = {
            level_header.lower(): "wks_level",
            "first name": "first_name",
            "last name": "last_name",
            "name": "whole_name",
        }

        def map_header(header: Column) -> Column:
            lowercase_header = lower(header)
            subject = when(lowercase_header.startswith("subject"), "declared_subject")
            return subject.otherwise(look_up(lowercase_header, header_to_column))

        target_files = materialize_to_parquet(
            filter_targeted_rows(files, names, entries)
        ).withColumns(
            {
                "prefix": regexp_extract("csv_text", rf"\A{BYTE_ORDER_MARK}?", 0),
                "newline": regexp_extract("csv_text", r"\r?\n", 0),
            }
        )
        skip_reason = (
            when(isnull("is_utf8"), "hidden_name")
            .when(expr("NOT is_utf8"), "not_utf8")
            .when(isnull("columns"), "no_header")
            .when(~_has_column("wks_level"), "no_level_column")
            .when(~_has_column("declared_subject"), "no_subject_column")
        )
        blocks = with_column_mapping(csv_blocks(target_files), map_header)
        self._blocks = materialize(blocks.withColumn("problem", skip_reason))
        self.matches = Matches(entries, self._findable_rows())

    def _findable_rows(self) -> DataFrame:
        candidate_names = array(
            when(
                _has_column("first_name") & _has_column("last_name"),
                name_variants("first_name", "last_name"),
            ),
            when(_has_column("whole_name"), array(normalize("whole_name"))),
        )
        rows = extract_named_fields(self._blocks.filter("problem IS NULL"), _FIELDS)
        return rows.withColumns(
            {
                "row_id": struct("file_id", "row_no"),
                "names": flatten(array_compact(candidate_names)),
            }
        )

    def unusable_files(self) -> DataFrame:
        """Return the targeted files that are skipped, with the reason in `problem`."""
        unusable = self._blocks.filter("first_row = 0 AND problem IS NOT NULL")
        return unusable.select("file_id", "center", "file_name", "problem")

    def edits(self) -> DataFrame:
        """Return one row per matched record, with its old and new level."""
        return self.matches.winners.select(
            "row_id.*", "old_level", "new_level", "applied_seq", "changed"
        )

    def changed_files(self) -> DataFrame:
        """Return all records of files with a level change, with the file columns, row_no and text.

        Only level fields are rewritten. Other fields keep their original text and quoting,
        and each file keeps its byte order mark and line ending style.
        """
        changes = self.edits().filter("changed")
        level_position = expr("int(array_position(columns, 'wks_level'))")
        padding = array_repeat(lit(""), level_position - size("fields"))
        updated_fields = transform(
            concat(split_raw_fields("line"), padding),
            lambda field, i: when(
                i + 1 == level_position, quote_field(col("new_level"))
            ).otherwise(field),
        )
        line = when(col("changed"), array_join(updated_fields, ",")).otherwise(
            col("line")
        )
        return (
            parse_csv_records(semi_join(self._blocks, changes, ["file_id"]))
            .join(changes, ["file_id", "row_no"], "left")
            .withColumn(
                "text", concat(expr("if(row_no = 0, prefix, '')"), line, "newline")
            )
        )
