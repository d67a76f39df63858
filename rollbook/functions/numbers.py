"""Integer parsing. Invalid input returns null regardless of the session's ANSI mode."""

from pyspark.sql import Column

from rollbook.functions.text import ColumnLike, regexp_extract_or_null, strip


def parse_integer(text: ColumnLike) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return regexp_extract_or_null(strip(text), r"\A([+-]?[0-9]+)\z").try_cast("bigint")


def coerce_integer(text: ColumnLike) -> Column:
    """Parse an integer, accepting spreadsheet values like `12.0`. Fractional values return null."""
    return regexp_extract_or_null(
        strip(text), r"\A([+-]?[0-9]{1,18})(?:\.0*)?\z"
    ).try_cast("bigint")
