"""Parsing of manually entered dates, and calendar month arithmetic.

Each supported format is rewritten to year-month-day and cast once. This defines the century of
two-digit years here rather than in a parser setting, and returns null for invalid dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    dayofmonth,
    find_in_set,
    floor,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    to_date,
    trunc,
    upper,
    when,
    year,
)

from rollbook.functions.text import ColumnLike, regexp_extract_or_null, strip

MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_MONTH_AND_DAY = r"(\d\d?)/(\d\d?)"

# Patterns and replacements for the roster's date formats. Years 70 to 99 map to the 1900s.
_DATE_PATTERNS = {
    rf"({_ISO_DATE})(?:\s+(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?": "$1",
    rf"{_MONTH_AND_DAY}/({_YEAR})": "$3-$1-$2",
    rf"{_MONTH_AND_DAY}/([0-6]\d)": "20$3-$1-$2",
    rf"{_MONTH_AND_DAY}/([7-9]\d)": "19$3-$1-$2",
}
_DATETIME_PATTERNS = {rf"{_MONTH_AND_DAY}/({_YEAR}) \d\d?:\d\d": "$3-$1-$2"}
_MONTH_FIRST_PATTERNS = {rf"([A-Za-z]{{3}})\.(\d\d?), ({_YEAR})": "$3-$1-$2"}
_DAY_FIRST_PATTERNS = {
    r"(\d\d?)-([A-Za-z]{3})-([0-6]\d)": "20$3-$2-$1",
    r"(\d\d?)-([A-Za-z]{3})-([7-9]\d)": "19$3-$2-$1",
}


def _rewrite_date_text(text: ColumnLike, patterns: dict[str, str]) -> Column:
    candidates = []
    for pattern, replacement in patterns.items():
        anchored = lit(rf"\A{pattern}\z")
        candidates.append(
            when(rlike(text, anchored), regexp_replace(text, anchored, replacement))
        )
    return coalesce(*candidates)


def parse_date(text: ColumnLike) -> Column:
    """Parse `YYYY-MM-DD`, `YYYY-MM-DD HH:MM:SS`, `M/D/YY` or `M/D/YYYY` without trimming."""
    return _rewrite_date_text(text, _DATE_PATTERNS).try_cast("date")


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a `YYYY-MM-DD` date, ignoring surrounding whitespace."""
    return regexp_extract_or_null(strip(text), rf"\A({_ISO_DATE})\z").try_cast("date")


def normalize_date_text(text: ColumnLike) -> Column:
    """Remove surrounding whitespace and spaces after slashes so the date can be parsed."""
    return regexp_replace(strip(text), "/ +", "/")


def lenient_dates(text: ColumnLike) -> dict[str, Column]:
    """Return fallback parses of normalized text, keyed by format name. At most one is non-null."""
    month_name = regexp_extract(text, "[A-Za-z]{3}", 0)
    month_num = find_in_set(upper(month_name), lit(",".join(MONTH_NAMES))).cast(
        "string"
    )
    serial = regexp_extract_or_null(text, r"\A(\d{5})\z").try_cast("int")
    return {
        "spacing": parse_date(text),
        "with_time": _rewrite_date_text(text, _DATETIME_PATTERNS).try_cast("date"),
        "month_first": replace(
            _rewrite_date_text(text, _MONTH_FIRST_PATTERNS), month_name, month_num
        ).try_cast("date"),
        "day_first": replace(
            _rewrite_date_text(text, _DAY_FIRST_PATTERNS), month_name, month_num
        ).try_cast("date"),
        "serial": date_add(to_date(lit(SERIAL_EPOCH)), serial),
    }


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date to the first of the month, the project's standard month representation."""
    return trunc(date_col, "month")


def months_apart(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def completed_years(birth_date: ColumnLike, as_of_date: ColumnLike) -> Column:
    """Return the age in completed years on `as_of_date`."""
    before_birthday = (dayofmonth(as_of_date) < dayofmonth(birth_date)).cast("int")
    return floor((months_apart(birth_date, as_of_date) - before_birthday) / 12).cast(
        "int"
    )
