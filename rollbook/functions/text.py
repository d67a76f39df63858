"""Column expressions for cleaning and comparing manually entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rlike,
    startswith,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

ColumnLike = Column | str

# Characters with the Unicode White_Space property. Spark's trim() only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Placeholders that legacy tools wrote for missing values, in uppercase.
NULL_PLACEHOLDERS = ("", "NAN", "NONE", "NULL")


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnLike) -> Column:
    """Trim surrounding whitespace, including tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse(text: ColumnLike) -> Column:
    """Trim and collapse each run of whitespace to one space. Null becomes an empty string."""
    return trim(regexp_replace(null_to_empty(text), r"(?U)\s+", " "))


def normalize(text: ColumnLike) -> Column:
    """Collapse whitespace and lowercase a name for comparison. Never returns null."""
    return lower(collapse(text))


def normalize_code(text: ColumnLike) -> Column:
    """Trim and uppercase a level, subject or status code for comparison."""
    return upper(strip(text))


def normalize_email(email: ColumnLike) -> Column:
    """Trim and lowercase an email address to match the roster's format."""
    return lower(strip(email))


def is_blank(text: ColumnLike) -> Column:
    """Check whether a value is null, empty, whitespace or a null placeholder."""
    return normalize_code(null_to_empty(text)).isin(*NULL_PLACEHOLDERS)


def full_name(first_name: ColumnLike, last_name: ColumnLike) -> Column:
    """Format a name as `Last, First`, treating null parts as empty strings."""
    return concat(null_to_empty(last_name), lit(", "), null_to_empty(first_name))


def subject_initial(subject: ColumnLike) -> Column:
    """Return the subject's lowercase initial (empty if missing), so `M`, `math` and ` Math` match."""
    return substring(normalize(subject), 1, 1)


def subject_of_level(level_code: ColumnLike) -> Column:
    """Return English if the level code starts with E, otherwise Math."""
    return when(startswith(level_code, lit("E")), "English").otherwise("Math")


def normalize_email_or_null(email: ColumnLike) -> Column:
    """Return the normalized email address, or null if it is blank."""
    return when(~is_blank(email), normalize_email(email))


def phone_contact(tel: ColumnLike) -> Column:
    """Return the last ten digits of a phone number in any format, or null if it has fewer."""
    digits = regexp_replace(tel, "[^0-9]+", "")
    return when(length(digits) >= 10, substring(digits, -10, 10))


def regexp_extract_or_null(text: ColumnLike, pattern: str) -> Column:
    """Extract the first capture group, or return null if the pattern does not match.

    `regexp_extract` returns an empty string instead, and a cast that fails on it is twenty times
    slower than one that succeeds.
    """
    return when(rlike(text, lit(pattern)), regexp_extract(text, pattern, 1))


def look_up(key: ColumnLike, mapping: Mapping[str, str | int]) -> Column:
    """Look up a key in a small static mapping, returning null if it is not found."""
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, key)
