"""Column expressions that extract report metadata from file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    contains,
    lit,
    lower,
    make_date,
    regexp_extract,
    regexp_replace,
    upper,
    when,
)

from rollbook.functions.dates import MONTH_NAMES
from rollbook.functions.text import ColumnLike, strip


def file_month(file_name: ColumnLike, december_fix: bool = True) -> Column:
    """Parse the report month from a file name like `RPT APR 051425.csv`, or return null.

    The month is the first of JAN to DEC, in calendar order, found anywhere in the name. The year
    comes from the date suffix. December reports are dated in January, so their year is
    decremented; disable `december_fix` for files already renamed to account for this.
    """
    upper_name = upper(file_name)
    offsets = (*range(11), -1 if december_fix else 11)
    months_after_january = coalesce(
        *(
            when(contains(upper_name, lit(month)), n)
            for month, n in zip(MONTH_NAMES, offsets)
        )
    )
    year = regexp_extract(file_name, r"\d\d(\d\d)(?i:\.csv|\.xlsx)?\z", 1).try_cast(
        "int"
    )
    return add_months(make_date(year + 2000, lit(1), lit(1)), months_after_january)


def file_key(file_name: ColumnLike) -> Column:
    """Build the corrections join key: the trimmed, lowercase name without `.csv`, or null if empty."""
    trimmed = strip(file_name)
    return when(
        trimmed != "", lower(strip(regexp_replace(trimmed, r"(?i)\.csv\z", "")))
    )
