"""Table-driven unit tests for the column functions."""

from datetime import date

import pytest
from pyspark.sql.functions import coalesce, explode, lit, to_date

from rollbook.functions import dates, file_names, numbers, text

_BIRTH_DATE = date(2001, 2, 3)
_UNPARSEABLE_DATES = (
    None,
    " ",
    " 2001-02-03",
    "2001-02-03\n",
    "2001-2-3",
    "2/3/2001 0:00",
    "2/3/201",
    "2/30/2001",
    "13/1/01",
    "0000-01-01",
    "2001-02-03 24:00:00",
    "36925",
    "٢/٣/٢٠٠١",
)
_CASES = {
    "strip": (
        text.strip,
        {"\t a  b\xa0\n": "a  b", "\u3000": "", "\u200b": "\u200b", None: None},
    ),
    "normalize": (text.normalize, {" Zoé\xa0\n DOE ": "zoé doe", None: ""}),
    "is_blank": (
        text.is_blank,
        {None: True, "\t": True, " nOnE ": True, "N/A": False, "0": False},
    ),
    "subject_initial": (text.subject_initial, {" Math": "m", "": "", None: ""}),
    "full_name": (
        lambda name: text.full_name(name, lit("Doe")),
        {"A": "Doe, A", None: "Doe, "},
    ),
    "phone_contact": (
        text.phone_contact,
        {"+1 (555) 010-0100": "5550100100", "010-0100": None},
    ),
    "parse_integer": (
        numbers.parse_integer,
        {"-07\n": -7, "12.0": None, "9" * 19: None, "": None},
    ),
    "coerce_integer": (
        numbers.coerce_integer,
        {"12.00": 12, "12.": 12, "12.5": None, "1e3": None},
    ),
    "parse_date": (
        dates.parse_date,
        {
            **dict.fromkeys(
                ("2001-02-03", "2001-02-03\t 23:59:59", "2/3/01", "02/03/2001"),
                _BIRTH_DATE,
            ),
            "2/3/69": date(2069, 2, 3),
            "2/3/70": date(1970, 2, 3),
            "2/29/00": date(2000, 2, 29),
            "2/3/0016": date(16, 2, 3),
            **dict.fromkeys(_UNPARSEABLE_DATES),
        },
    ),
    "lenient_dates": (
        lambda raw: coalesce(
            *dates.lenient_dates(dates.normalize_date_text(raw)).values()
        ),
        {
            **dict.fromkeys(
                ("2/3/ 2001 ", "2/3/2001 99:99", "fEB.3, 2001", "3-Feb-01"), _BIRTH_DATE
            ),
            "36925": _BIRTH_DATE,
            **dict.fromkeys(("Feb.30, 2001", "3-Foo-01", "3692", "ask parent")),
        },
    ),
    "completed_years": (
        lambda dob: dates.completed_years(to_date(dob), lit(date(2025, 3, 1))),
        {"2015-03-01": 10, "2015-03-02": 9, "2016-02-29": 9, "2025-03-01": 0},
    ),
    "file_month": (
        file_names.file_month,
        {
            "REPORT DEC 011530.csv": date(2029, 12, 1),
            "SUMMARY OCT 111524.csv": date(2024, 3, 1),
            "april 0525.XLSX": date(2025, 4, 1),
            **dict.fromkeys(
                ("APR 051425 (1).csv", "051425.csv", "APR 051425.txt", "APR 425.csv")
            ),
        },
    ),
    "file_month_as_stamped": (
        lambda name: file_names.file_month(name, december_fix=False),
        {"REPORT DEC 011530.csv": date(2030, 12, 1)},
    ),
    "file_key": (
        file_names.file_key,
        {" A b .CSV ": "a b", ".csv": "", " \t": None, None: None},
    ),
}


@pytest.mark.parametrize(("function", "expected"), _CASES.values(), ids=_CASES)
def test_column_function_returns_expected_values(spark, function, expected):
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("value"))
    assert dict(input_df.select("value", function("value")).collect()) == expected
