"""Transform report rows into progress facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from rollbook.functions.file_names import file_month
from rollbook.functions.text import normalize_code, is_blank, strip, subject_of_level
from rollbook.operators.keys import (
    flag_key_exists,
    null_safe_join,
    filter_not_null_without_pushdown,
)
from rollbook.operators.names import strip_names, with_full_name
from rollbook.operators.ordering import asc_nulls_last


def filter_dated_rows(report_rows: DataFrame) -> DataFrame:
    """Parse report_month from the file name and drop archived rows that have no month."""
    df = report_rows.withColumn("report_month", file_month("file_name"))
    return filter_not_null_without_pushdown(df, "report_month")


def get_level_ordinals(level_codes: DataFrame) -> DataFrame:
    """Return one ordinal per valid level code, using the lowest for duplicate codes."""
    return (
        level_codes.filter(isnotnull("lvs") & ~is_blank("wks_level"))
        .groupBy(normalize_code("wks_level").alias("wks_level"))
        .agg(F.min("lvs").alias("lvs"))
    )


def repeated_level_codes(level_codes: DataFrame) -> DataFrame:
    """Return duplicate codes in the lookup table with their count and ordinal range."""
    return (
        level_codes.filter(~is_blank("wks_level"))
        .groupBy(normalize_code("wks_level").alias("wks_level"))
        .agg(
            count("*").alias("entries"),
            F.min("lvs").alias("lowest_lvs"),
            F.max("lvs").alias("highest_lvs"),
        )
        .filter("entries > 1")
    )


def to_facts(df: DataFrame, level_codes: DataFrame) -> DataFrame:
    """Add the fact columns, dropping rows that lack a report_month or a known level.

    The subject is derived from the level because the subject declared by staff is often wrong.
    """
    normalized = strip_names(df.filter("report_month IS NOT NULL")).withColumns(
        {"email": strip("email"), "wks_level": normalize_code("wks_level")}
    )
    return (
        with_full_name(
            null_safe_join(normalized, get_level_ordinals(level_codes), ["wks_level"])
        )
        .withColumn("subject", subject_of_level("wks_level"))
        .withColumnRenamed("report_month", "progress_date")
    )


def get_rejected_rows(report_rows: DataFrame, level_codes: DataFrame) -> DataFrame:
    """Return the full archived rows that produce no fact, with the first rejection reason."""
    known_codes = get_level_ordinals(level_codes).withColumnRenamed(
        "wks_level", "_code"
    )
    normalized = report_rows.withColumn("_code", normalize_code("wks_level"))
    reason = (
        when(isnull(file_month("file_name")), "no_month")
        .when(col("_known"), None)
        .when(is_blank("wks_level"), "blank_level")
        .otherwise("unknown_level")
    )
    flagged = flag_key_exists(normalized, known_codes, ["_code"], "_known").withColumn(
        "reason", reason
    )
    return filter_not_null_without_pushdown(flagged, "reason").drop("_code", "_known")


def export_order(*tiebreakers: str) -> list[Column]:
    """Return the sort order for progress exports: center, student, declared subject and month."""
    subject = normalize_code("declared_subject")
    return asc_nulls_last(
        "center", "first_name", "last_name", subject, "progress_date", *tiebreakers
    )
