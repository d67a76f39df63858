"""Derive the expected roster and progress tables from the report archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lag, lead, max_by

from rollbook.functions.text import is_blank, strip
from rollbook.operators.corrections import Matches, filter_by_active_flag
from rollbook.operators.facts import filter_dated_rows, to_facts
from rollbook.operators.loading import deduplicate_progress_batch
from rollbook.operators.names import normalize_person_key, fix_names
from rollbook.operators.roster import consolidate, with_parsed_dates
from rollbook.schemas import FACT_COLUMNS, PERSON_KEY, PROGRESS_KEY, STUDENT_COLUMNS
from rollbook.workspace import materialize


def get_corrected_rows(report_rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply active corrections to the archive, preserving the original level as old_level."""
    return Matches.in_archive(filter_by_active_flag(corrections), report_rows).apply_to(
        report_rows
    )


def build_corrected_facts(
    report_rows: DataFrame,
    corrections: DataFrame | None,
    name_fixes: DataFrame,
    level_codes: DataFrame,
) -> DataFrame:
    """Build facts from the archive with level corrections and name fixes applied.

    Levels are corrected first because the correction log uses the original names.
    """
    df = (
        report_rows
        if corrections is None
        else get_corrected_rows(report_rows, corrections)
    )
    return to_facts(filter_dated_rows(fix_names(df, name_fixes)), level_codes)


def progress_history(facts: DataFrame) -> DataFrame:
    """Return the fact with the highest progress for each progress key, with its source row_id."""
    return deduplicate_progress_batch(facts.selectExpr("row_id", *FACT_COLUMNS))


def build_full_roster(report_rows: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Return one row per person in the archive, with parsed dates and the merged line count."""
    people = consolidate(fix_names(report_rows, name_fixes), ["row_id"])
    return with_parsed_dates(people).selectExpr(*STUDENT_COLUMNS, "line_count")


def reconcile(facts: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the keys where reported facts and the stored table differ, for reported months only.

    A single aggregation over both sides selects and pairs each side's highest progress per key.
    """
    value_expr = "struct(lvs, wks_no)"
    reported = materialize(facts.selectExpr(*PROGRESS_KEY, f"{value_expr} AS reported"))
    # Collect the months to prune the stored table's scan. File names can encode at most 1,200.
    months = reported.agg(collect_set("progress_date")).first()[0]
    stored = progress.filter(col("progress_date").isin(months))
    finding_expr = """CASE
        WHEN stored IS NULL THEN 'not_stored'
        WHEN reported IS NULL THEN 'not_reported'
        WHEN NOT reported.lvs <=> stored.lvs THEN 'level_differs'
        ELSE 'number_differs' END AS finding"""
    return (
        reported.unionByName(
            stored.selectExpr(*PROGRESS_KEY, f"{value_expr} AS stored"),
            allowMissingColumns=True,
        )
        .groupBy(*PROGRESS_KEY)
        .agg(F.max("reported").alias("reported"), F.max("stored").alias("stored"))
        .filter("NOT reported <=> stored")
        .selectExpr(
            *PROGRESS_KEY,
            finding_expr,
            "reported.lvs AS reported_lvs",
            "stored.lvs AS stored_lvs",
            "reported.wks_no AS reported_no",
            "stored.wks_no AS stored_no",
        )
    )


def build_contact_history(report_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's address and phone number by report month."""
    field_key = (*PERSON_KEY, "field_name")
    history_window = Window.partitionBy(*field_key).orderBy("valid_from")
    return (
        normalize_person_key(filter_dated_rows(report_rows))
        .withColumns({name: strip(name) for name in ("address", "tel")})
        .selectExpr(
            *PERSON_KEY,
            "row_id",
            "report_month AS valid_from",
            "explode(map('address', address, 'tel', tel)) AS (field_name, field_value)",
        )
        .filter(~is_blank("field_value") & expr("field_value != 'N/A'"))
        .groupBy(*field_key, "valid_from")
        .agg(max_by("field_value", "row_id").alias("field_value"))
        .withColumn("before", lag("field_value").over(history_window))
        .filter("NOT field_value <=> before")
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .select(*field_key, "valid_from", "valid_to", "field_value")
    )
