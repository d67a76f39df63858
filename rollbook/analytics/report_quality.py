"""Data quality checks on the archived reports, used to identify centers that need follow-up."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    levenshtein,
    lit,
    struct,
    substring,
    when,
)

from rollbook.analytics.tracks import track_window
from rollbook.functions.dates import lenient_dates, parse_date, normalize_date_text
from rollbook.functions.text import (
    normalize_code,
    normalize_email_or_null,
    is_blank,
    normalize,
    phone_contact,
    strip,
    subject_of_level,
)
from rollbook.operators.facts import filter_dated_rows, get_level_ordinals, to_facts
from rollbook.operators.history import get_corrected_rows
from rollbook.operators.keys import flag_key_exists, null_safe_join, semi_join
from rollbook.operators.ordering import with_lag
from rollbook.operators.similarity import MAX_EDITS, edit_signatures, find_similar_sets
from rollbook.schemas import PERSON_KEY, PROGRESS_KEY, RAW_DATE_COLUMNS, REPORT_KEY
from rollbook.workspace import materialize

# With this many counters, the error in a frequent value's count is under 0.05% of all rows.
_MAX_SKETCH_ITEMS = 10_000


def profile_report_quality(report_rows: DataFrame) -> DataFrame:
    """Count blank fields, mixed-case emails and duplicate lines in each report."""
    checks = {
        "blank_name": is_blank("first_name") | is_blank("last_name"),
        "blank_email": is_blank("email"),
        "blank_tel": is_blank("tel"),
        "blank_dob": is_blank("dob_raw"),
        "blank_level": is_blank("wks_level"),
        "mixed_case_email": expr("email != lower(email)"),
    }
    line_key = (normalize(name) for name in (*PERSON_KEY, "declared_subject"))
    return (
        report_rows.groupBy(*REPORT_KEY, *line_key)
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .groupBy(*REPORT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", *checks)),
            expr("sum(row_count - 1) AS repeated_lines"),
        )
    )


def find_subject_mismatches(report_rows: DataFrame) -> DataFrame:
    """Find rows whose declared subject differs from the subject implied by their level.

    `collides` is true when the report has another row with the same progress key, in which case a
    load keeps only one of them.
    """
    key_cols = (*REPORT_KEY, *PERSON_KEY, "level_subject")
    normalized = report_rows.filter(~is_blank("wks_level")).withColumns(
        {
            **{name: strip(name) for name in PERSON_KEY},
            "level_subject": substring(
                subject_of_level(normalize_code("wks_level")), 1, 1
            ),
            "declared_code": substring(normalize_code("declared_subject"), 1, 1),
        }
    )
    mismatches = normalized.filter("declared_code NOT IN ('', level_subject)")
    duplicate_keys = normalized.groupBy(*key_cols).count().filter("count > 1")
    return flag_key_exists(mismatches, duplicate_keys, key_cols, "collides").select(
        "row_id", *REPORT_KEY, "declared_code", "level_subject", "collides"
    )


def find_unknown_levels(report_rows: DataFrame, level_codes: DataFrame) -> DataFrame:
    """Find levels missing from the lookup and suggest the nearest valid code within two edits."""
    valid_codes = get_level_ordinals(level_codes).select(
        col("wks_level").alias("suggestion"),
        explode(edit_signatures("wks_level")).alias("signature"),
    )
    reported_codes = (
        report_rows.groupBy("wks_level", "center")
        .count()
        .groupBy(normalize_code("wks_level").alias("typed_level"))
        .agg(
            F.sum("count").alias("row_count"), count_distinct("center").alias("centers")
        )
        .filter(~is_blank("typed_level"))
    )
    distance = levenshtein("typed_level", "suggestion", MAX_EDITS)
    candidate = when(distance >= 0, struct(distance.alias("distance"), "suggestion"))
    return (
        reported_codes.withColumn("signature", explode(edit_signatures("typed_level")))
        .join(valid_codes, "signature", "left")
        .groupBy("typed_level", "row_count", "centers")
        .agg(F.min(candidate).alias("nearest"))
        .filter("NOT nearest.distance <=> 0")
        .select(
            "typed_level",
            "row_count",
            "centers",
            "nearest.suggestion",
            "nearest.distance",
        )
    )


def recover_dates(report_rows: DataFrame) -> DataFrame:
    """Return raw dates the loader parses as null, with the detected format and recovered date."""
    parsed = lenient_dates("tidied")
    date_format = coalesce(
        *(when(isnotnull(name), name) for name in parsed), lit("unknown")
    )
    return (
        report_rows.unpivot(
            "row_id", list(RAW_DATE_COLUMNS.values()), "field_name", "raw_text"
        )
        .filter(isnull(parse_date("raw_text")) & ~is_blank("raw_text"))
        .withColumn("tidied", normalize_date_text("raw_text"))
        .withColumns(parsed)
        .select(
            "row_id",
            "field_name",
            "raw_text",
            date_format.alias("shape"),
            coalesce(*parsed).alias("recovered"),
        )
    )


def find_missing_months(report_rows: DataFrame) -> DataFrame:
    """Find each center's unreported months, from its first report to the latest of any center."""
    reported = filter_dated_rows(report_rows.select(*REPORT_KEY).distinct()).selectExpr(
        "center", "report_month AS previous_month"
    )
    latest_month = reported.agg(F.max("previous_month")).scalar()
    window = Window.partitionBy("center").orderBy("previous_month")
    return (
        reported.distinct()
        .withColumn("next_month", lead("previous_month").over(window))
        .withColumn("last_owed", coalesce(add_months("next_month", -1), latest_month))
        .selectExpr(
            "center",
            "explode(sequence(previous_month, last_owed, INTERVAL 1 MONTH)) AS missing_month",
            "previous_month",
            "next_month",
        )
        .filter("missing_month > previous_month")
    )


def find_resubmission_changes(report_rows: DataFrame) -> DataFrame:
    """Find levels and worksheet numbers that changed when a monthly report was resubmitted.

    Few months have multiple files, so those are identified first and only their rows are compared.
    """
    month_key = ("center", "report_month")
    files = materialize(filter_dated_rows(report_rows.select(*REPORT_KEY).distinct()))
    resubmitted = semi_join(
        files, files.groupBy(*month_key).count().filter("count > 1"), month_key
    )
    line_key = (*PERSON_KEY, "declared_subject")
    versions = (
        null_safe_join(report_rows, resubmitted, REPORT_KEY)
        .withColumns({name: normalize(name) for name in line_key})
        .groupBy(*month_key, *line_key, "file_name")
        .agg(
            expr("max(struct(row_id, landed_at, file_name, wks_level, wks_no)) AS sent")
        )
    )
    new_values, old_values = (
        array(normalize(f"{version}.wks_level"), normalize(f"{version}.wks_no"))
        for version in ("sent", "previous.sent")
    )
    return (
        with_lag(
            versions, (*month_key, *line_key), ("sent.landed_at", "sent.row_id"), "sent"
        )
        .filter(isnotnull("previous") & (new_values != old_values))
        .selectExpr(
            "sent.row_id",
            *month_key,
            *line_key,
            "previous.sent.file_name AS old_file",
            "sent.file_name AS new_file",
            "previous.sent.wks_level AS old_level",
            "sent.wks_level AS new_level",
            "previous.sent.wks_no AS old_no",
            "sent.wks_no AS new_no",
        )
    )


def find_near_duplicate_reports(
    report_rows: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Find all report pairs whose distinct lines have a Jaccard similarity of at least `threshold`.

    Exact duplicates are detected by a 128-bit fingerprint and compared only once.
    """
    # Normalized text contains no tabs, so a tab is a safe field delimiter.
    fields = (
        normalize(name) for name in ("first_name", "last_name", "wks_level", "wks_no")
    )
    lines = materialize(
        report_rows.select(
            struct(*REPORT_KEY).alias("report"), concat_ws("\t", *fields).alias("item")
        ).distinct()
    )
    fingerprint = (
        "struct(count(*) AS size, bit_xor(xxhash64(1, item)) AS high,"
        " bit_xor(xxhash64(2, item)) AS low) AS set_id"
    )
    reports = materialize(lines.groupBy("report").agg(expr(fingerprint)))
    deduped = reports.groupBy("set_id").agg(
        F.min("report").alias("report"), count("*").alias("copies")
    )
    set_items = null_safe_join(lines, deduped, ["report"]).select(
        "set_id", "set_id.size", "item"
    )
    exact_matches = deduped.filter("copies > 1").selectExpr("set_id", "set_id", "1D")
    pairs = find_similar_sets(set_items, threshold).union(exact_matches)
    for side in "ab":
        side_reports = reports.selectExpr(f"set_id AS set_{side}", f"report AS {side}")
        pairs = null_safe_join(pairs, side_reports, [f"set_{side}"])
    return pairs.filter("set_a != set_b OR a < b").selectExpr(
        "least(a, b).center AS center_a",
        "least(a, b).file_name AS file_a",
        "greatest(a, b).center AS center_b",
        "greatest(a, b).file_name AS file_b",
        "similarity",
    )


def find_frequent_contacts(
    report_rows: DataFrame, min_support: float = 0.0075
) -> DataFrame:
    """Find emails and phone numbers estimated to make up at least `min_support` of non-null values.

    Each task keeps a fixed-size frequent-items sketch, so the distinct values are never shuffled.
    """
    top_k_sql = (
        f"approx_top_k(value, {int(1 / min_support)}, {_MAX_SKETCH_ITEMS}) AS top"
    )
    emails, phones = (
        report_rows.select(explode(array_compact(array(contact))).alias("value"))
        .selectExpr(top_k_sql, "count(*) AS total")
        .selectExpr(f"'{name}' AS field_name", "total", "inline(top)")
        for name, contact in (
            ("email", normalize_email_or_null("email")),
            ("tel", phone_contact("tel")),
        )
    )
    return (
        emails.union(phones)
        .filter(col("count") >= col("total") * min_support)
        .selectExpr("field_name", "item AS field_value", "count AS estimated_rows")
    )


def measure_correction_impact(
    report_rows: DataFrame, correction_log: DataFrame, level_codes: DataFrame
) -> DataFrame:
    """Count the level drops that active corrections resolve or introduce at each center.

    Original and corrected levels are processed together, so tracks are built and sorted only once.
    """
    versions_sql = """inline(if(old_level <=> wks_level,
        array(struct(old_level AS level, true AS typed, true AS corrected)),
        array(struct(old_level AS level, true AS typed, false AS corrected),
              struct(wks_level AS level, false AS typed, true AS corrected))))"""
    rows = filter_dated_rows(
        get_corrected_rows(report_rows, correction_log)
    ).selectExpr("*", versions_sql)
    prior_window = track_window().rowsBetween(Window.unboundedPreceding, -1)
    drops = (
        to_facts(rows.withColumn("wks_level", col("level")), level_codes)
        .groupBy(*PROGRESS_KEY)
        .agg(
            expr("max(if(typed, lvs, NULL)) AS before"),
            expr("max(if(corrected, lvs, NULL)) AS after"),
        )
        .withColumns(
            {
                name: coalesce(
                    col(name) < last(name, True).over(prior_window), lit(False)
                )
                for name in ("before", "after")
            }
        )
        .groupBy("center")
        .agg(
            expr("count_if(before) AS drops_before"),
            expr("count_if(after) AS drops_after"),
            expr("count_if(before AND NOT after) AS resolved"),
            expr("count_if(after AND NOT before) AS introduced"),
        )
    )
    return (
        report_rows.select("center").distinct().join(drops, "center", "left").fillna(0)
    )
