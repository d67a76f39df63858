"""DuckDB equivalents of the archive queries that can be expressed in SQL."""

from rollbook.plans.sql_terms import (
    CORRECTED_ROWS,
    FACT_COLUMNS_SQL,
    FULL_NAME,
    HIGHEST_PROGRESS_ORDER,
    PROGRESS_KEY_SQL,
    MONTHS,
    LEVEL_ORDINALS,
    PARSED_DATES,
    PERSON_ROWS,
    PERSON_KEY_SQL,
    blank,
    code,
    select_facts,
    file_month,
    select_first_per_key,
    select_with_name_fixes,
    strip_and_lower,
    normalize,
    parse_date,
    date_from_parts,
    same,
    parse_slash_date,
    strip,
)


def _first_non_null(expr: str) -> str:
    return f"first({expr} ORDER BY r.center, file_name, row_id) FILTER ({expr} IS NOT NULL)"


def _parse_month_name_date(
    pattern: str, year_group: int, month_group: int, day_group: int
) -> str:
    parts = [
        f"regexp_extract(tidied, '^{pattern}$', {group})"
        for group in (year_group, month_group, day_group)
    ]
    return date_from_parts(
        parts[0], f"list_position({MONTHS}, upper({parts[1]}))", parts[2]
    )


def _normalize_columns(columns: str) -> str:
    return ", ".join(f"{normalize(name)} AS {name}" for name in columns.split(", "))


_DATE_WITH_TIME = parse_slash_date(
    r"regexp_extract(tidied, '^(\d\d?/\d\d?/\d{4}) \d\d?:\d\d$', 1)"
)
_MONTH_FIRST_DATE = _parse_month_name_date(r"([A-Za-z]{3})\.(\d\d?), (\d{4})", 3, 1, 2)
_DAY_FIRST_DATE = _parse_month_name_date(r"(\d\d?)-([A-Za-z]{3})-(\d\d)", 3, 2, 1)

REBUILD_PROGRESS_HISTORY = f"""
SELECT row_id, {FACT_COLUMNS_SQL} FROM {select_first_per_key(select_facts(select_with_name_fixes(CORRECTED_ROWS)), PROGRESS_KEY_SQL, f"{HIGHEST_PROGRESS_ORDER}, row_id")}
"""

REBUILD_ROSTER = f"""
SELECT *, {FULL_NAME} AS full_name, {PARSED_DATES}
FROM (SELECT first_name, last_name, {strip_and_lower("email")} AS email, count(*) AS line_count,
        {_first_non_null("dob_raw")} AS dob_raw, {_first_non_null("address")} AS address,
        {_first_non_null(strip("tel"))} AS tel, {_first_non_null("file_name")} AS source_file,
        {_first_non_null("enrollment_date_raw")} AS enrollment_date_raw,
        {_first_non_null("center")} AS center
    FROM {select_with_name_fixes("report_rows")} r GROUP BY ALL)
"""

RECONCILE_PROGRESS = f"""
WITH reported AS ({REBUILD_PROGRESS_HISTORY}),
in_period AS (FROM stored_progress WHERE progress_date IN (SELECT progress_date FROM reported)),
kept AS {select_first_per_key("in_period", PROGRESS_KEY_SQL, HIGHEST_PROGRESS_ORDER)}
SELECT k.*, r.lvs AS reported_lvs, s.lvs AS stored_lvs, r.wks_no AS reported_no,
    s.wks_no AS stored_no, CASE
        WHEN s.progress_date IS NULL THEN 'not_stored'
        WHEN r.progress_date IS NULL THEN 'not_reported'
        WHEN r.lvs IS DISTINCT FROM s.lvs THEN 'level_differs'
        WHEN r.wks_no IS DISTINCT FROM s.wks_no THEN 'number_differs' END AS finding
FROM (SELECT {PROGRESS_KEY_SQL} FROM reported UNION SELECT {PROGRESS_KEY_SQL} FROM kept) k
LEFT JOIN reported r ON {same("k", "r", PROGRESS_KEY_SQL)}
LEFT JOIN kept s ON {same("k", "s", PROGRESS_KEY_SQL)}
WHERE finding IS NOT NULL
"""

EXPORT_ORDERED_PROGRESS = f"""
SELECT row_id, {FACT_COLUMNS_SQL}, row_number() OVER (
    ORDER BY center, first_name, last_name, {code("declared_subject")}, progress_date, row_id
) AS line_no
FROM {select_facts("report_rows")}
"""

REJECTED_REPORT_ROWS = f"""
FROM (SELECT row_id, center, file_name, wks_level, CASE
        WHEN {file_month("file_name")} IS NULL THEN 'no_month'
        WHEN {blank("wks_level")} THEN 'blank_level'
        WHEN NOT EXISTS (FROM {LEVEL_ORDINALS} o WHERE o.wks_level = {code("r.wks_level")})
            THEN 'unknown_level' END AS reason
    FROM report_rows r)
WHERE reason IS NOT NULL
"""

CONTACT_HISTORY = f"""
WITH typed AS (
    SELECT {PERSON_KEY_SQL}, report_month, row_id, unnest(['address', 'tel']) AS field_name,
        unnest([{strip("address")}, {strip("tel")}]) AS field_value
    FROM {PERSON_ROWS}),
given AS (FROM typed WHERE NOT {blank("field_value")} AND field_value != 'N/A'),
changes AS (
    FROM {select_first_per_key("given", f"{PERSON_KEY_SQL}, field_name, report_month", "row_id DESC")}
    QUALIFY field_value IS DISTINCT FROM
        lag(field_value) OVER (PARTITION BY {PERSON_KEY_SQL}, field_name ORDER BY report_month))
SELECT {PERSON_KEY_SQL}, field_name, field_value, report_month AS valid_from,
    lead(report_month) OVER (PARTITION BY {PERSON_KEY_SQL}, field_name ORDER BY report_month) AS valid_to
FROM changes
"""

SUBJECT_MISMATCHES = f"""
SELECT row_id, center, file_name, declared_code, level_subject, count(*) OVER (
    PARTITION BY center, file_name, level_subject,
        {strip("first_name")}, {strip("last_name")}, {strip("email")}) > 1 AS collides
FROM (SELECT *, if({code("wks_level")} LIKE 'E%', 'E', 'M') AS level_subject,
        nullif({code("declared_subject")}[1], '') AS declared_code
    FROM report_rows WHERE NOT {blank("wks_level")})
QUALIFY declared_code != level_subject
"""

RECOVER_UNPARSED_DATES = f"""
WITH typed AS (
    SELECT row_id, unnest(['dob_raw', 'enrollment_date_raw']) AS field_name,
        unnest([dob_raw, enrollment_date_raw]) AS raw_text
    FROM report_rows),
unparsed AS (
    SELECT *, regexp_replace({strip("raw_text")}, '/ +', '/', 'g') AS tidied
    FROM typed WHERE NOT {blank("raw_text")} AND {parse_date("raw_text")} IS NULL),
readings AS (
    SELECT *, {parse_date("tidied")} AS spacing, {_DATE_WITH_TIME} AS with_time,
        {_MONTH_FIRST_DATE} AS month_first, {_DAY_FIRST_DATE} AS day_first,
        DATE '1899-12-30' + try_cast(regexp_extract(tidied, '^[0-9]{{5}}$') AS INT) AS serial
    FROM unparsed)
SELECT row_id, field_name, raw_text,
    coalesce(spacing, with_time, month_first, day_first, serial) AS recovered, CASE
        WHEN spacing IS NOT NULL THEN 'spacing' WHEN with_time IS NOT NULL THEN 'with_time'
        WHEN month_first IS NOT NULL THEN 'month_first' WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN serial IS NOT NULL THEN 'serial' ELSE 'unknown' END AS shape
FROM readings
"""

REPORT_QUALITY_PROFILE = f"""
SELECT center, file_name, count(*) AS row_count,
    count(*) FILTER ({blank("first_name")} OR {blank("last_name")}) AS blank_name,
    count(*) FILTER ({blank("email")}) AS blank_email,
    count(*) FILTER ({blank("tel")}) AS blank_tel,
    count(*) FILTER ({blank("dob_raw")}) AS blank_dob,
    count(*) FILTER ({blank("wks_level")}) AS blank_level,
    count(*) FILTER (email != lower(email)) AS mixed_case_email,
    count(*) - count(DISTINCT ({normalize("first_name")}, {normalize("last_name")},
        {normalize("email")}, {normalize("declared_subject")})) AS repeated_lines
FROM report_rows GROUP BY center, file_name
"""

MISSING_MONTHLY_REPORTS = f"""
WITH reported AS (SELECT DISTINCT center, report_month FROM {PERSON_ROWS}),
owed AS (
    SELECT center, unnest(generate_series(
        min(report_month), (SELECT max(report_month) FROM reported), INTERVAL 1 MONTH))::DATE AS due
    FROM reported GROUP BY center)
SELECT center, due AS missing_month,
    max(report_month) FILTER (report_month < due) AS previous_month,
    min(report_month) FILTER (report_month > due) AS next_month
FROM owed JOIN reported USING (center)
GROUP BY center, due HAVING NOT bool_or(report_month = due)
"""

_ENTRY_KEY = f"center, report_month, {PERSON_KEY_SQL}, declared_subject"

RESENT_REPORT_CHANGES = f"""
WITH entries AS (SELECT * REPLACE ({_normalize_columns(f"{PERSON_KEY_SQL}, declared_subject")}) FROM {PERSON_ROWS}),
versions AS (
    SELECT row_id, {_ENTRY_KEY}, lag(file_name) OVER sent AS old_file, file_name AS new_file,
        lag(wks_level) OVER sent AS old_level, wks_level AS new_level,
        lag(wks_no) OVER sent AS old_no, wks_no AS new_no
    FROM {select_first_per_key("entries", f"{_ENTRY_KEY}, file_name", "row_id DESC")}
    WINDOW sent AS (PARTITION BY {_ENTRY_KEY} ORDER BY landed_at, row_id))
SELECT * FROM versions
WHERE old_file IS NOT NULL AND ({normalize("old_level")} != {normalize("new_level")}
    OR {normalize("old_no")} != {normalize("new_no")})
"""

NEAR_DUPLICATE_REPORTS = f"""
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY center, file_name) AS size
    FROM (SELECT DISTINCT center, file_name,
        {_normalize_columns("first_name, last_name, wks_level, wks_no")} FROM report_rows))
SELECT a.center AS center_a, a.file_name AS file_a, b.center AS center_b, b.file_name AS file_b,
    count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
FROM lines a JOIN lines b USING (first_name, last_name, wks_level, wks_no)
WHERE (a.center, a.file_name) < (b.center, b.file_name)
GROUP BY ALL HAVING similarity >= 0.6
"""
