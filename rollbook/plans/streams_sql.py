"""DuckDB queries that compute the final output tables of the streaming queries."""

from rollbook.plans.sql_terms import (
    ACTIVE,
    ALL_STUDENTS,
    FACT_COLUMNS_SQL,
    HIGHEST_PROGRESS_ORDER,
    PROGRESS_KEY_SQL,
    PERSON_ROWS,
    PERSON_KEY_SQL,
    STUDENT_KEY_SQL,
    TRACK_KEY_SQL,
    file_month,
    select_first_per_key,
    matches,
    select_monthly_levels,
    same,
    select_new_rows,
)

_DEDUPED_PROGRESS = select_first_per_key(
    "progress_batch", PROGRESS_KEY_SQL, f"batch_at, {HIGHEST_PROGRESS_ORDER}, row_id"
)

STREAM_INCREMENTAL_LOAD = f"""
SELECT row_id, {FACT_COLUMNS_SQL}, EXISTS (FROM {ALL_STUDENTS} s WHERE {same("p", "s", STUDENT_KEY_SQL)}) AS linked
FROM {select_new_rows(_DEDUPED_PROGRESS, "stored_progress", PROGRESS_KEY_SQL)} p
"""

STREAM_CORRECTIONS = f"""
SELECT row_id, wks_level AS old_level, change_to AS wks_level, seq AS applied_seq,
    count(*) OVER (PARTITION BY row_id) AS corrections
FROM {matches(ACTIVE)} QUALIFY seq = max(seq) OVER (PARTITION BY row_id)
"""

STREAM_LEVEL_DROP_ALERTS = f"""
WITH history AS {select_monthly_levels("stored_progress")},
levels AS (
    SELECT *, false AS is_new FROM history
    UNION ALL SELECT *, true FROM {select_new_rows(select_monthly_levels("progress_batch"), "history", PROGRESS_KEY_SQL)})
SELECT {PROGRESS_KEY_SQL}, lvs, lag(progress_date) OVER track AS prev_month, lag(lvs) OVER track AS prev_lvs
FROM levels WINDOW track AS (PARTITION BY {TRACK_KEY_SQL} ORDER BY progress_date)
QUALIFY lvs < prev_lvs AND (is_new OR lag(is_new) OVER track)
"""

STREAM_REPORT_ARRIVALS = f"""
SELECT center, date_trunc('week', landed_at)::DATE AS week_start, count(*) AS row_count,
    count(DISTINCT file_name) AS file_count, count(*) - count(report_month) AS undated_rows,
    count(*) FILTER (landed_at >= report_month + INTERVAL 2 MONTH) AS late_rows
FROM (SELECT *, {file_month("file_name")} AS report_month FROM report_rows)
GROUP BY ALL
"""

STREAM_ENROLLMENT_SPELLS = f"""
WITH months AS (
    SELECT *, date_diff('month', lag(report_month) OVER person, report_month) AS gap
    FROM (SELECT DISTINCT {PERSON_KEY_SQL}, report_month FROM {PERSON_ROWS})
    WINDOW person AS (PARTITION BY {PERSON_KEY_SQL} ORDER BY report_month))
SELECT {PERSON_KEY_SQL}, start_month, max(report_month) AS end_month, count(*) AS reported_months
FROM (SELECT *, max(if(gap <= 2, NULL, report_month))
    OVER (PARTITION BY {PERSON_KEY_SQL} ORDER BY report_month) AS start_month FROM months)
GROUP BY ALL
"""
