"""DuckDB equivalents of the load queries that can be expressed in SQL."""

from rollbook.plans.sql_terms import (
    ALL_STUDENTS,
    FACT_COLUMNS_SQL,
    HIGHEST_PROGRESS_ORDER,
    PROGRESS_KEY_SQL,
    PARSED_DATES,
    STUDENT_KEY_SQL,
    select_first_per_key,
    same,
    select_new_rows,
)
from rollbook.schemas import PROGRESS_SCHEMA, STUDENTS_SCHEMA

_DEDUPED_STUDENTS = select_first_per_key("student_batch", STUDENT_KEY_SQL, "row_id")
_DEDUPED_PROGRESS = select_first_per_key(
    "progress_batch", PROGRESS_KEY_SQL, f"{HIGHEST_PROGRESS_ORDER}, row_id"
)
_NEW_STUDENTS = select_new_rows(_DEDUPED_STUDENTS, "stored_students", STUDENT_KEY_SQL)
_NEW_PROGRESS = select_new_rows(_DEDUPED_PROGRESS, "stored_progress", PROGRESS_KEY_SQL)
PROGRESS_BEFORE_LINKING = f"""(SELECT {FACT_COLUMNS_SQL}, student_id, false AS inserted FROM stored_progress
    UNION ALL SELECT {FACT_COLUMNS_SQL}, NULL, true FROM {_NEW_PROGRESS})"""
ON_ROSTER = f"EXISTS (FROM {ALL_STUDENTS} s WHERE {same('p', 's', STUDENT_KEY_SQL)})"

PARSE_STUDENT_DATES = f"""
SELECT row_id, dob_raw, enrollment_date_raw, {PARSED_DATES} FROM student_batch
"""

BATCH_REVIEW = """
SELECT 'students' AS batch_name, NULL::DATE AS progress_date, count(*) AS row_count,
    count(DISTINCT (full_name, email)) AS students, count(DISTINCT center) AS centers
FROM student_batch
UNION ALL
SELECT 'progress', progress_date, count(*), count(DISTINCT (full_name, email)),
    count(DISTINCT center)
FROM progress_batch GROUP BY progress_date
"""

LOAD_AUDIT = f"""
SELECT *, after_dedupe - inserted AS skipped FROM (
    SELECT 'students' AS table_name,
        (SELECT count(*) FROM student_batch) AS processed,
        (SELECT count(*) FROM {_DEDUPED_STUDENTS}) AS after_dedupe,
        (SELECT count(*) FROM {_NEW_STUDENTS}) AS inserted,
        NULL::BIGINT AS linked
    UNION ALL
    SELECT 'progress',
        (SELECT count(*) FROM progress_batch),
        (SELECT count(*) FROM {_DEDUPED_PROGRESS}),
        (SELECT count(*) FROM {_NEW_PROGRESS}),
        (SELECT count(*) FROM {PROGRESS_BEFORE_LINKING} p
            WHERE student_id IS NULL AND {ON_ROSTER}))
"""

DEDUPE_STUDENTS = f"SELECT * EXCLUDE (batch_at) FROM {_DEDUPED_STUDENTS}"

BEST_PROGRESS_ROW = f"SELECT * EXCLUDE (batch_at) FROM {_DEDUPED_PROGRESS}"

NEW_STUDENTS = f"""
SELECT * EXCLUDE (batch_at), {PARSED_DATES}, row_number() OVER (ORDER BY row_id)
    + (SELECT coalesce(max(student_id), 0) FROM stored_students) AS student_id
FROM {_NEW_STUDENTS}
"""

NEW_PROGRESS = f"SELECT * EXCLUDE (batch_at) FROM {_NEW_PROGRESS}"

LINK_STUDENT_ID = f"""
SELECT p.* REPLACE (s.student_id::VARCHAR AS student_id)
FROM stored_progress p
JOIN {select_first_per_key("stored_students", STUDENT_KEY_SQL, "student_id")} s ON {same("p", "s", STUDENT_KEY_SQL)}
WHERE p.student_id IS NULL
"""

PROGRESS_BATCH_OUTCOMES = f"""
SELECT b.row_id, w.row_id AS winner_id, CASE
    WHEN b.row_id != w.row_id THEN 'lost_in_batch'
    WHEN NOT EXISTS (FROM stored_progress s WHERE {same("s", "b", PROGRESS_KEY_SQL)}) THEN 'inserted'
    WHEN EXISTS (FROM stored_progress s WHERE {same("s", "b", f"{PROGRESS_KEY_SQL}, wks_level, lvs, wks_no")})
        THEN 'stored_same'
    ELSE 'stored_differs' END AS outcome
FROM progress_batch b JOIN {_DEDUPED_PROGRESS} w ON {same("b", "w", PROGRESS_KEY_SQL)}
"""

UNROSTERED_STUDENTS = f"""
SELECT *, EXISTS (FROM {ALL_STUDENTS} s WHERE {same("p", "s", "full_name")}) AS name_known
FROM (SELECT {STUDENT_KEY_SQL}, count(*) AS batch_rows FROM progress_batch GROUP BY ALL) p
WHERE NOT {ON_ROSTER}
"""

LOAD_PROGRESS = f"""
SELECT * REPLACE (coalesce(student_id,
    (SELECT min(s.student_id)::VARCHAR FROM stored_students s WHERE {same("p", "s", STUDENT_KEY_SQL)}))
    AS student_id)
FROM {PROGRESS_BEFORE_LINKING} p
"""

BACKUP_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        coalesce(sum(length({column}::VARCHAR)), 0)::BIGINT AS total_length
    FROM {table}
    """
    for table, schema in (
        ("stored_students", STUDENTS_SCHEMA),
        ("stored_progress", PROGRESS_SCHEMA),
    )
    for column in schema.names
)
