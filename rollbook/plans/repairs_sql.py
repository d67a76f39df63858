"""DuckDB equivalents of the repair queries."""

from rollbook.plans.sql_terms import (
    FACT_COLUMNS_SQL,
    HIGHEST_PROGRESS_ORDER,
    PROGRESS_KEY_SQL,
    LEVEL_ORDINALS,
    LEVEL_STEPS,
    STUDENT_KEY_SQL,
    code,
    select_first_per_key,
    strip_and_lower,
    normalize,
    parse_date,
    same,
    strip,
    select_new_rows,
)

_DEDUPED_PROGRESS = select_first_per_key(
    "progress_batch", PROGRESS_KEY_SQL, f"{HIGHEST_PROGRESS_ORDER}, row_id"
)


def _select_patched_progress(patch: str) -> str:
    return f"""SELECT s.* REPLACE (if(b.row_id IS NULL, s.wks_no, b.wks_no) AS wks_no),
            b.row_id IS NOT NULL AND b.wks_no IS DISTINCT FROM s.wks_no AS patched
        FROM stored_progress s LEFT JOIN {patch} b ON {same("s", "b", PROGRESS_KEY_SQL)}"""


def _reparse_date(column: str) -> str:
    return f"""CASE WHEN NOT targeted THEN {column}
        WHEN coalesce(trim({column}_raw, ' '), '') = '' THEN NULL
        ELSE coalesce({parse_date(f"{column}_raw")}, {column}) END AS {column}"""


PATCH_WORKSHEET_NUMBERS = _select_patched_progress(
    select_first_per_key("progress_batch", PROGRESS_KEY_SQL, "row_id DESC")
)

PATCH_PREVIEW = f"""
SELECT count(*) AS differing_pairs,
    (SELECT count(*) FROM ({PATCH_WORKSHEET_NUMBERS}) WHERE patched) AS rows_to_update
FROM stored_progress s JOIN progress_batch b ON {same("s", "b", PROGRESS_KEY_SQL)}
WHERE s.wks_no IS DISTINCT FROM b.wks_no
"""

MERGE_PROGRESS_BATCH = f"""
SELECT {FACT_COLUMNS_SQL}, student_id, if(patched, 'updated', 'kept') AS outcome
FROM ({_select_patched_progress(_DEDUPED_PROGRESS)})
UNION ALL
SELECT {FACT_COLUMNS_SQL}, NULL, 'inserted' FROM {select_new_rows(_DEDUPED_PROGRESS, "stored_progress", PROGRESS_KEY_SQL)}
"""

VERIFY_BACKFILL_KEYS = f"""
SELECT {STUDENT_KEY_SQL}, student_id, times_listed, dob_raw, dob, enrollment_date_raw, enrollment_date
FROM (SELECT {STUDENT_KEY_SQL}, count(*) AS times_listed FROM backfill_keys GROUP BY ALL)
LEFT JOIN stored_students USING ({STUDENT_KEY_SQL})
"""

STALE_STUDENT_DATES = f"""
SELECT *, {parse_date("raw_text")} AS parsed_date
FROM (SELECT student_id, {STUDENT_KEY_SQL}, 'dob' AS field_name, dob_raw AS raw_text, dob AS stored_date
    FROM stored_students
    UNION ALL
    SELECT student_id, {STUDENT_KEY_SQL}, 'enrollment_date', enrollment_date_raw, enrollment_date
    FROM stored_students)
WHERE parsed_date IS NOT NULL AND parsed_date IS DISTINCT FROM stored_date
"""

BACKFILL_STUDENT_DATES = f"""
SELECT student_id, {STUDENT_KEY_SQL}, dob_raw, {_reparse_date("dob")}, enrollment_date_raw,
    {_reparse_date("enrollment_date")}, targeted
FROM (SELECT *, EXISTS (FROM backfill_keys k WHERE k.full_name = s.full_name AND k.email = s.email)
    AS targeted FROM stored_students s)
"""

RELINK_STUDENT_IDS = f"""
SELECT {STUDENT_KEY_SQL}, unlinked_rows, coalesce(exact_id, folded_id)::VARCHAR AS student_id,
    CASE WHEN exact_id IS NOT NULL THEN 'exact' WHEN folded_id IS NOT NULL THEN 'folded'
        ELSE 'none' END AS matched_by
FROM (SELECT *,
        (SELECT min(student_id) FROM stored_students s WHERE {same("s", "p", STUDENT_KEY_SQL)}) AS exact_id,
        (SELECT min(student_id) FROM stored_students s WHERE {same("s", "p", "full_name")}
            AND {strip_and_lower("s.email")} IS NOT DISTINCT FROM {strip_and_lower("p.email")}) AS folded_id
    FROM (SELECT {STUDENT_KEY_SQL}, count(*) AS unlinked_rows FROM stored_progress
        WHERE student_id IS NULL GROUP BY ALL) p)
"""

COMPACT_STORED_PROGRESS = f"""
SELECT *, count(*) OVER (PARTITION BY {PROGRESS_KEY_SQL}) AS copies
FROM (SELECT p.* REPLACE (coalesce(p.lvs, o.lvs) AS lvs,
        coalesce(full_name, concat({strip("last_name")}, ', ', {strip("first_name")})) AS full_name)
    FROM stored_progress p LEFT JOIN {LEVEL_ORDINALS} o ON o.wks_level = {code("p.wks_level")})
QUALIFY row_number() OVER (PARTITION BY {PROGRESS_KEY_SQL}
    ORDER BY {HIGHEST_PROGRESS_ORDER}, student_id, notes, wks_level, first_name, last_name) = 1
"""

MERGE_DUPLICATE_STUDENTS = f"""
SELECT *, (SELECT count(*) FROM stored_progress p
    WHERE p.student_id = s.student_id::VARCHAR AND s.student_id != survivor_id) AS moved_rows
FROM (SELECT student_id, min(student_id) OVER alike AS survivor_id,
        count(*) OVER alike AS group_size
    FROM (SELECT student_id,
        [{normalize("first_name")}, {normalize("last_name")}, {normalize("email")}] AS person
        FROM stored_students)
    WINDOW alike AS (PARTITION BY person, if(list_contains(person, ''), student_id, NULL))) s
"""

STORED_PROGRESS_CHECKS = f"""
SELECT center, count(*) AS row_count, count(*) - count(DISTINCT ({PROGRESS_KEY_SQL})) AS surplus_rows,
    count(*) FILTER (full_name IS NULL OR subject IS NULL OR wks_level IS NULL OR lvs IS NULL
        OR progress_date IS NULL) AS incomplete_rows,
    count(*) FILTER (student_id IS NULL) AS unlinked_rows,
    count(*) FILTER (student_id IS NOT NULL AND owner_id IS NULL) AS dangling_rows,
    count(*) FILTER (owner_id IS NOT NULL AND NOT is_owner) AS mislinked_rows,
    count(*) FILTER (lvs IS NOT NULL AND NOT listed) AS wrong_lvs_rows
FROM (SELECT p.*, s.student_id AS owner_id, {same("s", "p", "full_name")}
            AND {strip_and_lower("s.email")} IS NOT DISTINCT FROM {strip_and_lower("p.email")} AS is_owner,
        EXISTS (FROM level_codes c
            WHERE c.lvs = p.lvs AND {code("c.wks_level")} = {code("p.wks_level")}) AS listed
    FROM stored_progress p LEFT JOIN stored_students s ON p.student_id = s.student_id::VARCHAR)
GROUP BY center
"""

MISDATED_MONTHS = f"""
SELECT center, progress_date, count(next_lvs) AS tracks,
    count(*) FILTER (next_lvs < lvs) AS falling, falling / tracks AS falling_share
FROM {LEVEL_STEPS} GROUP BY center, progress_date HAVING tracks >= 3 AND falling > tracks / 2
"""
