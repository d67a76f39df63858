"""DuckDB equivalents of the correction queries that can be expressed in SQL."""

from rollbook.plans.sql_terms import (
    ACTIVE,
    CORRECTED_ROWS,
    LATEST_NAME_FIXES,
    FULL_NAME,
    PROGRESS_KEY_SQL,
    TRACK_KEY_SQL,
    select_facts,
    file_key,
    select_with_name_fixes,
    matches,
    select_monthly_levels,
    strip,
)


def _build_trail_sql(log: str) -> str:
    return f"""(SELECT *, coalesce(level_before, '') != coalesce(change_to, '') AS changed
        FROM (SELECT *, lead(seq) OVER steps IS NULL AS is_final,
            if(row_number() OVER steps = 1, wks_level, lag(change_to) OVER steps) AS level_before
        FROM {matches(log)} WINDOW steps AS (PARTITION BY row_id ORDER BY seq)))"""


def _select_level_drops(relation: str) -> str:
    return f"""SELECT {PROGRESS_KEY_SQL} FROM {select_monthly_levels(select_facts(relation))}
        QUALIFY lvs < lag(lvs) OVER (PARTITION BY {TRACK_KEY_SQL} ORDER BY progress_date)"""


CORRECT_LEVELS = f"""
SELECT row_id, center, file_name, old_level, wks_level, applied_seq FROM {CORRECTED_ROWS}
"""

CORRECTION_TRAIL = f"""
SELECT row_id, seq, level_before, change_to AS level_after, changed, is_final
FROM {_build_trail_sql("level_corrections")}
"""

CORRECTION_AUDIT = f"""
WITH trail AS {_build_trail_sql(ACTIVE)},
centers AS (
    SELECT center, (SELECT count(*) FROM {ACTIVE} a WHERE a.center = c.center) AS corrections
    FROM (SELECT DISTINCT center FROM level_corrections) c)
SELECT *, 'apply' AS run_mode,
    (SELECT count(*) FROM trail t WHERE t.center = c.center AND changed) AS updated_rows,
    (SELECT count(DISTINCT file_name) FROM trail t WHERE t.center = c.center AND changed)
        AS files_changed
FROM centers c
UNION ALL
SELECT *, 'dry_run', (SELECT count(*) FROM trail t
    WHERE t.center = c.center AND coalesce(wks_level, '') != coalesce(change_to, '')), 0
FROM centers c
"""

MISSING_CORRECTION_FILES = f"""
WITH entries AS (SELECT *, {file_key("file_name")} AS wanted FROM {ACTIVE}),
known AS (SELECT center, {file_key("file_name")} AS wanted
    FROM (SELECT center, file_name FROM report_rows
        UNION SELECT center, file_name FROM report_files WHERE file_name LIKE '%.csv'))
SELECT center, '(blank)' AS file_key, seq, student_name, 1::BIGINT AS corrections
FROM entries WHERE wanted IS NULL
UNION ALL
SELECT center, wanted, NULL, NULL, count(*)
FROM entries ANTI JOIN known USING (center, wanted)
WHERE wanted IS NOT NULL GROUP BY center, wanted
"""

ROUTE_CORRECTIONS = f"""
SELECT seq, c.center, c.file_name, min(r.file_name) AS report_file
FROM {ACTIVE} c JOIN report_rows r
    ON c.center = r.center AND {file_key("c.file_name")} = {file_key("r.file_name")}
GROUP BY ALL
"""

UNMATCHED_CORRECTIONS = f"""
SELECT seq, center, report_file, student_name, subject
FROM ({ROUTE_CORRECTIONS}) JOIN level_corrections USING (seq, center)
WHERE seq NOT IN (SELECT seq FROM {matches(ACTIVE)})
"""

AMBIGUOUS_CORRECTIONS = f"""
SELECT seq, c.center, min(m.file_name) AS report_file, student_name, subject,
    count(*) AS matched_rows
FROM level_corrections c JOIN {matches(ACTIVE)} m USING (seq)
GROUP BY ALL HAVING count(*) > 1
"""

CORRECTION_EFFECT_ON_DROPS = f"""
WITH typed AS ({_select_level_drops("report_rows")}), corrected AS ({_select_level_drops(CORRECTED_ROWS)}),
gone AS (FROM typed EXCEPT FROM corrected), come AS (FROM corrected EXCEPT FROM typed)
SELECT center,
    (SELECT count(*) FROM typed d WHERE d.center = c.center) AS drops_before,
    (SELECT count(*) FROM corrected d WHERE d.center = c.center) AS drops_after,
    (SELECT count(*) FROM gone d WHERE d.center = c.center) AS resolved,
    (SELECT count(*) FROM come d WHERE d.center = c.center) AS introduced
FROM (SELECT DISTINCT center FROM report_rows) c
"""

APPLY_NAME_FIXES = f"""
SELECT row_id, first_name, last_name, {FULL_NAME} AS full_name, fix_seq
FROM {select_with_name_fixes("report_rows")}
"""

RESOLVE_NAME_FIX_CHAINS = f"""
WITH RECURSIVE steps AS (
    SELECT [wrong_first, wrong_last] AS wrong, [right_first, right_last] AS fixed
    FROM {LATEST_NAME_FIXES} WHERE wrong != fixed),
walks AS (
    SELECT wrong AS origin, fixed AS reached, [wrong] AS passed FROM steps
    UNION ALL
    SELECT origin, fixed, list_append(passed, wrong) FROM walks JOIN steps ON wrong = reached
    WHERE NOT list_contains(passed, wrong)),
ends AS (FROM walks ANTI JOIN steps ON wrong = reached),
typed AS (SELECT [{strip("first_name")}, {strip("last_name")}] AS wrong, count(*) AS lines
    FROM report_rows GROUP BY ALL)
SELECT wrong[1] AS wrong_first, wrong[2] AS wrong_last, reached[1] AS final_first,
    reached[2] AS final_last, len(passed)::INT AS hops, origin IS NULL AS cyclic,
    coalesce(lines, 0) AS affected_rows
FROM steps LEFT JOIN ends ON origin = wrong LEFT JOIN typed USING (wrong)
"""
