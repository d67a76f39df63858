"""DuckDB equivalents of the trend queries that can be expressed in SQL."""

from rollbook.plans.sql_terms import (
    PROGRESS_KEY_SQL,
    PERSON_ROWS,
    PERSON_KEY_SQL,
    LEVEL_STEPS,
    STUDENT_KEY_SQL,
    TRACK_KEY_SQL,
    code,
    strip_and_lower,
    month,
    same,
)

_REPORT_MONTH = "DATE '2025-12-01'"
_ATTENDED_MONTHS = f"""(SELECT DISTINCT {STUDENT_KEY_SQL}, center, {month("progress_date")} AS attended
    FROM stored_progress WHERE full_name IS NOT NULL AND progress_date IS NOT NULL)"""


def _select_latest_levels(subject: str) -> str:
    return f"""(SELECT student_id, progress_date, lvs FROM stored_progress
        WHERE subject = '{subject}' AND progress_date IS NOT NULL AND lvs IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY student_id ORDER BY progress_date DESC, lvs DESC) = 1)"""


LEVEL_DROPS = f"SELECT {PROGRESS_KEY_SQL}, lvs, prev_month, prev_lvs FROM {LEVEL_STEPS} WHERE lvs < prev_lvs"

_ACTIVE_LEVEL_STEPS = f"""(FROM {LEVEL_STEPS} s WHERE progress_date <= {_REPORT_MONTH} AND EXISTS (
    FROM {LEVEL_STEPS} a WHERE a.progress_date = {_REPORT_MONTH} AND {same("a", "s", STUDENT_KEY_SQL)}))"""

ACTIVE_COHORT = f"SELECT {PROGRESS_KEY_SQL}, lvs FROM {_ACTIVE_LEVEL_STEPS}"

ACTIVE_LEVEL_DROPS = f"SELECT {PROGRESS_KEY_SQL}, lvs, prev_lvs FROM {_ACTIVE_LEVEL_STEPS} WHERE lvs < prev_lvs"

LEVEL_SPIKE_SUSPECTS = f"""
SELECT {PROGRESS_KEY_SQL}, prev_lvs, lvs, next_lvs,
    CASE WHEN lvs < prev_lvs THEN 'dip' WHEN lvs > next_lvs THEN 'peak' END AS spike_kind
FROM {LEVEL_STEPS} WHERE prev_lvs <= next_lvs AND spike_kind IS NOT NULL
"""

CURRENT_STUDENT_LEVELS = f"""
SELECT s.student_id, full_name, center, e.progress_date AS english_date, e.lvs AS english_lvs,
    m.progress_date AS math_date, m.lvs AS math_lvs
FROM stored_students s
LEFT JOIN {_select_latest_levels("English")} e ON e.student_id = s.student_id::VARCHAR
LEFT JOIN {_select_latest_levels("Math")} m ON m.student_id = s.student_id::VARCHAR
"""

LEVEL_SPELLS = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY {TRACK_KEY_SQL} ORDER BY progress_date)
        - row_number() OVER (PARTITION BY {TRACK_KEY_SQL}, lvs ORDER BY progress_date) AS island
    FROM {LEVEL_STEPS}),
spells AS (
    SELECT {TRACK_KEY_SQL}, lvs, min(progress_date) AS start_month, max(progress_date) AS end_month,
        count(*) AS observed_months
    FROM islands GROUP BY {TRACK_KEY_SQL}, lvs, island)
SELECT *, lead(lvs) OVER track AS next_lvs,
    date_diff('month', start_month, lead(start_month) OVER track)::INT AS months_held
FROM spells WINDOW track AS (PARTITION BY {TRACK_KEY_SQL} ORDER BY start_month)
"""

STALLED_STUDENTS = f"""
WITH steps AS {LEVEL_STEPS}
SELECT n.full_name, n.email, n.subject, n.center, n.lvs, e.progress_date AS earlier_month,
    e.lvs AS earlier_lvs, (SELECT count(*) FROM steps s WHERE {same("s", "n", TRACK_KEY_SQL)}
        AND s.progress_date > e.progress_date AND s.progress_date <= n.progress_date
    ) AS months_attended
FROM steps n
JOIN (FROM steps WHERE progress_date <= DATE '2025-06-01'
    QUALIFY progress_date = max(progress_date) OVER (PARTITION BY {TRACK_KEY_SQL})) e
    ON {same("e", "n", TRACK_KEY_SQL)}
WHERE n.progress_date = {_REPORT_MONTH} AND n.lvs <= e.lvs
"""

LEVEL_TRANSITION_MATRIX = f"""
SELECT subject, prev_lvs AS from_lvs, lvs AS to_lvs, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY subject, prev_lvs) AS move_share
FROM {LEVEL_STEPS} WHERE date_diff('month', prev_month, progress_date) = 1
GROUP BY subject, prev_lvs, lvs
"""

LEVEL_MIX_FORECAST = f"""
WITH RECURSIVE matrix AS ({LEVEL_TRANSITION_MATRIX}),
mix AS (
    SELECT center, subject, 0 AS months_ahead, lvs, count(*)::DOUBLE AS expected_tracks
    FROM {LEVEL_STEPS} WHERE progress_date = {_REPORT_MONTH} GROUP BY center, subject, lvs
    UNION ALL
    SELECT center, mix.subject, months_ahead + 1, coalesce(to_lvs, lvs),
        sum(expected_tracks * coalesce(move_share, 1))
    FROM mix LEFT JOIN matrix ON {same("mix", "matrix", "subject")} AND from_lvs = lvs
    WHERE months_ahead < 6 GROUP BY ALL)
SELECT * FROM mix WHERE months_ahead > 0
"""

LEVEL_FOR_AGE_PERCENTILES = f"""
SELECT *, count(*) OVER (PARTITION BY subject, age) AS peers,
    cume_dist() OVER (PARTITION BY subject, age ORDER BY lvs) AS share_at_or_below
FROM (SELECT s.student_id, subject, first_day AS progress_date, max(lvs) AS lvs,
        (strftime(first_day, '%Y%m%d')::INT - strftime(dob, '%Y%m%d')::INT) // 10000 AS age
    FROM (SELECT *, {month("progress_date")} AS first_day FROM stored_progress) p
    JOIN stored_students s ON p.student_id = s.student_id::VARCHAR
    WHERE lvs IS NOT NULL AND dob <= first_day GROUP BY ALL)
"""

PROGRESS_ROLLUP = " UNION ALL BY NAME ".join(
    f"""
    SELECT {depth} AS group_depth, {columns} count(*) AS track_months,
        count(DISTINCT ({STUDENT_KEY_SQL})) AS students, avg(lvs) AS mean_lvs,
        count(*) FILTER (lvs < prev_lvs) AS drops
    FROM {LEVEL_STEPS} GROUP BY ALL HAVING count(*) > 0
    """
    for depth, columns in enumerate(
        ("", "center,", "center, subject,", "center, subject, progress_date,")
    )
)

CENTER_GAIN_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY progress_year, subject ORDER BY levels_per_year DESC)
    AS center_rank
FROM (SELECT year(progress_date)::INT AS progress_year, subject, center,
        count(DISTINCT ({STUDENT_KEY_SQL})) AS tracks,
        12 * sum(lvs - prev_lvs) / sum(date_diff('month', prev_month, progress_date))
            AS levels_per_year
    FROM {LEVEL_STEPS} WHERE year(prev_month) = year(progress_date) GROUP BY ALL)
"""

ENROLLMENT_FLOW = f"""
WITH visits AS (
    SELECT *, min(attended) OVER (PARTITION BY center, {STUDENT_KEY_SQL}) AS first_month FROM {_ATTENDED_MONTHS}),
paired AS (
    SELECT if(n.attended IS NULL, e.center, n.center) AS center, n.attended AS here,
        coalesce(n.attended, (e.attended + INTERVAL 1 MONTH)::DATE) AS progress_date,
        e.attended AS earlier, n.first_month
    FROM visits n FULL JOIN visits e
        ON {same("n", "e", f"center, {STUDENT_KEY_SQL}")} AND n.attended = e.attended + INTERVAL 1 MONTH)
SELECT center, progress_date, count(here) AS active, count(*) FILTER (here = first_month) AS joined,
    count(*) FILTER (here > earlier) AS continuing,
    count(*) FILTER (here > first_month AND earlier IS NULL) AS returned,
    count(*) FILTER (here IS NULL) AS departed
FROM paired WHERE progress_date <= (SELECT max(attended) FROM visits) GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT DISTINCT {STUDENT_KEY_SQL}, attended, min(attended) OVER (PARTITION BY {STUDENT_KEY_SQL}) AS cohort_month
    FROM {_ATTENDED_MONTHS}),
grid AS (
    SELECT cohort_month, count(DISTINCT ({STUDENT_KEY_SQL})) AS cohort_size, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(attended) FROM visits)))) AS months_since
    FROM visits GROUP BY cohort_month)
SELECT g.cohort_month, months_since::INT AS months_since, cohort_size, count(attended) AS retained,
    count(attended) / cohort_size AS retention
FROM grid g LEFT JOIN visits v ON v.cohort_month = g.cohort_month
    AND date_diff('month', v.cohort_month, attended) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
"""

CENTER_TRANSFERS = f"""
WITH stays AS (
    SELECT full_name, {strip_and_lower("email")} AS email, center, min(attended) AS came, max(attended) AS went
    FROM {_ATTENDED_MONTHS} WHERE email IS NOT NULL AND center IS NOT NULL GROUP BY ALL)
SELECT {STUDENT_KEY_SQL}, lag(center) OVER moves AS from_center, center AS to_center,
    lag(went) OVER moves AS left_month, came AS joined_month,
    date_diff('month', lag(went) OVER moves, came)::INT AS gap_months
FROM stays WINDOW moves AS (PARTITION BY {STUDENT_KEY_SQL} ORDER BY came, went, center)
QUALIFY from_center IS NOT NULL
"""

ABSENCE_STREAKS = f"""
WITH months AS (
    SELECT center, {PERSON_KEY_SQL}, report_month,
        bool_and(coalesce({code("status_code")} = 'A', false)) AS away
    FROM {PERSON_ROWS} GROUP BY ALL),
islands AS (
    SELECT *, year(report_month) * 12 + month(report_month)
        - row_number() OVER (PARTITION BY center, {PERSON_KEY_SQL} ORDER BY report_month) AS island
    FROM months WHERE away),
streaks AS (
    SELECT center, {PERSON_KEY_SQL}, min(report_month) AS start_month, max(report_month) AS end_month,
        count(*)::INT AS absent_months
    FROM islands GROUP BY center, {PERSON_KEY_SQL}, island HAVING count(*) > 1)
SELECT *, EXISTS (FROM months m WHERE {same("m", "s", f"center, {PERSON_KEY_SQL}")}
    AND NOT away AND report_month > end_month) AS came_back
FROM streaks s
"""
