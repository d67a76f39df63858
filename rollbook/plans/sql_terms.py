"""SQL fragments shared by the DuckDB reference queries.

The queries favor readability over performance and share no code with the Spark operators, so the
tests compare two independent implementations of each rule.
"""

STUDENT_KEY_SQL = "full_name, email"
TRACK_KEY_SQL = "full_name, email, subject, center"
PROGRESS_KEY_SQL = "full_name, email, subject, center, progress_date"
PERSON_KEY_SQL = "first_name, last_name, email"
FACT_COLUMNS_SQL = (
    "first_name, last_name, full_name, email, subject, wks_level, lvs, wks_no, notes,"
    " progress_date, center"
)
HIGHEST_PROGRESS_ORDER = "lvs DESC NULLS LAST, wks_no DESC NULLS LAST"
FULL_NAME = "concat(last_name, ', ', first_name)"
MONTHS = "['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC']"

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"


def strip(expr: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize(expr: str) -> str:
    """Collapse whitespace, strip and lowercase. Null becomes an empty string."""
    return f"lower(trim(regexp_replace(coalesce({expr}, ''), '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' '))"


def code(expr: str) -> str:
    """Strip whitespace and convert to uppercase."""
    return f"upper({strip(expr)})"


def strip_and_lower(expr: str) -> str:
    """Strip whitespace and convert to lowercase."""
    return f"lower({strip(expr)})"


def blank(expr: str) -> str:
    """Check whether a value is null, blank or a missing-value placeholder."""
    return f"coalesce({code(expr)} IN ('', 'NAN', 'NONE', 'NULL'), true)"


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two tables on the given columns."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def month(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def file_key(file_name: str) -> str:
    """Normalize a file name into the join key used to match corrections."""
    stem = f"regexp_replace(nullif({strip(file_name)}, ''), '\\.[cC][sS][vV]$', '')"
    return strip_and_lower(stem)


def file_month(file_name: str, december_fix: bool = True) -> str:
    """Parse the report month from a file name."""
    month_no = f"list_position([contains(upper({file_name}), word) FOR word IN {MONTHS}], true)"
    year = f"try_cast(regexp_extract(lower({file_name}), '\\d\\d(\\d\\d)(\\.csv|\\.xlsx)?$', 1) AS INT)"
    return f"make_date(2000 + {year} - ({december_fix} AND {month_no} = 12)::INT, {month_no}, 1)"


def date_from_parts(year: str, month_no: str, day: str) -> str:
    """Build a date from string parts. Two-digit years map to 1970 through 2069."""
    century = f"CASE WHEN length({year}) = 4 THEN '' WHEN {year} >= '70' THEN '19' ELSE '20' END"
    iso_date = (
        f"{century} || nullif({year}, '0000') || '-' || {month_no} || '-' || {day}"
    )
    return f"try_cast({iso_date} AS DATE)"


def parse_slash_date(expr: str) -> str:
    """Parse a date string already known to be in month/day/year format."""
    return date_from_parts(*(f"split_part({expr}, '/', {n})" for n in (3, 1, 2)))


def parse_date(expr: str) -> str:
    """Parse a date in any of the four formats the roster accepts."""
    time_pattern = r"[ \t-\r]+([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d({time_pattern})?')
            THEN {date_from_parts(f"({expr})[1:4]", f"({expr})[6:7]", f"({expr})[9:10]")}
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d\d(\d\d)?') THEN {parse_slash_date(expr)}
        END"""


def select_first_per_key(table: str, key: str, order_by: str) -> str:
    """Deduplicate by key, keeping the first row in the given order."""
    return f"""(SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def select_new_rows(source: str, target: str, key: str) -> str:
    """Select the source rows whose key is not in the target (a null-safe anti join)."""
    return f"""(SELECT * FROM {source} sent
        WHERE NOT EXISTS (FROM {target} kept WHERE {same("sent", "kept", key)}))"""


def select_monthly_levels(table: str) -> str:
    """Select the highest level per track and month."""
    return f"""(SELECT {TRACK_KEY_SQL}, {month("progress_date")} AS progress_date, max(lvs) AS lvs
        FROM {table} t
        WHERE full_name IS NOT NULL AND t.progress_date IS NOT NULL AND t.lvs IS NOT NULL
        GROUP BY ALL)"""


def matches(corrections: str) -> str:
    """Join corrections to report rows, returning every matching pair."""
    return f"""(SELECT r.row_id, r.center, r.file_name, r.wks_level, c.seq, c.change_to
        FROM (SELECT *, {file_key("file_name")} AS file_key, {normalize("subject")}[1] AS initial,
                {normalize("student_name")} AS wanted FROM {corrections}) c
        JOIN (SELECT *, {file_key("file_name")} AS file_key,
                {normalize("declared_subject")}[1] AS initial,
                {normalize("concat(first_name, ' ', last_name)")} AS whole,
                [{normalize("first_name")}, {normalize("last_name")}] AS parts FROM report_rows) r
            USING (center, file_key)
        WHERE c.initial IN ('', r.initial)
            AND (wanted = whole OR NOT contains(wanted, ' ') AND list_contains(parts, wanted)))"""


def select_with_name_fixes(table: str) -> str:
    """Select report rows with names stripped and the latest matching name fix applied."""
    return f"""(SELECT r.* REPLACE (
            coalesce(right_first, {strip("first_name")}) AS first_name,
            coalesce(right_last, {strip("last_name")}) AS last_name), f.seq AS fix_seq
        FROM {table} r LEFT JOIN {LATEST_NAME_FIXES} f
            ON wrong_first = {strip("first_name")} AND wrong_last = {strip("last_name")})"""


def select_facts(table: str) -> str:
    """Derive progress facts from report rows."""
    return f"""(SELECT *, {FULL_NAME} AS full_name,
            if(wks_level LIKE 'E%', 'English', 'Math') AS subject
        FROM (SELECT row_id, center, declared_subject, wks_no, notes,
                {strip("first_name")} AS first_name, {strip("last_name")} AS last_name,
                {strip("email")} AS email, {code("wks_level")} AS wks_level,
                {file_month("file_name")} AS progress_date FROM {table})
        JOIN {LEVEL_ORDINALS} USING (wks_level)
        WHERE progress_date IS NOT NULL AND NOT {blank("wks_level")})"""


LEVEL_ORDINALS = f"""(SELECT {code("wks_level")} AS wks_level, min(lvs) AS lvs
    FROM level_codes WHERE lvs IS NOT NULL GROUP BY ALL)"""

LATEST_NAME_FIXES = select_first_per_key(
    f"""(SELECT seq, {strip("wrong_first")} AS wrong_first, {strip("wrong_last")} AS wrong_last,
            {strip("right_first")} AS right_first, {strip("right_last")} AS right_last
        FROM name_fixes WHERE COLUMNS(*) IS NOT NULL)""",
    "wrong_first, wrong_last",
    "seq DESC",
)

ACTIVE = f"(FROM level_corrections WHERE {normalize('active_flag')} = 'active')"

CORRECTED_ROWS = f"""(SELECT r.* REPLACE (if(w.seq IS NULL, r.wks_level, w.change_to) AS wks_level),
        r.wks_level AS old_level, w.seq AS applied_seq
    FROM report_rows r
    LEFT JOIN {select_first_per_key(matches(ACTIVE), "row_id", "seq DESC")} w USING (row_id))"""

PERSON_ROWS = f"""(FROM (SELECT * REPLACE ({strip("first_name")} AS first_name,
            {strip("last_name")} AS last_name, {strip_and_lower("email")} AS email),
        {file_month("file_name")} AS report_month FROM report_rows)
    WHERE report_month IS NOT NULL)"""

LEVEL_STEPS = f"""(SELECT *, lag(lvs) OVER track AS prev_lvs, lead(lvs) OVER track AS next_lvs,
        lag(progress_date) OVER track AS prev_month
    FROM {select_monthly_levels("stored_progress")}
    WINDOW track AS (PARTITION BY {TRACK_KEY_SQL} ORDER BY progress_date))"""

PARSED_DATES = f"{parse_date('dob_raw')} AS dob, {parse_date('enrollment_date_raw')} AS enrollment_date"

ALL_STUDENTS = f"(SELECT {STUDENT_KEY_SQL} FROM stored_students UNION SELECT {STUDENT_KEY_SQL} FROM student_batch)"
