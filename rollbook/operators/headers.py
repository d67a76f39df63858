"""Map each report file's columns to fields based on its header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    expr,
    lit,
    posexplode,
    transform,
    upper,
    when,
)

from rollbook.functions.text import ColumnLike, collapse, look_up
from rollbook.schemas import REPORT_FIELDS
from rollbook.sources.reports import select_files

LEVEL_HEADER = "Wks. Level"
NUMBER_HEADER = "Wks. No."
BIRTH_HEADER = "DOB (MM/DD/YY)"
ENROLLMENT_HEADER = "DOE (Date of Enrollment MM/DD/YY)"
# Phone number headers used by centers, in priority order.
PHONE_HEADERS = ("Tel:", "Tel", "Telephone", "Phone", "Phone Number")

# Maps each header in the report template to its field, in template order.
HEADER_TO_ROLE = {
    "No.": "line_label",
    "Subject (M/E)": "declared_subject",
    "Subject1 (M/E)": "declared_subject",
    "Last Name": "last_name",
    "First Name": "first_name",
    "School Grade": "school_grade",
    BIRTH_HEADER: "dob_raw",
    "Address": "address",
    **dict.fromkeys(PHONE_HEADERS, "tel"),
    "Email": "email",
    ENROLLMENT_HEADER: "enrollment_date_raw",
    "Notes": "notes",
    "Code (C, N, A, R)": "status_code",
    "Mth Absent": "month_absent",
}
# Staff add a column per month for these roles, so several columns are merged into one field.
MERGED_ROLES = ("declared_subject", "wks_level", "wks_no")
# Template positions of the level and worksheet number, used when their headers are unrecognizable.
FALLBACK_POSITIONS = (("wks_level", 10), ("wks_no", 11))


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<![\p{{L}}0-9_]){pattern}(?![\p{{L}}0-9_])"


_WORKSHEET_HEADER_PATTERN = rf"\A(?=.*{_whole_word_pattern('WKS?')})"


def is_level_header(header: ColumnLike) -> Column:
    """True for headers such as `Wks. Level`, `NOV Wks. Level` and `Wk Lv`."""
    return upper(header).rlike(
        rf"{_WORKSHEET_HEADER_PATTERN}.*(?:LEVEL|{_whole_word_pattern('LV')})"
    )


def role_by_name(header: Column) -> Column:
    """Map a normalized header to its role: a field, `dropped` if unnamed or `other` if unknown."""
    return (
        when(header.rlike(r"\A\z|Unnamed:"), "dropped")
        # Check the level first: the NO in `NOV Wks. Level` also matches the number pattern.
        .when(is_level_header(header), "wks_level")
        .when(upper(header).rlike(rf"{_WORKSHEET_HEADER_PATTERN}.*(?:NO|#)"), "wks_no")
        .when(header.startswith("Subject (M/E)."), "declared_subject")
        .otherwise(coalesce(look_up(header, HEADER_TO_ROLE), lit("other")))
    )


def with_roles(
    scan: DataFrame, fallbacks: tuple[tuple[str, int], ...] = FALLBACK_POSITIONS
) -> DataFrame:
    """Normalize a scan's header and add the name-based `named_roles` and the final `roles`.

    If a file has no level or number header, that role is assigned to the column at the fallback
    position. Positions exclude unnamed columns and count each merged role only once.
    """
    is_duplicate = f"role IN {MERGED_ROLES} AND array_position(named_roles, role) <= n"
    indices = f"transform(named_roles, (role, n) -> if(role = 'dropped' OR {is_duplicate}, NULL, n))"
    resolved = (
        scan.withColumn("header", transform("header", collapse))
        .withColumn("named_roles", transform("header", role_by_name))
        .selectExpr("*", "named_roles AS roles", f"array_compact({indices}) AS counted")
    )
    for fallback_role, position in fallbacks:
        use_fallback = f"n <=> get(counted, {position}) AND NOT array_contains(roles, '{fallback_role}')"
        roles = expr(
            f"transform(roles, (role, n) -> if({use_fallback}, '{fallback_role}', role))"
        )
        resolved = resolved.withColumn("roles", roles)
    return resolved.drop("counted")


def get_header_roles(scan: DataFrame) -> DataFrame:
    """Return file_id, column_no, header_text, column_role and by_position for each header cell."""
    columns = posexplode(arrays_zip("header", "roles", "named_roles"))
    return (
        with_roles(select_files(scan))
        .select("file_id", columns.alias("column_no", "cell"))
        .selectExpr(
            "file_id",
            "column_no",
            "cell.header AS header_text",
            "cell.roles AS column_role",
            "cell.roles != cell.named_roles AS by_position",
        )
    )


def with_layout(scan: DataFrame) -> DataFrame:
    """Add `roles` and two arrays that map the scan's fields to column indices.

    places: the candidate source columns for each of `REPORT_FIELDS`, in priority order.
    fields: all named columns, with one group per merged field and one per remaining column.
    """
    preferred_headers = (LEVEL_HEADER, NUMBER_HEADER, *PHONE_HEADERS)
    preference = f"-array_position(array{preferred_headers[::-1]}, header[n])"
    column_struct = f"struct({preference} AS preference, n AS n, role AS role)"
    role_to_indices = "role -> filter(ranked, c -> c.role = role).n"
    merged = f"filter(transform(array{MERGED_ROLES}, {role_to_indices}), columns -> size(columns) > 0)"
    unmerged = f"filter(ranked, c -> c.role NOT IN {('dropped', *MERGED_ROLES)})"
    return (
        with_roles(scan)
        .withColumn(
            "ranked",
            expr(f"sort_array(transform(roles, (role, n) -> {column_struct}))"),
        )
        .selectExpr(
            "* EXCEPT (ranked, header, named_roles)",
            f"transform(array{REPORT_FIELDS}, {role_to_indices}) AS places",
            f"{merged} || transform({unmerged}, c -> array(c.n)) AS fields",
        )
    )
