"""Keys, column lists and schemas shared across jobs."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Siblings share an email, so students are keyed by both name and email.
STUDENT_KEY = ("full_name", "email")
# A track is one student's history in one subject at one center.
TRACK_KEY = (*STUDENT_KEY, "subject", "center")
PROGRESS_KEY = (*TRACK_KEY, "progress_date")
# Reports have no full name, so people are keyed by first name, last name and lowercased email.
PERSON_KEY = ("first_name", "last_name", "email")
REPORT_KEY = ("center", "file_name")

REPORT_FIELDS = (
    "line_label",
    "declared_subject",
    "last_name",
    "first_name",
    "school_grade",
    "dob_raw",
    "address",
    "tel",
    "email",
    "enrollment_date_raw",
    "wks_level",
    "wks_no",
    "notes",
    "status_code",
    "month_absent",
)
FACT_COLUMNS = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "subject",
    "wks_level",
    "lvs",
    "wks_no",
    "notes",
    "progress_date",
    "center",
)
STUDENT_COLUMNS = (
    "first_name",
    "last_name",
    "full_name",
    "dob_raw",
    "dob",
    "address",
    "tel",
    "source_file",
    "email",
    "enrollment_date_raw",
    "enrollment_date",
    "center",
)
# Maps each parsed roster date column to its raw string source column.
RAW_DATE_COLUMNS = {"dob": "dob_raw", "enrollment_date": "enrollment_date_raw"}
ROSTER_COLUMNS = tuple(name for name in STUDENT_COLUMNS if name not in RAW_DATE_COLUMNS)


def build_string_schema(names: Sequence[str], **type_overrides: DataType) -> StructType:
    """Build a schema of nullable string columns, with optional per-column type overrides."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


_FACT_TYPES = {"lvs": LongType(), "progress_date": DateType()}
_DELIVERY_TYPES = {"row_id": LongType(), "batch_at": TimestampNTZType()}

STUDENTS_SCHEMA = build_string_schema(
    ("student_id", *STUDENT_COLUMNS),
    student_id=LongType(),
    dob=DateType(),
    enrollment_date=DateType(),
)
PROGRESS_SCHEMA = build_string_schema((*FACT_COLUMNS, "student_id"), **_FACT_TYPES)
SOURCED_FACTS_SCHEMA = build_string_schema(
    ("file_id", "row_no", *FACT_COLUMNS),
    file_id=LongType(),
    row_no=LongType(),
    **_FACT_TYPES
)
STUDENT_BATCH_SCHEMA = build_string_schema(
    (*_DELIVERY_TYPES, *ROSTER_COLUMNS), **_DELIVERY_TYPES
)
PROGRESS_BATCH_SCHEMA = build_string_schema(
    (*_DELIVERY_TYPES, *FACT_COLUMNS), **_DELIVERY_TYPES, **_FACT_TYPES
)
REPORT_ROWS_SCHEMA = build_string_schema(
    ("row_id", *REPORT_KEY, "landed_at", *REPORT_FIELDS),
    row_id=LongType(),
    landed_at=TimestampNTZType(),
)
CORRECTIONS_SCHEMA = build_string_schema(
    (
        "seq",
        "center",
        "subject",
        "student_name",
        "change_to",
        "file_name",
        "active_flag",
    ),
    seq=LongType(),
)
