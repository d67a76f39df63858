"""Pure-Python reference for validating and parsing batch files, one file at a time."""

import re

from tests.support.files import PROGRESS_HEADER
from tests.support.plain_intake import PHONE_HEADERS, parse_records
from tests.support.plain_rules import parse_date

_SHARED_HEADERS = {
    "First Name": "first_name",
    "Last Name": "last_name",
    "Full Name": "full_name",
    "Email": "email",
    "Center": "center",
}
_ALLOWED_HEADERS = {
    "students": {
        **_SHARED_HEADERS,
        **dict.fromkeys(PHONE_HEADERS, "tel"),
        "Address": "address",
        "Source": "source_file",
        "DOB (MM/DD/YY)": "dob_raw",
        "DOE (Date of Enrollment MM/DD/YY)": "enrollment_date_raw",
    },
    "progress": {
        **_SHARED_HEADERS,
        "Subject": "subject",
        "Wks. Level": "wks_level",
        "lvs": "lvs",
        "Wks. No.": "wks_no",
        "Date": "progress_date",
        "Notes": "notes",
        "Student ID": "student_id",
    },
}
_REQUIRED_HEADERS = {
    "students": ["Full Name", "Email"],
    "progress": PROGRESS_HEADER.split(","),
}


def violations(file):
    if file["kind"] not in _ALLOWED_HEADERS:
        return set()
    records = parse_records(file["csv_text"])
    column_by_header = _ALLOWED_HEADERS[file["kind"]]
    if not records:
        return {("no_header", None)}
    header = [(name or "").strip() for name in records[0]]
    errors = {
        ("missing", name)
        for name in _REQUIRED_HEADERS[file["kind"]]
        if name not in header
    }
    seen_columns = []
    for name in header:
        if name not in column_by_header:
            errors.add(("unknown", name))
        elif column_by_header[name] in seen_columns:
            errors.add(("repeated", name))
        seen_columns.append(column_by_header.get(name))
    return errors


def parse_raw_rows(file):
    """Yield each data row and whether its field count is correct. Assumes a valid header."""
    header, *records = parse_records(file["csv_text"])
    column_by_header = _ALLOWED_HEADERS[file["kind"]]
    for n, record in enumerate(records, 1):
        fields = {
            column_by_header[name.strip()]: field for name, field in zip(header, record)
        }
        row = {
            "file_id": file["file_id"],
            "row_no": n,
            **dict.fromkeys(column_by_header.values()),
            **fields,
        }
        yield row, len(record) == len(header)


def iso_date(text):
    text = (text or "").strip()
    return parse_date(text) if len(text) == 10 and "-" in text else None


def _parse_integer(text):
    is_int64 = (
        re.fullmatch("[+-]?[0-9]+", text.strip()) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def stage(file):
    """Return (typed rows, None) for a valid file, or (None, (row_no, reason)) if rejected."""
    if file["kind"] not in _ALLOWED_HEADERS:
        return None, (None, "unknown_kind")
    if errors := violations(file):
        return None, (0, min(error_type for error_type, _ in errors))
    rows = []
    for row, field_count_matches in parse_raw_rows(file):
        if not field_count_matches:
            return None, (row["row_no"], "field_count")
        for name, parse, reason in (
            ("lvs", _parse_integer, "bad_lvs"),
            ("progress_date", iso_date, "bad_date"),
        ):
            if row.get(name) is not None:
                row[name] = parse(row[name])
                if row[name] is None:
                    return None, (row["row_no"], reason)
        rows.append(row)
    return rows, None
