"""Pure-Python reference for reading and cleaning reports, one file and one row at a time."""

import csv
import io
import zipfile
from datetime import datetime, timedelta
from functools import cache
from xml.etree import ElementTree

from rollbook.schemas import FACT_COLUMNS, REPORT_FIELDS, ROSTER_COLUMNS
from tests.support.files import REPORT_HEADERS
from tests.support.plain_rules import (
    blank,
    code,
    file_month,
    group_by_key,
    select_fields,
    strip,
)

FILE_COLUMNS = ("file_id", "center", "file_name")
PHONE_HEADERS = ["Tel:", "Tel", "Telephone", "Phone", "Phone Number"]
REQUIRED_COLUMNS_BY_JOB = {
    "progress": {"first_name", "last_name", "email", "wks_level", "wks_no"},
    "roster": {
        "first_name",
        "last_name",
        "dob_raw",
        "address",
        "email",
        "enrollment_date_raw",
    },
}

_MERGED_COLUMNS = ("declared_subject", "wks_level", "wks_no")
_NULL_TOKENS = {"NA", "N/A", "n/a", "#N/A", "nan", "NaN", "None", "NULL", "null"}
_ROLE_BY_HEADER = {
    **dict(zip(REPORT_HEADERS, REPORT_FIELDS)),
    **dict.fromkeys(PHONE_HEADERS, "tel"),
    "Subject1 (M/E)": "declared_subject",
}


def parse_records(text):
    buffer = io.StringIO(text.removeprefix("\ufeff"), newline="")
    return [
        [field or None for field in record] for record in csv.reader(buffer) if record
    ]


def _trim_trailing_empty(values):
    while values and not values[-1]:
        values = values[:-1]
    return values


def _read_sheet(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name):
        return ElementTree.fromstring(archive.read("xl/" + name.removeprefix("/xl/")))

    sheets = read_part("workbook.xml").findall("{*}sheets/{*}sheet[@name='S']")
    if not sheets:
        return None
    rels = read_part("_rels/workbook.xml.rels")
    sheet_attrs = sheets[0].attrib.values()
    sheet_path = next(rel.get("Target") for rel in rels if rel.get("Id") in sheet_attrs)
    shared_strings = (
        read_part("sharedStrings.xml")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    grid = {}
    for cell in read_part(sheet_path).findall(".//{*}c"):
        text = "".join(cell.itertext())
        if cell.get("t") == "s":
            text = "".join(shared_strings[int(text)].itertext())
        # Styles 1 and 2 are the date formats in every test workbook.
        elif cell.get("s") in ("1", "2"):
            text = str(datetime(1899, 12, 30) + timedelta(float(text)))
        col_letter = cell.get("r")[0]
        row_no = int(cell.get("r")[1:])
        grid.setdefault(row_no, [None] * 26)[ord(col_letter) - ord("A")] = text or None
    return _trim_trailing_empty(
        [
            _trim_trailing_empty(grid.get(n, []))
            for n in range(5, max(grid, default=0) + 1)
        ]
    )


class Report:
    """A parsed report file with its raw records, column roles and cleaned rows."""

    def __init__(self, file, records=(), unread=None):
        self.file = file
        self.unread = unread
        self.month = file_month(file["file_name"])
        self.records = [_trim_trailing_empty(record) for record in records]
        self.headers = [
            " ".join((cell or "").split()) for cell in (self.records or [[]])[0]
        ]
        self.roles = [self._role(header) for header in self.headers]
        self.by_position = set()
        retained_indices = [
            n
            for n, role in enumerate(self.roles)
            if role != "dropped"
            and (role not in _MERGED_COLUMNS or self.roles.index(role) == n)
        ]
        for role, index in (("wks_level", 10), ("wks_no", 11)):
            if role not in self.roles and index < len(retained_indices):
                self.roles[retained_indices[index]] = role
                self.by_position.add(retained_indices[index])
        parsed_rows = [self._parse(cells) for cells in self.records[1:]]
        self.sparse = [null_count > 10 for _, null_count in parsed_rows]
        data_rows = parsed_rows[: (self.sparse + [True]).index(True)]
        self.rows = [
            {**select_fields(file, FILE_COLUMNS), "row_no": n, **fields}
            for n, (fields, _) in enumerate(data_rows, 1)
        ]

    @staticmethod
    def _role(header):
        upper = header.upper()
        words = "".join(c if c.isalnum() or c == "_" else " " for c in upper).split()
        if not header or "Unnamed:" in header:
            return "dropped"
        if "WK" in words or "WKS" in words:
            if "LEVEL" in upper or "LV" in words:
                return "wks_level"
            if "NO" in upper or "#" in upper:
                return "wks_no"
        if header.startswith("Subject (M/E)."):
            return "declared_subject"
        return _ROLE_BY_HEADER.get(header, "other")

    def _parse(self, cells):
        cells = [None if cell in _NULL_TOKENS else cell for cell in cells] + [
            None
        ] * len(self.roles)
        fields = dict.fromkeys(REPORT_FIELDS)
        null_count = 0
        for role in set(self.roles) - {"dropped"}:
            col_indices = [
                n for n, col_role in enumerate(self.roles) if col_role == role
            ]
            if role in _MERGED_COLUMNS:
                col_indices.sort(
                    key=lambda n: self.headers[n] not in ("Wks. Level", "Wks. No.")
                )
                col_indices = [min(col_indices, key=lambda n: cells[n] is None)]
            elif role == "tel":
                col_indices.sort(key=lambda n: PHONE_HEADERS.index(self.headers[n]))
            fields[role] = cells[col_indices[0]]
            null_count += sum(cells[n] is None for n in col_indices)
        return select_fields(fields, REPORT_FIELDS), null_count


@cache
def csv_reports(tables):
    return [
        (
            Report(file, parse_records(file["csv_text"]))
            if file["file_name"].endswith(".csv")
            else Report(file, unread="not_csv")
        )
        for file in tables["report_files"]
    ]


@cache
def workbook_reports(tables):
    def read_report(file):
        if not file["file_name"].endswith(".xlsx"):
            return Report(file, unread="not_xlsx")
        try:
            sheet = _read_sheet(file["xlsx_bytes"])
        except (zipfile.BadZipFile, ElementTree.ParseError):
            return Report(file, unread="unreadable")
        return Report(file, unread="no_sheet") if sheet is None else Report(file, sheet)

    return [read_report(file) for file in tables["workbooks"]]


def get_usable_rows(reports, job, name_fixes=()):
    """Yield rows from reports with the job's required columns; trim, correct and combine names."""
    fix_columns = ("wrong_first", "wrong_last", "right_first", "right_last")
    entries = (
        [strip(fix[n]) for n in fix_columns]
        for fix in sorted(name_fixes, key=lambda f: f["seq"])
    )
    corrections = {
        tuple(entry[:2]): entry[2:] for entry in entries if None not in entry
    }
    for report in reports:
        for row in (
            report.rows if REQUIRED_COLUMNS_BY_JOB[job] <= set(report.roles) else []
        ):
            original_name = strip(row["first_name"]), strip(row["last_name"])
            first, last = corrections.get(original_name, original_name)
            yield {
                **row,
                "first_name": first,
                "last_name": last,
                "full_name": f"{last or ''}, {first or ''}",
                "email": strip(row["email"]),
                "tel": strip(row["tel"]),
                "source_file": row["file_name"],
                "progress_date": report.month,
            }


def build_level_ordinals(tables):
    levels = [row for row in tables["level_codes"] if row["lvs"] is not None]
    levels_desc = sorted(levels, key=lambda row: -row["lvs"])
    return {
        code(r["wks_level"]): r["lvs"] for r in levels_desc if not blank(r["wks_level"])
    }


def build_facts(rows, tables):
    ordinals, facts = build_level_ordinals(tables), []
    for row in rows:
        level = code(row["wks_level"])
        if row["progress_date"] and level in ordinals:
            subject = "English" if level[0] == "E" else "Math"
            fact = {
                **row,
                "wks_level": level,
                "lvs": ordinals[level],
                "subject": subject,
            }
            facts.append(select_fields(fact, ("file_id", "row_no", *FACT_COLUMNS)))
    return facts


def roster(rows):
    def get_first_non_null(group, column):
        return next(
            (record[column] for record in group if record[column] is not None), None
        )

    normalized_rows = (
        {**row, "email": row["email"] and row["email"].lower()} for row in rows
    )
    sorted_rows = sorted(
        normalized_rows,
        key=lambda row: (row["center"], row["file_name"], row["row_no"]),
    )
    return [
        {column: get_first_non_null(group, column) for column in ROSTER_COLUMNS}
        for group in group_by_key(
            sorted_rows, ("email", "first_name", "last_name")
        ).values()
    ]
