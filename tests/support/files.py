"""Builders for test report files. All names, contact details and corrupt bytes are synthetic."""

import csv
import io
import random
import zipfile
from xml.sax.saxutils import escape

REPORT_HEADERS = [
    "No.",
    "Subject (M/E)",
    "Last Name",
    "First Name",
    "School Grade",
    "DOB (MM/DD/YY)",
    "Address",
    "Tel:",
    "Email",
    "DOE (Date of Enrollment MM/DD/YY)",
    "Wks. Level",
    "Wks. No.",
    "Notes",
    "Code (C, N, A, R)",
    "Mth Absent",
]
PROGRESS_HEADER = (
    "First Name,Last Name,Full Name,Email,Subject,Wks. Level,lvs,Wks. No.,Date,Center"
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 1 and 2 are date formats. Style 3 is numeric, with date letters only in a quoted literal.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="d-mmm-yy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs></styleSheet>"
)


def line(
    first: str, last: str, level: str | None, number: str = "10", **overrides
) -> list:
    """Build a complete report row from default values and any overrides."""
    fields = {
        "label": "1",
        "subject": (level or "M").strip()[:1].upper(),
        "last": last,
        "first": first,
        "grade": "3",
        "dob": "2/3/16",
        "address": "1 Test St, Testville",
        "tel": "555-010-0100",
        "email": f"{last.strip().lower()}@example.org",
        "enrolled": "2024-01-05",
        "level": level,
        "number": number,
        "notes": None,
        "status": "C",
        "absent": None,
    }
    return list({**fields, **overrides}.values())


def csv_text(*records: list, newline: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=newline).writerows(records)
    return buffer.getvalue()


def build_sheet_xml(*records: list) -> str:
    """Build the XML for a title row and the records, as inline strings starting at row 5."""

    def build_row(row_no: int, values: list) -> str:
        cells = (
            f'<c r="{chr(ord("A") + n)}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            for n, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return build_row(1, ["Monthly report"]) + "".join(
        build_row(n, r) for n, r in enumerate(records, 5)
    )


def workbook(
    rows_xml: str, sheet: str = "S", strings_xml: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook whose second sheet has the given name and rows."""
    targets = (
        ("worksheet", "worksheets/b.xml"),
        ("worksheet", "/xl/worksheets/a.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>'
        f'<sheet name="Fees" r:id="r0"/><sheet name="{sheet}" r:id="r1"/></sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "worksheets/b.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "worksheets/a.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData>'
        "</worksheet>",
        "styles.xml": _STYLES_XML,
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def _replace_headers(overrides: dict[int, str]) -> list[str]:
    return [overrides.get(n, header) for n, header in enumerate(REPORT_HEADERS)]


def edge_case_reports() -> list[list[list]]:
    """Return reports as lists of records, each covering an edge case of one rule."""
    pat = line("Pat", "Doe", "MB2")
    sam = line(" Sam\t", "Roe\xa0", " eb3x ", "46P")
    special_chars_row = line(
        "Lee", "Poe", "EA1", notes='say "hi",\r\nthen\\', email="Poe@Example.org\n"
    )
    bulk_rows = [line(f"Kid{n}", "Large", "MA1", str(n)) for n in range(4200)]
    footer = [None, None, "Head count", "2"]
    return [
        [REPORT_HEADERS, pat, special_chars_row, sam, footer, pat],
        [REPORT_HEADERS],
        [[None, None, None], pat, sam],
        [REPORT_HEADERS, [None] * 15, pat],
        [REPORT_HEADERS, pat[:5], pat + ["surplus"] * 3, pat[:4] + ["N/A", "nan"], sam],
        [_replace_headers({10: "Booklet", 11: "Page"}), pat, sam],
        [_replace_headers({10: "Wks #", 11: "Page"}), pat, sam],
        [_replace_headers({10: "Booklet", 11: "Wk Lv"}), pat, sam],
        [
            _replace_headers({0: "Unnamed: 0", 4: "Subject (M/E).1", 10: "AWKS LEVEL"}),
            pat,
            sam,
        ],
        [
            _replace_headers({0: "NOV Wks. Level", 4: "Tel"}),
            pat,
            line("Kim", "Doe", None, tel=None),
        ],
        [
            _replace_headers({2: " last name ", 3: "Name", 12: "Email", 13: "Notes"}),
            pat,
            sam,
        ],
        [REPORT_HEADERS, *bulk_rows, footer, sam],
        [REPORT_HEADERS, *bulk_rows[:1500], footer, *bulk_rows[:1500], footer, sam],
        [REPORT_HEADERS, *bulk_rows[:999], footer, *bulk_rows[:1200]],
    ]


def generate_random_reports(rng: random.Random, count: int) -> list[list[list]]:
    """Generate reports with shuffled, duplicated and renamed headers and frequent null cells."""
    header_aliases = [
        "Wk Lv",
        "NOV Wks. Level",
        "wks #",
        "Wk_No",
        "Subject1 (M/E)",
        "Subject (M/E).1",
    ]
    extra_headers = [
        "Tel",
        "Phone",
        "Name",
        "Booklet",
        "Unnamed: 3",
        " First  Name",
        " ",
        None,
    ]
    cells = [
        None,
        None,
        "N/A",
        "null",
        " ",
        "M",
        "Pat",
        "Doe",
        "Pat Doe",
        "MA1",
        "eb2",
        "46P",
    ]
    reports = []
    for _ in range(count):
        header = rng.sample(REPORT_HEADERS, rng.randint(10, 15)) + rng.choices(
            header_aliases + extra_headers + REPORT_HEADERS, k=4
        )
        rng.shuffle(header)
        reports.append(
            [header, *(rng.choices(cells, k=rng.randint(9, 21)) for _ in range(5))]
        )
    return reports


def edge_case_batches() -> list[tuple[str, str]]:
    """Return batch files as (kind, text) pairs, each covering an edge case of one rule."""

    def make_progress_batch(lvs: str, progress_date: str) -> tuple[str, str]:
        return (
            "progress",
            f'{PROGRESS_HEADER}\nPat,Doe,"Doe, Pat",,Math,MA1,{lvs},9,{progress_date},Odd\n',
        )

    return [
        make_progress_batch(" +007 ", " 2026-03-01\t"),
        make_progress_batch("", ""),
        make_progress_batch("12.0", "2026-03-01"),
        make_progress_batch("12.5", "2026-3-1"),
        make_progress_batch("9223372036854775807", "2026-03-15"),
        make_progress_batch("9223372036854775808", "2026-03-01"),
        make_progress_batch(" ", "0000-01-01"),
        make_progress_batch("1", "2026-02-30"),
        make_progress_batch("1,surplus", "2026-03-01"),
        ("progress", f"{PROGRESS_HEADER},\n"),
        (
            "students",
            '\ufeff Email ,Full Name\r\n,"Doe, Pat"\r\n\r\n"","Doe, Pat"\r\n,\r\n',
        ),
        ("students", "Email,Full Name\nshort\n"),
        ("students", "Full Name,Tel,Phone,Phone,email,Age,Age\n"),
        ("students", "\n\n"),
        ("teachers", "Full Name,Email\nX,y\n"),
    ]
