"""Parquet test warehouses and a builder for a dirty copy. All injected corruption is synthetic."""

import random
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import files

# Non-nullable columns for each table, starting with its unique ID if it has one.
_ROW_TABLES = {
    "report_rows": ("row_id", "center", "file_name", "landed_at"),
    "level_corrections": ("seq", "center"),
    "name_fixes": ("seq",),
    "student_batch": ("row_id", "batch_at"),
    "progress_batch": ("row_id", "batch_at"),
    "stored_students": ("student_id",),
    "stored_progress": (),
    "level_codes": (),
    "backfill_keys": (),
}
TABLES = (*_ROW_TABLES, "report_files", "workbooks", "load_files")
# Columns that vary across the duplicates generated for a hot key.
_VARYING_COLUMNS = ("lvs", "wks_no", "change_to", "batch_at", "status_code", "tel")
_CORRUPTION_RATE = 0.04


class Warehouse:
    """A directory of Parquet tables, exposed as lists of rows and as DuckDB views."""

    def __init__(self, path: Path | str):
        self.path = str(path)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def sql(self, statement: str, **overrides: pa.Table) -> pa.Table:
        with duckdb.connect() as conn:
            for name in TABLES:
                if name in overrides:
                    conn.register(name, overrides[name])
                else:
                    conn.execute(
                        f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
                    )
            return pa.table(conn.sql(statement))


def _corrupt_value(value, rng: random.Random):
    if rng.random() >= _CORRUPTION_RATE:
        return value
    if isinstance(value, str):
        return rng.choice(
            [None, "", " ", "None", f" {value}\xa0\n", value.upper(), "😀" + value]
        )
    if isinstance(value, date):
        return rng.choice([None, value.replace(day=28)])
    return None


def _corrupt_rows(
    rows: list[dict], non_null_columns: tuple[str, ...], rng: random.Random
) -> list[dict]:
    hot_key_row = rng.choice(rows)
    duplicates = [
        {
            **hot_key_row,
            **{name: other[name] for name in _VARYING_COLUMNS if name in other},
        }
        for other in rng.choices(rows, k=len(rows) // 2)
    ]
    duplicates += map(dict, rng.choices(rows, k=len(rows) // 5))
    if non_null_columns:
        max_id = max(row[non_null_columns[0]] for row in rows)
        for n, duplicate in enumerate(duplicates, 1):
            duplicate[non_null_columns[0]] = max_id + 30_000 * n
    corrupted_rows = [
        {
            name: value if name in non_null_columns else _corrupt_value(value, rng)
            for name, value in row.items()
        }
        for row in rows + duplicates
    ]
    rng.shuffle(corrupted_rows)
    return corrupted_rows


def _make_edge_case_files(column: str, contents: list, extension: str) -> list[dict]:
    return [
        {
            "file_id": 1_000_000 + n,
            "center": "Odd + 100%",
            "file_name": f"ODD {n} JAN 021526.{extension}",
            "landed_at": datetime(2026, 2, 20 - n % 3),
            column: content,
        }
        for n, content in enumerate(contents)
    ]


def _make_targeted_corrections(rows: list[dict], rng: random.Random) -> list[dict]:
    """Generate overlapping corrections for the rows, with varied match keys and widely spaced `seq` values."""
    corrections = []
    for row in rng.choices(rows, k=4 * len(rows)):
        first_name = row["first_name"] or ""
        last_name = row["last_name"] or ""
        corrections.append(
            {
                "seq": 100_000_000 + 2_000 * len(corrections),
                "center": row["center"],
                "subject": rng.choice([row["declared_subject"], None, " math"]),
                "student_name": rng.choice(
                    [f"{first_name}  {last_name}", first_name.upper(), last_name, None]
                ),
                "change_to": rng.choice(
                    ["MA1", "MA1", 'E,"B"', "", None, row["wks_level"]]
                ),
                "file_name": rng.choice(
                    [row["file_name"], f" {row['file_name'][:-4]} .CSV"]
                ),
                "active_flag": rng.choice(["Active", " ACTIVE\t", "Archive"]),
            }
        )
    return corrections


def build_dirty_warehouse(source: Warehouse, output_dir: Path) -> Warehouse:
    """Copy the tables, injecting nulls, malformed text and files, duplicates, and one hot key per table."""
    rng = random.Random(7)
    tables = {
        name: _corrupt_rows(source[name], _ROW_TABLES[name], rng)
        for name in _ROW_TABLES
    }

    reports = files.edge_case_reports() + files.generate_random_reports(rng, 150)
    csv_texts = [files.csv_text(*records) for records in reports]
    csv_with_blank_lines = files.csv_text(*reports[0], newline="\r\n\r\n").strip()
    csv_texts += ["", "\ufeff\r\n", f"\ufeff\n{csv_with_blank_lines}"]
    edge_case_files = _make_edge_case_files("csv_text", csv_texts, "csv")
    tables["report_files"] = source["report_files"] + edge_case_files

    workbooks = [files.workbook(files.build_sheet_xml(*records)) for records in reports]
    workbooks += [
        b"",
        workbooks[0][:-40],
        files.workbook("", sheet="s"),
        files.workbook("<row>"),
    ]
    tables["workbooks"] = source["workbooks"] + _make_edge_case_files(
        "xlsx_bytes", workbooks, "xlsx"
    )

    kinds, csv_texts = zip(*files.edge_case_batches() * 2)
    batches = zip(_make_edge_case_files("csv_text", csv_texts, "csv"), kinds)
    tables["load_files"] = source["load_files"] + [
        {**file, "kind": kind} for file, kind in batches
    ]

    student_fields = {
        "first_name": "Pat",
        "last_name": "Doe",
        "declared_subject": "M",
        "wks_level": "MB2",
    }
    targets = rng.choices(tables["report_rows"], k=40) + [
        {**file, **student_fields} for file in edge_case_files
    ]
    tables["level_corrections"] += _make_targeted_corrections(targets, rng)

    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, source.arrow(name).schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return Warehouse(output_dir)
