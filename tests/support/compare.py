"""Helpers for comparing results regardless of row or column order."""

import csv
import math
from pathlib import Path

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_exported_records(folder: Path) -> list[dict]:
    """Read the records from an export's CSV part files in file name order."""
    records = []
    for part_path in sorted(folder.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Return file contents by relative path, skipping names that start with "_" or "."."""
    visible_paths = (
        path
        for path in folder.rglob("*")
        if path.is_file()
        and not any(part[0] in "_." for part in path.relative_to(folder).parts)
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in visible_paths}


def _non_float_sort_key(row: dict) -> str:
    return repr(sorted(item for item in row.items() if not isinstance(item[1], float)))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    actual = sorted(actual, key=_non_float_sort_key)
    expected = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _non_float_sort_key(actual_row) == _non_float_sort_key(expected_row), (
            actual_row,
            expected_row,
        )
        for name, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(actual_row[name], value, rel_tol=1e-7), (
                    actual_row,
                    expected_row,
                )
    assert len(actual) == len(expected)
