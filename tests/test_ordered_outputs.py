"""Test that outputs are globally sorted when their part files are read in file name order."""

import pyarrow.parquet as pq

from rollbook.jobs.rebuilds import export_progress, rebuild_roster
from rollbook.plans.inputs import read_tables
from tests.support.compare import read_exported_records, collect_rows
from tests.support.tables import session_without_coalescing


def test_progress_export_preserves_values_and_line_order(spark, rough, tmp_path):
    tables = read_tables(
        session_without_coalescing(spark), rough.path, "report_rows", "level_codes"
    )
    facts = collect_rows(export_progress(*tables, str(tmp_path)).orderBy("line_no"))
    records = read_exported_records(tmp_path / "progress")
    assert len(list(tmp_path.glob("progress/part-*"))) > 1
    assert [
        (record["Full Name"], record["Wks. No."], record["Notes"]) for record in records
    ] == [
        (fact["full_name"], fact["wks_no"] or "", fact["notes"] or "") for fact in facts
    ]


def test_rebuilt_roster_is_sorted_by_email_and_name(spark, rough, tmp_path):
    tables = read_tables(
        session_without_coalescing(spark), rough.path, "report_rows", "name_fixes"
    )
    rebuild_roster(*tables, str(tmp_path))
    part_files = sorted(tmp_path.glob("roster/part-*"))
    sort_keys = [
        [
            (row[name] is None, row[name])
            for name in ("email", "first_name", "last_name")
        ]
        for part_file in part_files
        for row in pq.read_table(part_file).to_pylist()
    ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)
