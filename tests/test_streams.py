"""Tests for the streaming commands across multiple micro-batches and mid-batch failures."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.schemas import (
    CORRECTIONS_SCHEMA,
    PROGRESS_SCHEMA,
    PROGRESS_BATCH_SCHEMA,
    REPORT_ROWS_SCHEMA,
    STUDENT_BATCH_SCHEMA,
)
from rollbook.sources.warehouse import stream_table
from rollbook.streaming.runner import start_stream
from tests.support.files import (
    REPORT_HEADERS,
    csv_text,
    line,
    build_sheet_xml,
    workbook,
)
from tests.support.stops import inject_failure_after
from tests.support.tables import (
    make_fact,
    session_without_coalescing,
    write_file,
    write_rows,
    run,
    stored,
    student,
)


def _interrupt_and_resume(spark, table_path, command, **options):
    """Run a command, inject a failure just after it commits to a table, then rerun it."""
    inject_failure_after(1, table_path)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run(spark, command, **options)
    run(spark, command, **options)


def _make_delivery_rows(day, *rows):
    batch_at = datetime(2026, 3, day)
    return [
        {**row, "row_id": 100 * day + n, "batch_at": batch_at}
        for n, row in enumerate(rows)
    ]


def _make_report_row(month, day=2):
    landed_at = datetime(2026, 6, day)
    return student("Pat", file_name=f"R {month} 061526.csv", landed_at=landed_at)


def test_batches_load_exactly_once_and_link_late_arriving_students(spark, tmp_path):
    names = ("student_folder", "progress_folder", "students", "progress", "output")
    paths = {name: tmp_path / name for name in names}
    first_batch = _make_delivery_rows(
        2, make_fact("Pat", 1, 2), make_fact("Pat", 1, 3), make_fact("Sam", 1)
    )
    write_rows(
        paths["student_folder"] / "1",
        STUDENT_BATCH_SCHEMA,
        _make_delivery_rows(2, student("Pat")),
    )
    write_rows(paths["progress_folder"] / "1", PROGRESS_BATCH_SCHEMA, first_batch)
    _interrupt_and_resume(spark, paths["progress"], "watch-deliveries", **paths)
    assert stored(paths["progress"], "lvs", "student_id") == [(1, None), (3, "1")]

    second_batch = _make_delivery_rows(9, make_fact("Pat", 1, 9))
    write_rows(
        paths["student_folder"] / "2",
        STUDENT_BATCH_SCHEMA,
        _make_delivery_rows(9, student("Sam")),
    )
    write_rows(
        paths["progress_folder"] / "2",
        PROGRESS_BATCH_SCHEMA,
        first_batch + second_batch,
    )
    run(spark, "watch-deliveries", **paths)
    assert stored(paths["progress"], "lvs", "student_id") == [(1, "2"), (3, "1")]
    counts = stored(
        paths["output"] / "progress_counts", "micro_batch", "processed", "inserted"
    )
    assert counts == [(0, 3, 2), (1, 1, 0), (1, 3, 0)]
    assert stored(paths["output"] / "linked_counts", "micro_batch", "linked") == [
        (0, 1),
        (1, 1),
    ]


def test_prepared_batches_load_on_arrival_despite_invalid_files(spark, tmp_path):
    paths = {
        name: tmp_path / name for name in ("folder", "students", "progress", "output")
    }
    report = workbook(build_sheet_xml(REPORT_HEADERS, line("Pat", "Doe", "MA1")))
    write_file(tmp_path / "North" / "R JAN 021526.xlsx", report)
    write_file(
        paths["folder"] / "students [old].csv",
        "Full Name,Email\nZoé,\n".encode("latin-1"),
    )
    prepare_options = {
        "folders": tmp_path / "North",
        "month": "2026-01",
        "output": paths["folder"],
    }
    level_codes_path = write_file(tmp_path / "levels.csv", "Wks. Level,Lvs\nMA1,1\n")
    run(spark, "prepare-student-batch", students=paths["students"], **prepare_options)
    run(
        spark,
        "prepare-progress-batch",
        progress=paths["progress"],
        level_codes=level_codes_path,
        **prepare_options,
    )
    _interrupt_and_resume(
        spark, paths["progress"], "watch-batches", max_files=3, **paths
    )
    assert stored(paths["progress"], "full_name", "student_id") == [("Doe, Pat", "1")]
    counts = stored(
        paths["output"] / "file_counts", "status", "kind", "inserted", "linked"
    )
    assert counts[:2] == [("loaded", "progress", 1, 1), ("loaded", "students", 1, 0)]
    rejected_files = stored(paths["output"] / "refused_files", "file_name", "reason")
    assert ("students [old].csv", "not_utf8") in rejected_files
    write_file(paths["folder"] / "progress_empty.csv", "")
    run(spark, "watch-batches", **paths)


def test_student_ids_are_stable_across_restarts(spark, tmp_path):
    def write_batch_csv(name, rows):
        records = (
            [row.get(column) for column in STUDENT_BATCH_SCHEMA.names] for row in rows
        )
        write_file(
            tmp_path / "folder" / name, csv_text(STUDENT_BATCH_SCHEMA.names, *records)
        )

    paths = {name: tmp_path / name for name in ("folder", "students", "output")}
    write_batch_csv(
        "1.csv",
        _make_delivery_rows(9, student("Sam", tel="2"))
        + _make_delivery_rows(2, student("Sam", tel="1")),
    )
    _interrupt_and_resume(
        spark, paths["students"], "watch-students", file_format="csv", **paths
    )
    write_batch_csv(
        "2.csv", _make_delivery_rows(16, student("Al"), student("Sam", tel="3"))
    )
    run(spark, "watch-students", file_format="csv", **paths)
    assert stored(paths["students"], "student_id", "tel") == [(1, "1"), (2, None)]


def test_reports_deduplicate_by_first_arrival_and_record_skipped_files(spark, tmp_path):
    paths = {name: tmp_path / name for name in ("folder", "progress", "output")}
    paths["level_codes"] = write_file(
        tmp_path / "levels.csv", "Wks. Level,Lvs\nMA1,1\nMA2,2\n"
    )
    north_dir = paths["folder"] / "North"
    resent_rows = [line(name, "Doe", "MA2") for name in ("Pat", "Sam")]
    write_file(
        north_dir / "Z JAN 021526.csv",
        csv_text(REPORT_HEADERS, line("Pat", "Doe", "MA1")),
    )
    write_file(north_dir / "notes.txt", "hello")
    write_rows(
        paths["progress"] / "old.parquet",
        PROGRESS_SCHEMA,
        [make_fact("Al", 1, student_id="7")],
    )
    write_file(north_dir / "A JAN 022026.csv", csv_text(REPORT_HEADERS, *resent_rows))
    _interrupt_and_resume(
        spark, paths["progress"], "watch-reports", max_files=2, **paths
    )
    assert stored(paths["progress"], "first_name", "lvs") == [
        ("Al", 1),
        ("Pat", 1),
        ("Sam", 2),
    ]
    assert stored(paths["output"] / "skipped_files", "center", "reason") == [
        ("North", "not_csv")
    ]


def test_handles_out_of_order_and_duplicate_corrections(spark, tmp_path):
    def make_correction(seq, name):
        common_fields = {
            "center": "North",
            "file_name": "r jan 061526",
            "active_flag": "Active",
        }
        return {
            "seq": seq,
            "student_name": name,
            "change_to": f"MA{seq}",
            **common_fields,
        }

    paths = {name: tmp_path / name for name in ("folder", "archive", "output")}
    levels_path = paths["output"] / "corrected_levels"
    write_rows(
        paths["archive"] / "1",
        REPORT_ROWS_SCHEMA,
        [{**_make_report_row("JAN"), "row_id": 5}],
    )
    write_rows(
        paths["folder"] / "1",
        CORRECTIONS_SCHEMA,
        [make_correction(9, "Pat"), make_correction(4, "Nobody")],
    )
    write_rows(
        paths["folder"] / "2",
        CORRECTIONS_SCHEMA,
        [make_correction(2, "Pat Doe"), make_correction(9, "Pat")],
    )
    _interrupt_and_resume(spark, levels_path, "watch-corrections", max_files=1, **paths)
    assert stored(levels_path, "row_id", "wks_level", "applied_seq", "corrections") == [
        (5, "MA9", 9, 2)
    ]
    assert stored(paths["output"] / "unmatched", "seq") == [(4,)]


def test_late_arriving_month_retracts_one_alert_and_adds_another(spark, tmp_path):
    paths = {name: tmp_path / name for name in ("folder", "history", "output")}
    alerts_path = paths["output"] / "alerts"
    write_rows(
        paths["history"] / "1",
        PROGRESS_SCHEMA,
        [make_fact("Pat", 1, 6), make_fact("Pat", 2, 5)],
    )
    write_rows(
        paths["folder"] / "1",
        PROGRESS_BATCH_SCHEMA,
        [make_fact("Pat", 2, 9), make_fact("Pat", 4, 4)],
    )
    run(spark, "watch-level-drops", **paths)
    assert stored(alerts_path, "month", "prev_lvs") == [(202604, 5)]
    write_rows(paths["folder"] / "2", PROGRESS_BATCH_SCHEMA, [make_fact("Pat", 3, 3)])
    _interrupt_and_resume(spark, alerts_path, "watch-level-drops", **paths)
    assert stored(alerts_path, "month", "prev_lvs") == [(202603, 5)]


def test_arrivals_are_not_counted_twice(spark, tmp_path):
    paths = {name: tmp_path / name for name in ("folder", "output")}
    write_rows(
        paths["folder"] / "1",
        REPORT_ROWS_SCHEMA,
        [_make_report_row("MAY", 1), _make_report_row("none", 8)],
    )
    write_rows(
        paths["folder"] / "2",
        REPORT_ROWS_SCHEMA,
        [_make_report_row("MAY", 1), _make_report_row("APR", 7)],
    )
    file_arrivals_path = paths["output"] / "file_arrivals"
    _interrupt_and_resume(
        spark, file_arrivals_path, "watch-arrivals", max_files=1, **paths
    )
    columns = ("week_start", "row_count", "file_count", "undated_rows", "late_rows")
    assert stored(paths["output"] / "weekly_arrivals", *columns) == [
        (date(2026, 6, 1), 3, 2, 0, 1),
        (date(2026, 6, 8), 1, 1, 1, 0),
    ]


def test_late_report_merges_enrollment_spells_regardless_of_file_age(spark, tmp_path):
    paths = {name: tmp_path / name for name in ("folder", "output")}
    spells_path = paths["output"] / "spells"
    write_rows(
        paths["folder"] / "1",
        REPORT_ROWS_SCHEMA,
        [_make_report_row("JAN"), _make_report_row("MAY")],
    )
    run(spark, "watch-enrollment", **paths)
    assert len(stored(spells_path)) == 2
    write_rows(
        paths["folder"] / "2",
        REPORT_ROWS_SCHEMA,
        [_make_report_row("MAR"), _make_report_row("MAY")],
    )
    os.utime(paths["folder"] / "2", (1e9, 1e9))
    _interrupt_and_resume(spark, spells_path, "watch-enrollment", **paths)
    merged_spell = (date(2026, 1, 1), date(2026, 5, 1), 3)
    assert stored(spells_path, "start_month", "end_month", "reported_months") == [
        merged_spell
    ]


def test_backlog_is_streamed_in_ordered_bounded_micro_batches(spark, tmp_path):
    session = session_without_coalescing(spark)
    batches = []
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.range(300).repartition(4).write.parquet(str(tmp_path / "numbers.parquet"))
    backlog_stream = stream_table(
        session, str(tmp_path), "numbers", ["id"], max_bytes=1
    )

    def collect_batch(batch_df, _):
        batches.append(sorted(row.id for row in batch_df.collect()))

    start_stream(
        backlog_stream, collect_batch, str(tmp_path / "out"), None
    ).awaitTermination()
    assert len(batches) == 3 and sum(batches, []) == list(range(300))
