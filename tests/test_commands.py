"""Integration tests that run the batch commands against the local filesystem."""

import json
from datetime import date

import pytest
from pyspark.sql.types import StructType

from rollbook.cli import main
from rollbook.schemas import PROGRESS_SCHEMA, REPORT_ROWS_SCHEMA, STUDENTS_SCHEMA
from rollbook.sources.folders import InvalidInputError
from tests.support.compare import read_exported_records, read_visible_files
from tests.support.files import (
    REPORT_HEADERS,
    PROGRESS_HEADER,
    csv_text,
    line,
    build_sheet_xml,
    workbook,
)
from tests.support.stops import Stopped, inject_failure_after
from tests.support.tables import make_fact, write_file, write_rows, run, stored, student

_CORRECTION_LOG_HEADER = "Subject,Name,Change to,file name,Active changes\n"
_NAME_FIXES_CSV = "Wrong First,Wrong Last,Right First,Right Last\nSAm,Doe,Sam,Doe\n"
_SAM_STUDENT_CSV = 'Full Name,Email\n"Doe, Sam",doe@example.org\n'
_TIMESTAMP = "20260215_090000"


def _write_level_codes(folder):
    return write_file(
        folder / "levels.csv", "Wks. Level,Lvs Value\nMA1,1\nMA2,2\nma2,5\nEA1,1\n"
    )


def _write_seed_tables(folder):
    """Seed the tables with Pat on the roster and an unlinked February row for Sam, who is not on it."""
    paths = {name: folder / "tables" / name for name in ("students", "progress")}
    write_rows(
        paths["students"] / "old.parquet",
        STUDENTS_SCHEMA,
        [student("Pat", student_id=7)],
    )
    rows = [
        make_fact("Pat", 1, student_id="7"),
        make_fact("Sam", 2),
        make_fact("Pat", 3, student_id="7"),
    ]
    for month, row in enumerate(rows, 202601):
        partition = f"month={month}/has_link={int('student_id' in row)}"
        write_rows(
            paths["progress"] / partition / "old.parquet", PROGRESS_SCHEMA, [row]
        )
    return paths


def _build_progress_csv(*rows):
    lines = (
        f'{name},Doe,"Doe, {name}",doe@example.org,Math,MA1,1,{wks_no},2026-{month:02}-01,North\n'
        for name, month, wks_no in rows
    )
    return f"{PROGRESS_HEADER}\n{''.join(lines)}"


def _write_archive(folder, *records):
    rows = [
        student(
            name,
            row_id=n,
            file_name=file,
            declared_subject="M",
            wks_level=level,
            tel=str(n),
        )
        for n, (name, file, level) in enumerate(records)
    ]
    write_rows(folder / "archive" / "rows.parquet", REPORT_ROWS_SCHEMA, rows)
    return folder / "archive"


def _counts(path):
    return tuple(json.loads(path.read_text()).values())


def _read_exported_tuples(folder, *columns):
    return [
        tuple(record[column] for column in columns)
        for record in read_exported_records(folder)
    ]


def test_converts_workbooks_to_csv_with_same_base_name(spark, tmp_path):
    north_dir = tmp_path / "North"
    out = tmp_path / "out"
    records = [
        REPORT_HEADERS,
        line("Pat", "Doe", "MA1", notes='a,"b"\nc'),
        [None] * 15,
        ["x"] + [None] * 14,
    ]
    write_file(
        north_dir / "E+M 100% DEC 011526.xlsx", workbook(build_sheet_xml(*records))
    )
    write_file(north_dir / "cut.xlsx", b"PK")
    write_file(north_dir / "other.xlsx", workbook("", sheet="T"))
    write_file(out / "csv" / "North" / "E+M 100% DEC 011526.csv", "older")
    run(spark, "convert-workbooks", folders=north_dir, output=out)
    assert read_visible_files(out / "csv") == {
        "North/E+M 100% DEC 011526.csv": csv_text(*records).encode()
    }
    failures = sorted(
        _read_exported_tuples(out / "unread_workbooks", "file_name", "reason")
    )
    assert failures == [("cut.xlsx", "unreadable"), ("other.xlsx", "no_sheet")]


def test_ingestion_retry_adds_no_duplicates_and_preserves_inputs(spark, tmp_path):
    north_dir = tmp_path / "North"
    out = tmp_path / "out"
    write_file(
        north_dir / "R DEC 011526.xlsx",
        workbook(build_sheet_xml(REPORT_HEADERS, line("Pat", "Doe", "MA1"))),
    )
    write_file(north_dir / "cut.xlsx", b"PK")
    inputs = read_visible_files(north_dir)
    inject_failure_after(2, out / "ingested_rows")
    with pytest.raises(Stopped):
        run(spark, "ingest-workbooks", folders=north_dir, output=out)
    run(spark, "ingest-workbooks", folders=north_dir, output=out)
    assert stored(out / "ingested_rows", "report_month") == [(date(2025, 12, 1),)]
    assert _read_exported_tuples(out / "workbooks_without_rows", "file_name") == [
        ("cut.xlsx",)
    ]
    assert read_visible_files(north_dir) == inputs


def test_builds_sorted_batches_from_csv_reports(spark, tmp_path):
    reports = tmp_path / "reports"
    out = tmp_path / "out"
    south_rows = [
        line("Al", "Zed", "ma2", tel=None),
        line("Bo", "Zed", "MZ9", address=None, tel=None),
    ]
    write_file(
        reports / "South" / "R DEC 011525.csv", csv_text(REPORT_HEADERS, *south_rows)
    )
    write_file(
        reports / "North" / "R JAN 021526.csv",
        csv_text(REPORT_HEADERS, line("Zoe", "Abe", "EA1")),
    )
    write_file(reports / "North" / "R FEB 031526.csv", "Name,Email\n")
    write_file(reports / "North" / "empty.csv", "")
    paths = {"folders": reports, "output": out}

    run(
        spark,
        "build-progress",
        "--no-december-fix",
        level_codes=_write_level_codes(tmp_path),
        **paths,
    )
    assert _read_exported_tuples(
        out / "progress", "Center", "Full Name", "Subject", "lvs", "Date"
    ) == [
        ("North", "Abe, Zoe", "English", "1", "2026-01-01"),
        ("South", "Zed, Al", "Math", "2", "2025-12-01"),
    ]
    assert _read_exported_tuples(
        out / "repeated_level_codes", "wks_level", "entries"
    ) == [("MA2", "2")]
    assert ("empty.csv", "no_header") in _read_exported_tuples(
        out / "skipped_files", "file_name", "reason"
    )

    run(spark, "build-roster", **paths)
    assert _read_exported_tuples(out / "students", "First Name") == [
        ("Zoe",),
        ("Al",),
        ("Bo",),
    ]
    assert ("missing:dob_raw",) in _read_exported_tuples(
        out / "skipped_files", "reason"
    )

    run(spark, "clean-reports", null_threshold=3, **paths)
    assert stored(out / "cleaned_reports", "first_name") == [("Al",), ("Zoe",)]


def _make_january_options(folder):
    rows = [
        line("Pat", "Doe", "MA2"),
        line("SAm", "Doe", "MA1"),
        line("Sam", "Doe", "MA2"),
    ]
    for name in ("R JAN 021526.xlsx", "R APR 051526.xlsx"):
        write_file(
            folder / "North" / name, workbook(build_sheet_xml(REPORT_HEADERS, *rows))
        )
    fixes = write_file(folder / "fixes.csv", _NAME_FIXES_CSV)
    return {"folders": folder / "North", "month": "2026-01", "name_fixes": fixes}


def test_failed_monthly_cycle_recovers_on_retry(spark, tmp_path):
    tables = _write_seed_tables(tmp_path)
    out = tmp_path / "out"
    options = {
        **_make_january_options(tmp_path),
        **tables,
        "level_codes": _write_level_codes(tmp_path),
    }
    before = {name: stored(path) for name, path in tables.items()}

    inject_failure_after(2, tables["progress"])
    with pytest.raises(Stopped):
        run(spark, "monthly-load-cycle", output=out, **options)
    run(spark, "monthly-load-cycle", output=out, **options)

    assert _read_exported_tuples(out / "students", "Full Name") == [("Doe, Sam",)]
    assert _read_exported_tuples(out / "progress", "Full Name", "lvs") == [
        ("Doe, Sam", "1"),
        ("Doe, Sam", "2"),
    ]
    assert _counts(out / "student_load.json") == (1, 1, 1, 0)
    assert _counts(out / "progress_load.json") == (2, 1, 1, 0, 2)
    assert stored(tables["students"], "student_id", "dob") == [
        (7, None),
        (8, date(2016, 2, 3)),
    ]
    assert stored(tables["progress"], "student_id", "month", "lvs") == [
        ("7", 202601, 1),
        ("7", 202603, 1),
        ("8", 202601, 2),
        ("8", 202602, 1),
    ]
    (backup,) = (out / "backups").iterdir()
    run(
        spark,
        "restore-tables",
        backup_folder=backup.parent,
        stamp=backup.name,
        **tables,
    )
    assert {name: stored(path) for name, path in tables.items()} == before


def test_restore_rejects_missing_or_incomplete_backup(spark, tmp_path):
    tables = _write_seed_tables(tmp_path)
    run(spark, "backup-tables", output=tmp_path, stamp=_TIMESTAMP, **tables)
    write_rows(
        tables["students"] / "later.parquet",
        STUDENTS_SCHEMA,
        [student("Al", student_id=8)],
    )
    before = read_visible_files(tmp_path / "tables")
    min((tmp_path / _TIMESTAMP / "progress").glob("part-*")).unlink()
    with pytest.raises(InvalidInputError, match="no longer holds"):
        run(spark, "restore-tables", backup_folder=tmp_path, stamp=_TIMESTAMP, **tables)
    with pytest.raises(FileNotFoundError):
        run(
            spark,
            "restore-tables",
            backup_folder=tmp_path,
            stamp="20200101_000000",
            **tables,
        )
    assert read_visible_files(tmp_path / "tables") == before


def test_preparing_and_reviewing_batches_does_not_modify_tables(spark, tmp_path):
    tables = _write_seed_tables(tmp_path)
    out = tmp_path / "out"
    options = {**_make_january_options(tmp_path), "output": out}
    before = read_visible_files(tmp_path / "tables")
    codes = _write_level_codes(tmp_path)
    run(spark, "prepare-student-batch", students=tables["students"], **options)
    run(
        spark,
        "prepare-progress-batch",
        progress=tables["progress"],
        level_codes=codes,
        **options,
    )
    batches = {"student_batch": out / "students", "progress_batch": out / "progress"}
    assert run(spark, "review-batches", **batches, **tables)["counts"].collect() == [
        ("students", 1, 1, 1, 0, None),
        ("progress", 2, 1, 1, 0, 2),
    ]
    assert read_visible_files(tmp_path / "tables") == before


def test_loads_report_row_counts_and_are_idempotent(spark, tmp_path):
    tables = _write_seed_tables(tmp_path)
    out = tmp_path / "out"
    roster = 'Email,Full Name,Phone\n,"Doe, Kim",1\n,"Doe, Kim",2\ndoe@example.org,"Doe, Sam",3\n'
    roster = write_file(tmp_path / "students.csv", roster)
    progress_csv = _build_progress_csv(
        ("Pat", 1, "99"), ("Pat", 4, "101"), ("Pat", 4, "96")
    )
    batch = write_file(
        tmp_path / "progress.csv", progress_csv.replace("Wks. No.", "Page")
    )
    march_files = read_visible_files(tables["progress"] / "month=202603")

    def run_loads():
        run(
            spark,
            "load-students",
            batch=roster,
            students=tables["students"],
            output=out,
        )
        run(
            spark,
            "load-progress",
            batch=batch,
            output=out,
            aliases="Page=Wks. No.",
            **tables,
        )
        return _counts(out / "student_load.json"), _counts(out / "progress_load.json")

    assert run_loads() == ((3, 2, 2, 0), (3, 2, 1, 1, 2))
    assert stored(tables["students"], "student_id", "tel") == [
        (7, None),
        (8, "1"),
        (9, "3"),
    ]
    assert stored(tables["progress"], "month", "student_id", "wks_no") == [
        (202601, "7", "10"),
        (202602, "9", "10"),
        (202603, "7", "10"),
        (202604, "7", "96"),
    ]
    assert read_visible_files(tables["progress"] / "month=202603") == march_files
    after_first_load = read_visible_files(tmp_path / "tables")
    assert run_loads() == ((3, 2, 0, 2), (3, 2, 0, 2, 0))
    assert read_visible_files(tmp_path / "tables") == after_first_load


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "no_header"),
        (f"{PROGRESS_HEADER},Age\n", "Age"),
        (_build_progress_csv(("Pat", 4, "1"), ("Pat", 13, "1")), "bad_date"),
        (_build_progress_csv(*[("Pat", 13, "1")] * 25), "10 of its 25 faults"),
        (
            _build_progress_csv(("Zoé", 4, "1"), ("Zoë", 4, "1")).encode("latin-1"),
            "not_utf8",
        ),
    ],
    ids=["empty", "unknown_header", "bad_date", "many_faults", "latin_1"],
)
def test_invalid_batch_is_rejected_before_any_write(spark, tmp_path, text, complaint):
    paths = {name: tmp_path / name for name in ("students", "progress", "output")}
    with pytest.raises(InvalidInputError, match=complaint):
        run(
            spark,
            "load-progress",
            batch=write_file(tmp_path / "batch.csv", text),
            **paths,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["batch.csv"]


def test_backup_fails_on_missing_table_path(spark, tmp_path):
    paths = {
        **_write_seed_tables(tmp_path),
        "progress": tmp_path / "porgress",
        "output": tmp_path / "out",
    }
    with pytest.raises(FileNotFoundError, match="porgress"):
        run(spark, "backup-tables", **paths)


def test_batch_files_load_in_arrival_order(spark, tmp_path):
    tables = _write_seed_tables(tmp_path)
    folder = tmp_path / "in"
    out = tmp_path / "out"
    write_file(folder / "progress_b.csv", _build_progress_csv(("Sam", 4, "1")))
    write_file(folder / "students.csv", _SAM_STUDENT_CSV)
    write_file(folder / "progress_a.csv", _build_progress_csv(("Sam", 4, "2")))
    write_file(
        folder / "progress_c.csv",
        _build_progress_csv(("Sam", 5, "1"), ("Sam", 13, "1")),
    )
    run(spark, "load-batch-files", folder=folder, output=out, **tables)
    assert stored(tables["progress"], "month", "student_id", "wks_no")[3:] == [
        (202604, "8", "1")
    ]
    assert _read_exported_tuples(out / "refused_files", "file_name", "row_no") == [
        ("progress_c.csv", "2")
    ]
    assert ("progress_a.csv", "2") in _read_exported_tuples(
        out / "file_counts", "file_name", "linked"
    )


@pytest.mark.parametrize("last_month", [4, 13], ids=["loaded", "refused"])
def test_students_arriving_after_last_loaded_progress_file_are_not_linked(
    spark, tmp_path, last_month
):
    tables = _write_seed_tables(tmp_path)
    folder = tmp_path / "in"
    out = tmp_path / "out"
    write_rows(
        tables["progress"] / "month=202602/has_link=0/pat.parquet",
        PROGRESS_SCHEMA,
        [make_fact("Pat", 2)],
    )
    write_file(folder / "progress.csv", _build_progress_csv(("Pat", last_month, "1")))
    write_file(folder / "students.csv", _SAM_STUDENT_CSV)
    inject_failure_after(1, tables["students"])
    with pytest.raises(Stopped):
        run(spark, "load-batch-files", folder=folder, output=out, **tables)
    run(spark, "load-batch-files", folder=folder, output=out, **tables)
    february_rows = stored(
        tables["progress"] / "month=202602", "first_name", "student_id"
    )
    assert february_rows == [("Pat", "7" if last_month == 4 else None), ("Sam", None)]
    assert stored(tables["students"], "student_id") == [(7,), (8,)]


def test_rows_salvaged_from_invalid_file_can_be_staged(spark, tmp_path):
    invalid_file = write_file(
        tmp_path / "p.csv", _build_progress_csv(("Sam", 5, "1"), ("Sam", 13, "1"))
    )
    run(spark, "salvage-progress-files", folder=invalid_file, output=tmp_path)
    assert "2026-13-01" in read_exported_records(tmp_path / "quarantine")[0]["fields"]
    run(spark, "stage-progress-files", folder=tmp_path / "progress", output=tmp_path)
    assert stored(tmp_path / "staged_progress", "progress_date") == [
        (date(2026, 5, 1),)
    ]


def test_legacy_tables_support_schema_evolution_and_compaction(spark, tmp_path):
    def drop_fields(schema, *names):
        return StructType([field for field in schema if field.name not in names])

    students = tmp_path / "students"
    progress = tmp_path / "progress"
    legacy_schema = drop_fields(STUDENTS_SCHEMA, "tel", "source_file")
    write_rows(students / "old.parquet", legacy_schema, [student("Pat", student_id=7)])
    write_rows(
        progress / "old.parquet",
        drop_fields(PROGRESS_SCHEMA, "notes"),
        [make_fact("Pat", 1)],
    )
    csv_with_duplicates = "a,b,c,d,e,f,g\n" + "Sam,Doe,,Math,MA2,1,2026-02-01\n" * 2
    batches = {
        "student_batch": write_file(
            tmp_path / "s.csv", "a,b,c,d,e,f,g,h\nSam,Doe,,, 555 ,R.csv,,\n"
        ),
        "progress_batch": write_file(tmp_path / "p.csv", csv_with_duplicates),
    }
    run(spark, "legacy-bulk-append", students=students, progress=progress, **batches)
    assert stored(students, "student_id", "tel") == [(7, None), (8, " 555 ")]
    assert stored(progress, "lvs", "notes") == [(1, None), (None, None), (None, None)]
    run(
        spark,
        "compact-stored-progress",
        progress=progress,
        level_codes=_write_level_codes(tmp_path),
    )
    assert stored(progress, "full_name", "lvs") == [("Doe, Pat", 1), ("Doe, Sam", 2)]


def test_patch_is_dry_run_without_apply_flag(spark, tmp_path):
    progress = _write_seed_tables(tmp_path)["progress"]
    out = tmp_path / "out"
    patch_csv = _build_progress_csv(("Pat", 1, ""), ("Pat", 3, "10"), ("Pat", 4, "1"))
    patch = write_file(tmp_path / "p.csv", patch_csv)
    options = {"progress": progress, "output": out}
    before = read_visible_files(progress)
    results = run(spark, "patch-worksheet-numbers", patch=patch, **options)
    assert results["preview"].collect() == [(1, 1)]
    assert read_visible_files(progress) == before and not out.exists()

    run(spark, "patch-worksheet-numbers", "--apply", patch=patch, **options)
    assert _counts(out / "patch.json") == (1,)
    assert stored(progress, "month", "wks_no") == [
        (202601, None),
        (202602, "10"),
        (202603, "10"),
    ]
    run(spark, "merge-progress-batch", batch=patch, **options)
    changed_partitions = {
        name.partition("/")[0]
        for name in read_visible_files(progress).keys() - before.keys()
    }
    assert changed_partitions == {"month=202601", "month=202604"}


def test_roster_repairs_update_both_tables(spark, tmp_path):
    tables = _write_seed_tables(tmp_path)
    roster = [
        student("pat ", student_id=3),
        student("Sam", student_id=9, email=" DOE@example.org", dob_raw="2/3/16"),
    ]
    write_rows(tables["students"] / "more.parquet", STUDENTS_SCHEMA, roster)
    keys = write_file(
        tmp_path / "keys.csv", 'Full Name,Email\n"Doe, Sam", DOE@example.org\n'
    )
    run(spark, "backup-tables", output=tmp_path, stamp=_TIMESTAMP, **tables)
    run(
        spark,
        "backfill-student-dates",
        keys=keys,
        students=tables["students"],
        output=tmp_path,
    )
    run(spark, "relink-student-ids", output=tmp_path, **tables)
    run(spark, "merge-duplicate-students", output=tmp_path, **tables)
    assert stored(tables["students"], "student_id", "dob") == [
        (3, None),
        (9, date(2016, 2, 3)),
    ]
    assert stored(tables["progress"], "student_id") == [("3",), ("3",), ("9",)]
    assert len(read_exported_records(tmp_path / _TIMESTAMP / "students")) == 3


def test_saved_key_summary_flags_existing_keys_in_new_batch(spark, tmp_path):
    batch = write_file(
        tmp_path / "p.csv", _build_progress_csv(("Pat", 1, "1"), ("Pat", 4, "1"))
    )
    summary = tmp_path / "keys"
    run(
        spark,
        "save-key-summary",
        progress=_write_seed_tables(tmp_path)["progress"],
        summary=summary,
    )
    run(spark, "screen-batch", batch=batch, summary=summary, output=tmp_path)
    screened = _read_exported_tuples(tmp_path / "screened", "row_id", "maybe_stored")
    assert sorted(screened) == [("1", "true"), ("2", "false")]


def test_corrections_rewrite_only_level_column_in_affected_files(spark, tmp_path):
    folder = tmp_path / "North CSV"
    out = tmp_path / "out"
    records = [
        "\ufeffName,Subject1,Notes, wks. level ",
        '"Pat Doe",M,"a\nb",MA1,x',
        "Sam,M",
    ]
    report = "\r\n".join([*records, 'Kim,M,,"MA1"', ""])
    write_file(folder / "Changed 100%.csv", report)
    write_file(folder / "same.csv", report)
    write_file(folder / "no level.csv", "Name,Subject,Notes\nPat Doe,M\n")
    write_file(
        folder / "latin.csv",
        "Name,Subject,Wks. Level,Café\nPat Doe,M,MA1\n".encode("latin-1"),
    )
    entries = [
        "math,pat  doe,MA9,changed 100%,Active",
        "math,Pat Doe,MA2,Changed 100%.CSV,Active",
        ',Sam,"M,2",changed 100%,active',
        "Math,Kim,MA5,changed 100%,Archive",
        "Math,Kim,MA1,same,Active",
        "English,Kim,EA1,same,Active",
        "Math,Pat Doe,MA2,no level,Active",
        "Math,Pat Doe,MA2,latin,Active",
        "Math,Pat Doe,MA2,lost,Active",
    ]
    log = write_file(tmp_path / "log.csv", _CORRECTION_LOG_HEADER + "\n".join(entries))
    options = {"log": log, "center": "North", "folders": folder, "output": out}
    options["centers"] = "North CSV=North"
    before = read_visible_files(folder)
    original_mtime = (folder / "same.csv").stat().st_mtime

    run(spark, "correct-report-files", "--dry-run", **options)
    assert read_visible_files(folder) == before and not out.exists()
    run(spark, "correct-report-files", **options)
    corrected = report.replace("MA1,x", "MA2,x").replace("Sam,M", 'Sam,M,,"M,2"')
    assert read_visible_files(folder) == {
        **before,
        "Changed 100%.csv": corrected.encode(),
    }
    assert (folder / "same.csv").stat().st_mtime == original_mtime
    counts = _read_exported_tuples(
        out / "counts", "corrections", "updated_rows", "files_changed"
    )
    assert counts == [("8", "3", "1")]
    assert set(_read_exported_tuples(out / "unusable_files", "problem")) == {
        ("no_level_column",),
        ("not_utf8",),
    }
    assert _read_exported_tuples(out / "missing_files", "file_key") == [("lost",)]
    assert ("same.csv",) in _read_exported_tuples(
        out / "unmatched_entries", "report_file"
    )


def test_archive_corrections_revise_only_changed_reports_and_are_idempotent(
    spark, tmp_path
):
    records = [
        ("Pat", "a.csv", "MA1"),
        ("Sam", "a.csv", "MA1"),
        ("Pat", "b.csv", "MA1"),
    ]
    log = write_file(
        tmp_path / "log.csv",
        _CORRECTION_LOG_HEADER + "M,Doe,MA3,a,Archive\nM,Pat,MA2,a,Active\n",
    )
    options = {
        "log": log,
        "center": "North",
        "archive": _write_archive(tmp_path, *records),
    }
    revisions = options["archive"] / "_revised" / "reports"
    for flags in ([], ["--all-entries"], ["--all-entries"]):
        run(spark, "correct-levels", *flags, output=tmp_path, **options)
    assert stored(revisions, "revision", "row_id", "wks_level") == [
        (1, 0, "MA2"),
        (1, 1, "MA1"),
        (2, 0, "MA2"),
        (2, 1, "MA3"),
    ]
    assert _read_exported_tuples(
        tmp_path / "ambiguous_entries", "student_name", "matched_rows"
    ) == [("Doe", "2")]


def test_archived_correction_persists_from_ingestion_to_rebuild(spark, tmp_path):
    csv_dir = tmp_path / "csv" / "North"
    xlsx_dir = tmp_path / "raw" / "North"
    out = tmp_path / "out"
    write_file(
        xlsx_dir / "R JAN 021526.xlsx",
        workbook(build_sheet_xml(REPORT_HEADERS, line("Pat", "Doe", "MA1"))),
    )
    write_file(
        csv_dir / "R JAN 021526.csv",
        csv_text(REPORT_HEADERS, line("Late", "Doe", "MA1")),
    )
    write_file(
        csv_dir / "R FEB 031526.csv",
        csv_text(REPORT_HEADERS, line("Zoé", "Doe", "MA1")).encode("latin-1"),
    )
    write_file(
        csv_dir / "_R MAR 041526.csv",
        csv_text(REPORT_HEADERS, line("Kim", "Doe", "MA1")),
    )
    paths = {"archive": tmp_path / "archive", "output": out}
    folders = {"csv_folders": csv_dir, "workbook_folders": xlsx_dir}
    codes = _write_level_codes(tmp_path)
    inject_failure_after(1, paths["archive"])
    with pytest.raises(Stopped):
        run(spark, "archive-new-reports", **folders, **paths)
    assert dict(
        _read_exported_tuples(out / "left_out_files", "file_name", "reason")
    ) == {
        "R JAN 021526.csv": "sent_before",
        "R FEB 031526.csv": "not_utf8",
        "_R MAR 041526.csv": "hidden_name",
    }

    write_file(
        csv_dir / "R APR 051526.csv",
        csv_text(REPORT_HEADERS, line("Sam", "Doe", "MA1")),
    )
    entries = "M,Pat,MA2,R JAN 021526,Active\nM,Al,MA2,R APR 051526,Active\n"
    cycle_options = {
        "log": write_file(tmp_path / "log.csv", _CORRECTION_LOG_HEADER + entries),
        "center": "North",
    }
    cycle_options |= {"level_codes": codes, **folders, **paths}
    results = run(spark, "archive-correction-cycle", "--dry-run", **cycle_options)
    assert [row.student_name for row in results["unmatched_entries"].collect()] == [
        "Al"
    ]
    assert stored(paths["archive"], "row_id", "first_name") == [(1, "Pat")]
    run(spark, "archive-correction-cycle", **cycle_options)
    assert stored(paths["archive"], "row_id", "first_name") == [(1, "Pat"), (2, "Sam")]
    assert _read_exported_tuples(out / "log", "Name", "Active changes") == [
        ("Pat", "Archive"),
        ("Al", "Active"),
    ]

    run(spark, "rebuild-progress-history", log=out / "log", level_codes=codes, **paths)
    assert stored(out / "progress_history", "first_name", "lvs") == [
        ("Pat", 2),
        ("Sam", 1),
    ]
    run(spark, "export-ordered-progress", level_codes=codes, **paths)
    assert _read_exported_tuples(out / "progress", "Wks. Level") == [("MA2",), ("MA1",)]


def test_tables_are_rebuilt_from_archive(spark, tmp_path):
    january_file = "R JAN 021526.csv"
    february_file = "R FEB 031526.csv"
    records = [
        ("SAm", january_file, "MA1"),
        ("Pat", january_file, "MZ"),
        ("Pat", february_file, "MA2"),
    ]
    paths = {"archive": _write_archive(tmp_path, *records), "output": tmp_path}
    codes = _write_level_codes(tmp_path)
    fixes = write_file(tmp_path / "fixes.csv", _NAME_FIXES_CSV)
    log = write_file(
        tmp_path / "log.csv",
        f"Center,{_CORRECTION_LOG_HEADER}North,M,Pat,MA1,{january_file},Active\n",
    )

    run(
        spark,
        "rebuild-progress-history",
        log=log,
        level_codes=codes,
        name_fixes=fixes,
        **paths,
    )
    history = stored(tmp_path / "progress_history", "first_name", "lvs")
    assert history == [("Pat", 1), ("Pat", 2), ("Sam", 1)]
    run(spark, "rebuild-roster", **paths)
    assert stored(tmp_path / "roster", "first_name", "line_count") == [
        ("Pat", 2),
        ("SAm", 1),
    ]
    run(spark, "export-ordered-progress", level_codes=codes, **paths)
    assert _read_exported_tuples(tmp_path / "progress", "First Name") == [
        ("Pat",),
        ("SAm",),
    ]
    assert stored(tmp_path / "quarantine", "tel", "reason") == [("1", "unknown_level")]
    run(spark, "contact-history", **paths)
    versions = stored(tmp_path / "contact_history", "field_value", "valid_to")
    assert versions == [("0", None), ("1", date(2026, 2, 1)), ("2", None)]


def test_level_drops_are_exported_in_order(spark, tmp_path):
    history = [(1, 3), (2, 4), (4, 2), (5, 2)]
    rows = [
        make_fact(name, month, lvs) for name in ("Sam", "Pat") for month, lvs in history
    ]
    progress = tmp_path / "progress"
    write_rows(
        progress / "rows.parquet",
        PROGRESS_SCHEMA,
        [*rows, make_fact("Gone", 1, 5), make_fact("Gone", 2, 1)],
    )
    run(
        spark, "active-level-drops", progress=progress, month="2026-05", output=tmp_path
    )
    assert _read_exported_tuples(
        tmp_path / "level_drops", "Full Name", "Date", "lvs", "prev_lvs"
    ) == [
        ("Doe, Pat", "2026-04-01", "2", "4"),
        ("Doe, Sam", "2026-04-01", "2", "4"),
    ]


def test_cli_prints_results_and_reports_errors(spark, sizeable, tmp_path, capsys):
    options = [f"--warehouse={sizeable.path}", f"--output={tmp_path}"]
    assert main(["query", "--name=patch_preview", *options]) == 0
    assert "stored_rows\n1\n" in capsys.readouterr().out
    assert len(stored(tmp_path / "patch_preview")) == 1
    assert main(["query", "--name=no_such_query", *options]) == 1
    assert "patch_preview" in capsys.readouterr().err


def test_dry_run_output_is_not_truncated(spark, tmp_path, capsys):
    entries = "".join(f"M,Nobody{n},MA2,a,Active\n" for n in range(200))
    log = write_file(tmp_path / "log.csv", _CORRECTION_LOG_HEADER + entries)
    archive = tmp_path / "archive"
    _write_archive(tmp_path, ("Pat", "a.csv", "MA1"))
    options = [
        f"--log={log}",
        f"--archive={archive}",
        f"--output={tmp_path}",
        "--center=North",
    ]
    assert main(["correct-levels", "--dry-run", *options]) == 0
    assert capsys.readouterr().out.count("Nobody") == 200
