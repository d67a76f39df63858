"""Test exact queries that have no SQL equivalent against brute-force Python implementations."""

import re
from collections import Counter
from datetime import date
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.plans import (
    archive,
    corrections,
    identity,
    intake,
    loads,
    streams,
    trends,
)
from rollbook.plans.archive_sql import REBUILD_PROGRESS_HISTORY
from rollbook.plans.sql_terms import LEVEL_STEPS
from rollbook.schemas import PERSON_KEY, PROGRESS_SCHEMA, REPORT_FIELDS, STUDENT_COLUMNS
from tests.support import plain_batches
from tests.support.compare import assert_same_rows
from tests.support.plain_intake import (
    FILE_COLUMNS,
    REQUIRED_COLUMNS_BY_JOB,
    csv_reports,
    build_facts,
    build_level_ordinals,
    roster,
    get_usable_rows,
    workbook_reports,
)
from tests.support.plain_rules import (
    PROGRESS_KEY,
    STUDENT_KEY,
    blank,
    code,
    components,
    contacts,
    edit_distance,
    furthest,
    group_by_key,
    get_key,
    normalize,
    parse_date,
    select_fields,
    anti_join,
)

_JANUARY = date(2026, 1, 1)
_CASES = []


def register_expected(query):
    """Register the decorated function as the reference implementation of a query."""

    def register(reference_fn):
        _CASES.append(pytest.param(query, reference_fn, id=query.__name__))
        return reference_fn

    return register


def _flatten_records(reports):
    return [
        {**select_fields(report.file, FILE_COLUMNS), "row_no": n, "cells": cells}
        for report in reports
        for n, cells in enumerate(report.records)
    ]


@register_expected(intake.report_csv_scan)
def scanned(tables):
    return _flatten_records(csv_reports(tables))


@register_expected(intake.convert_workbooks)
def converted(tables):
    return _flatten_records(workbook_reports(tables))


@register_expected(intake.report_header_roles)
def header_roles(tables):
    for report in csv_reports(tables):
        for n, (header, role) in enumerate(zip(report.headers, report.roles)):
            yield {
                "file_id": report.file["file_id"],
                "column_no": n,
                "header_text": header,
                "column_role": role,
                "by_position": n in report.by_position,
            }


@register_expected(intake.skipped_report_files)
def skipped(tables):
    for report in csv_reports(tables):
        for job, required_columns in REQUIRED_COLUMNS_BY_JOB.items():
            reasons = [
                f"missing:{role}" for role in required_columns - set(report.roles)
            ]
            reasons += ["no_month"] * (job == "progress" and not report.month)
            for reason in reasons if report.records else [report.unread or "no_header"]:
                yield {
                    **select_fields(report.file, FILE_COLUMNS),
                    "job": job,
                    "reason": reason,
                }


@register_expected(intake.workbooks_without_rows)
def rowless(tables):
    for report in workbook_reports(tables):
        if not report.rows:
            reason = report.unread or (
                "no_data_rows" if report.records else "no_header"
            )
            yield {**select_fields(report.file, FILE_COLUMNS), "reason": reason}


@register_expected(intake.footer_cut_audit)
def footer_cuts(tables):
    for report in csv_reports(tables):
        if report.records:
            retained_count = len(report.rows)
            yield {
                "file_id": report.file["file_id"],
                "data_rows": len(report.sparse),
                "cut_row_no": retained_count + 1 if any(report.sparse) else None,
                "kept_rows": retained_count,
                "lost_full_rows": report.sparse[retained_count:].count(False),
            }


@register_expected(intake.clean_reports)
def cleaned(tables):
    return [row for report in csv_reports(tables) for row in report.rows]


@register_expected(intake.ingest_workbooks)
def ingested(tables):
    return [
        {**row, "report_month": r.month}
        for r in workbook_reports(tables)
        for row in r.rows
    ]


@register_expected(intake.build_progress)
def built_progress(tables):
    return build_facts(get_usable_rows(csv_reports(tables), "progress"), tables)


@register_expected(intake.build_roster)
def built_roster(tables):
    return roster(get_usable_rows(csv_reports(tables), "roster"))


def _january_rows(tables, job):
    reports = [
        report for report in workbook_reports(tables) if report.month == _JANUARY
    ]
    return get_usable_rows(reports, job, tables["name_fixes"])


@register_expected(intake.prepare_progress_batch)
def progress_batch(tables):
    return anti_join(
        build_facts(_january_rows(tables, "progress"), tables),
        tables["stored_progress"],
        PROGRESS_KEY,
    )


@register_expected(intake.prepare_student_batch)
def student_batch(tables):
    return anti_join(
        roster(_january_rows(tables, "roster")), tables["stored_students"], STUDENT_KEY
    )


def _sort_nulls_last(rows, *columns):
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in columns]
    )


def _added_students(tables, ordered_batch):
    deduplicated = [
        rows[0] for rows in group_by_key(ordered_batch, STUDENT_KEY).values()
    ]
    max_id = max(row["student_id"] for row in tables["stored_students"])
    for new_id, row in enumerate(
        anti_join(deduplicated, tables["stored_students"], STUDENT_KEY), max_id + 1
    ):
        dates = {
            name: parse_date(row[f"{name}_raw"]) for name in ("dob", "enrollment_date")
        }
        yield {**row, **dates, "student_id": new_id}


@register_expected(loads.load_students)
def loaded_students(tables):
    new_students = _added_students(
        tables, _sort_nulls_last(tables["student_batch"], "row_id")
    )
    stored = [
        {**row, "stored_id": row["student_id"]} for row in tables["stored_students"]
    ]
    return stored + [
        select_fields(row, ("student_id", "stored_id", *STUDENT_COLUMNS))
        for row in new_students
    ]


@register_expected(streams.stream_student_load)
def streamed_students(tables):
    new_students = _added_students(
        tables, _sort_nulls_last(tables["student_batch"], "batch_at", "row_id")
    )
    return [
        select_fields(row, ("student_id", "row_id", *STUDENT_COLUMNS))
        for row in new_students
    ]


@register_expected(loads.monthly_load_cycle)
def cycled(tables):
    new_students = _added_students(
        tables, _sort_nulls_last(student_batch(tables), *PERSON_KEY)
    )
    students = group_by_key([*tables["stored_students"], *new_students], STUDENT_KEY)
    id_by_key = {
        key: str(min(row["student_id"] for row in rows))
        for key, rows in students.items()
    }
    batch = _sort_nulls_last(progress_batch(tables), "file_id", "row_no")
    new_rows = [
        select_fields(furthest(rows), PROGRESS_SCHEMA.names)
        for rows in group_by_key(batch, PROGRESS_KEY).values()
    ]
    existing_rows = [
        row
        for row in tables["stored_progress"]
        if row["progress_date"] and row["progress_date"].replace(day=1) == _JANUARY
    ]
    for inserted, rows in ((False, existing_rows), (True, new_rows)):
        for row in rows:
            existing_id = row["student_id"]
            resolved_id = (
                id_by_key.get(get_key(row, STUDENT_KEY))
                if existing_id is None
                else existing_id
            )
            yield {
                **row,
                "student_id": resolved_id,
                "inserted": inserted,
                "linked": resolved_id is not None,
            }


@register_expected(streams.stream_report_files)
def streamed_reports(tables):
    rows_by_file = group_by_key(built_progress(tables), ["file_id"])
    progress_by_key = {}
    for file in _sort_nulls_last(tables["report_files"], "landed_at", "file_id"):
        for key, rows in group_by_key(
            rows_by_file[file["file_id"],], PROGRESS_KEY
        ).items():
            progress_by_key.setdefault(key, furthest(rows))
    return progress_by_key.values()


@register_expected(loads.load_file_violations)
def violations(tables):
    for file in tables["load_files"]:
        for problem, header in plain_batches.violations(file):
            yield {
                "file_id": file["file_id"],
                "problem": problem,
                "header_text": header,
            }


@register_expected(loads.stage_progress_files)
def staged(tables):
    for file in tables["load_files"]:
        if file["kind"] == "progress":
            yield from plain_batches.stage(file)[0] or []


@register_expected(loads.salvage_progress_files)
def salvaged(tables):
    text_columns = ("full_name", "subject", "wks_level")
    for file in tables["load_files"]:
        if file["kind"] == "progress" and not plain_batches.violations(file):
            for row, _ in plain_batches.parse_raw_rows(file):
                integer_part, _, fraction = (row["lvs"] or "").strip().partition(".")
                is_integer = re.fullmatch(
                    "[+-]?[0-9]{1,18}", integer_part
                ) and not fraction.strip("0")
                progress_date = plain_batches.iso_date(row["progress_date"])
                yield {
                    **select_fields(row, ("file_id", "row_no", *text_columns)),
                    "lvs": int(integer_part) if is_integer else None,
                    "progress_date": progress_date,
                    "usable": bool(is_integer and progress_date)
                    and not any(blank(row[n]) for n in text_columns),
                }


@register_expected(loads.load_batch_files)
def loaded_files(tables):
    key_columns = {"students": STUDENT_KEY, "progress": PROGRESS_KEY}
    existing_keys = {
        kind: set(group_by_key(tables[f"stored_{kind}"], key))
        for kind, key in key_columns.items()
    }
    for file in _sort_nulls_last(tables["load_files"], "landed_at", "file_id"):
        rows, error = plain_batches.stage(file)
        batch_keys = new_keys = set()
        if not error:
            batch_keys = set(group_by_key(rows, key_columns[file["kind"]]))
            new_keys = batch_keys - existing_keys[file["kind"]]
            existing_keys[file["kind"]] |= new_keys
        yield {
            **select_fields(file, ("file_id", "kind")),
            "status": "refused" if error else "loaded",
            "processed": len(rows or []),
            "after_dedupe": len(batch_keys),
            "inserted": len(new_keys),
            "skipped": len(batch_keys - new_keys),
        }


def _fill_student_ids(progress, students):
    students_by_key = group_by_key(students, STUDENT_KEY)
    id_by_key = {
        key: str(min(row["student_id"] for row in group))
        for key, group in students_by_key.items()
    }
    for row in progress:
        if row["student_id"] is None:
            row["student_id"] = id_by_key.get(get_key(row, STUDENT_KEY))


@register_expected(streams.stream_batch_files)
def streamed_files(tables):
    students = list(tables["stored_students"])
    progress = [{**row, "inserted": False} for row in tables["stored_progress"]]
    for file in _sort_nulls_last(tables["load_files"], "landed_at", "file_id"):
        rows, error = plain_batches.stage(file)
        if not error and file["kind"] == "students":
            students += list(_added_students({"stored_students": students}, rows))
        elif not error:
            deduplicated = [
                select_fields(furthest(group), PROGRESS_SCHEMA.names)
                for group in group_by_key(rows, PROGRESS_KEY).values()
            ]
            progress += [
                {**row, "inserted": True}
                for row in anti_join(deduplicated, progress, PROGRESS_KEY)
            ]
            _fill_student_ids(progress, students)
    return [{**row, "linked": row["student_id"] is not None} for row in progress]


@register_expected(loads.restore_from_backup)
def restored(tables):
    new_students = _added_students(
        tables, _sort_nulls_last(tables["student_batch"], "row_id")
    )
    students = [*tables["stored_students"], *new_students]
    batch = group_by_key(
        _sort_nulls_last(tables["progress_batch"], "row_id"), PROGRESS_KEY
    )
    new_rows = anti_join(
        map(furthest, batch.values()), tables["stored_progress"], PROGRESS_KEY
    )
    progress = [
        select_fields(row, PROGRESS_SCHEMA.names)
        for row in (*tables["stored_progress"], *new_rows)
    ]
    _fill_student_ids(progress, students)
    for row in progress:
        row["wks_no"] = batch.get(get_key(row, PROGRESS_KEY), [row])[-1]["wks_no"]
    for name, live_rows in (
        ("stored_students", students),
        ("stored_progress", progress),
    ):
        columns, backup_by_center = list(tables[name][0]), group_by_key(
            tables[name], ["center"]
        )
        for center, rows in group_by_key(live_rows, ["center"]).items():
            live_counts = Counter(get_key(row, columns) for row in rows)
            backup_counts = Counter(
                get_key(row, columns) for row in backup_by_center[center]
            )
            yield {
                "table_name": name,
                "center": center[0],
                "live_rows": live_counts.total(),
                "removed": (live_counts - backup_counts).total(),
                "put_back": (backup_counts - live_counts).total(),
                "restored_rows": backup_counts.total(),
            }


@register_expected(archive.archive_new_reports)
def archived(tables):
    existing_rows = tables["report_rows"]
    earliest_by_key = {}
    for is_workbook, reports in enumerate(
        (csv_reports(tables), workbook_reports(tables))
    ):
        for report in (report for report in reports if report.rows):
            key = report.file["center"], re.sub(
                r"\.xlsx\Z", ".csv", report.file["file_name"]
            )
            rank = report.file["landed_at"], is_workbook, report.file["file_id"]
            earliest_by_key[key] = min(
                earliest_by_key.get(key, (rank, report)),
                (rank, report),
                key=lambda x: x[0],
            )
    existing_by_key = group_by_key(existing_rows, ("center", "file_name"))
    new_rows = [
        {
            **select_fields(row, ("center", "row_no", *REPORT_FIELDS)),
            "file_name": name,
            "landed_at": landed_at,
        }
        for (center, name), ((landed_at, *_), report) in sorted(earliest_by_key.items())
        if (center, name) not in existing_by_key
        for row in report.rows
    ]
    first_id = max(row["row_id"] for row in existing_rows) + 1
    return [
        {**row, "stored_id": row["row_id"], "row_no": None} for row in existing_rows
    ] + [
        {**row, "row_id": row_id, "stored_id": None}
        for row_id, row in enumerate(new_rows, first_id)
    ]


@register_expected(archive.archive_correction_cycle)
def cycled_history(tables):
    updated_archive = pa.Table.from_pylist(
        archived(tables), tables.arrow("report_rows").schema
    )
    return (
        tables.sql(REBUILD_PROGRESS_HISTORY, report_rows=updated_archive)
        .drop("row_id")
        .to_pylist()
    )


def _correction_matches(entry, fields):
    target_name = normalize(entry["student_name"])
    subject_prefix = normalize(entry["subject"])[:1]
    candidate_names = [normalize(fields["name"])] if "name" in fields else []
    if {"first name", "last name"} <= set(fields):
        parts = [normalize(fields["first name"]), normalize(fields["last name"])]
        candidate_names += [normalize(" ".join(parts))] + parts * (
            " " not in target_name
        )
    return target_name in candidate_names and normalize(fields["subject"]).startswith(
        subject_prefix
    )


@register_expected(corrections.correct_report_files)
def corrected_files(tables):
    def get_file_key(row):
        return (
            row["center"],
            (row["file_name"] or "").strip().lower().removesuffix(".csv").strip(),
        )

    correction_log = _sort_nulls_last(tables["level_corrections"], "seq")
    active_entries = [
        {**e, "address": get_file_key(e)}
        for e in correction_log
        if normalize(e["active_flag"]) == "active"
    ]
    entries_by_file = group_by_key(active_entries, ["address"])
    for report in csv_reports(tables):
        column_indexes = {}
        for n, cell in enumerate((report.records or [[]])[0]):
            header = (cell or "").strip().lower()
            column_indexes.setdefault(
                "subject" if header.startswith("subject") else header, n
            )
        for row_no, cells in enumerate(report.records):
            fields = {
                name: dict(enumerate(cells)).get(n)
                for name, n in column_indexes.items()
            }
            if row_no == 0 or not {"subject", "wks. level"} <= set(fields):
                continue
            if matches := [
                e
                for e in entries_by_file[get_file_key(report.file),]
                if _correction_matches(e, fields)
            ]:
                old_level = fields["wks. level"]
                new_level = matches[-1]["change_to"]
                yield {
                    "file_id": report.file["file_id"],
                    "row_no": row_no,
                    "old_level": old_level,
                    "new_level": new_level,
                    "applied_seq": matches[-1]["seq"],
                    "changed": (old_level or "") != (new_level or ""),
                }


@register_expected(archive.unknown_level_suggestions)
def suggestions(tables):
    valid_levels = build_level_ordinals(tables)
    normalized_rows = [
        {**row, "code": code(row["wks_level"])} for row in tables["report_rows"]
    ]
    for (level,), rows in group_by_key(normalized_rows, ["code"]).items():
        if not blank(level) and level not in valid_levels:
            distance, nearest = min(
                (edit_distance(level, candidate), candidate)
                for candidate in valid_levels
            )
            yield {
                "typed_level": level,
                "row_count": len(rows),
                "centers": len(group_by_key(rows, ["center"])),
                "suggestion": nearest if distance <= 2 else None,
                "distance": distance if distance <= 2 else None,
            }


@register_expected(identity.similar_student_pairs)
@cache
def similar_pairs(tables):
    rows = [
        (
            row["student_id"],
            normalize(row["full_name"]),
            normalize(row["email"]),
            row["dob"],
        )
        for row in _sort_nulls_last(tables["stored_students"], "student_id")
    ]
    pairs = []
    for (id_a, name_a, email_a, dob_a), (id_b, name_b, *fields_b) in combinations(
        rows, 2
    ):
        same_email = bool(email_a) and email_a == fields_b[0]
        same_dob = bool(dob_a) and dob_a == fields_b[1]
        if name_a and name_b and (same_email or same_dob):
            pairs.append(
                (id_a, id_b, edit_distance(name_a, name_b), same_email, same_dob)
            )
    columns = ("id_a", "id_b", "distance", "same_email", "same_dob")
    return [dict(zip(columns, pair)) for pair in pairs if pair[2] <= 2]


@register_expected(identity.student_identity_clusters)
def clusters(tables):
    ids = [row["student_id"] for row in tables["stored_students"]]
    progress = group_by_key(tables["stored_progress"], ["student_id"])
    edges = [(pair["id_a"], pair["id_b"]) for pair in similar_pairs(tables)]
    for student_id, members in components(ids, edges).items():
        dates = {
            row["progress_date"] for member in members for row in progress[str(member),]
        }
        yield {
            "student_id": student_id,
            "cluster_id": min(members),
            "cluster_size": len(members),
            "first_date": min(dates - {None}, default=None),
            "last_date": max(dates - {None}, default=None),
        }


@register_expected(identity.household_groups)
def households(tables):
    ids_by_contact = {}
    for row in tables["stored_students"]:
        for contact in contacts(row):
            ids_by_contact.setdefault(contact, []).append(row["student_id"])
    edges = [
        pair
        for ids in ids_by_contact.values()
        if len(ids) <= 12
        for pair in combinations(ids, 2)
    ]
    component_by_id = components(
        [row["student_id"] for row in tables["stored_students"]], edges
    )
    return [
        {
            "student_id": student_id,
            "household_id": min(members),
            "household_size": len(members),
        }
        for student_id, members in component_by_id.items()
    ]


@register_expected(trends.center_pace_effects)
def pace_effects(tables):
    transitions = tables.sql(
        f"SELECT center, subject, prev_lvs, lvs - prev_lvs AS gain FROM {LEVEL_STEPS}"
        " WHERE date_diff('month', prev_month, progress_date) = 1"
    ).to_pylist()
    factors = [
        (("center", t["center"]), ("level", t["subject"], t["prev_lvs"]))
        for t in transitions
    ]
    factor_index = {
        factor: n
        for n, factor in enumerate(Counter(f for pair in factors for f in pair))
    }
    design = np.zeros((len(transitions), len(factor_index)))
    for n, pair in enumerate(factors):
        design[n, [factor_index[factor] for factor in pair]] = 1
    gains = np.array([transition["gain"] for transition in transitions])
    ridge = design.T @ design + 10 * np.eye(len(factor_index))
    effects = np.linalg.solve(ridge, design.T @ (gains - gains.mean()))
    for (center,), rows in group_by_key(transitions, ["center"]).items():
        yield {
            "center": center,
            "moves": len(rows),
            "raw_gain": sum(row["gain"] for row in rows) / len(rows),
            "adjusted_gain": float(
                gains.mean() + effects[factor_index["center", center]]
            ),
        }


@pytest.mark.parametrize(("query", "expected"), _CASES)
def test_query_matches_python_reference(spark, rough, query, expected):
    result = query(spark, rough.path).toArrow()
    assert_same_rows(result.to_pylist(), list(expected(rough)))


def test_rejected_files_report_first_error(spark, rough):
    result = loads.refused_load_files(spark, rough.path).toArrow()
    errors = {
        file["file_id"]: plain_batches.stage(file)[1] for file in rough["load_files"]
    }
    actual = {
        row["file_id"]: (row["row_no"], row["reason"]) for row in result.to_pylist()
    }
    assert actual == {file_id: error for file_id, error in errors.items() if error}
