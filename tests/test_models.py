"""Test that the models score the expected rows and are accurate on held-out data."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from rollbook.models import fitting
from rollbook.models.dropout import predict_dropout_risk
from rollbook.models.matching import (
    compute_exact_pattern_counts,
    match_students,
    normalize_full_address,
)
from rollbook.models.report_months import infer_report_months
from rollbook.plans import models
from rollbook.plans import sql_terms as sql
from rollbook.sources.warehouse import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_intake import csv_reports
from tests.support.plain_rules import file_month


def _roc_auc(table, label_col, score_col):
    labels, scores = (
        np.array(table[name].to_pylist()) for name in (label_col, score_col)
    )
    assert ((0 <= scores) & (scores <= 1)).all()
    negatives = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


def _assert_examples(result, prediction_col, sizeable, expected_sql):
    assert result[prediction_col].null_count == 0
    assert_same_rows(
        result.drop(prediction_col).to_pylist(), sizeable.sql(expected_sql).to_pylist()
    )


def test_dropout_risk_ranks_dropouts_higher(spark, sizeable):
    result = models.dropout_risk_model(spark, sizeable.path).toArrow()
    expected_sql = f"""
        WITH seen AS (
            SELECT DISTINCT full_name, email, {sql.month("progress_date")} AS progress_date
            FROM stored_progress WHERE full_name IS NOT NULL)
        SELECT *, NOT EXISTS (FROM seen later WHERE {sql.same("s", "later", sql.STUDENT_KEY_SQL)}
            AND date_diff('month', s.progress_date, later.progress_date) IN (1, 2, 3)
        ) AS dropped_out
        FROM seen s WHERE progress_date BETWEEN '2025-07-01' AND '2025-09-01'"""
    _assert_examples(result, "risk", sizeable, expected_sql)
    assert _roc_auc(result, "dropped_out", "risk") >= 0.62


def test_dropout_risk_does_not_leak_future_data(spark, sizeable):
    result = models.dropout_risk_model(spark, sizeable.path).toArrow()
    july = date(2025, 7, 1)
    history_df = read_table(spark, sizeable.path, "stored_progress").where(
        "progress_date < '2025-08'"
    )
    as_of_july_df = predict_dropout_risk(history_df, date(2025, 3, 1), july, july).drop(
        "dropped_out"
    )
    expected = [
        row
        for row in result.drop("dropped_out").to_pylist()
        if row["progress_date"] == july
    ]
    assert_same_rows(collect_rows(as_of_july_df), expected)


def test_level_forecast_beats_no_change_baseline(spark, sizeable):
    result = models.level_forecast_model(spark, sizeable.path).toArrow()
    expected_sql = f"""
        WITH levels AS {sql.select_monthly_levels("stored_progress")}
        SELECT {sql.TRACK_KEY_SQL}, lvs, (SELECT lvs FROM levels later WHERE progress_date = '2025-12-01'
            AND {sql.same("l", "later", sql.TRACK_KEY_SQL)}) AS actual_lvs
        FROM levels l WHERE progress_date = '2025-06-01'"""
    _assert_examples(result, "predicted_lvs", sizeable, expected_sql)
    labeled = result.to_pandas().dropna(subset="actual_lvs")
    mae = (labeled.predicted_lvs - labeled.actual_lvs).abs().mean()
    assert mae <= 0.75 * (labeled.lvs - labeled.actual_lvs).abs().mean()


def test_placement_beats_mean_baseline(spark, sizeable):
    result = models.placement_level_model(spark, sizeable.path).toArrow()

    def build_examples_sql(year_predicate):
        return f"""
            SELECT s.student_id, subject, max(lvs) AS start_lvs
            FROM stored_students s JOIN stored_progress p ON p.student_id = s.student_id::VARCHAR
            WHERE dob IS NOT NULL AND lvs IS NOT NULL AND subject IN ('English', 'Math')
                AND {sql.month("progress_date")} = {sql.month("enrollment_date")}
                AND year(enrollment_date) {year_predicate}
            GROUP BY ALL"""

    _assert_examples(result, "predicted_lvs", sizeable, build_examples_sql(">= 2025"))
    train_mean = sizeable.sql(build_examples_sql("< 2025")).to_pandas().start_lvs.mean()
    scored = result.to_pandas()
    mae = (scored.predicted_lvs - scored.start_lvs).abs().mean()
    assert mae <= 0.6 * (train_mean - scored.start_lvs).abs().mean()


def test_suspect_level_model_ranks_corrected_levels_higher(spark, sizeable):
    result = models.suspect_level_model(spark, sizeable.path).toArrow()
    expected_sql = f"""
        SELECT row_id, {sql.normalize("old_level")} != {sql.normalize("wks_level")} AS corrected
        FROM {sql.CORRECTED_ROWS} WHERE year({sql.file_month("file_name")}) >= 2025"""
    _assert_examples(result, "suspicion", sizeable, expected_sql)
    assert _roc_auc(result, "corrected", "suspicion") >= 0.82


def _filled_columns(sizeable):
    for report in csv_reports(sizeable):
        for n, role in enumerate(report.roles):
            non_empty_count = sum(any(cells[n : n + 1]) for cells in report.records[1:])
            is_labeled = (
                role not in ("dropped", "other") and n not in report.by_position
            )
            is_evaluable = (
                non_empty_count >= 5
                and report.month
                and report.month >= date(2025, 11, 1)
            )
            if non_empty_count:
                yield (report.file["file_id"], n), role, is_labeled, is_evaluable


def test_column_roles_are_predicted_from_cell_values(spark, sizeable):
    result = models.column_role_model(spark, sizeable.path).toArrow()
    target_roles = ("declared_subject", "email", "tel", "wks_level", "wks_no")
    rows = result.to_pylist()
    actual = [((row["file_id"], row["column_no"]), row["column_role"]) for row in rows]
    assert sorted(actual) == sorted(
        (column, role if role in target_roles else "rest")
        for column, role, is_labeled, is_evaluable in _filled_columns(sizeable)
        if is_labeled and is_evaluable
    )
    assert np.mean([row["column_role"] == row["predicted_role"] for row in rows]) >= 0.9


def test_renamed_level_columns_are_detected(spark, sizeable):
    result = models.unnamed_column_roles(spark, sizeable.path).toArrow()
    predicted = {
        (r["file_id"], r["column_no"]): r["predicted_role"] for r in result.to_pylist()
    }
    unlabeled = {
        column
        for column, _, is_labeled, _ in _filled_columns(sizeable)
        if not is_labeled
    }
    assert set(predicted) == unlabeled
    headers = {
        report.file["file_id"]: report.headers for report in csv_reports(sizeable)
    }
    renamed = [
        (file_id, n)
        for file_id, n in predicted
        if headers[file_id][n] in ("Booklet", "Level")
    ]
    assert {predicted[column] for column in renamed} == {"wks_level"}


def test_pace_segments_form_compact_clusters(spark, sizeable):
    result = models.pace_segments(spark, sizeable.path).toArrow()
    expected_sql = f"""
        SELECT {sql.TRACK_KEY_SQL}, arg_min(lvs, progress_date) AS start_lvs, count(*) AS observed_months,
            sum(lvs - prev_lvs) / date_diff('month', min(progress_date), max(progress_date)) AS pace
        FROM {sql.LEVEL_STEPS} GROUP BY ALL HAVING count(*) >= 6"""
    _assert_examples(result, "segment", sizeable, expected_sql)
    tracks = result.to_pandas()
    points = tracks[["start_lvs", "observed_months", "pace"]].to_numpy()
    points /= points.std(axis=0)
    assert set(tracks.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[tracks.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == tracks.segment).mean() >= 0.95
    assert ((points - centroids[tracks.segment]) ** 2).mean() <= 0.6


def test_batch_rows_with_existing_keys_are_matched(spark, sizeable):
    result = models.student_match_model(spark, sizeable.path).toArrow()
    exact_matches = sizeable.sql(
        "SELECT row_id FROM student_batch SEMI JOIN stored_students USING (full_name, email)"
    )
    predictions = {row["row_id"]: row["is_match"] for row in result.to_pylist()}
    assert len(result) == len(predictions) == len(sizeable["student_batch"])
    assert (
        np.mean([predictions[row_id] for row_id in exact_matches["row_id"].to_pylist()])
        >= 0.97
    )


def test_matching_distinguishes_updated_student_from_new_sibling(spark):
    rng = random.Random(3)

    # All family data in this test is synthetic.
    def make_student(family_id, n):
        dob = f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(2010, 2020)}"
        email = (
            f"family{family_id}@example.org" if family_id % 3 else "desk@example.org"
        )
        first_name = f"Kid{rng.randrange(150) * 3 + n}"
        return [
            first_name,
            f"Family{family_id}",
            dob,
            f"{family_id} Test St",
            f"555{family_id:07}",
            email,
        ]

    families = [
        [make_student(family_id, n) for n in range(3)] for family_id in range(300)
    ]
    stored = [
        (2 * n + i, *siblings[i]) for n, siblings in enumerate(families) for i in (0, 1)
    ]
    batch, expected_ids = [], {}
    for n, (student, _, sibling) in enumerate(families):
        field_idx = rng.randrange(6)
        new_value = "new" if field_idx else student[0].replace("i", "y")
        batch += [
            (2 * n, *student[:field_idx], new_value, *student[field_idx + 1 :]),
            (2 * n + 1, *sibling),
        ]
        expected_ids |= {2 * n: 2 * n, 2 * n + 1: None}
    columns = ["first_name", "last_name", "dob_raw", "address", "tel", "email"]
    result_df = match_students(
        spark.createDataFrame(batch, ["row_id", *columns]),
        spark.createDataFrame(stored, ["student_id", *columns]),
    )
    correct = [
        (r.student_id if r.is_match else None) == expected_ids[r.row_id]
        for r in result_df.collect()
    ]
    assert len(correct) == len(expected_ids) and np.mean(correct) >= 0.98


def test_normalization_retains_full_address(spark):
    raw_addresses = [
        "12 North Main St.",
        " 12 north  MAIN street",
        "12 North Oak Ave",
        "12 5th Avenue #3",
    ]
    result_df = spark.createDataFrame(zip(raw_addresses), "address string").select(
        normalize_full_address("address")
    )
    expected = [
        "12 north main st",
        "12 north main st",
        "12 north oak ave",
        "12 5th ave 3",
    ]
    assert [row[0] for row in result_df.collect()] == expected


def test_exact_pattern_counts_match_brute_force():
    patterns = Counter(random.Random(1).choices(range(64), k=500))
    superset_counts = [
        sum(n for p, n in patterns.items() if p & mask == mask) for mask in range(64)
    ]
    assert compute_exact_pattern_counts(np.array(superset_counts)).tolist() == [
        patterns[p] for p in range(64)
    ]


def test_month_inference_covers_all_reports_and_redates_few(spark, sizeable):
    result = models.infer_report_months(spark, sizeable.path).toArrow()
    reports = sizeable.sql("SELECT DISTINCT center, file_name FROM report_rows")
    assert_same_rows(
        result.select(["center", "file_name"]).to_pylist(), reports.to_pylist()
    )
    assert result["inferred_month"].null_count == 0
    assert 0 < np.mean(result["redated"].to_pylist()) < 0.06


def test_bulk_import_date_does_not_override_file_name_months(spark, sizeable):
    reports_df = read_table(spark, sizeable.path, "report_rows")
    imported_df = reports_df.withColumn(
        "landed_at", expr("timestamp_ntz'2026-03-01 00:00:00'")
    )
    inferred_df = infer_report_months(
        imported_df, read_table(spark, sizeable.path, "level_codes")
    )
    assert np.mean([row.redated for row in inferred_df.dropna().collect()]) < 0.03


@pytest.mark.parametrize("months_late", [0, 7, 18])
def test_month_is_inferred_when_file_name_month_is_missing_or_wrong(
    spark, sizeable, months_late
):
    bucket = pmod(xxhash64("center", "file_name"), lit(16))
    suffix = (
        when(bucket == 0, "|no month")
        .when(bucket == 1, "|JAN 020119.csv")
        .otherwise("")
    )
    landed_at = add_months("landed_at", (bucket < 2).cast("int") * months_late)
    reports_df = read_table(spark, sizeable.path, "report_rows")
    inferred_df = infer_report_months(
        reports_df.withColumns(
            {"file_name": concat("file_name", suffix), "landed_at": landed_at}
        ),
        read_table(spark, sizeable.path, "level_codes"),
    )
    masked_rows = inferred_df.where(col("file_name").contains("|")).collect()
    correct = [
        row.inferred_month == file_month(row.file_name.split("|")[0])
        for row in masked_rows
    ]
    # Two consecutive masked reports fit either month; only an on-time landed_at disambiguates them.
    assert len(correct) > 50 and np.mean(correct) >= (0.8 if months_late else 0.93)


def test_models_handle_empty_training_set_and_constant_label(spark):
    def make_examples(training_predicate):
        df = spark.range(4).selectExpr(
            "id", f"{training_predicate} AS training", "false AS y", "5 AS n"
        )
        return fitting.with_features(df, {"id": "id"})

    def collect_predictions(df):
        return {row.p for row in df.collect()}

    assert collect_predictions(
        fitting.predict_probability(make_examples("false"), "y", "p")
    ) == {0.5}
    assert collect_predictions(
        fitting.predict_probability(make_examples("id < 2"), "y", "p")
    ) == {0.0}
    assert collect_predictions(
        fitting.predict_number(make_examples("false"), "n", "p", default=1)
    ) == {1.0}
    assert collect_predictions(
        fitting.predict_number(make_examples("id < 2"), "n", "p", default=1)
    ) == {5.0}


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (models.dropout_risk_model, "risk"),
        (models.level_forecast_model, "predicted_lvs"),
        (models.placement_level_model, "predicted_lvs"),
        (models.suspect_level_model, "suspicion"),
        (models.column_role_model, "predicted_role"),
        (models.pace_segments, "segment"),
        (models.student_match_model, "match_probability"),
        (models.infer_report_months, "inferred_month"),
    ],
)
def test_predictions_are_non_null_on_dirty_and_skewed_data(
    spark, rough, query, prediction
):
    predictions = query(spark, rough.path).toArrow()[prediction].to_pandas()
    assert len(predictions) and predictions.notna().all()
