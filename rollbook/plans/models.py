"""Queries that train a model on the warehouse and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.reports import redate_reports
from rollbook.models import dropout, levels, matching, reports
from rollbook.plans.inputs import read_tables
from rollbook.sources.reports import scan_csv_reports
from rollbook.sources.warehouse import read_report_rows, read_table
from rollbook.workspace import new_scratch_path

_REPORT_SCORING_START = date(2025, 11, 1)


def dropout_risk_model(
    spark: SparkSession,
    data_dir: str,
    trained_to: date = date(2025, 3, 1),
    scored_from: date = date(2025, 7, 1),
    scored_to: date = date(2025, 9, 1),
) -> DataFrame:
    """Return each student's predicted dropout risk and actual outcome in the scoring period."""
    progress = read_table(spark, data_dir, "stored_progress")
    return dropout.predict_dropout_risk(progress, trained_to, scored_from, scored_to)


def level_forecast_model(
    spark: SparkSession, data_dir: str, month: date = date(2025, 6, 1)
) -> DataFrame:
    """Return each track's forecast and actual level six months after `month`."""
    return levels.forecast_levels(read_table(spark, data_dir, "stored_progress"), month)


def placement_level_model(
    spark: SparkSession, data_dir: str, enrolled_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict newer students' starting levels from age and subject, alongside the actual levels."""
    tables = read_tables(spark, data_dir, "stored_students", "stored_progress")
    return levels.predict_placement(*tables, enrolled_from)


def pace_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the longer tracks into four segments by starting level, pace and duration."""
    return levels.cluster_tracks_by_pace(read_table(spark, data_dir, "stored_progress"))


def suspect_level_model(
    spark: SparkSession, data_dir: str, scored_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on earlier corrections and score how likely each newer report row's level is wrong."""
    tables = read_tables(spark, data_dir, "level_corrections", "level_codes")
    return reports.score_suspect_levels(
        read_report_rows(spark, data_dir), *tables, scored_from
    )


def column_role_model(
    spark: SparkSession, data_dir: str, scored_from: date = _REPORT_SCORING_START
) -> DataFrame:
    """Predict newer reports' column roles from cell values, alongside the header-based roles."""
    scan = scan_csv_reports(read_table(spark, data_dir, "report_files"))
    return reports.predict_column_roles(scan, scored_from)


def unnamed_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict roles from cell values for columns whose header matches no rule."""
    scan = scan_csv_reports(read_table(spark, data_dir, "report_files"))
    return reports.predict_unknown_roles(scan)


def student_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching stored student and match probability for each roster batch row."""
    batch, students = read_tables(spark, data_dir, "student_batch", "stored_students")
    return matching.match_students(batch, students)


def infer_report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived report's inferred and file-name months, and write the redated rows."""
    report_rows = read_report_rows(spark, data_dir)
    level_codes = read_table(spark, data_dir, "level_codes")
    return redate_reports(
        report_rows, level_codes, new_scratch_path(spark, "report-months")
    )
