"""Ingestion queries over the files submitted by centers: `report_files` (CSV) and `workbooks`."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.file_names import file_key, file_month
from rollbook.jobs import intake, monthly
from rollbook.operators.cleaning import REQUIRED_ROLES, CleanedReports
from rollbook.operators.headers import get_header_roles
from rollbook.plans.inputs import TARGET_MONTH, read_tables
from rollbook.schemas import REPORT_KEY
from rollbook.sources.reports import (
    FILE_COLUMNS,
    explode_records,
    scan_csv_headers,
    scan_csv_reports,
    scan_workbooks,
)
from rollbook.sources.warehouse import read_table
from rollbook.workspace import new_scratch_path


def _read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def report_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all CSV reports with their row number, file and center."""
    records = explode_records(scan_csv_reports(_read_report_files(spark, data_dir)))
    return records.select(*FILE_COLUMNS, "row_no", "cells")


def report_header_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV report column's role and whether it was inferred from position alone."""
    return get_header_roles(scan_csv_headers(_read_report_files(spark, data_dir)))


def skipped_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report files skipped by the progress or roster build, with the reason."""
    headers = scan_csv_headers(_read_report_files(spark, data_dir))
    return CleanedReports(headers).skipped_files(*REQUIRED_ROLES)


def footer_cut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's footer cutoff and the number of complete rows dropped with it."""
    return CleanedReports(
        scan_csv_reports(_read_report_files(spark, data_dir))
    ).footer_cuts()


def report_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report file's key and its month with and without the December year fix."""
    tables = read_tables(spark, data_dir, "report_rows", "report_files", "workbooks")
    files = reduce(
        DataFrame.union, (table.select(*REPORT_KEY) for table in tables)
    ).distinct()
    return files.withColumns(
        {
            "file_key": file_key("file_name"),
            "stamped_month": file_month("file_name", december_fix=False),
            "report_month": file_month("file_name"),
        }
    )


def convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook to a CSV file without its banner, and return the sheets' rows."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return intake.convert_workbooks(workbooks, new_scratch_path(spark, "convert"))


def workbooks_without_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks that yield no rows, with the reason, so they can be resubmitted."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return CleanedReports(scan_workbooks(workbooks)).files_without_rows()


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV reports: repair headers, merge duplicate columns and drop footers."""
    return intake.clean_reports(
        _read_report_files(spark, data_dir), new_scratch_path(spark, "clean")
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean workbook rows with the CSV report rules and derive their month from the file name."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return intake.ingest_workbooks(workbooks, new_scratch_path(spark, "ingest"))


def build_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build progress facts from the CSV reports, adding subject, month and level ordinal."""
    files, level_codes = read_tables(spark, data_dir, "report_files", "level_codes")
    return intake.build_progress(
        files, level_codes, new_scratch_path(spark, "progress")
    )


def build_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per student from the CSV reports, using each field's first known value."""
    return intake.build_roster(
        _read_report_files(spark, data_dir), new_scratch_path(spark, "roster")
    )


def prepare_progress_batch(
    spark: SparkSession, data_dir: str, month: date = TARGET_MONTH
) -> DataFrame:
    """Return the facts in a month's workbooks that are not yet stored, with name fixes applied."""
    workbooks, name_fixes, level_codes, stored = read_tables(
        spark, data_dir, "workbooks", "name_fixes", "level_codes", "stored_progress"
    )
    return monthly.prepare_progress(
        monthly.reports_of_month(workbooks, month),
        name_fixes,
        level_codes,
        stored.filter(stored.progress_date == month.replace(day=1)),
        new_scratch_path(spark, "progress-batch"),
    )


def prepare_student_batch(
    spark: SparkSession, data_dir: str, month: date = TARGET_MONTH
) -> DataFrame:
    """Return the students in a month's workbooks not yet stored, with name fixes applied."""
    workbooks, name_fixes, roster = read_tables(
        spark, data_dir, "workbooks", "name_fixes", "stored_students"
    )
    reports = monthly.reports_of_month(workbooks, month)
    return monthly.prepare_students(
        reports, name_fixes, roster, new_scratch_path(spark, "students")
    )
