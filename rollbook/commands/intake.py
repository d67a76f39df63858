"""Commands that ingest reports from the centers' folders.

A file's center defaults to its folder name and can be overridden with the `centers` mapping.
"""

from datetime import date

from pyspark.sql import SparkSession

from rollbook.jobs import intake, monthly
from rollbook.jobs.loads import ParquetStore
from rollbook.operators.cleaning import NULL_THRESHOLD
from rollbook.sinks.tables import month_partition, progress_table, students_table
from rollbook.sources.control import read_level_codes, read_name_fixes
from rollbook.sources.folders import Centers, csv_files, workbook_files


def convert_workbooks(spark: SparkSession, folders: list[str], output: str) -> None:
    """Convert each workbook's report sheet to a CSV file named after the workbook."""
    intake.convert_workbooks(workbook_files(spark, folders), output)


def clean_reports(
    spark: SparkSession,
    folders: list[str],
    output: str,
    null_threshold: int = NULL_THRESHOLD,
    centers: Centers = None,
) -> None:
    """Repair headers and remove footers in CSV reports, then write the cleaned rows."""
    intake.clean_reports(csv_files(spark, folders, centers), output, null_threshold)


def ingest_workbooks(
    spark: SparkSession,
    folders: list[str],
    output: str,
    null_threshold: int = NULL_THRESHOLD,
    centers: Centers = None,
) -> None:
    """Clean and write workbook rows, deriving the report date from each file name."""
    intake.ingest_workbooks(
        workbook_files(spark, folders, centers), output, null_threshold
    )


def build_progress(
    spark: SparkSession,
    folders: list[str],
    level_codes: str,
    output: str,
    december_fix: bool = True,
    centers: Centers = None,
) -> None:
    """Combine CSV reports into one sorted progress batch."""
    files_df = csv_files(spark, folders, centers)
    intake.build_progress(
        files_df, read_level_codes(spark, level_codes), output, december_fix
    )


def build_roster(
    spark: SparkSession, folders: list[str], output: str, centers: Centers = None
) -> None:
    """Consolidate CSV reports into one sorted roster batch."""
    intake.build_roster(csv_files(spark, folders, centers), output)


def prepare_student_batch(
    spark: SparkSession,
    folders: list[str],
    month: date,
    students: str,
    output: str,
    name_fixes: str | None = None,
    centers: Centers = None,
) -> None:
    """Build a roster batch of the new students in a month's workbooks."""
    monthly.prepare_students(
        monthly.reports_of_month(workbook_files(spark, folders, centers), month),
        read_name_fixes(spark, name_fixes),
        students_table(spark, students).read(),
        output,
    )


def prepare_progress_batch(
    spark: SparkSession,
    folders: list[str],
    month: date,
    level_codes: str,
    progress: str,
    output: str,
    name_fixes: str | None = None,
    centers: Centers = None,
) -> None:
    """Build a progress batch of the new fact rows in a month's workbooks."""
    monthly.prepare_progress(
        monthly.reports_of_month(workbook_files(spark, folders, centers), month),
        read_name_fixes(spark, name_fixes),
        read_level_codes(spark, level_codes),
        progress_table(spark, progress).read([month_partition(month)]),
        output,
    )


def monthly_load_cycle(
    spark: SparkSession,
    folders: list[str],
    month: date,
    level_codes: str,
    students: str,
    progress: str,
    output: str,
    name_fixes: str | None = None,
    centers: Centers = None,
    stamp: str | None = None,
) -> None:
    """Prepare a month's batches from workbooks, back up both tables, and load the batches."""
    monthly.run_cycle(
        workbook_files(spark, folders, centers),
        read_level_codes(spark, level_codes),
        read_name_fixes(spark, name_fixes),
        month,
        ParquetStore(students_table(spark, students), progress_table(spark, progress)),
        output,
        stamp,
    )
