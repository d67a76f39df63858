"""Queries that check and repair the stored roster and progress tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics import table_quality
from rollbook.jobs import repairs
from rollbook.operators.repairs import look_up_dates, preview_patch
from rollbook.plans.inputs import read_tables, working_progress, working_students
from rollbook.schemas import STUDENT_KEY
from rollbook.sources.warehouse import read_table
from rollbook.workspace import new_scratch_path


def patch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview patching worksheet numbers from the progress batch. Nothing is written."""
    return preview_patch(
        *read_tables(spark, data_dir, "stored_progress", "progress_batch")
    )


def patch_worksheet_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch worksheet numbers from the batch, and return the updated progress table."""
    output_dir = new_scratch_path(spark, "patch")
    patch = read_table(spark, data_dir, "progress_batch")
    return repairs.apply_patch(
        patch, working_progress(spark, data_dir, output_dir), output_dir
    )


def merge_progress_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch (insert new keys, patch existing ones), and return the progress table."""
    output_dir = new_scratch_path(spark, "merge")
    batch = read_table(spark, data_dir, "progress_batch")
    return repairs.merge_batch(
        batch, working_progress(spark, data_dir, output_dir), output_dir
    )


def verify_backfill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored raw and parsed dates for each backfill key, including unmatched keys."""
    return look_up_dates(
        *read_tables(spark, data_dir, "stored_students", "backfill_keys")
    )


def stale_student_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster dates that do not match their raw text, to identify the keys to backfill."""
    return table_quality.find_stale_dates(
        read_table(spark, data_dir, "stored_students")
    )


def backfill_student_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the dates for the backfill keys, and return all roster dates."""
    output_dir = new_scratch_path(spark, "backfill")
    keys = read_table(spark, data_dir, "backfill_keys")
    roster = repairs.backfill_dates(
        keys, working_students(spark, data_dir, output_dir), output_dir
    )
    date_columns = ("dob_raw", "dob", "enrollment_date_raw", "enrollment_date")
    return roster.select("student_id", *STUDENT_KEY, *date_columns, "targeted")


def relink_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the progress rows that lack a student id, and return how each student was matched."""
    output_dir = new_scratch_path(spark, "relink")
    roster = read_table(spark, data_dir, "stored_students")
    return repairs.relink(
        working_progress(spark, data_dir, output_dir), roster, output_dir
    )


def compact_stored_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the progress table and deduplicate it to one row per key."""
    progress = working_progress(spark, data_dir, new_scratch_path(spark, "compact"))
    return repairs.compact(progress, read_table(spark, data_dir, "level_codes"))


def merge_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge roster rows differing only in case or spacing, and return each row's surviving id."""
    output_dir = new_scratch_path(spark, "merge-students")
    students = working_students(spark, data_dir, output_dir)
    progress = working_progress(spark, data_dir, output_dir)
    return repairs.merge_duplicate_students(students, progress, output_dir)


def stored_progress_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, incomplete rows, broken links and incorrect ordinals per center."""
    table_names = ("stored_progress", "stored_students", "level_codes")
    return table_quality.check_progress(*read_tables(spark, data_dir, *table_names))


def misdated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (center, month) groups whose stored date appears to be too early."""
    return table_quality.find_misdated_months(
        read_table(spark, data_dir, "stored_progress")
    )
