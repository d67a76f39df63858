"""Commands that repair rows in existing tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import repairs
from rollbook.operators.repairs import look_up_dates
from rollbook.schemas import STUDENT_KEY
from rollbook.sinks.tables import progress_table, students_table
from rollbook.sources.batches import Aliases, read_batch
from rollbook.sources.control import read_level_codes, read_student_keys


def patch_worksheet_numbers(
    spark: SparkSession,
    patch: str,
    progress: str,
    output: str,
    apply: bool = False,
    aliases: Aliases = None,
) -> dict[str, DataFrame]:
    """Count the worksheet numbers that differ from a patch batch, or update them if `apply` is set."""
    patch_df = read_batch(spark, patch, "progress", aliases)
    table = progress_table(spark, progress).existing()
    if not apply:
        return {"preview": repairs.preview_patch(patch_df, table)}
    repairs.apply_patch(patch_df, table, output)
    return {}


def merge_progress_batch(
    spark: SparkSession, batch: str, progress: str, output: str, aliases: Aliases = None
) -> None:
    """Upsert a progress batch: insert new keys and update worksheet numbers for existing keys."""
    batch_df = read_batch(spark, batch, "progress", aliases)
    repairs.merge_batch(batch_df, progress_table(spark, progress).existing(), output)


def backfill_student_dates(
    spark: SparkSession, keys: str, students: str, output: str
) -> dict[str, DataFrame]:
    """Reparse and show the dates of the students listed in a CSV by Full Name and Email."""
    keys_df = read_student_keys(spark, keys)
    roster_table = students_table(spark, students).existing()
    repairs.backfill_dates(keys_df, roster_table, output)
    return {"dates": look_up_dates(roster_table.read(), keys_df).orderBy(*STUDENT_KEY)}


def relink_student_ids(
    spark: SparkSession, students: str, progress: str, output: str
) -> None:
    """Backfill missing student IDs in progress rows, ignoring email case and surrounding whitespace."""
    roster_df = students_table(spark, students).existing().read()
    repairs.relink(progress_table(spark, progress).existing(), roster_df, output)


def compact_stored_progress(
    spark: SparkSession, progress: str, level_codes: str
) -> None:
    """Repair rows from unvalidated appends and deduplicate by key."""
    table = progress_table(spark, progress).existing()
    repairs.compact(table, read_level_codes(spark, level_codes))


def merge_duplicate_students(
    spark: SparkSession, students: str, progress: str, output: str
) -> None:
    """Merge student records that differ only in case or whitespace and relink their progress rows."""
    tables = (
        students_table(spark, students).existing(),
        progress_table(spark, progress).existing(),
    )
    repairs.merge_duplicate_students(*tables, output)
