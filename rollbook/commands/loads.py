"""Commands that review and load batches, and back up and restore tables.

A batch is a CSV file with a header row or a folder of part files. `aliases` maps custom headers to
the standard ones, such as `Booklet=Wks. Level`.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import backups, file_loads, loads
from rollbook.operators import loading
from rollbook.sinks.exports import export_all
from rollbook.sinks.tables import progress_table, students_table
from rollbook.sources.batches import (
    Aliases,
    read_batch_files,
    read_batch,
    read_by_position,
)
from rollbook.workspace import materialize


def review_batches(
    spark: SparkSession,
    student_batch: str,
    progress_batch: str,
    students: str,
    progress: str,
    seed: int = 0,
    aliases: Aliases = None,
) -> dict[str, DataFrame]:
    """Summarize the student and progress batches and preview the load without writing."""
    students_df = read_batch(spark, student_batch, "students", aliases)
    progress_df = read_batch(spark, progress_batch, "progress", aliases)
    existing_dfs = (
        students_table(spark, students).read(),
        progress_table(spark, progress).read(),
    )
    return {
        "summary": loading.summarize_batches(students_df, progress_df),
        "counts": loading.preview_loads(students_df, progress_df, *existing_dfs),
        "sample": loading.sample_for_review(progress_df, seed=seed),
    }


def backup_tables(
    spark: SparkSession,
    students: str,
    progress: str,
    output: str,
    stamp: str | None = None,
) -> None:
    """Back up both tables as CSV under one `stamp`, which defaults to the current timestamp."""
    tables = {
        "students": students_table(spark, students).existing().read(),
        "progress": progress_table(spark, progress).existing().read(),
    }
    backups.back_up(tables, output, stamp or backups.new_stamp())


def restore_tables(
    spark: SparkSession, backup_folder: str, stamp: str, students: str, progress: str
) -> dict[str, DataFrame]:
    """Restore both tables from the backup identified by `stamp` and count the changed rows."""
    tables = {
        "students": students_table(spark, students),
        "progress": progress_table(spark, progress),
    }
    return {"restored": backups.restore(tables, f"{backup_folder}/{stamp}")}


def load_students(
    spark: SparkSession, batch: str, students: str, output: str, aliases: Aliases = None
) -> None:
    """Insert the new students from a roster batch."""
    batch_df = read_batch(spark, batch, "students", aliases)
    loads.plan_students(batch_df, students_table(spark, students)).run(output)


def load_progress(
    spark: SparkSession,
    batch: str,
    students: str,
    progress: str,
    output: str,
    aliases: Aliases = None,
) -> None:
    """Insert the rows with new keys from a progress batch, and link rows to the roster."""
    batch_df = read_batch(spark, batch, "progress", aliases)
    roster_df = students_table(spark, students).existing().read()
    loads.plan_progress(batch_df, progress_table(spark, progress), roster_df).run(
        output
    )


def load_batch_files(
    spark: SparkSession,
    folder: str,
    students: str,
    progress: str,
    output: str,
    aliases: Aliases = None,
) -> dict[str, DataFrame]:
    """Load `student*` and `progress*` files oldest first, rejecting invalid files entirely."""
    batches = read_batch_files(spark, folder, aliases=aliases)
    store = loads.ParquetStore(
        students_table(spark, students), progress_table(spark, progress)
    )
    load_summary_df = file_loads.load_batch_files(batches, store, output)
    return {"files": load_summary_df, "refused": batches.refusals}


def stage_progress_files(
    spark: SparkSession, folder: str, output: str, aliases: Aliases = None
) -> None:
    """Stage typed rows from a folder's valid progress files and report the invalid files."""
    loads.stage_progress_files(
        read_batch_files(spark, folder, "progress", aliases), output
    )


def salvage_progress_files(
    spark: SparkSession, folder: str, output: str, aliases: Aliases = None
) -> None:
    """Build a loadable batch from the valid rows in progress files and quarantine the rest."""
    batches = read_batch_files(spark, folder, "progress", aliases)
    loads.salvage_progress_files(batches, output)


def legacy_bulk_append(
    spark: SparkSession,
    student_batch: str,
    progress_batch: str,
    students: str,
    progress: str,
) -> None:
    """Append student and progress files in the legacy column order, without checking keys."""
    # Materialize both inputs first so a malformed record in either fails the job before any write.
    loads.bulk_append(
        materialize(
            read_by_position(spark, student_batch, loads.LEGACY_STUDENT_COLUMNS)
        ),
        materialize(
            read_by_position(spark, progress_batch, loads.LEGACY_PROGRESS_COLUMNS)
        ),
        students_table(spark, students),
        progress_table(spark, progress),
    )


def save_key_summary(spark: SparkSession, progress: str, summary: str) -> None:
    """Save a compact summary of the keys in the progress table."""
    loads.save_key_summary(progress_table(spark, progress).existing().read(), summary)


def screen_batch(
    spark: SparkSession, batch: str, summary: str, output: str, aliases: Aliases = None
) -> None:
    """Flag progress batch rows that may already be loaded, using only a saved key summary."""
    batch_df = read_batch(spark, batch, "progress", aliases)
    export_all(output, screened=loads.screen_batch(batch_df, summary))
