"""Queries that validate, preview and load the pending batches."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from rollbook.analytics.table_quality import profile_columns
from rollbook.jobs import backups, file_loads, loads, monthly, repairs
from rollbook.operators import loading
from rollbook.operators.keys import flag_key_exists
from rollbook.operators.roster import with_parsed_dates
from rollbook.plans.inputs import (
    TARGET_MONTH,
    read_tables,
    working_progress,
    create_working_store,
    working_students,
)
from rollbook.schemas import PROGRESS_KEY, STUDENT_COLUMNS
from rollbook.sources.batches import (
    BatchFiles,
    get_header_violations,
    with_validated_header,
)
from rollbook.sources.csv_records import csv_blocks, with_header_line
from rollbook.sources.warehouse import read_table
from rollbook.workspace import new_scratch_path


def _read_batch_files(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> BatchFiles:
    files = read_table(spark, data_dir, "load_files")
    return BatchFiles(csv_blocks(files.filter(files.kind == kind) if kind else files))


def parse_student_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster batch's raw and parsed birth and enrollment dates."""
    return with_parsed_dates(read_table(spark, data_dir, "student_batch")).select(
        "row_id", "dob_raw", "dob", "enrollment_date_raw", "enrollment_date"
    )


def batch_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, students and centers in both batches, by month for the progress batch."""
    batches = read_tables(spark, data_dir, "student_batch", "progress_batch")
    return loading.summarize_batches(*batches)


def batch_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five random progress batch rows per center and month for manual review."""
    return loading.sample_for_review(
        read_table(spark, data_dir, "progress_batch"), seed=seed
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts from a dry run of both batch loads. Nothing is written."""
    table_names = (
        "student_batch",
        "progress_batch",
        "stored_students",
        "stored_progress",
    )
    return loading.preview_loads(*read_tables(spark, data_dir, *table_names))


def dedupe_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the roster batch to one row per student."""
    return loading.deduplicate_student_batch(
        read_table(spark, data_dir, "student_batch")
    ).drop("batch_at")


def best_progress_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the progress batch to one row per key."""
    batch = read_table(spark, data_dir, "progress_batch")
    return loading.deduplicate_progress_batch(batch).drop("batch_at")


def new_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the roster load would insert, with the ids it would assign."""
    batch, roster = read_tables(spark, data_dir, "student_batch", "stored_students")
    return loading.get_new_students(batch.drop("batch_at"), roster)


def new_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the progress load would insert."""
    batch, stored = read_tables(spark, data_dir, "progress_batch", "stored_progress")
    return loading.get_new_progress(batch, stored).drop("batch_at", "student_id")


def link_student_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows the next load will link, with the student ids it will assign."""
    stored, roster = read_tables(spark, data_dir, "stored_progress", "stored_students")
    linked = loading.get_linkable_rows(stored, loading.get_roster_ids(roster))
    return linked.drop("student_id").withColumnRenamed("roster_id", "student_id")


def progress_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify progress batch rows as inserted or skipped, noting conflicts with stored values."""
    batch, stored = read_tables(spark, data_dir, "progress_batch", "stored_progress")
    return loading.classify_batch_rows(batch, stored)


def unrostered_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students in the progress batch who will have no roster id after both loads."""
    table_names = ("progress_batch", "student_batch", "stored_students")
    return loading.find_unrostered_students(*read_tables(spark, data_dir, *table_names))


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag progress batch rows that may already be stored, using a saved summary of the keys."""
    batch, stored = read_tables(spark, data_dir, "progress_batch", "stored_progress")
    summary_path = new_scratch_path(spark, "key-summary")
    loads.save_key_summary(stored, summary_path)
    return loads.screen_batch(batch, summary_path).select("row_id", "maybe_stored")


def load_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, unknown and duplicate headers of each batch file."""
    headers = with_header_line(read_table(spark, data_dir, "load_files"))
    return get_header_violations(with_validated_header(headers)).drop(
        "kind", "file_name"
    )


def refused_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected batch files, each with its first invalid header or record."""
    return _read_batch_files(spark, data_dir).refusals


def stage_progress_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from the progress batch files that pass header and value validation."""
    batches = _read_batch_files(spark, data_dir, "progress")
    return loads.stage_progress_files(batches, new_scratch_path(spark, "stage"))


def salvage_progress_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the progress batch files permissively and flag whether each row can be loaded."""
    batches = _read_batch_files(spark, data_dir, "progress")
    return loads.salvage_progress_files(
        batches, new_scratch_path(spark, "salvage")
    ).select(
        "file_id",
        "row_no",
        "full_name",
        "subject",
        "wks_level",
        "lvs",
        "progress_date",
        "usable",
    )


def load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster batch and return the roster. `stored_id` is null for inserted rows."""
    output_dir = new_scratch_path(spark, "load-students")
    students = working_students(spark, data_dir, output_dir)
    inserted = loads.plan_students(
        read_table(spark, data_dir, "student_batch"), students
    ).run(output_dir)
    return flag_key_exists(
        students.read(), inserted, ["student_id"], "added"
    ).selectExpr(
        "student_id", "if(added, NULL, student_id) AS stored_id", *STUDENT_COLUMNS
    )


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the progress batch, link ids, and return the table with new rows flagged `inserted`."""
    output_dir = new_scratch_path(spark, "load-progress")
    batch, roster = read_tables(spark, data_dir, "progress_batch", "stored_students")
    progress = working_progress(spark, data_dir, output_dir)
    inserted = loads.plan_progress(batch, progress, roster).run(output_dir)
    return flag_key_exists(progress.read(), inserted, PROGRESS_KEY, "inserted")


def load_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batch files in arrival order, and return each file's counts."""
    output_dir = new_scratch_path(spark, "load-files")
    batches = _read_batch_files(spark, data_dir)
    store = create_working_store(spark, data_dir, output_dir)
    return file_loads.load_batch_files(batches, store, output_dir).drop(
        "file_name", "linked"
    )


def monthly_load_cycle(
    spark: SparkSession, data_dir: str, month: date = TARGET_MONTH
) -> DataFrame:
    """Run the full monthly pipeline on the workbooks, and return that month's progress rows."""
    output_dir = new_scratch_path(spark, "cycle")
    inputs = read_tables(spark, data_dir, "workbooks", "level_codes", "name_fixes")
    store = create_working_store(spark, data_dir, output_dir)
    _, progress_load = monthly.run_cycle(*inputs, month, store, output_dir)
    loaded = flag_key_exists(
        store.progress_of(month), progress_load.added, PROGRESS_KEY, "inserted"
    )
    return loaded.withColumn("linked", isnotnull("student_id"))


def backup_tables(
    spark: SparkSession, data_dir: str, stamp: str | None = None
) -> DataFrame:
    """Back up both tables as CSV, then read the backups and profile every column."""
    table_names = ("stored_students", "stored_progress")
    tables = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    backup_dfs = backups.back_up(
        tables, new_scratch_path(spark, "backups"), stamp or backups.new_stamp()
    )
    profiles = (
        profile_columns(backup_df).select(lit(name).alias("table_name"), "*")
        for name, backup_df in backup_dfs.items()
    )
    return reduce(DataFrame.union, profiles)


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up both tables, run the loads and a patch, restore, and count the rows rolled back."""
    output_dir = new_scratch_path(spark, "restore")
    stamp = backups.new_stamp()
    student_batch, progress_batch = read_tables(
        spark, data_dir, "student_batch", "progress_batch"
    )
    store = create_working_store(spark, data_dir, output_dir)
    tables = {"stored_students": store.students, "stored_progress": store.progress}
    backups.back_up(
        {name: table.read() for name, table in tables.items()}, output_dir, stamp
    )
    store.plan_students(student_batch).run(output_dir)
    store.plan_progress(progress_batch).run(output_dir)
    repairs.apply_patch(progress_batch, store.progress, output_dir)
    return backups.restore(tables, f"{output_dir}/{stamp}")
