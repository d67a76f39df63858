"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.jobs.loads import ARRIVAL_ORDER
from rollbook.operators.keys import flag_key_exists, null_safe_join
from rollbook.plans.inputs import (
    working_progress,
    create_working_store,
    working_students,
)
from rollbook.schemas import (
    FACT_COLUMNS,
    PROGRESS_BATCH_SCHEMA,
    PROGRESS_KEY,
    SOURCED_FACTS_SCHEMA,
    STUDENT_COLUMNS,
)
from rollbook.sinks.tables import Table
from rollbook.sources.warehouse import read_table, stream_table
from rollbook.streaming import corrections, loads, monitors
from rollbook.streaming.runner import Journal
from rollbook.workspace import new_scratch_path

_STUDENT_ORDER = ("batch_at", "row_id")
# A batch's rows with the same key are deduplicated together, so they must share a micro-batch.
_PROGRESS_ORDER = ("batch_at", *PROGRESS_KEY)


def stream_student_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the student batches, and return the inserted roster rows with their batch row id."""
    output_dir = new_scratch_path(spark, "stream-students")
    students = working_students(spark, data_dir, output_dir)
    student_stream = stream_table(spark, data_dir, "student_batch", _STUDENT_ORDER)
    loads.load_students(student_stream, students, output_dir).awaitTermination()
    id_schema = StructType.fromDDL("student_id bigint, row_id bigint")
    inserted = Journal(spark, f"{output_dir}/inserted_students").read(id_schema)
    return (
        students.read()
        .join(inserted, "student_id")
        .selectExpr(*id_schema.names, *STUDENT_COLUMNS)
    )


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both batch types, and return the inserted progress rows with a `linked` flag."""
    output_dir = new_scratch_path(spark, "stream-batches")
    progress = working_progress(spark, data_dir, output_dir)
    loads.load_batches(
        stream_table(spark, data_dir, "student_batch", _STUDENT_ORDER),
        stream_table(spark, data_dir, "progress_batch", _PROGRESS_ORDER),
        working_students(spark, data_dir, output_dir),
        progress,
        output_dir,
    ).awaitTermination()
    inserted = Journal(spark, f"{output_dir}/inserted_progress").read(
        PROGRESS_BATCH_SCHEMA
    )
    stored = null_safe_join(
        progress.read(), inserted.select("row_id", *PROGRESS_KEY), PROGRESS_KEY
    )
    return stored.selectExpr(
        "row_id", *FACT_COLUMNS, "student_id IS NOT NULL AS linked"
    )


def stream_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream batch files into both tables, reject invalid files, and return the progress table."""
    output_dir = new_scratch_path(spark, "stream-files")
    store = create_working_store(spark, data_dir, output_dir)
    file_stream = stream_table(spark, data_dir, "load_files", ARRIVAL_ORDER)
    loads.load_batch_files(file_stream, store, output_dir).awaitTermination()
    initial_progress = read_table(spark, data_dir, "stored_progress")
    return flag_key_exists(
        store.progress.read(), initial_progress, PROGRESS_KEY, "stored"
    ).selectExpr(
        "* EXCEPT (stored)",
        "NOT stored AS inserted",
        "student_id IS NOT NULL AS linked",
    )


def stream_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV reports into a progress table, keeping the first file's row for each key."""
    output_dir = new_scratch_path(spark, "stream-reports")
    facts = Table(
        spark,
        f"{output_dir}/tables/progress",
        SOURCED_FACTS_SCHEMA,
        dated_by="progress_date",
    )
    file_stream = stream_table(spark, data_dir, "report_files", ARRIVAL_ORDER)
    level_codes = read_table(spark, data_dir, "level_codes")
    loads.load_reports(file_stream, level_codes, facts, output_dir).awaitTermination()
    return facts.read()


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the correction log, and return the corrected level of each matching report row."""
    output_dir = new_scratch_path(spark, "stream-corrections")
    correction_stream = stream_table(spark, data_dir, "level_corrections")
    report_rows = read_table(spark, data_dir, "report_rows")
    corrections.apply_corrections(
        correction_stream, report_rows, output_dir
    ).awaitTermination()
    return (
        corrections.corrected_levels_table(spark, output_dir)
        .read()
        .drop("report_month")
    )


def stream_level_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the level drops that streamed progress rows add to the stored history."""
    output_dir = new_scratch_path(spark, "stream-alerts")
    progress_stream = stream_table(spark, data_dir, "progress_batch")
    history = read_table(spark, data_dir, "stored_progress")
    monitors.alert_on_drops(progress_stream, history, output_dir).awaitTermination()
    return monitors.alert_table(spark, output_dir).read()


def stream_report_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, rows, late rows and undated rows received per center and week."""
    output_dir = new_scratch_path(spark, "stream-arrivals")
    monitors.count_arrivals(
        stream_table(spark, data_dir, "report_rows"), output_dir
    ).awaitTermination()
    return monitors.arrival_table(spark, output_dir).read()


def stream_enrollment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each student's enrollment periods from the streamed report rows."""
    output_dir = new_scratch_path(spark, "stream-spells")
    report_stream = stream_table(spark, data_dir, "report_rows")
    monitors.track_enrollment(report_stream, output_dir).awaitTermination()
    return monitors.spell_table(spark, output_dir).read()
