"""Insert-only streaming loads that run as files land.

The target tables are the only state. There is no watermark, since late rows are always loaded.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.jobs.file_loads import FileLoadPlan
from rollbook.jobs.loads import (
    ARRIVAL_ORDER,
    ParquetStore,
    add_and_link,
    append_students,
    select_new_progress,
)
from rollbook.operators.cleaning import CleanedReports
from rollbook.operators.facts import to_facts
from rollbook.operators.key_filter import prefilter_by_batch_keys
from rollbook.operators.keys import first_per_new_key
from rollbook.operators.loading import (
    count_linkable_rows,
    compute_load_counts,
    get_new_students,
    get_roster_ids,
)
from rollbook.schemas import (
    PROGRESS_BATCH_SCHEMA,
    PROGRESS_KEY,
    STUDENT_BATCH_SCHEMA,
    STUDENT_KEY,
)
from rollbook.sinks.exports import run_concurrently
from rollbook.sinks.tables import Table
from rollbook.sources.batches import Aliases, BatchFiles
from rollbook.sources.csv_records import csv_blocks
from rollbook.sources.reports import scan_csv_reports
from rollbook.streaming.runner import Journal, start_stream
from rollbook.workspace import materialize, materialize_to_parquet

# Rows with the same batch_at form one delivery. Within a micro-batch, deduplication keeps the row
# from the earliest delivery for each key.
_DELIVERY_KEY = ("batch_at",)


def _write_load_journals(
    output_dir: str, kind: str, batch_id: int, new_rows: DataFrame, counts: DataFrame
) -> None:
    spark = new_rows.sparkSession
    run_concurrently(
        spark,
        lambda: Journal(spark, f"{output_dir}/inserted_{kind}").record(
            batch_id, new_rows
        ),
        lambda: Journal(spark, f"{output_dir}/{kind}_counts").record(batch_id, counts),
    )


def _load_students(
    batch_df: DataFrame, batch_id: int, students: Table, output_dir: str
) -> None:
    students.refresh()
    new_students = get_new_students(
        batch_df, students.read(), (*_DELIVERY_KEY, "row_id")
    )
    _write_load_journals(
        output_dir,
        "students",
        batch_id,
        new_students,
        compute_load_counts(batch_df, new_students, STUDENT_KEY, _DELIVERY_KEY),
    )
    append_students(students, new_students)


def load_students(
    student_stream: DataFrame,
    students: Table,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Insert new students from a stream, journaling `inserted_students` and `students_counts`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _load_students(batch_df, batch_id, students, output_dir)

    return start_stream(student_stream, process_batch, output_dir, trigger_interval)


def load_batches(
    student_stream: DataFrame,
    progress_stream: DataFrame,
    students: Table,
    progress: Table,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load student and progress streams, journaling inserted rows and per-delivery counts.

    Both run in one query so that students always load first. Progress rows for a late-arriving
    student are linked when that student loads. `linked_counts` records the number of rows linked
    in each micro-batch.
    """
    combined_stream = student_stream.withColumn("is_student", lit(True)).unionByName(
        progress_stream.withColumn("is_student", lit(False)), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        student_rows = batch_df.filter("is_student").selectExpr(
            *STUDENT_BATCH_SCHEMA.names
        )
        _load_students(student_rows, batch_id, students, output_dir)

        progress.refresh()
        progress_rows = batch_df.filter("NOT is_student").selectExpr(
            *PROGRESS_BATCH_SCHEMA.names
        )
        new_progress = select_new_progress(
            progress_rows, progress, delivery=_DELIVERY_KEY
        )
        counts = compute_load_counts(
            progress_rows, new_progress, PROGRESS_KEY, _DELIVERY_KEY
        )
        _write_load_journals(output_dir, "progress", batch_id, new_progress, counts)
        roster_ids = get_roster_ids(students.read())
        links = materialize_to_parquet(
            count_linkable_rows(progress.read_unlinked(), new_progress, roster_ids)
        )
        linked_counts = links.selectExpr("coalesce(sum(count), 0) AS linked")
        Journal(batch_df.sparkSession, f"{output_dir}/linked_counts").record(
            batch_id, linked_counts
        )
        add_and_link(progress, new_progress, links)

    return start_stream(combined_stream, process_batch, output_dir, trigger_interval)


def load_batch_files(
    files: DataFrame,
    store: ParquetStore,
    output_dir: str,
    trigger_interval: str | None = None,
    aliases: Aliases = None,
    split_into_blocks: Callable[[DataFrame], DataFrame] = csv_blocks,
) -> StreamingQuery:
    """Load a stream of CSV batch files with headers, journaling `file_counts` and `refused_files`.

    The result is the same as loading the files one at a time, regardless of batching. Invalid files
    do not fail the stream, and duplicate file_ids are skipped. `split_into_blocks` converts the
    files into CSV blocks.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.students.refresh()
        store.progress.refresh()
        counts_journal = Journal(batch_df.sparkSession, f"{output_dir}/file_counts")
        processed_files = counts_journal.read(
            StructType.fromDDL("file_id bigint"), before=batch_id
        )
        candidate_duplicates = prefilter_by_batch_keys(
            processed_files, batch_df, ["file_id"]
        )
        new_files = materialize_to_parquet(
            first_per_new_key(
                batch_df, candidate_duplicates, ["file_id"], ARRIVAL_ORDER
            )
        )
        if new_files.isEmpty():
            return
        batch_files = BatchFiles(split_into_blocks(new_files), aliases)
        load_plan = FileLoadPlan(batch_files, store, output_dir)
        counts_journal.record(batch_id, load_plan.account)
        Journal(batch_df.sparkSession, f"{output_dir}/refused_files").record(
            batch_id, batch_files.refusals
        )
        load_plan.commit()

    return start_stream(files, process_batch, output_dir, trigger_interval)


def load_reports(
    files: DataFrame,
    level_codes: DataFrame,
    fact_table: Table,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean a stream of CSV reports and insert new facts, keeping the first arrival for each key.

    Unusable files are recorded in `skipped_files` and do not fail the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_table.refresh()
        reports = CleanedReports(scan_csv_reports(batch_df))
        skipped_journal = Journal(batch_df.sparkSession, f"{output_dir}/skipped_files")
        skipped_journal.record(batch_id, reports.skipped_files("progress"))
        fact_rows = materialize(
            to_facts(reports.rows("progress", keep=["landed_at"]), level_codes)
        )
        new_facts = select_new_progress(
            fact_rows, fact_table, ["row_no"], ARRIVAL_ORDER
        )
        if not new_facts.isEmpty():
            fact_table.write(new_facts)

    return start_stream(files, process_batch, output_dir, trigger_interval)
