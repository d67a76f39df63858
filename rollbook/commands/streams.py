"""Streaming commands that watch folders for new files.

Each command processes the files that arrived since its last run and exits, or keeps running if
`every` sets a trigger interval such as `10 minutes`. Row-level inputs are Parquet or CSV files with
the schemas in `rollbook.schemas`. A micro-batch is limited to `max_files` files, or 100 GB if that
is not set. The limit does not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.loads import ParquetStore
from rollbook.schemas import (
    CORRECTIONS_SCHEMA,
    PROGRESS_BATCH_SCHEMA,
    REPORT_ROWS_SCHEMA,
    STUDENT_BATCH_SCHEMA,
)
from rollbook.sinks.archive import read_archive
from rollbook.sinks.tables import progress_table, students_table
from rollbook.sources.batches import Aliases, with_kind
from rollbook.sources.control import read_level_codes
from rollbook.sources.folders import Centers, stream_csv_files, stream_rows
from rollbook.sources.long_files import get_escaped_paths, read_blocks
from rollbook.streaming import corrections, loads, monitors


def watch_batches(
    spark: SparkSession,
    folder: str,
    students: str,
    progress: str,
    output: str,
    aliases: Aliases = None,
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Load incoming CSV batches with headers from `student*` and `progress*` files or subfolders."""

    def read_batch_blocks(new_files_df: DataFrame) -> DataFrame:
        return with_kind(read_blocks(spark, *get_escaped_paths(new_files_df)))

    file_metadata_df = stream_csv_files(spark, folder, max_files=max_files).drop(
        "csv_text"
    )
    store = ParquetStore(
        students_table(spark, students), progress_table(spark, progress)
    )
    loads.load_batch_files(
        file_metadata_df, store, output, every, aliases, read_batch_blocks
    ).awaitTermination()


def watch_students(
    spark: SparkSession,
    folder: str,
    students: str,
    output: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Insert new students into the roster as batch files arrive."""
    students_df = stream_rows(
        spark, folder, STUDENT_BATCH_SCHEMA, file_format, max_files
    )
    roster_table = students_table(spark, students)
    loads.load_students(students_df, roster_table, output, every).awaitTermination()


def watch_deliveries(
    spark: SparkSession,
    student_folder: str,
    progress_folder: str,
    students: str,
    progress: str,
    output: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Load roster and progress batch files as they arrive, processing students first."""
    loads.load_batches(
        stream_rows(
            spark, student_folder, STUDENT_BATCH_SCHEMA, file_format, max_files
        ),
        stream_rows(
            spark, progress_folder, PROGRESS_BATCH_SCHEMA, file_format, max_files
        ),
        students_table(spark, students),
        progress_table(spark, progress),
        output,
        every,
    ).awaitTermination()


def watch_reports(
    spark: SparkSession,
    folder: str,
    level_codes: str,
    progress: str,
    output: str,
    centers: Centers = None,
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Clean new CSV reports from the centers' subfolders and load them into the progress table."""
    files_df = stream_csv_files(spark, folder, centers, max_files)
    level_codes_df = read_level_codes(spark, level_codes)
    table = progress_table(spark, progress)
    loads.load_reports(
        files_df, level_codes_df, table, output, every
    ).awaitTermination()


def watch_corrections(
    spark: SparkSession,
    folder: str,
    archive: str,
    output: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Keep the archive's corrected levels up to date as corrections are logged."""
    log_df = stream_rows(spark, folder, CORRECTIONS_SCHEMA, file_format, max_files)
    archive_df = read_archive(spark, archive)
    corrections.apply_corrections(log_df, archive_df, output, every).awaitTermination()


def watch_level_drops(
    spark: SparkSession,
    folder: str,
    history: str,
    output: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Track the level drops that incoming progress batches add to a static Parquet history."""
    progress_df = stream_rows(
        spark, folder, PROGRESS_BATCH_SCHEMA, file_format, max_files
    )
    monitors.alert_on_drops(
        progress_df, spark.read.parquet(history), output, every
    ).awaitTermination()


def watch_arrivals(
    spark: SparkSession,
    folder: str,
    output: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Update each center's weekly counts as report rows arrive."""
    reports_df = stream_rows(spark, folder, REPORT_ROWS_SCHEMA, file_format, max_files)
    monitors.count_arrivals(reports_df, output, every).awaitTermination()


def watch_enrollment(
    spark: SparkSession,
    folder: str,
    output: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Update each student's enrollment periods as report rows arrive."""
    reports_df = stream_rows(spark, folder, REPORT_ROWS_SCHEMA, file_format, max_files)
    monitors.track_enrollment(reports_df, output, every).awaitTermination()
