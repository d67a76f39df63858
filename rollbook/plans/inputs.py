"""Shared table helpers and default reporting months for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.loads import ParquetStore
from rollbook.sinks.tables import Table, progress_table, students_table
from rollbook.sources.warehouse import read_table

# The month being loaded and the latest fully loaded month, respectively.
TARGET_MONTH = date(2026, 1, 1)
REPORT_MONTH = date(2025, 12, 1)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named warehouse tables in the order given."""
    return [read_table(spark, data_dir, name) for name in table_names]


def working_students(spark: SparkSession, data_dir: str, output: str) -> Table:
    """Create a writable roster table seeded from the warehouse."""
    seed = read_table(spark, data_dir, "stored_students")
    return students_table(spark, f"{output}/tables/students", seed)


def working_progress(spark: SparkSession, data_dir: str, output: str) -> Table:
    """Create a writable progress table seeded from the warehouse."""
    seed = read_table(spark, data_dir, "stored_progress")
    return progress_table(spark, f"{output}/tables/progress", seed)


def create_working_store(
    spark: SparkSession, data_dir: str, output: str
) -> ParquetStore:
    """Create a writable store for jobs that update the roster and progress tables together."""
    tables = (
        factory(spark, data_dir, output)
        for factory in (working_students, working_progress)
    )
    return ParquetStore(*tables)
