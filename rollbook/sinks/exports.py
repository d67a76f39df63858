"""CSV exports with headers, plus the audit lists and counts that jobs write."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rollbook.sinks.folders import OutputFolder

_log = logging.getLogger(__name__)

# Standard, lossless CSV. By default Spark trims values and escapes with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_ROWS_PER_FILE = 500_000


def build_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Build a CSV writer with headers. Reading its part files in name order preserves row order."""
    return rows.write.options(maxRecordsPerFile=_ROWS_PER_FILE, **CSV_OPTIONS)


def export_csv(rows: DataFrame, path: str) -> None:
    """Write CSV part files, replacing those of any previous export."""
    folder = OutputFolder(rows.sparkSession, path)
    folder.publish(
        build_csv_writer(rows).csv,
        [name for name in folder.names() if name.startswith("part-")],
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the given schema. Empty fields are null and `""` is an empty string."""
    # A null marker that matches no value stops Spark from parsing quoted empty fields as null.
    reader = spark.read.schema(schema).options(
        nullValue=uuid.uuid4().hex, **CSV_OPTIONS
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def export_all(folder: str, **exports: DataFrame) -> None:
    """Export each DataFrame to a subfolder named after its keyword argument."""
    spark = next(iter(exports.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(export_csv, df, f"{folder}/{name}") for name, df in exports.items()),
    )


def report_counts(
    spark: SparkSession, folder: str, name: str, counts: Mapping[str, int]
) -> None:
    """Log a job's counts and write them to `<name>.json`."""
    counts_json = json.dumps(counts)
    _log.info("%s: %s", name, counts_json)
    OutputFolder(spark, folder).write_text(f"{name}.json", f"{counts_json}\n")
