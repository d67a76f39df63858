"""Read warehouse tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.operators.partitioning import ensure_min_partitions
from rollbook.sinks.folders import OutputFolder
from rollbook.sources.folders import MICRO_BATCH_BYTES
from rollbook.workspace import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a whole table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report archive with enough partitions for CPU-bound text processing."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "report_rows"), expr("row_id div 512")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    order_by: Sequence[Column | str] = (),
    max_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files in micro-batches of about `max_bytes`, with at least one file each.

    File order is arbitrary by default. For first-write-wins jobs, `order_by` range-partitions the
    rows into new files first, so that row order is preserved across micro-batches.
    """
    table = read_table(spark, data_dir, table_name)
    # A streaming source accepts a single file only through a glob, so wrap the name in braces.
    path = f"{data_dir}/{{{table_name}.parquet}}"
    if order_by:
        path = new_scratch_path(spark, "backlog")
        table.repartitionByRange(*order_by).write.parquet(path)
        OutputFolder(spark, path).date_in_name_order()
    reader = spark.readStream.schema(table.schema)
    return reader.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d").parquet(
        path
    )
