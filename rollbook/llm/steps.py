"""Spark utilities shared by the corpus operators."""

import os
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.workspace import (
    new_scratch_path,
    get_shared_folder,
    materialize_to_parquet,
)

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 2**16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_users: Counter[SparkSession] = Counter()
_scratch_dir: ContextVar[str | None] = ContextVar("interim_folder", default=None)
_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "interim_exits", default=None
)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to workers, unless the session already sets a limit.

    In local mode, also add this library to the workers' PYTHONPATH. A cluster needs it installed.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [project_root, *paths])
        )


def map_batches(
    rows: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `transform` with `mapInArrow`, casting the named columns it yields to `schema`.

    Output batches are kept small because an executor holds each one entirely in off-heap memory.
    """
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batches):
            batch = pa.record_batch(
                [pa.array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
            )
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                yield batch.slice(offset, _ROWS_PER_BATCH)

    return rows.mapInArrow(process_partition, schema)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, rather than on garbage collection."""
    with _cleanup_lock:
        owns_config = (
            spark in _cleanup_users or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if owns_config:
            _cleanup_users[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_config:
                _cleanup_users[spark] -= 1
                if not _cleanup_users[spark]:
                    del _cleanup_users[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet in the shared folder and delete its shuffle files."""
    if folder := _scratch_dir.get():
        return _materialize_to_parquet(folder, rows)
    with _eager_shuffle_cleanup(rows.sparkSession):
        return materialize_to_parquet(rows)


def share[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value. Within `interim_steps`, the broadcast is destroyed on context exit."""
    broadcast = spark.sparkContext.broadcast(value)
    if exit_stack := _scratch_exit_stack.get():
        exit_stack.callback(broadcast.destroy)
    return broadcast


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Redirect `settle` output to a new scratch folder that is deleted on exit.

    Yields a function for materializing results that must outlive the context.
    """
    materialize_result = partial(
        _materialize_to_parquet, _scratch_dir.get() or get_shared_folder(spark)
    )
    folder = new_scratch_path(spark, "interim")
    token = _scratch_dir.set(folder)
    try:
        with ExitStack() as exit_stack:
            exit_stack.callback(
                _scratch_exit_stack.reset, _scratch_exit_stack.set(exit_stack)
            )
            yield materialize_result
    finally:
        _scratch_dir.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/step-{uuid.uuid4().hex}"
    writer = rows.write.option("parquet.compression.codec.zstd.level", 1)
    with _eager_shuffle_cleanup(rows.sparkSession):
        writer.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their task count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def find_cutoff(histogram_df: DataFrame, limit: int) -> int:
    """Return the lowest `value` exceeded by at most `limit` rows, or 0 if all rows fit."""
    values, row_counts = (
        column.to_numpy()
        for column in histogram_df.toArrow().sort_by([("value", "descending")]).columns
    )
    excluded_values = values[np.cumsum(row_counts) > limit]
    return int(excluded_values[0]) if len(excluded_values) else 0


def collect_most_frequent(counts_df: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Collect the rows whose `count` exceeds the `find_cutoff` threshold for `limit`."""
    histogram_df = counts_df.groupBy(col("count").alias("value")).agg(
        count("*").alias("rows")
    )
    table = counts_df.where(col("count") > find_cutoff(histogram_df, limit)).toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}
