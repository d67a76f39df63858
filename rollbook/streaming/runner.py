"""Helpers for starting streaming queries and journaling each micro-batch exactly once.

On restart, Spark replays the last micro-batch. Every batch handler here is idempotent, so running
it twice produces the same tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.sinks.folders import OutputFolder
from rollbook.workspace import materialize_to_parquet


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to `handler`, checkpointing to `<output_dir>/checkpoint`.

    With a trigger interval such as `10 minutes`, the query runs until stopped. With None, it
    processes the available data and terminates. A streaming aggregation emits only updated groups.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize into the outer session: handlers read a batch several times and need adaptive
        # query execution (for hot keys), which is disabled in a stateful stream's own session.
        handler(materialize_to_parquet(batch_df, spark), batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


class Journal:
    """A Parquet table with one write-once partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = OutputFolder(spark, path)

    def record(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` unless the batch is already journaled. Call this before modifying any table.

        A replayed batch finds its rows already stored and would otherwise report zero inserts.
        """
        partition = f"micro_batch={batch_id}"
        if not self._folder.has(partition):
            self._folder.publish(lambda path: df.write.parquet(f"{path}/{partition}"))

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read the journal with `schema`, optionally limited to batch IDs less than `before`."""
        if not self._folder.is_published():
            return self._spark.createDataFrame([], schema)
        df = self._spark.read.schema(schema).parquet(self._folder.path)
        filtered_df = df if before is None else df.filter(df.micro_batch < before)
        return filtered_df.drop("micro_batch")
