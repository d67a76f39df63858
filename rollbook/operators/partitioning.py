"""Repartitioning helpers for workloads that are compute-heavy relative to their input size."""

from pyspark.sql import Column, DataFrame


def ensure_min_partitions(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition to the default parallelism, unless `df` already has that many partitions or more."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *cols)
    )


def force_repartition(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition to exactly `spark.sql.shuffle.partitions`, which AQE will not coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols
    )
