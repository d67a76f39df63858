"""Order-dependent computations that avoid sorting a whole table or a skewed key in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    get,
    isnull,
    lag,
    least,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from rollbook.functions.text import ColumnLike
from rollbook.operators.keys import null_safe_join
from rollbook.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for a row's offset in its partition.
_PARTITION_OFFSET_BITS = 33


def asc_nulls_last(*columns: ColumnLike) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def with_row_number(
    df: DataFrame, order: Sequence[ColumnLike], output_col: str, start: int = 1
) -> DataFrame:
    """Sort rows and add consecutive row numbers. The result is materialized and stays sorted.

    A row's number is its position in its range partition plus the sizes of all earlier partitions.
    Only the partition sizes are collected to the driver. If `order` is empty, rows are numbered in
    their current order, without a shuffle.
    """
    ordered = df.orderBy(*order) if order else df
    indexed = materialize(ordered.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _PARTITION_OFFSET_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    deltas = ", ".join(
        f"{offset - (n << _PARTITION_OFFSET_BITS)}L" for n, offset in enumerate(offsets)
    )
    return indexed.withColumn(
        output_col, col(output_col) + get(expr(f"array({deltas})"), partition_id)
    )


def with_lag(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add `previous`, a struct with `value_col` from the key's previous row; null on its first row.

    Each key's rows are sorted within blocks, and only the last value of each block is carried over
    to the next. `block` must be non-decreasing in `order` and defaults to the range partition id.
    """
    if block is None:
        partitioned = df.repartitionByRange(*key, *order)
        blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    else:
        blocks = df.withColumn("_block", block)
    block_key = (*key, "_block")
    value_struct = struct(value_col)
    boundary_values = (
        blocks.groupBy(*block_key)
        .agg(max_by(value_struct, struct(*order)).alias("_last"))
        .withColumn(
            "_last", lag("_last").over(Window.partitionBy(*key).orderBy("_block"))
        )
        .filter("_last IS NOT NULL")
    )
    # Prepend the previous block's last value to each block as an extra row.
    block_window = Window.partitionBy(*block_key).orderBy(isnull("_last"), *order)
    return (
        blocks.unionByName(boundary_values, allowMissingColumns=True)
        .withColumn("previous", lag(coalesce("_last", value_struct)).over(block_window))
        .filter("_last IS NULL")
        .drop("_block", "_last")
    )


def with_suffix_min(df: DataFrame, order: Sequence[str], value_col: str) -> DataFrame:
    """Replace `value_col` with its minimum over the current and following rows in a total order.

    Rows are sorted within range partitions, and only each partition's minimum is propagated to
    earlier partitions.
    """
    partitioned = df.repartitionByRange(*order)
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    following_window = Window.orderBy(desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_mins = (
        blocks.groupBy("_block")
        .agg(F.min(value_col).alias("_later"))
        .withColumn("_later", F.min("_later").over(following_window))
    )
    local_suffix_min = F.min(value_col).over(
        Window.partitionBy("_block").orderBy(*map(desc, order))
    )
    return (
        blocks.join(following_mins, "_block")
        .withColumn(value_col, least(local_suffix_min, "_later"))
        .drop("_block", "_later")
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    bucket_width: float,
) -> DataFrame:
    """Rank rows within each group by descending value. Ties share a rank, as with SQL RANK.

    Distinct values are ranked within buckets of `bucket_width`, then offset by the number of rows
    in higher buckets.
    """
    bucket_key = (*group_cols, "_band")
    counts = df.groupBy(
        *group_cols, value_col, floor(col(value_col) / bucket_width).alias("_band")
    ).count()

    def count_higher_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        return F.sum("count").over(window) - col("count")

    offsets = (
        counts.groupBy(*bucket_key)
        .agg(F.sum("count").alias("count"))
        .select(*bucket_key, count_higher_rows(group_cols, "_band").alias("_offset"))
    )
    ranks = null_safe_join(
        counts.withColumn("_above", count_higher_rows(bucket_key, value_col)),
        offsets,
        bucket_key,
    )
    ranks = ranks.select(
        *group_cols, value_col, expr("1 + _offset + _above").alias(rank_col)
    )
    return null_safe_join(df, ranks, (*group_cols, value_col))
