"""Null-safe joins and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, expr, isnotnull, lit

from rollbook.functions.text import ColumnLike


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `key` columns using null-safe equality, keeping the left side's key columns.

    No join strategy is forced. Spark broadcasts a side if it is small enough; otherwise each side
    of a null-safe join gets its own shuffle, which lets adaptive query execution split skewed keys.
    """
    aliases = {name: f"_other_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return (
        joined if how in ("left_semi", "left_anti") else joined.drop(*aliases.values())
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return null_safe_join(df, other.select(*key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return null_safe_join(df, other.select(*key).distinct(), key, "left_anti")


def flag_key_exists(
    df: DataFrame, other: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`."""
    other_keys = other.select(*key).distinct().withColumn(flag_col, lit(True))
    return null_safe_join(df, other_keys, key, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def filter_not_null_without_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive computed column is null, preventing predicate pushdown.

    Spark would push a plain filter down and duplicate the column's entire expression. It cannot
    push the filter below the explode.
    """
    return df.withColumn(column, explode(array(column))).filter(isnotnull(column))


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most `n`
    rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")


def first_per_new_key(
    df: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key that is not in `stored`.

    Stored keys are unioned with the input and always rank first. This takes one shuffle instead of
    the four needed to deduplicate and then join, and drops duplicates on both sides before it.
    """
    stored_keys = stored.selectExpr(*key, "true AS _stored")
    combined = df.unionByName(stored_keys, allowMissingColumns=True)
    deduplicated = first_per_key(combined, key, (desc("_stored"), *order))
    return deduplicated.filter("_stored IS NULL").drop("_stored")


def key_hash(key: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the key that, unlike a plain hash, is sensitive to null positions."""
    return expr(
        f"xxhash64({seed}, {', '.join(f'`{name}`, isnull(`{name}`)' for name in key)})"
    )
