"""Parquet tables that support appends and monthly partition overwrites."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from rollbook.operators.key_filter import prefilter_by_batch_keys
from rollbook.operators.keys import anti_join, semi_join
from rollbook.schemas import PROGRESS_SCHEMA, STUDENTS_SCHEMA
from rollbook.sinks.folders import ALL_PATHS, OutputFolder

# Partition column in yyyyMM form (202512 for December 2025), or 0 for rows with a null date.
_MONTH_COLUMN = "month"
# Subpartition column: 0 for rows whose link column is still null, otherwise 1.
_HAS_LINK_COLUMN = "has_link"


class Table:
    """A Parquet table with a declared schema, partitioned by the month of `dated_by` if given.

    `seed` supplies optional initial rows, which are read in place and remain visible until their
    partition is overwritten. Folders written by other tools are also supported: missing columns
    are read as null, and the first write adds them and partitions the data. Rows with a null `link`
    column get their own subpartition within each month, so a backfill rewrites only those rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
        seed: DataFrame | None = None,
        link: str | None = None,
    ):
        self._spark = spark
        self._folder = OutputFolder(spark, path)
        self._schema = schema
        self._dated_by = dated_by
        self._month = (
            f"ifnull(year({dated_by}) * 100 + month({dated_by}), 0)"
            if dated_by
            else "0"
        )
        self._linked = f"int({link} IS NOT NULL)" if link else "1"
        self._partitions = (
            ([_MONTH_COLUMN, _HAS_LINK_COLUMN] if link else [_MONTH_COLUMN])
            if dated_by
            else []
        )
        self._seed = seed
        self._rows: DataFrame | None = None
        # Whether the files are known to match the declared columns and partition layout.
        self._in_shape = False

    def existing(self) -> "Table":
        """Return this table, raising if it is missing so a mistyped path is not read as empty."""
        if not self._folder.is_published():
            raise FileNotFoundError(f"There is no table at {self._folder.path}.")
        return self

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given months using partition pruning."""
        df = self._current()
        return (
            df if months is None else df.filter(_build_month_predicate(months))
        ).drop(_MONTH_COLUMN, _HAS_LINK_COLUMN)

    def read_except(self, months: Collection[int]) -> DataFrame:
        """Read all rows outside the given months."""
        return (
            self._current()
            .filter(f"NOT {_build_month_predicate(months)}")
            .drop(_MONTH_COLUMN, _HAS_LINK_COLUMN)
        )

    def read_unlinked(self, months: Collection[int] | None = None) -> DataFrame:
        """Read rows with a null link, optionally filtered by month. Linked partitions are pruned."""
        df = self._current().filter(f"{_HAS_LINK_COLUMN} = 0")
        return (
            df if months is None else df.filter(_build_month_predicate(months))
        ).drop(_MONTH_COLUMN, _HAS_LINK_COLUMN)

    def count_by_month(self, df: DataFrame, weight_expr: str = "1") -> dict[int, int]:
        """Sum `weight_expr` over `df` per month partition. Counts rows by default."""
        month_col = expr(self._month).alias(_MONTH_COLUMN)
        return dict(df.groupBy(month_col).agg(expr(f"sum({weight_expr})")).collect())

    def in_months(self, df: DataFrame, months: Collection[int]) -> DataFrame:
        """Filter `df` to the rows that belong to the given month partitions."""
        return df.filter(_build_month_predicate(months, self._month))

    def write(
        self,
        df: DataFrame,
        replacing: Collection[int] = (),
        unlinked_only: bool = False,
    ) -> None:
        """Atomically clear the months in `replacing`, or just their unlinked rows, and append `df`."""
        overwrite_predicate = _build_month_predicate(replacing) + (
            f" AND {_HAS_LINK_COLUMN} = 0" if unlinked_only else ""
        )
        new_df = self._conform(df)
        retained_df = self._current().filter(f"NOT ({overwrite_predicate})")
        if self._in_shape and (self._dated_by or not replacing):
            subpartition = f"/{_HAS_LINK_COLUMN}=0" if unlinked_only else ""
            self._publish(
                new_df,
                [f"{_MONTH_COLUMN}={month}{subpartition}" for month in replacing],
            )
        else:
            self._publish(new_df.union(self._conform(retained_df)))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table with `df`."""
        self._publish(self._conform(df))

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, key_columns: Sequence[str]
    ) -> set[int]:
        """Atomically delete rows matching `keys_df` and insert `df`. Return the affected months."""
        df = df.selectExpr(*self._schema.names)
        matched_df = semi_join(
            prefilter_by_batch_keys(self.read(), keys_df, key_columns),
            keys_df,
            key_columns,
        )
        months = set(self.count_by_month(matched_df.union(df)))
        if months:
            self.write(
                anti_join(self.read(months), keys_df, key_columns).union(df),
                replacing=months,
            )
        return months

    def refresh(self) -> None:
        """Invalidate the cached file listing when another job may have modified the table."""
        self._folder = OutputFolder(self._spark, self._folder.path)
        self._rows = None

    def _current(self) -> DataFrame:
        if self._rows is None:
            self._rows = self._with_seed(self._open())
        return self._rows

    def _with_seed(self, df: DataFrame) -> DataFrame:
        if self._seed is None or ALL_PATHS in (
            overwritten_paths := self._folder.emptied()
        ):
            return df
        month_path = concat(lit(f"{_MONTH_COLUMN}="), _MONTH_COLUMN)
        subpartition_path = concat(
            month_path, lit(f"/{_HAS_LINK_COLUMN}="), _HAS_LINK_COLUMN
        )
        is_retained = ~month_path.isin(*overwritten_paths) & ~subpartition_path.isin(
            *overwritten_paths
        )
        return df.union(self._conform(self._seed).filter(is_retained))

    def _stored(self) -> DataFrame:
        schema = StructType(list(self._schema.fields))
        for name in self._partitions:
            schema.add(name, "integer")
        df = self._spark.read.schema(schema).parquet(self._folder.path)
        return df.withColumns(
            {
                name: self._place()[name]
                for name in (_MONTH_COLUMN, _HAS_LINK_COLUMN)
                if name not in schema.names
            }
        )

    def _place(self) -> dict[str, Column]:
        return {_MONTH_COLUMN: expr(self._month), _HAS_LINK_COLUMN: expr(self._linked)}

    def _open(self) -> DataFrame:
        if not self._folder.names():
            self._in_shape = True
            return self._conform(self._spark.range(1).limit(0))
        if self._in_shape:
            return self._stored()
        stored_df = self._spark.read.parquet(self._folder.path)
        expected_columns = {*self._schema.names, *self._partitions}
        if extra_columns := sorted(set(stored_df.columns) - expected_columns):
            raise ValueError(
                f"A rewrite of {self._folder.path} would lose the columns {extra_columns}."
            )
        self._in_shape = set(stored_df.columns) == expected_columns
        return (
            self._stored()
            if self._in_shape and self._dated_by
            else self._conform(stored_df)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = df.columns
        cast_exprs = (
            f"CAST({field.name if field.name in input_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._schema
        )
        return df.selectExpr(*cast_exprs).withColumns(self._place())

    def _publish(self, df: DataFrame, replacing: Sequence[str] = (ALL_PATHS,)) -> None:
        df = df.select(*self._schema.names, *self._partitions)
        if self._partitions:
            # Unlike repartition, rebalance splits skewed months across tasks.
            writer = df.hint("rebalance", _MONTH_COLUMN).write.partitionBy(
                *self._partitions
            )
        else:
            writer = df.write
        self._folder.publish(writer.parquet, replacing)
        self._rows, self._in_shape = None, True


def month_partition(day: date) -> int:
    """Return the yyyyMM partition value for a date."""
    return day.year * 100 + day.month


def _build_month_predicate(
    months: Collection[int], month_expr: str = _MONTH_COLUMN
) -> str:
    return (
        f"{month_expr} IN ({', '.join(map(str, sorted(months)))})"
        if months
        else "false"
    )


def students_table(
    spark: SparkSession, path: str, seed: DataFrame | None = None
) -> Table:
    """Open the student roster table."""
    return Table(spark, path, STUDENTS_SCHEMA, seed=seed)


def progress_table(
    spark: SparkSession, path: str, seed: DataFrame | None = None
) -> Table:
    """Open the progress table, partitioned by month and by whether `student_id` is set."""
    return Table(spark, path, PROGRESS_SCHEMA, "progress_date", seed, link="student_id")


def save_table(df: DataFrame, path: str, dated_by: str | None = None) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored rows."""
    table = Table(df.sparkSession, path, df.schema, dated_by)
    table.replace(df)
    return table.read()
