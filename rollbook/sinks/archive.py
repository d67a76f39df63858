"""The archive of cleaned report rows. All jobs access it through `ReportArchive`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keys import anti_join, semi_join
from rollbook.schemas import REPORT_KEY, REPORT_ROWS_SCHEMA
from rollbook.sinks.folders import OutputFolder
from rollbook.workspace import materialize_to_parquet


class ReportArchive:
    """A Parquet archive of report rows as received, plus revisions that supersede them on read.

    A revision stores full copies of only the reports that changed, so the cost of a correction
    scales with those reports rather than the archive, and the centers' original submissions are
    preserved. Rows in `external_df` are also treated as received, wherever they are stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, external_df: DataFrame | None = None
    ):
        self._spark, self._beside = spark, external_df
        self._received = OutputFolder(spark, path)
        self._revisions = OutputFolder(spark, f"{path}/_revised/reports")

    def existing(self) -> "ReportArchive":
        """Return this archive, raising if it is missing so a mistyped path is not read as empty."""
        if not self._received.is_published():
            raise FileNotFoundError(f"There is no archive at {self._received.path}.")
        return self

    def including(self, reports_df: DataFrame) -> "ReportArchive":
        """Return a view of the archive with additional reports, for dry runs."""
        external_df = (
            reports_df if self._beside is None else self._beside.unionByName(reports_df)
        )
        return ReportArchive(self._spark, self._received.path, external_df)

    def received(self) -> DataFrame:
        """Return all reports as received. Revisions never change a row's report key or row_id."""
        dfs = (
            []
            if self._beside is None
            else [self._beside.select(*REPORT_ROWS_SCHEMA.names)]
        )
        if self._received.names():
            dfs.append(
                self._spark.read.schema(REPORT_ROWS_SCHEMA).parquet(self._received.path)
            )
        return reduce(
            DataFrame.union,
            dfs or [self._spark.createDataFrame([], REPORT_ROWS_SCHEMA)],
        )

    def read(self) -> DataFrame:
        """Return the latest version of each report."""
        if not self._revisions.names():
            return self.received()
        revisions_df = self._spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
            self._revisions.path
        )
        max_revision = F.max("revision").alias("revision")
        latest_keys_df = materialize_to_parquet(
            revisions_df.groupBy(*REPORT_KEY).agg(max_revision)
        )
        current_df = semi_join(
            revisions_df, latest_keys_df, (*REPORT_KEY, "revision")
        ).drop("revision")
        return anti_join(self.received(), latest_keys_df, REPORT_KEY).unionByName(
            current_df
        )

    def append(self, reports_df: DataFrame) -> None:
        """Atomically append new reports."""
        self._received.publish(
            reports_df.select(*REPORT_ROWS_SCHEMA.names).write.parquet
        )

    def revise(self, reports_df: DataFrame) -> None:
        """Atomically write a revision that supersedes earlier versions of the given reports."""
        revision_dir = f"revision={len(self._revisions.names()) + 1}"
        revision_df = reports_df.select(*REPORT_ROWS_SCHEMA.names)
        self._revisions.publish(
            lambda path: revision_df.write.parquet(f"{path}/{revision_dir}")
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive at `path`, including all corrections applied to it."""
    return ReportArchive(spark, path).existing().read()
