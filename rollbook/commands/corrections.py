"""Commands that apply a CSV log of level corrections.

The log requires the columns Subject, Name, Change to and File name. Center is required unless
`center` is provided, and the flag column is required unless `all_entries` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.corrections import correct_archive, correct_files
from rollbook.operators.corrections import ACTIVE
from rollbook.operators.headers import LEVEL_HEADER
from rollbook.sinks.archive import ReportArchive
from rollbook.sources.control import FLAG_HEADER, read_corrections
from rollbook.sources.folders import Centers, csv_files


def correct_levels(
    spark: SparkSession,
    log: str,
    archive: str,
    output: str,
    center: str | None = None,
    all_entries: bool = False,
    flag_column: str = FLAG_HEADER,
    flag_value: str = ACTIVE,
    dry_run: bool = False,
) -> dict[str, DataFrame]:
    """Write level corrections to the archive, updating only the reports that change."""
    corrections_df = read_corrections(
        spark, log, center, None if all_entries else flag_column
    )
    report_archive = ReportArchive(spark, archive).existing()
    active_flag = None if all_entries else flag_value
    return correct_archive(
        corrections_df, report_archive, output, active_flag, dry_run
    ).audits


def correct_report_files(
    spark: SparkSession,
    log: str,
    folders: list[str],
    output: str,
    center: str | None = None,
    all_entries: bool = False,
    flag_column: str = FLAG_HEADER,
    flag_value: str = ACTIVE,
    dry_run: bool = False,
    level_header: str = LEVEL_HEADER,
    centers: Centers = None,
) -> dict[str, DataFrame]:
    """Correct levels in CSV reports in place. The center is the folder name or its `centers` alias."""
    corrections_df = read_corrections(
        spark, log, center, None if all_entries else flag_column
    )
    files_df = csv_files(spark, folders, centers)
    active_flag = None if all_entries else flag_value
    return correct_files(
        corrections_df, files_df, output, active_flag, dry_run, level_header
    ).audits
