"""Commands that maintain the archive of cleaned reports.

Pass the centers' `csv_folders`, `workbook_folders` or both. A file's center defaults to its folder
name and can be overridden with the `centers` mapping.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import archiving
from rollbook.sinks.archive import ReportArchive
from rollbook.sources.control import read_corrections, read_level_codes, read_name_fixes
from rollbook.sources.folders import (
    Centers,
    InvalidInputError,
    csv_files,
    workbook_files,
)

Folders = list[str] | None


def _read_sources(
    spark: SparkSession, csv: Folders, xlsx: Folders, centers: Centers
) -> list[DataFrame]:
    if not csv and not xlsx:
        raise InvalidInputError(
            "Give folders of CSV reports, of workbooks, or of both."
        )
    readers = ((csv_files, csv), (workbook_files, xlsx))
    return [read(spark, folders, centers) for read, folders in readers if folders]


def archive_new_reports(
    spark: SparkSession,
    archive: str,
    output: str,
    csv_folders: Folders = None,
    workbook_folders: Folders = None,
    centers: Centers = None,
) -> None:
    """Clean new reports and append them to the archive, creating it if needed."""
    sources = _read_sources(spark, csv_folders, workbook_folders, centers)
    archiving.archive_reports(sources, ReportArchive(spark, archive), output)


def archive_correction_cycle(
    spark: SparkSession,
    archive: str,
    log: str,
    level_codes: str,
    output: str,
    csv_folders: Folders = None,
    workbook_folders: Folders = None,
    name_fixes: str | None = None,
    center: str | None = None,
    centers: Centers = None,
    dry_run: bool = False,
) -> dict[str, DataFrame]:
    """Archive new reports, apply and deactivate corrections, and rebuild progress and the roster."""
    return archiving.run_history_cycle(
        _read_sources(spark, csv_folders, workbook_folders, centers),
        read_corrections(spark, log, center),
        read_name_fixes(spark, name_fixes),
        read_level_codes(spark, level_codes),
        ReportArchive(spark, archive),
        output,
        dry_run,
    ).audits
