"""Insert-only loads of the roster and the progress table.

Each load makes a single atomic change to its table and inserts only new keys. Loads are therefore
idempotent and can be rerun after a failure.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.operators.key_filter import probe_bloom_filter, build_bloom_filter
from rollbook.operators.loading import (
    ROW_ORDER,
    count_linkable_rows,
    fill_missing_student_ids,
    compute_load_counts,
    get_new_progress,
    get_new_students,
    get_roster_ids,
    with_new_ids,
)
from rollbook.schemas import PROGRESS_SCHEMA, PROGRESS_KEY, STUDENT_KEY
from rollbook.sinks.exports import export_all, report_counts, run_concurrently
from rollbook.sinks.folders import OutputFolder
from rollbook.sinks.tables import Table, month_partition, save_table
from rollbook.sources.batches import BatchFiles, with_batch_headers
from rollbook.workspace import materialize, materialize_to_parquet

# Columns of the legacy loader's files, in file order.
LEGACY_STUDENT_COLUMNS = (
    "first_name",
    "last_name",
    "dob_raw",
    "address",
    "tel",
    "source_file",
    "email",
    "enrollment_date_raw",
)
LEGACY_PROGRESS_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "subject",
    "wks_level",
    "wks_no",
    "progress_date",
)
# Files are loaded in arrival order.
ARRIVAL_ORDER = ("landed_at", "file_id")


class LoadPlan(NamedTuple):
    """A planned, uncommitted load. `links` holds the result of `count_linkable_rows`."""

    name: str
    added: DataFrame
    counts: dict[str, int]
    commit: Callable[[], None]
    links: DataFrame | None = None

    def run(self, output: str) -> DataFrame:
        """Commit the load, write the counts to `<name>.json`, and return the inserted rows."""
        self.commit()
        report_counts(self.added.sparkSession, output, self.name, self.counts)
        return self.added


def student_load(
    batch: DataFrame, added: DataFrame, write_fn: Callable[[DataFrame], None]
) -> LoadPlan:
    """Build a plan that passes a roster batch's `added` rows, if any, to `write_fn`."""
    counts = compute_load_counts(batch, added, STUDENT_KEY).first().asDict()
    return LoadPlan(
        "student_load",
        added,
        counts,
        lambda: write_fn(added) if counts["inserted"] else None,
    )


def progress_load(
    batch: DataFrame,
    added: DataFrame,
    unlinked: DataFrame,
    roster: DataFrame,
    write_fn: Callable[[DataFrame, DataFrame], None],
) -> LoadPlan:
    """Build a plan that passes a progress batch's `added` rows and roster links to `write_fn`."""
    counts, links = run_concurrently(
        batch.sparkSession,
        compute_load_counts(batch, added, PROGRESS_KEY).first,
        lambda: materialize_to_parquet(
            count_linkable_rows(unlinked, added, get_roster_ids(roster))
        ),
    )
    counts = {**counts.asDict(), "linked": count_links(links)}
    return LoadPlan(
        "progress_load", added, counts, lambda: write_fn(added, links), links
    )


def count_links(links: DataFrame) -> int:
    """Return the number of rows that receive a student id."""
    return links.groupBy().sum("count").first()[0] or 0


@dataclass(frozen=True)
class ParquetStore:
    """Roster and progress tables stored as Parquet."""

    students: Table
    progress: Table

    def roster(self) -> DataFrame:
        """Read the roster table."""
        return self.students.read()

    def progress_of(self, month: date) -> DataFrame:
        """Read the progress partition for the given month."""
        return self.progress.read([month_partition(month)])

    def snapshots(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by their backup names."""
        return {"students": self.students.read(), "progress": self.progress.read()}

    def plan_students(
        self, batch: DataFrame, order: Sequence[str] = ROW_ORDER
    ) -> LoadPlan:
        """Plan the load of a roster batch."""
        return plan_students(batch, self.students, order)

    def plan_progress(
        self, batch: DataFrame, order: Sequence[str] = ROW_ORDER
    ) -> LoadPlan:
        """Plan the load of a progress batch."""
        return plan_progress(batch, self.progress, self.roster(), order)


def select_new_progress(
    batch: DataFrame,
    progress: Table,
    order: Sequence[str] = ROW_ORDER,
    delivery: Sequence[str] = (),
) -> DataFrame:
    """Return the top-ranked batch row per new key, reading only the batch's month partitions."""
    existing_rows = progress.read(progress.count_by_month(batch))
    return materialize(get_new_progress(batch, existing_rows, order, delivery))


def append_students(students: Table, added: DataFrame) -> None:
    """Append rows to the roster, skipping the write if there are none."""
    if not added.isEmpty():
        students.write(added)


def add_and_link(progress: Table, added: DataFrame, links: DataFrame) -> None:
    """Insert rows and fill in missing student ids from `links` in one atomic write.

    Only unlinked rows in month partitions with a link are rewritten. No other files are opened.
    """
    months = progress.count_by_month(links.filter("NOT added"))
    if months or not added.isEmpty():
        rows = progress.read_unlinked(months).union(
            added.selectExpr(*PROGRESS_SCHEMA.names)
        )
        roster_ids = links.select(*STUDENT_KEY, "roster_id").distinct()
        progress.write(
            fill_missing_student_ids(rows, roster_ids),
            replacing=months,
            unlinked_only=True,
        )


def plan_students(
    batch: DataFrame, students: Table, order: Sequence[str] = ROW_ORDER
) -> LoadPlan:
    """Plan a load that inserts the batch's new students."""
    return student_load(
        batch, get_new_students(batch, students.read(), order), students.write
    )


def plan_progress(
    batch: DataFrame,
    progress: Table,
    roster: DataFrame,
    order: Sequence[str] = ROW_ORDER,
) -> LoadPlan:
    """Plan a load that inserts the batch's new keys and links all rows missing a student id."""
    added = select_new_progress(batch, progress, order)
    unlinked = progress.read_unlinked()
    return progress_load(
        batch, added, unlinked, roster, partial(add_and_link, progress)
    )


def stage_progress_files(batches: BatchFiles, output: str) -> DataFrame:
    """Write typed rows from valid files to `staged_progress` and export `refused_files`."""
    export_all(output, refused_files=batches.refusals)
    return save_table(
        batches.staged("progress").drop("landed_at"), f"{output}/staged_progress"
    )


def salvage_progress_files(batches: BatchFiles, output: str) -> DataFrame:
    """Split progress files into a loadable `progress` batch and a `quarantine` of raw records."""
    rows = materialize(batches.salvaged())
    invalid_rows = rows.filter("NOT usable").selectExpr(
        "file_id", "row_no", "to_json(fields) AS fields"
    )
    export_all(
        output,
        progress=with_batch_headers(
            rows.filter("usable").orderBy("file_id", "row_no"), "progress"
        ),
        quarantine=batches.files.select("file_id", "file_name").join(
            invalid_rows, "file_id"
        ),
        undecodable_files=batches.undecodable(),
    )
    return rows.drop("fields")


def bulk_append(
    student_rows: DataFrame, progress_rows: DataFrame, students: Table, progress: Table
) -> DataFrame:
    """Append without validation or linking, like the legacy loader, and return the added students.

    Adds the tel and source_file columns to the roster if they are missing. Unlike the other loads,
    this one is not idempotent: rerunning it inserts duplicates.
    """
    legacy_students = student_rows.select(*LEGACY_STUDENT_COLUMNS)
    added = with_new_ids(legacy_students, students.read(), order=())
    students.write(added)
    progress.write(progress_rows.select(*LEGACY_PROGRESS_COLUMNS))
    return added


def save_key_summary(progress: DataFrame, path: str) -> None:
    """Save a Bloom filter of the stored progress keys, overwriting any previous one."""
    save_table(build_bloom_filter(progress, PROGRESS_KEY), path)


def screen_batch(batch: DataFrame, path: str) -> DataFrame:
    """Flag batch rows whose keys may already exist, reading only the saved Bloom filter."""
    bloom_filter = batch.sparkSession.read.parquet(
        OutputFolder(batch.sparkSession, path).path
    )
    return probe_bloom_filter(batch, bloom_filter, PROGRESS_KEY)
