"""Jobs that update stored rows. Each rewrites only changed month partitions and is safe to rerun."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.jobs.loads import add_and_link, count_links
from rollbook.operators import repairs
from rollbook.operators.loading import count_linkable_rows
from rollbook.sinks.exports import report_counts
from rollbook.sinks.tables import Table
from rollbook.workspace import materialize, materialize_to_parquet


def _overwrite_changed_months(
    progress: Table, full_partitions: DataFrame, change_condition: str
) -> int:
    """Overwrite month partitions with rows matching the condition and return the matching row count."""
    changes_by_month = progress.count_by_month(full_partitions.filter(change_condition))
    if changes_by_month:
        progress.write(
            progress.in_months(full_partitions, changes_by_month),
            replacing=changes_by_month,
        )
    return sum(changes_by_month.values())


def preview_patch(patch: DataFrame, progress: Table) -> DataFrame:
    """Count the changes a worksheet number patch would make, reading only its month partitions."""
    return repairs.preview_patch(progress.read(progress.count_by_month(patch)), patch)


def apply_patch(patch: DataFrame, progress: Table, output: str) -> DataFrame:
    """Patch worksheet numbers, report `patch` counts, and return the table with a `patched` flag."""
    months = progress.count_by_month(patch)
    patched = materialize_to_parquet(
        repairs.apply_worksheet_patch(progress.read(months), patch)
    )
    updated_count = _overwrite_changed_months(progress, patched, "patched")
    report_counts(patch.sparkSession, output, "patch", {"updated": updated_count})
    return patched.unionByName(
        progress.read_except(months).withColumn("patched", lit(False))
    )


def merge_batch(batch: DataFrame, progress: Table, output: str) -> DataFrame:
    """Upsert a batch into the progress table and return the table with each row's `outcome`."""
    months = progress.count_by_month(batch)
    merged = materialize(repairs.upsert_batch(progress.read(months), batch))
    upserted_count = _overwrite_changed_months(progress, merged, "outcome != 'kept'")
    report_counts(
        batch.sparkSession, output, "merge", {"inserted_or_updated": upserted_count}
    )
    return merged.unionByName(
        progress.read_except(months).withColumn("outcome", lit("kept"))
    )


def backfill_dates(keys: DataFrame, students: Table, output: str) -> DataFrame:
    """Reparse the given students' dates and return the roster with their rows flagged `targeted`."""
    roster = materialize(repairs.backfill_dates(students.read(), keys))
    targeted_count = roster.filter("targeted").count()
    if targeted_count:
        students.replace(roster)
    report_counts(keys.sparkSession, output, "backfill", {"targeted": targeted_count})
    return roster


def relink(progress: Table, roster: DataFrame, output: str) -> DataFrame:
    """Fill missing student ids, ignoring email case and padding, and return the match results."""
    unlinked = progress.read_unlinked()
    empty_df = progress.read(months=())
    matches = materialize(repairs.find_missing_links(unlinked, roster))
    roster_ids = matches.filter("student_id IS NOT NULL").selectExpr(
        "full_name", "email", "student_id AS roster_id"
    )
    links = materialize(count_linkable_rows(unlinked, empty_df, roster_ids))
    add_and_link(progress, empty_df, links)
    report_counts(roster.sparkSession, output, "relink", {"linked": count_links(links)})
    return matches


def compact(progress: Table, level_codes: DataFrame) -> DataFrame:
    """Deduplicate the table to one repaired row per key and return the rows with a `copies` count."""
    compacted = materialize(repairs.compact(progress.read(), level_codes))
    progress.replace(compacted)
    return compacted


def merge_duplicate_students(
    students: Table, progress: Table, output: str
) -> DataFrame:
    """Merge duplicate roster rows, remap their progress rows, and return the survivor mapping.

    Progress is remapped before duplicates are deleted, so a failure in between leaves no dangling ids.
    """
    duplicates = materialize(
        repairs.find_duplicate_students(students.read(), progress.read())
    )
    progress_counts = progress.read().groupBy("student_id", "progress_date").count()
    remapped_by_month = progress.count_by_month(
        repairs.remap_student_ids(progress_counts, duplicates).filter("moved"), "count"
    )
    if remapped_by_month:
        progress.write(
            repairs.remap_student_ids(progress.read(remapped_by_month), duplicates),
            replacing=remapped_by_month,
        )
    merged_students = duplicates.filter("student_id != survivor_id")
    counts = {
        "merged_students": merged_students.count(),
        "moved_rows": sum(remapped_by_month.values()),
    }
    if counts["merged_students"]:
        students.replace(
            students.read().join(merged_students, "student_id", "left_anti")
        )
    report_counts(duplicates.sparkSession, output, "student_merge", counts)
    return duplicates
