"""Load multiple batch files in one pass, with the same result as loading them sequentially.

Each key is inserted by the first file that contains it. Each loaded progress file is linked against
the roster as of its arrival, so students who arrive after the last one are not linked. Rejected
files do not trigger linking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from rollbook.jobs.loads import (
    ARRIVAL_ORDER,
    ParquetStore,
    add_and_link,
    append_students,
    select_new_progress,
)
from rollbook.operators.keys import null_safe_join
from rollbook.operators.loading import (
    count_linkable_rows,
    compute_load_counts,
    get_new_students,
    get_roster_ids,
)
from rollbook.operators.ordering import with_suffix_min
from rollbook.schemas import PROGRESS_KEY, STUDENT_KEY
from rollbook.sinks.exports import export_all, run_concurrently
from rollbook.sinks.folders import OutputFolder
from rollbook.sources.batches import BatchFiles
from rollbook.workspace import materialize, materialize_to_parquet


class FileLoadPlan:
    """A planned load of multiple files. `account` holds each file's status and row counts."""

    def __init__(self, batches: BatchFiles, store: ParquetStore, output: str):
        spark = batches.files.sparkSession
        self._store = store
        staged_students = batches.staged("students")
        staged_progress = batches.staged("progress")
        files, self._students, self._progress = run_concurrently(
            spark,
            lambda: _with_linking_file(batches),
            lambda: get_new_students(
                staged_students, store.roster(), (*ARRIVAL_ORDER, "row_no")
            ),
            lambda: select_new_progress(
                staged_progress, store.progress, ["row_no"], ARRIVAL_ORDER
            ),
        )
        linking_files = files.select("file_id", "linked_by").filter(
            "linked_by IS NOT NULL"
        )
        roster_ids = self._linking_ids(linking_files, OutputFolder(spark, output))
        unlinked = store.progress.read_unlinked()
        self._links = materialize_to_parquet(
            count_linkable_rows(unlinked, self._progress, roster_ids, per=ARRIVAL_ORDER)
        )

        # Attribute each link to the first progress file by which both the row and its student exist.
        source_file = when(col("added"), struct(*ARRIVAL_ORDER))
        links_by_file = self._links.groupBy(
            greatest(source_file, "linked_by")["file_id"].alias("file_id")
        )
        counts = compute_load_counts(
            staged_students, self._students, STUDENT_KEY, ["file_id"]
        ).union(
            compute_load_counts(
                staged_progress, self._progress, PROGRESS_KEY, ["file_id"]
            )
        )
        self.account = materialize(
            files.drop("linked_by")
            .join(counts, "file_id", "left")
            .join(links_by_file.agg(F.sum("count").alias("linked")), "file_id", "left")
            .fillna(0)
        )

    def commit(self) -> None:
        """Write the planned changes to the roster and progress tables."""
        append_students(self._store.students, self._students)
        add_and_link(self._store.progress, self._progress, self._links)

    def _linking_ids(self, linking_files: DataFrame, output: OutputFolder) -> DataFrame:
        """Return each linkable student's roster_id and the first progress file that can link to it."""
        student_columns = ("student_id", *STUDENT_KEY)
        first_linking_file = (
            linking_files.agg(F.min("linked_by")).scalar().alias("linked_by")
        )
        new_students = null_safe_join(
            self._students, linking_files, ["file_id"]
        ).select(*student_columns, "linked_by")
        roster = (
            self._store.roster()
            .select(*student_columns, first_linking_file)
            .union(new_students)
        )
        roster = roster.filter("linked_by IS NOT NULL")
        # On a rerun, students who arrived after the last progress file are already stored but must
        # still be excluded.
        (files_hash,), (max_student_id,) = run_concurrently(
            linking_files.sparkSession,
            linking_files.agg(F.hex(bit_xor(xxhash64("file_id", "linked_by")))).first,
            roster.agg(F.max("student_id")).first,
        )
        max_student_id = output.remember(f"_rosters/{files_hash}.json", max_student_id)
        linkable_students = roster.filter(col("student_id") <= lit(max_student_id))
        return get_roster_ids(linkable_students, F.min("linked_by").alias("linked_by"))


def _with_linking_file(batches: BatchFiles) -> DataFrame:
    """Return each file's status and `linked_by`, the first loaded progress file at or after it."""
    is_loaded_progress = expr("kind = 'progress' AND reason IS NULL")
    rejected_files = batches.refusals.select("file_id", "reason")
    files = batches.files.join(rejected_files, "file_id", "left").select(
        *ARRIVAL_ORDER,
        "file_name",
        "kind",
        expr("if(reason IS NULL, 'loaded', 'refused') AS status"),
        when(is_loaded_progress, struct(*ARRIVAL_ORDER)).alias("linked_by"),
    )
    return materialize(
        with_suffix_min(files, ARRIVAL_ORDER, "linked_by").drop("landed_at")
    )


def load_batch_files(
    batches: BatchFiles, store: ParquetStore, output: str
) -> DataFrame:
    """Load the files, export `file_counts` and `refused_files`, and return the file counts."""
    plan = FileLoadPlan(batches, store, output)
    run_concurrently(
        plan.account.sparkSession,
        plan.commit,
        lambda: export_all(
            output, file_counts=plan.account, refused_files=batches.refusals
        ),
    )
    return plan.account
