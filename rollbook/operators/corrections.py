"""Matching the centers' logs of level corrections to report rows.

An entry names a file of its center, a subject and a student, by full name or by one word of it.
Entries that name the same things share a `target`. They are aggregated per target before the join,
so many entries for many copies of a line never multiply unless the trail itself is asked for.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from rollbook.functions.file_names import file_key
from rollbook.functions.text import (
    ColumnLike,
    normalize,
    null_to_empty,
    subject_initial,
)
from rollbook.operators.key_filter import prefilter_by_batch_keys
from rollbook.operators.keys import (
    anti_join,
    flag_key_exists,
    null_safe_join,
    semi_join,
)
from rollbook.operators.ordering import with_lag
from rollbook.schemas import REPORT_KEY
from rollbook.workspace import materialize_to_parquet

ACTIVE, RETIRED = "Active", "Archive"
FILE_JOIN_KEY = ("center", "file_key")

# No task sorts more entries of one row than this.
_SEQS_PER_BLOCK = 50_000


def filter_by_active_flag(log: DataFrame, value: str = ACTIVE) -> DataFrame:
    """The entries whose active_flag has the value, whatever its case and padding."""
    return log.filter(normalize("active_flag") == normalize(lit(value)))


def with_file_key(rows: DataFrame) -> DataFrame:
    """Add the key under which corrections address file_name."""
    return rows.withColumn("file_key", file_key("file_name"))


def addressed(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """The report rows or files that some entry addresses, with their file_key."""
    named = with_file_key(entries).select(*FILE_JOIN_KEY).dropna().distinct()
    return null_safe_join(with_file_key(rows), named, FILE_JOIN_KEY)


def name_variants(first_name: ColumnLike, last_name: ColumnLike) -> Column:
    """The names under which an entry finds a student: both together, or a one-word name alone."""
    names = normalize(first_name), normalize(last_name)
    both = trim(concat_ws(" ", *names))
    return array(
        both, *(when(name.contains(" "), both).otherwise(name) for name in names)
    )


def levels_differ(before: ColumnLike, after: ColumnLike) -> Column:
    """Compare levels as a CSV file holds them: exactly, but with null and empty alike."""
    return null_to_empty(before) != null_to_empty(after)


def get_report_names(rows: DataFrame) -> DataFrame:
    """The center, file_name and file_key of each report among report rows or files."""
    # Left lazy, this would be fused with a later aggregate and the key worked out for every row.
    return with_file_key(materialize_to_parquet(rows.select(*REPORT_KEY).distinct()))


def get_known_files(names: DataFrame) -> DataFrame:
    """The address of each of the `report_names`, with its name as report_file.

    If several names have one key, the lowest stands for them.
    """
    return names.groupBy(*FILE_JOIN_KEY).agg(F.min("file_name").alias("report_file"))


def filter_targeted_rows(
    report_rows: DataFrame, names: DataFrame, entries: DataFrame
) -> DataFrame:
    """Like `addressed`, by way of the rows' `report_names`: the others are dropped at the scan."""
    reports = materialize_to_parquet(addressed(names, entries))
    return null_safe_join(
        prefilter_by_batch_keys(report_rows, reports, REPORT_KEY), reports, REPORT_KEY
    )


def missing_files(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Each entry that names no file, and a count for each file that is not `known`."""
    keyed = with_file_key(entries)
    blank = keyed.filter("file_key IS NULL").selectExpr(
        "center", "'(blank)' AS file_key", "seq", "student_name", "1L AS corrections"
    )
    named = keyed.filter("file_key IS NOT NULL").groupBy(*FILE_JOIN_KEY)
    unknown = anti_join(
        named.agg(count("*").alias("corrections")), known, FILE_JOIN_KEY
    )
    return blank.unionByName(unknown, allowMissingColumns=True)


def route_entries(entries: DataFrame, known: DataFrame) -> DataFrame:
    """The entries whose file is `known`, with its real name as report_file."""
    return null_safe_join(
        with_file_key(entries).filter("file_key IS NOT NULL"), known, FILE_JOIN_KEY
    )


def _with_target(entries: DataFrame) -> DataFrame:
    target = struct(
        "center",
        file_key("file_name").alias("file_key"),
        normalize("student_name").alias("name"),
        subject_initial("subject").alias("initial"),
    )
    return entries.withColumn("target", target)


def _with_previous_entry(steps: DataFrame, key: str, value: str) -> DataFrame:
    return with_lag(
        steps, [key], ["seq"], value, block=expr(f"seq div {_SEQS_PER_BLOCK}")
    )


class Matches:
    """Which entries match which rows. It is computed once and feeds the result and every audit.

    `rows` has row_id, center, file_name, file_key, declared_subject, wks_level and `names`, the
    array of normalized names that find the row.
    """

    def __init__(self, entries: DataFrame, rows: DataFrame):
        self._entries = _with_target(entries)
        targets = self._entries.groupBy("target").agg(
            expr("max(struct(seq, change_to)) AS latest"), count("*").alias("entries")
        )
        findable = rows.select(
            "row_id",
            "file_name",
            *FILE_JOIN_KEY,
            expr("wks_level AS old_level"),
            "declared_subject",
            explode(array_distinct("names")).alias("name"),
        )
        same_subject = col("initial").isin("", subject_initial("declared_subject"))
        self._hits = materialize_to_parquet(
            null_safe_join(
                findable, targets.select("*", "target.*"), (*FILE_JOIN_KEY, "name")
            )
            .filter(same_subject)
            .select(
                "row_id",
                "center",
                "file_name",
                "old_level",
                "target",
                "latest",
                "entries",
            )
        )

    @classmethod
    def in_archive(cls, entries: DataFrame, report_rows: DataFrame) -> "Matches":
        """Match entries to archived report rows."""
        names = get_report_names(report_rows)
        return cls.in_reports(
            entries, filter_targeted_rows(report_rows, names, entries)
        )

    @classmethod
    def in_reports(cls, entries: DataFrame, rows: DataFrame) -> "Matches":
        """Match entries to the `addressed_rows`."""
        return cls(
            entries, rows.withColumn("names", name_variants("first_name", "last_name"))
        )

    @cached_property
    def winners(self) -> DataFrame:
        """One row per matched row, with the level and the seq of its last matching entry."""
        return materialize_to_parquet(
            self._hits.groupBy("row_id", "center", "file_name", "old_level")
            .agg(
                expr("max(latest).change_to AS new_level"),
                expr("max(latest).seq AS applied_seq"),
                expr("sum(entries) AS corrections"),
            )
            .withColumn("changed", levels_differ("old_level", "new_level"))
        )

    def retire_in(self, log: DataFrame) -> DataFrame:
        """The log, in which the entries that match a row are flagged `RETIRED`."""
        applied = semi_join(self._entries, self._hits, ["target"])
        flag = when(col("applied"), RETIRED).otherwise(col("active_flag"))
        flagged_log = flag_key_exists(log, applied, ["seq"], "applied")
        return flagged_log.withColumn("active_flag", flag).drop("applied")

    def apply_to(self, report_rows: DataFrame) -> DataFrame:
        """All rows with their corrected wks_level, their old_level and the applied_seq."""
        winners = self.winners.select("row_id", "new_level", "applied_seq")
        return (
            report_rows.join(winners, "row_id", "left")
            .withColumnRenamed("wks_level", "old_level")
            .withColumn(
                "wks_level", expr("if(applied_seq IS NULL, old_level, new_level)")
            )
            .drop("new_level")
        )

    def trail(self) -> DataFrame:
        """Every step that a row's level takes when the entries are applied in order."""
        # A row has at most two targets for each of its names, so this window is tiny.
        final_seq = F.max("latest.seq").over(Window.partitionBy("row_id"))
        hits = self._hits.select(
            "row_id", "old_level", "target", final_seq.alias("final_seq")
        )
        steps = null_safe_join(
            hits, self._entries.select("target", "seq", "change_to"), ["target"]
        )
        before = expr("if(previous IS NULL, old_level, previous.change_to)")
        return _with_previous_entry(steps, "row_id", "change_to").select(
            "row_id",
            "seq",
            before.alias("level_before"),
            expr("change_to AS level_after"),
            levels_differ(before, "change_to").alias("changed"),
            expr("seq = final_seq AS is_final"),
        )

    def without_match(self, among: DataFrame | None = None) -> DataFrame:
        """The entries that match no row, for whatever reason; all or only those `among` some."""
        entries = self._entries if among is None else _with_target(among)
        return anti_join(entries, self._hits, ["target"]).drop("target")

    def unmatched(self, known: DataFrame) -> DataFrame:
        """The entries whose file is `known` but holds no matching student."""
        return route_entries(self.without_match(), known).select(
            "seq", "center", "report_file", "student_name", "subject"
        )

    def ambiguous(self) -> DataFrame:
        """The entries that match, and so change, more than one row."""
        several = (
            self._hits.groupBy("target")
            .agg(
                F.min("file_name").alias("report_file"),
                count("*").alias("matched_rows"),
            )
            .filter("matched_rows > 1")
        )
        return null_safe_join(self._entries, several, ["target"]).select(
            "seq", "center", "report_file", "student_name", "subject", "matched_rows"
        )

    def audit(self, log: DataFrame) -> DataFrame:
        """Entries, changed values and changed files for each center of the log, in both run modes.

        When applied, an entry is compared with the level that earlier ones left. A dry run changes
        nothing, so it compares every entry with the original level.
        """
        entries = self._entries.groupBy("center").agg(count("*").alias("entries"))
        return (
            log.select("center")
            .distinct()
            .join(entries, "center", "left")
            .join(self._changes_per_center(), "center", "left")
            .fillna(0)
            .selectExpr(
                "center",
                "stack(2, 'apply', entries, applied, files, 'dry_run', entries, previewed, 0L)"
                " AS (run_mode, corrections, updated_rows, files_changed)",
            )
        )

    def _changes_per_center(self) -> DataFrame:
        # Rows that match the same targets see the same entries, so each such run is replayed once.
        # A run has six targets at most: three names, each with and without a subject.
        alike = (
            self._hits.withColumn("level", null_to_empty("old_level"))
            .groupBy("row_id", "center", "file_name", "level")
            .agg(sort_array(collect_list("target")).alias("run"))
            .groupBy("center", "file_name", "level", "run")
            .count()
        )
        steps = null_safe_join(
            alike.select("run").distinct().withColumn("target", explode("run")),
            self._entries.select(
                "target", "seq", null_to_empty("change_to").alias("level")
            ),
            ["target"],
        )
        runs = (
            _with_previous_entry(steps, "run", "level")
            .groupBy("run")
            .agg(
                expr("count(*) AS steps"),
                expr("min_by(level, seq) AS first_level"),
                expr("count_if(level != previous.level) AS later_changes"),
            )
        )
        agreeing = steps.groupBy("run", "level").agg(count("*").alias("agreeing"))
        return (
            null_safe_join(
                null_safe_join(alike, runs, ["run"]), agreeing, ("run", "level"), "left"
            )
            .withColumn("changes", expr("later_changes + int(first_level != level)"))
            .groupBy("center")
            .agg(
                expr("sum(count * changes) AS applied"),
                expr("sum(count * (steps - coalesce(agreeing, 0))) AS previewed"),
                expr("count(DISTINCT if(changes > 0, file_name, NULL)) AS files"),
            )
        )
