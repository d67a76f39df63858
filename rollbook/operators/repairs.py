"""Repair operations for the stored roster and progress tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rollbook.functions.dates import parse_date
from rollbook.functions.text import (
    normalize_code,
    normalize_email,
    full_name,
    normalize,
    strip,
)
from rollbook.operators.key_filter import prefilter_by_batch_keys, split_by_batch_keys
from rollbook.operators.keys import anti_join, flag_key_exists, null_safe_join
from rollbook.operators.loading import (
    deduplicate_progress_batch,
    get_new_progress,
    get_roster_ids,
)
from rollbook.schemas import (
    PERSON_KEY,
    PROGRESS_SCHEMA,
    PROGRESS_KEY,
    RAW_DATE_COLUMNS,
    STUDENT_KEY,
)

# Tie-breaker columns, sorted ascending, for stored rows with the same key and equal progress.
_TIE_BREAK = ("student_id", "notes", "wks_level", "first_name", "last_name")


def _overwrite_worksheet_numbers(progress: DataFrame, updates: DataFrame) -> DataFrame:
    # Wrap the value in a struct to distinguish an update to null from an unmatched row.
    wrapped_updates = updates.select(*PROGRESS_KEY, struct("wks_no").alias("patch"))
    return (
        null_safe_join(progress, wrapped_updates, PROGRESS_KEY, "left")
        .withColumn(
            "patched", F.expr("patch IS NOT NULL AND NOT patch.wks_no <=> wks_no")
        )
        .withColumn("wks_no", F.expr("if(patched, patch.wks_no, wks_no)"))
        .drop("patch")
    )


def apply_worksheet_patch(progress: DataFrame, patch: DataFrame) -> DataFrame:
    """Update wks_no from the latest patch row per key, flagging changed rows as `patched`.

    Rows whose key is definitely not in the patch bypass the join.
    """
    latest_updates = patch.groupBy(*PROGRESS_KEY).agg(
        max_by("wks_no", "row_id").alias("wks_no")
    )
    candidates, non_candidates = split_by_batch_keys(progress, patch, PROGRESS_KEY)
    unchanged = non_candidates.withColumn("patched", lit(False))
    return _overwrite_worksheet_numbers(candidates, latest_updates).unionByName(
        unchanged
    )


def preview_patch(progress: DataFrame, patch: DataFrame) -> DataFrame:
    """Count the same-key (stored, patch) pairs that differ and the rows a patch would update.

    Pairs are never materialized: differing pairs per key are total pairs minus matching pairs,
    and both are computed from products of row counts.
    """
    candidates = prefilter_by_batch_keys(progress, patch, PROGRESS_KEY)
    stored = candidates.selectExpr(*PROGRESS_KEY, "wks_no", "bigint(NULL) AS row_id")
    return (
        stored.union(patch.select(*PROGRESS_KEY, "wks_no", "row_id"))
        .groupBy(*PROGRESS_KEY, "wks_no")
        .agg(
            F.expr("count_if(row_id IS NULL) AS stored"),
            F.expr("count(row_id) AS sent"),
            F.expr("max(row_id) AS last_sent"),
        )
        .groupBy(*PROGRESS_KEY)
        .agg(
            F.expr("sum(stored) * sum(sent) - sum(stored * sent) AS pairs"),
            F.expr("sum(stored) - max_by(stored, last_sent) AS updates"),
        )
        .selectExpr(
            "coalesce(sum(pairs), 0) AS differing_pairs",
            "coalesce(sum(updates), 0) AS rows_to_update",
        )
    )


def upsert_batch(progress: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new keys and update wks_no for existing keys, recording the action in `outcome`."""
    stored = (
        _overwrite_worksheet_numbers(progress, deduplicate_progress_batch(batch))
        .withColumn("outcome", F.expr("if(patched, 'updated', 'kept')"))
        .drop("patched")
    )
    inserted = get_new_progress(batch, progress).selectExpr(
        *PROGRESS_SCHEMA.names, "'inserted' AS outcome"
    )
    return stored.unionByName(inserted)


def backfill_dates(students: DataFrame, keys: DataFrame) -> DataFrame:
    """Reparse birth and enrollment dates for the students in `keys`, flagging them as `targeted`.

    A null or blank raw value clears the date; an unparseable value keeps the existing date.
    """

    def reparse_date(date_column: str, raw_column: str) -> Column:
        has_text = F.expr(f"trim({raw_column}) != ''")
        return when(F.expr("NOT targeted"), col(date_column)).when(
            has_text, coalesce(parse_date(raw_column), date_column)
        )

    flagged = flag_key_exists(
        students, keys.dropna(subset=list(STUDENT_KEY)), STUDENT_KEY, "targeted"
    )
    return flagged.withColumns(
        {name: reparse_date(name, raw) for name, raw in RAW_DATE_COLUMNS.items()}
    )


def look_up_dates(students: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored dates for each requested key. Unmatched keys have a null student_id."""
    key_counts = keys.groupBy(*STUDENT_KEY).agg(count("*").alias("times_listed"))
    date_columns = ("dob_raw", "dob", "enrollment_date_raw", "enrollment_date")
    # Use an inner join so skewed roster keys can be split, which a left join would prevent.
    matched = null_safe_join(students, key_counts.dropna(), STUDENT_KEY).select(
        *STUDENT_KEY, "student_id", "times_listed", *date_columns
    )
    unmatched = anti_join(
        key_counts, students.select(*STUDENT_KEY).dropna(), STUDENT_KEY
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def find_missing_links(progress: DataFrame, students: DataFrame) -> DataFrame:
    """Resolve missing student IDs by exact key, falling back to full name and normalized email."""
    unlinked = (
        progress.filter("student_id IS NULL")
        .groupBy(*STUDENT_KEY)
        .agg(count("*").alias("unlinked_rows"))
        .withColumn("folded", normalize_email("email"))
    )
    fallback_ids = students.groupBy(
        "full_name", normalize_email("email").alias("folded")
    ).agg(F.expr("string(min(student_id)) AS folded_id"))
    with_exact_ids = null_safe_join(
        unlinked, get_roster_ids(students), STUDENT_KEY, "left"
    )
    return null_safe_join(
        with_exact_ids, fallback_ids, ("full_name", "folded"), "left"
    ).selectExpr(
        *STUDENT_KEY,
        "unlinked_rows",
        "CASE WHEN roster_id IS NOT NULL THEN 'exact'"
        " WHEN folded_id IS NOT NULL THEN 'folded' ELSE 'none' END AS matched_by",
        "coalesce(roster_id, folded_id) AS student_id",
    )


def _descending_sort_key_sql(column: str) -> str:
    """Build SQL for a descending string sort key: inverted bytes followed by a high sentinel."""
    return f"translate(hex({column}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"


def compact(progress: DataFrame, level_codes: DataFrame) -> DataFrame:
    """Backfill missing full names and level ordinals, then keep the top-ranked row per key.

    The ranking is encoded as one ascending sort key, so a single aggregation both selects the row
    and counts the rows per key (`copies`).
    """
    ordinals = (
        level_codes.filter("wks_level IS NOT NULL")
        .groupBy(normalize_code("wks_level").alias("code"))
        .agg(F.min("lvs").alias("listed_lvs"))
    )
    derived_full_name = full_name(strip("first_name"), strip("last_name"))
    sort_exprs = ("~lvs", _descending_sort_key_sql("wks_no"), *_TIE_BREAK)
    sort_key = F.expr(
        f"struct({', '.join(f'isnull({expr}), {expr}' for expr in sort_exprs)})"
    )
    values = struct(
        *(name for name in PROGRESS_SCHEMA.names if name not in PROGRESS_KEY)
    )
    return (
        null_safe_join(
            progress.withColumn("code", normalize_code("wks_level")),
            ordinals,
            ["code"],
            "left",
        )
        .withColumn("full_name", coalesce("full_name", derived_full_name))
        .withColumn("lvs", coalesce("lvs", "listed_lvs"))
        .groupBy(*PROGRESS_KEY)
        .agg(min_by(values, sort_key).alias("best"), count("*").alias("copies"))
        .select("*", "best.*")
        .selectExpr(*PROGRESS_SCHEMA.names, "copies")
    )


def find_duplicate_students(students: DataFrame, progress: DataFrame) -> DataFrame:
    """Map each roster row to its surviving record, ignoring case and whitespace when matching.

    Rows missing a first name, last name or email are too ambiguous to merge. moved_rows counts
    the progress rows that must be reassigned from a duplicate to its surviving record.
    """
    normalized_students = students.select(
        "student_id", *(normalize(name).alias(name) for name in PERSON_KEY)
    )
    duplicate_groups = (
        normalized_students.filter(" AND ".join(f"{name} != ''" for name in PERSON_KEY))
        .groupBy(*PERSON_KEY)
        .agg(F.min("student_id").alias("survivor_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    progress_counts = progress.groupBy(F.expr("student_id AS id_text")).count()
    return (
        null_safe_join(normalized_students, duplicate_groups, PERSON_KEY, "left")
        .join(progress_counts, F.expr("id_text = string(student_id)"), "left")
        .selectExpr(
            "student_id",
            "coalesce(survivor_id, student_id) AS survivor_id",
            "coalesce(group_size, 1) AS group_size",
            "if(survivor_id != student_id, coalesce(count, 0), 0) AS moved_rows",
        )
    )


def remap_student_ids(progress: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace merged student IDs with the surviving ID, flagging updated rows as `moved`."""
    id_mapping = duplicates.filter("student_id != survivor_id").selectExpr(
        "string(student_id) AS student_id", "string(survivor_id) AS survivor_id"
    )
    return (
        null_safe_join(progress, id_mapping, ["student_id"], "left")
        .withColumn("moved", isnotnull("survivor_id"))
        .withColumn("student_id", coalesce("survivor_id", "student_id"))
        .drop("survivor_id")
    )
