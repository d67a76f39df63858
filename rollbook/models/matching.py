"""Estimate the probability that a batch row matches a student stored under a different key.

Implements Fellegi-Sunter record linkage, trained unsupervised with expectation-maximization (EM).
Siblings agree on many fields, so pairs have three classes: same child, same household, unrelated.

Record pairs are never materialized. Grouping both sides by a subset of the fields and multiplying
the group sizes counts the pairs that agree on that subset. Inclusion-exclusion converts those
counts to exact pair counts per agreement pattern, and the model is fitted to these 64 counts.

A contact value shared by many students is weak evidence. Agreement on it is weighted by the
probability that a value with that frequency belongs to a single household.
"""

from itertools import product
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
)

from rollbook.analytics.identity import MAX_HOUSEHOLD_SIZE
from rollbook.functions.dates import lenient_dates, normalize_date_text
from rollbook.functions.text import (
    normalize_email_or_null,
    look_up,
    normalize,
    phone_contact,
)
from rollbook.operators.keys import anti_join, null_safe_join, semi_join
from rollbook.operators.partitioning import ensure_min_partitions
from rollbook.operators.similarity import find_similar_texts
from rollbook.workspace import materialize

MATCH_FIELDS = ("first_name", "last_name", "birth_date", "address", "tel", "email")

_CONTACT_FIELD_INDICES = {
    name: MATCH_FIELDS.index(name) for name in ("address", "tel", "email")
}
# Standard abbreviations for address tokens.
_ADDRESS_ABBREVIATIONS = {
    "apartment": "apt",
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "lane": "ln",
    "place": "pl",
    "road": "rd",
    "street": "st",
}
_AGREEMENT_PATTERNS = np.arange(2 ** len(MATCH_FIELDS))
_AGREEMENT_MATRIX = (_AGREEMENT_PATTERNS[:, None] >> np.arange(len(MATCH_FIELDS))) & 1
_CHILD, _HOUSEHOLD, _STRANGERS = range(3)
_FIRST_NAME_INDEX = MATCH_FIELDS.index("first_name")
# Initial EM estimates: the agreement probability of each field in each of the three classes.
_INITIAL_AGREEMENT_PROBS = np.array(
    [
        [0.9, 0.9, 0.9, 0.8, 0.8, 0.8],
        [0.01, 0.9, 0.02, 0.8, 0.8, 0.8],
        [0.001, 0.001, 0.001, 0.0001, 0.0001, 0.0001],
    ]
)
_MAX_ITERATIONS = 500


def match_students(batch: DataFrame, students: DataFrame) -> DataFrame:
    """Return each batch row's best-matching student, agreeing fields and match probability.

    student_id is null if the row does not agree with any stored student on any field.
    """
    raw_cols = ("first_name", "last_name", "dob_raw", "address", "tel", "email")
    combined = batch.select("row_id", *raw_cols).unionByName(
        students.select("student_id", *raw_cols), allowMissingColumns=True
    )
    rows = materialize(_build_hashed_profiles(combined))
    # Deduplicate by profile so that identical rows neither add work nor bias the model.
    profiles = materialize(
        rows.groupBy("profile").agg(
            F.min("row_id").alias("first_row"), F.min("student_id").alias("student_id")
        )
    )
    profiles = materialize(_with_household_probabilities(profiles))
    subsets = _explode_field_subsets(ensure_min_partitions(profiles, "profile"))
    shared_subsets = materialize(
        subsets.groupBy("pattern", "content")
        .agg(
            F.min("student_id").alias("candidate"),
            expr("double(count(first_row)) * count(student_id) AS pairs"),
            *(F.min(name).alias(name) for name in _CONTACT_FIELD_INDICES),
        )
        .filter("pairs > 0")
    )
    cumulative_counts = np.zeros(len(_AGREEMENT_PATTERNS))
    weighted_pair_count = expr(f"sum(pairs * {' * '.join(_CONTACT_FIELD_INDICES)})")
    for pattern, pair_count in (
        shared_subsets.groupBy("pattern").agg(weighted_pair_count).collect()
    ):
        cumulative_counts[pattern] = pair_count
    match_probs = lit(
        estimate_match_probabilities(
            compute_exact_pattern_counts(cumulative_counts)
        ).tolist()
    )

    ranking_key = struct(
        _expected_match_probability(match_probs).alias("chance"),
        bit_count("pattern").alias("fields"),
        bitwise_not("candidate").alias("lowest_id_first"),
        "pattern",
        "candidate",
    )
    best_matches = (
        subsets.filter("first_row IS NOT NULL AND pattern > 0")
        .drop(*_CONTACT_FIELD_INDICES)
        .join(shared_subsets.hint("merge"), ["content", "pattern"])
        .groupBy("first_row")
        .agg(F.max(ranking_key).alias("best"))
        .join(profiles.select("first_row", "profile"), "first_row")
    )
    agreeing_fields_sql = (
        f"filter(array{MATCH_FIELDS}, (field, n) -> bit_get(best.pattern, n) = 1)"
    )
    return null_safe_join(
        rows.filter("row_id IS NOT NULL"), best_matches, ["profile"], "left"
    ).selectExpr(
        "row_id",
        "best.candidate AS student_id",
        f"array_join({agreeing_fields_sql}, ',') AS agreeing_fields",
        "coalesce(best.chance, 0) AS match_probability",
        "coalesce(best.chance, 0) >= 0.5 AS is_match",
    )


def compute_exact_pattern_counts(cumulative_counts: np.ndarray) -> np.ndarray:
    """Convert counts of pairs agreeing on at least a pattern's fields to exact pattern counts."""
    counts = cumulative_counts.copy()
    for agree_mask in _AGREEMENT_MATRIX.T.astype(bool):
        counts[~agree_mask] -= counts[agree_mask]
    return counts.clip(min=0)


def estimate_match_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate each pattern's match probability with EM, capped by that of any superset pattern."""
    agreement_probs = _INITIAL_AGREEMENT_PROBS
    similar_count = counts[_AGREEMENT_MATRIX.sum(axis=1) >= 3].sum()
    class_sizes = (
        np.array([similar_count / 2, similar_count / 2, counts.sum() - similar_count])
        + 1
    )
    for _ in range(_MAX_ITERATIONS):
        likelihood = (
            np.where(
                _AGREEMENT_MATRIX[:, None], agreement_probs, 1 - agreement_probs
            ).prod(axis=2)
            * class_sizes
        )
        posteriors = likelihood / likelihood.sum(axis=1, keepdims=True)
        expected_counts = posteriors * counts[:, None]
        # Smooth with the initial estimates (pseudocount of 1) so no probability reaches 0 or 1.
        class_sizes = expected_counts.sum(axis=0) + 1
        previous_probs = agreement_probs
        agreement_probs = (
            expected_counts.T @ _AGREEMENT_MATRIX + _INITIAL_AGREEMENT_PROBS
        ) / class_sizes[:, None]
        # Siblings share a first name no more often than unrelated students. Without this constraint
        # the model cannot distinguish a mistyped birth date from a sibling with the same name.
        agreement_probs[_HOUSEHOLD, _FIRST_NAME_INDEX] = agreement_probs[
            _STRANGERS, _FIRST_NAME_INDEX
        ]
        if np.allclose(previous_probs, agreement_probs, rtol=1e-6, atol=0):
            break
    match_probs = posteriors[:, _CHILD]
    for agree_mask in _AGREEMENT_MATRIX.T.astype(bool):
        match_probs[~agree_mask] = np.minimum(
            match_probs[~agree_mask], match_probs[agree_mask]
        )
    return match_probs


def normalize_full_address(address: str) -> Column:
    """Lowercase an address, remove punctuation and apply standard abbreviations."""
    tokens = regexp_extract_all(lower(address), lit(r"[\p{L}\p{N}]+"), 0)
    abbreviated = transform(
        tokens, lambda token: coalesce(look_up(token, _ADDRESS_ABBREVIATIONS), token)
    )
    return array_join(abbreviated, " ")


def _expected_match_probability(match_probs: Column) -> Column:
    """Marginalize a pattern's match probability over whether each contact is household-specific."""
    total = lit(0)
    for household_flags in product((False, True), repeat=len(_CONTACT_FIELD_INDICES)):
        assignments = list(zip(_CONTACT_FIELD_INDICES.items(), household_flags))
        weight = prod(
            col(name) if is_household else 1 - col(name)
            for (name, _), is_household in assignments
        )
        ignored_mask = sum(
            1 << index for (_, index), is_household in assignments if not is_household
        )
        total += weight * get(match_probs, col("pattern").bitwiseAND(~ignored_mask))
    return total


def _build_hashed_profiles(rows: DataFrame) -> DataFrame:
    """Normalize and hash each row's match fields into an array, with null for missing values."""
    normalized = rows.withColumn("dob_raw", normalize_date_text("dob_raw")).withColumns(
        {
            "first_name": normalize("first_name"),
            "last_name": normalize("last_name"),
            "birth_date": coalesce(*lenient_dates("dob_raw").values()).cast("string"),
            "address": normalize_full_address("address"),
            "tel": phone_contact("tel"),
            "email": normalize_email_or_null("email"),
        }
    )
    hashes_sql = f"transform(array({', '.join(MATCH_FIELDS)}), text -> if(text != '', xxhash64(text), NULL))"
    canonicalized = _with_canonical_first_names(materialize(normalized))
    return canonicalized.selectExpr("row_id", "student_id", f"{hashes_sql} AS profile")


def _with_canonical_first_names(df: DataFrame) -> DataFrame:
    """Fuzzy-match first names to the closest stored spelling, blocking on last name and birth date.

    This distinguishes typos from twins. Stored names under five letters allow only one edit.
    """
    join_key = ("block", "first_name")
    blocking_key_sql = "if(last_name != '' AND birth_date IS NOT NULL, xxhash64(last_name, birth_date), NULL)"
    rows = df.withColumn("block", expr(blocking_key_sql))
    eligible_rows = rows.filter("block IS NOT NULL AND first_name != ''")
    stored_rows = eligible_rows.filter("student_id IS NOT NULL")
    similar_names = (
        find_similar_texts(
            eligible_rows.selectExpr("block", "first_name AS text").distinct()
        )
        .selectExpr(
            "*", "stack(2, text_a, text_b, text_b, text_a) AS (typed, first_name)"
        )
        .filter("distance = 1 OR length(first_name) >= 5")
    )
    closest_names = (
        semi_join(similar_names, stored_rows, join_key)
        .groupBy("block", "typed")
        .agg(expr("min(struct(distance, first_name)).first_name AS spelling"))
        .withColumnRenamed("typed", "first_name")
    )
    joined = null_safe_join(
        rows, anti_join(closest_names, stored_rows, join_key), join_key, "left"
    )
    return joined.withColumn("first_name", coalesce("spelling", "first_name"))


def _with_household_probabilities(profiles: DataFrame) -> DataFrame:
    """Add a column per contact field with the probability that its value is household-specific.

    The probability decays as more stored students share the value, to 0.5 at `MAX_HOUSEHOLD_SIZE`.
    """
    stored_profiles = profiles.filter("student_id IS NOT NULL")
    for name, index in _CONTACT_FIELD_INDICES.items():
        value = col("profile")[index].alias("value")
        probability = expr(f"1 / (1 + pow(ifnull(count, 0) / {MAX_HOUSEHOLD_SIZE}, 4))")
        value_counts = stored_profiles.groupBy(value).count()
        joined = null_safe_join(
            profiles.select("*", value), value_counts, ["value"], "left"
        )
        profiles = joined.withColumn(name, probability).drop("value", "count")
    return profiles


def _explode_field_subsets(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per subset of its non-null fields, hashed as `content`."""
    field_indices = range(len(MATCH_FIELDS))
    null_mask_sql = " + ".join(
        f"if(profile[{n}] IS NULL, {1 << n}, 0)" for n in field_indices
    )
    subset_sql = ", ".join(
        f"if(bit_get(pattern, {n}) = 1, profile[{n}], NULL)" for n in field_indices
    )
    content_hash_sql = f"xxhash64({subset_sql}) AS content"
    contact_weights = (
        f"if(bit_get(pattern, {n}) = 1, {c}, 1) AS {c}"
        for c, n in _CONTACT_FIELD_INDICES.items()
    )
    return (
        profiles.withColumn(
            "pattern", expr(f"explode(sequence(0, {_AGREEMENT_PATTERNS[-1]}))")
        )
        .filter(f"(pattern & ({null_mask_sql})) = 0")
        .selectExpr(
            "first_row", "student_id", "pattern", content_hash_sql, *contact_weights
        )
    )
