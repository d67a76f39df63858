"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter

import pytest

from rollbook.operators.loading import sample_for_review
from rollbook.plans import archive, loads, trends
from rollbook.plans.sql_terms import TRACK_KEY_SQL
from rollbook.plans.trends_sql import LEVEL_SPELLS
from tests.support.plain_rules import (
    PROGRESS_KEY,
    contacts,
    group_by_key,
    get_key,
    select_fields,
)

_PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "odd", [False, True], ids=["sizeable", "rough"]
)


@_PARAMETRIZE_DATASETS
def test_approx_active_students_is_within_five_percent(spark, sizeable, rough, odd):
    warehouse = rough if odd else sizeable
    result = trends.approx_active_students(spark, warehouse.path).toArrow()
    exact = warehouse.sql(
        """SELECT ['center_year', 'center', 'year', 'all'][grouping(center, y) + 1] AS grain,
            center, y AS progress_year, count(DISTINCT (full_name, email)) AS students
        FROM (SELECT *, year(progress_date) AS y FROM stored_progress)
        WHERE full_name IS NOT NULL AND y IS NOT NULL GROUP BY CUBE (center, y)"""
    )
    actual, expected = (
        {
            get_key(r, ("grain", "center", "progress_year")): r["students"]
            for r in table.to_pylist()
        }
        for table in (result, exact)
    )
    assert len(result) == len(exact)
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


@_PARAMETRIZE_DATASETS
def test_duration_quantiles_are_within_one_percent_rank_error(
    spark, sizeable, rough, odd
):
    warehouse = rough if odd else sizeable
    result = trends.approx_level_durations(spark, warehouse.path).toArrow()
    completed_levels = warehouse.sql(
        f"FROM ({LEVEL_SPELLS}) QUALIFY next_lvs > lvs"
        f" AND start_month > min(start_month) OVER (PARTITION BY {TRACK_KEY_SQL})"
    )
    spells_by_level = group_by_key(completed_levels.to_pylist(), ("subject", "lvs"))
    assert len(result) == len(spells_by_level)
    for row in result.to_pylist():
        months = [
            spell["months_held"]
            for spell in spells_by_level[row["subject"], row["lvs"]]
        ]
        assert row["spells"] == len(months)
        for quantile, estimate in (
            (0.5, row["median_months"]),
            (0.9, row["p90_months"]),
        ):
            assert estimate in months
            assert sum(m < estimate for m in months) / len(months) <= quantile + 0.01
            assert sum(m <= estimate for m in months) / len(months) >= quantile - 0.01


@_PARAMETRIZE_DATASETS
def test_approx_shared_contacts_finds_heavy_hitters(spark, sizeable, rough, odd):
    warehouse = rough if odd else sizeable
    result = archive.approx_shared_contacts(spark, warehouse.path).toArrow()
    counts = Counter(
        contact for row in warehouse["report_rows"] for contact in contacts(row)
    )
    totals = Counter(field for field, _ in counts.elements())
    estimates = {
        (r["field_name"], r["field_value"]): r["estimated_rows"]
        for r in result.to_pylist()
    }
    heavy_hitters = {
        contact for contact, n in counts.items() if n > 0.01 * totals[contact[0]]
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    for contact, estimate in estimates.items():
        error_bound = 0.005 * totals[contact[0]]
        assert counts[contact] >= error_bound >= abs(estimate - counts[contact])


@_PARAMETRIZE_DATASETS
def test_key_screen_has_no_false_negatives_and_few_false_positives(
    spark, sizeable, rough, odd
):
    warehouse = rough if odd else sizeable
    result = loads.approx_new_key_screen(spark, warehouse.path).toArrow()
    maybe_stored = {row["row_id"]: row["maybe_stored"] for row in result.to_pylist()}
    stored, incoming = (
        group_by_key(warehouse[name], PROGRESS_KEY)
        for name in ("stored_progress", "progress_batch")
    )
    flags_by_key = {
        key: {maybe_stored[row["row_id"]] for row in rows}
        for key, rows in incoming.items()
    }
    new_key_flags = [flags for key, flags in flags_by_key.items() if key not in stored]
    assert len(result) == len(warehouse["progress_batch"])
    assert all(flags == {True} for key, flags in flags_by_key.items() if key in stored)
    assert new_key_flags.count({True}) + new_key_flags.count({False}) == len(
        new_key_flags
    )
    assert new_key_flags.count({True}) <= 0.02 * len(new_key_flags)


@_PARAMETRIZE_DATASETS
def test_stratified_sample_returns_up_to_five_input_rows_per_group(
    spark, sizeable, rough, odd
):
    warehouse = rough if odd else sizeable
    result = loads.batch_review_sample(spark, warehouse.path).toArrow()
    columns = ("row_id", "full_name", "subject", "wks_level", "wks_no")
    groups = group_by_key(warehouse["progress_batch"], ("center", "progress_date"))
    samples = group_by_key(result.to_pylist(), ("center", "progress_date"))
    assert samples.keys() == groups.keys()
    for group, rows in groups.items():
        sample = samples[group]
        assert sorted(row["pick_no"] for row in sample) == [1, 2, 3, 4, 5][: len(rows)]
        assert len({row["row_id"] for row in sample}) == len(sample)
        assert {row["group_rows"] for row in sample} == {len(rows)}
        assert all(
            select_fields(row, columns) in [select_fields(r, columns) for r in rows]
            for row in sample
        )


def test_sample_depends_on_seed_but_not_row_position_or_partitioning(spark):
    batch_df = spark.range(20_000).selectExpr(
        "id AS row_id",
        "id div 10 AS center",
        *(
            f"'' AS {n}"
            for n in ("progress_date", "full_name", "subject", "wks_level", "wks_no")
        ),
    )

    def sample_row_ids(df, seed):
        return set(sample_for_review(df, seed=seed).toArrow()["row_id"].to_pylist())

    sampled_ids = sample_row_ids(batch_df, 1)
    assert (
        sampled_ids
        == sample_row_ids(batch_df.repartition(3), 1)
        != sample_row_ids(batch_df, 2)
    )
    assert all(
        900 < n < 1100 for n in Counter(row_id % 10 for row_id in sampled_ids).values()
    )
