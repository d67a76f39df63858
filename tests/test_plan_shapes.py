"""Test the physical plan properties that the jobs rely on to scale."""

from collections import Counter

import pytest

from rollbook.analytics.levels import active_level_drops
from rollbook.operators.key_filter import prefilter_by_batch_keys, split_by_batch_keys
from rollbook.operators.keys import null_safe_join
from rollbook.operators.loading import deduplicate_progress_batch
from rollbook.operators.repairs import apply_worksheet_patch
from rollbook.plans import loads, repairs
from rollbook.plans.inputs import REPORT_MONTH
from rollbook.schemas import PROGRESS_SCHEMA
from rollbook.sinks.tables import progress_table
from rollbook.sources.csv_records import csv_blocks, parse_csv_records
from rollbook.sources.warehouse import read_table
from tests.support.tables import make_fact, create_df


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _large_input_session(spark):
    """Create a session that plans queries on small inputs as if they were large."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(name, value)
    return session


def test_join_to_aggregate_splits_skewed_partition(spark):
    session = _large_input_session(spark)
    df = session.range(90_000).selectExpr(
        "xxhash64(id)", "if(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in _get_executed_plan(joined_df)


def test_prefilter_broadcasts_only_small_batches(spark):
    session = _large_input_session(spark)
    stored_df, batch_df = (
        session.range(n).selectExpr("nullif(id, 0) AS key") for n in (100, 2)
    )
    hashed_df, filtered_df, unfiltered_df = (
        prefilter_by_batch_keys(stored_df, batch_df, ["key"], n)
        for n in (2, 10**7, 10**9)
    )
    assert set(hashed_df.collect()) == set(filtered_df.collect()) == {(None,), (1,)}
    assert unfiltered_df.count() == 100 and "Broadcast" not in _get_executed_plan(
        unfiltered_df
    )


@pytest.mark.parametrize(
    "query", [repairs.patch_preview, loads.load_audit, loads.new_progress]
)
def test_semi_join_prefilters_stored_rows_at_scan(spark, sizeable, query):
    lines = _get_executed_plan(
        query(_large_input_session(spark), sizeable.path)
    ).splitlines()
    scan_idx = next(
        n
        for n, line in enumerate(lines)
        if "stored_progress" in line and "subject" in line
    )
    assert "LeftSemi" in "".join(lines[scan_idx - 2 : scan_idx])


@pytest.mark.parametrize(("size", "kept"), [(2, 4), (10**7, 4), (10**9, 100)])
def test_split_assigns_each_stored_row_to_exactly_one_output(spark, size, kept):
    stored_df, batch_df = (
        spark.range(n).selectExpr("nullif(id % 50, 0) AS key") for n in (100, 2)
    )
    candidates, unmatched = (
        df.collect() for df in split_by_batch_keys(stored_df, batch_df, ["key"], size)
    )
    assert Counter(candidates + unmatched) == Counter(stored_df.collect())
    assert len(candidates) == kept and not {(None,), (1,)} & set(unmatched)


def test_worksheet_patch_joins_only_candidate_rows(spark, sizeable):
    session = _large_input_session(spark)
    tables = (
        read_table(session, sizeable.path, n)
        for n in ("stored_progress", "progress_batch")
    )
    join_plan, _, passthrough_plan = _get_executed_plan(
        apply_worksheet_patch(*tables)
    ).partition("LeftAnti")
    assert "LeftSemi" in join_plan.partition("stored_progress")[0]
    assert (
        "stored_progress" in passthrough_plan
        and "hashpartitioning" not in passthrough_plan
    )


def test_small_files_in_large_scan_are_not_shuffled(spark):
    files_df = _large_input_session(spark).range(999, numPartitions=99)
    plan = _get_executed_plan(
        csv_blocks(files_df.selectExpr("id AS file_id", "string(id) AS csv_text"))
    )
    assert plan.count("Exchange") == 1 and "Generate" in plan.partition("Exchange")[2]


def test_large_file_is_parsed_in_parallel_without_python_udfs(spark):
    session = _large_input_session(spark)
    file_df = session.range(1).selectExpr(
        "id AS file_id", "repeat('a,b\\n', 200000) AS csv_text"
    )
    records_df = parse_csv_records(csv_blocks(file_df))
    partition_sizes = dict(
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy(1)
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 200_000 > 5 * max(partition_sizes.values())
    assert "Python" not in _get_executed_plan(
        records_df
    ) and "Arrow" not in _get_executed_plan(records_df)


def test_duplicate_keys_are_dropped_before_shuffle(spark, sizeable):
    session = _large_input_session(spark)
    plan = _get_executed_plan(
        deduplicate_progress_batch(read_table(session, sizeable.path, "progress_batch"))
    )
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_level_drop_report_prunes_columns_and_pushes_down_date_filter(spark, sizeable):
    session = _large_input_session(spark)
    progress_df = read_table(session, sizeable.path, "stored_progress")
    plan = _get_executed_plan(active_level_drops(progress_df, REPORT_MONTH))
    assert "LessThanOrEqual(progress_date,2025-12-31)" in plan
    assert not any(
        token in plan
        for token in ("notes", "SinglePartition", "NestedLoop", "Cartesian")
    )


def test_reading_months_prunes_partitions(spark, tmp_path):
    session = _large_input_session(spark)
    table = progress_table(session, str(tmp_path))
    table.replace(
        create_df(session, PROGRESS_SCHEMA, [make_fact("Pat", 1), make_fact("Pat", 2)])
    )
    assert (
        "= 202602"
        in _get_executed_plan(table.read([202602])).partition("PartitionFilters")[2]
    )
