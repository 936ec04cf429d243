"""Test the physical plan properties that jobs rely on at scale."""

import inspect
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import append_table_file, explain_plan
from tickloom.cli import JOBS
from tickloom.operators import audience, bars, records
from tickloom.operators.skew import first_per_key
from tickloom.sources.inputs import read_table, read_tables

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_keyless_joins_and_row_wise_python_udfs(spark, small_tables, name):
    plan = explain_plan(JOBS[name](spark, small_tables))
    # The subscription matrix is a cross join by definition.
    assert bool(re.search("CartesianProduct|NestedLoopJoin", plan)) == (
        name == "group_signal_matrix"
    )
    assert "BatchEvalPython" not in plan


def test_bars_prune_columns_and_shuffle_once_after_partial_aggregation(
    spark, small_tables
):
    plan = explain_plan(bars.trade_metrics(read_table(spark, small_tables, "trades")))
    assert re.findall(r"Exchange|\w+Aggregate", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert re.search(
        r"FileScan parquet \[event_time#\d+,symbol#\d+,price#\d+,quantity#\d+\]", plan
    )


def test_panel_pushes_down_time_range_and_symbol_filters(spark, small_tables):
    plan = explain_plan(
        JOBS["trade_count_by_symbol_panel"](spark, small_tables), "formatted"
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(event_time" in pushed_filters
        and "In(symbol" in pushed_filters
    )


def test_payload_field_filters_do_not_reparse_json(spark, small_tables):
    valid_df = records.get_valid_records(
        records.check_trades(read_table(spark, small_tables, "topic_log"))
    )
    plan = explain_plan(valid_df.filter(col("price") > 1), "formatted")
    assert plan.count("from_json(StructField(body") == 1
    assert "EqualTo(topic,market.trades)" in plan


def test_live_vs_landed_bars_parses_payload_once(spark, small_tables):
    plan = explain_plan(JOBS["live_vs_landed_bars"](spark, small_tables), "formatted")
    assert plan.count("from_json(StructField(body") == 1


def test_first_per_key_deduplicates_before_shuffle(spark, small_tables):
    plan = explain_plan(
        first_per_key(
            read_table(spark, small_tables, "trades"), ["trade_id"], ["event_time"]
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(trade_id.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_large_group_subscriptions_do_not_skew_partitions(spark, tmp_path):
    # Synthetic members.
    member_ids = [f"m{i}" for i in range(2_500)]
    signal_ids = [f"s{i}" for i in range(1_000)]
    append_table_file(
        tmp_path,
        "members",
        [{"member_id": key, "name": key, "email": f"{key}@x"} for key in member_ids],
    )
    append_table_file(tmp_path, "signals", [{"signal_id": key} for key in signal_ids])
    members_by_group = {"all": member_ids, "again": [*member_ids[:5], None, "gone"]}
    groups = [
        {"group_id": key, "member_ids": ids, "signal_ids": signal_ids}
        for key, ids in members_by_group.items()
    ]
    data_dir = append_table_file(tmp_path, "member_groups", groups)
    subscribers_df = audience.get_subscribers(
        *read_tables(spark, data_dir, "signals", "member_groups", "members")
    )
    partition_sizes = [
        row["count"]
        for row in subscribers_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_500 * 1_000
    assert max(partition_sizes) < 300_000
