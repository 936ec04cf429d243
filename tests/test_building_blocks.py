"""Tests that skew-resistant operators return the same rows as naive reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from tests.support import (
    assert_same_rows,
    at,
    explain_plan,
    table,
    collect_sorted_tuples,
)
from tickloom.models.components import connected_components
from tickloom.operators import ordered
from tickloom.operators.folds import fold_in_order
from tickloom.operators.gaps import find_id_gaps
from tickloom.operators.ranges import aggregate_ranges
from tickloom.operators.skew import lookup_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 50)
    df = spark.range(3_000).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key long, label string"
    )
    salted_df = lookup_join(
        df, lookup_df, ["key"], spread_by=["id"], how=how, hot_key_rows=100
    )
    assert "_salt" in explain_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_running_aggregates_carry_across_slices_and_gaps(spark):
    rng = random.Random(2)
    keyed_positions = [
        (key, position) for key in "ab" for position in rng.sample(range(-99, 99), 40)
    ]
    data = [
        (key, position, rng.choice([None, -5, 1, 9]))
        for key, position in keyed_positions
    ]
    df = spark.createDataFrame(data, "key string, place long, value long")
    scan_kwargs = {
        "keys": ["key"],
        "order": ["place"],
        "slices": shiftright("place", 3),
    }
    df = ordered.sum_before(df, "total", col("value"), **scan_kwargs)
    df = ordered.max_before(df, "highest", col("value"), **scan_kwargs)
    df = ordered.min_after(df, "next", col("place"), **scan_kwargs)

    def expected_aggregates(key: str, position: int) -> tuple:
        preceding_values = [
            row[2]
            for row in data
            if row[0] == key and row[1] < position and row[2] is not None
        ]
        following_positions = [
            row[1] for row in data if row[0] == key and row[1] > position
        ]
        return (
            sum(preceding_values),
            max(preceding_values, default=None),
            min(following_positions, default=None),
        )

    assert_same_rows(
        collect_sorted_tuples(df),
        [(*row, *expected_aggregates(*row[:2])) for row in data],
    )


def test_quantile_slices_preserve_order_and_balance_skewed_data(spark):
    df = spark.range(200_000).selectExpr("if(id < 100, id * -1000000000, id) AS at")
    slice_stats_df = df.groupBy(ordered.quantile_slices(df, col("at"))).agg(
        F.min("at"), F.max("at"), count("*")
    )
    slices = collect_sorted_tuples(slice_stats_df)
    assert all(earlier[2] < later[1] for earlier, later in zip(slices, slices[1:]))
    assert max(row[3] for row in slices) < 20_000


def test_time_grid_contains_each_step_once(spark):
    ranges_df = spark.createDataFrame(
        [(at(0), at(30 * 2_500)), (at(90), at(0))], "first timestamp, last timestamp"
    )
    grid_df = ordered.explode_time_grid(
        ranges_df, "tick", col("first"), col("last"), 30
    )
    assert collect_sorted_tuples(grid_df, "tick") == [
        (at(30 * step),) for step in range(2_501)
    ]


def test_fold_receives_complete_sorted_groups_across_batches(spark):
    def check_order(rows):
        values = [value for (value,) in rows]
        yield len(values), values == sorted(values)

    df = spark.range(50_000, 0, -1).withColumn("key", col("id") % 2)
    folded_df = fold_in_order(
        df,
        check_order,
        keys=["key"],
        values=["id"],
        result="size long, ordered boolean",
    )
    assert collect_sorted_tuples(folded_df) == [(0, 25_000, True), (1, 25_000, True)]


def test_id_gaps_match_sorted_scan(spark):
    rng = random.Random(7)
    ids = [-(2**63), 2**63 - 1, 2**40, *range(1_024, 1_152), *range(1_216, 1_280)]
    ids += rng.choices(range(-300, 300), k=700)
    df = spark.createDataFrame(
        [("a", value) for value in ids] + [("b", 5), ("b", 5)], "key string, id long"
    )
    distinct_ids = sorted(set(ids))
    expected = [
        ("a", low + 1, high - 1)
        for low, high in zip(distinct_ids, distinct_ids[1:])
        if high - low > 1
    ]
    assert collect_sorted_tuples(find_id_gaps(df, ["key"], "id")) == expected


def test_range_aggregates_match_nested_loop(spark):
    rng = random.Random(3)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1_500, 1_500), 600)]
    ids += [rng.randrange(-(2**bits), 2**bits) for bits in range(20, 63)]
    points = [
        (key, position, rng.randrange(100))
        for key in "ab"
        for position in rng.sample(ids, 500)
    ]
    bounds = [*ids, None, 0, 31, 32, 1_023, 1_024]
    ranges = [
        (range_id, rng.choice("abc"), *rng.choices(bounds, k=2))
        for range_id in range(400)
    ]
    ranges += [
        (400, "a", -(2**63), 2**63 - 1),
        (401, "b", 0, 1_023),
        (402, "a", *[points[0][1]] * 2),
    ]
    ranges += [(403, "b", 0, 2**63 - 1), (404, "a", -32, -1), (405, "a", 31, 64)]

    def expected_sum(key: str, first: int | None, last: int | None) -> int | None:
        if None in (first, last):
            return None
        values = [
            value
            for point_key, position, value in points
            if point_key == key and first <= position <= last
        ]
        return sum(values) if values else None

    sums_df = aggregate_ranges(
        spark.createDataFrame(ranges, "number int, key string, first long, last long"),
        spark.createDataFrame(points, "key string, place long, value long"),
        keys=["key"],
        first="first",
        last="last",
        position="place",
        measures={"value": F.sum},
    )
    assert_same_rows(
        collect_sorted_tuples(sums_df),
        [(*row, expected_sum(*row[1:])) for row in ranges],
    )


def test_connected_components_merge_long_chains_across_partitions(spark):
    nodes = [f"n{i:03}" for i in range(300)]
    random.Random(4).shuffle(nodes)
    chains = nodes[:200], nodes[200:]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a string, b string",
    )
    actual = collect_sorted_tuples(
        connected_components(edges_df.repartition(8)), "node", "root"
    )
    assert Counter(actual) == Counter(
        (node, min(chain)) for chain in chains for node in chain
    )
