"""Validate models and estimates against brute-force results, error bounds and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    query,
    quote,
    table,
    trade,
    collect_sorted_tuples,
)
from tickloom.models import alert_forecast
from tickloom.operators import bars
from tickloom.plans import audits, metrics, models
from tickloom.plans.models_sql import HELD_OUT_BARS, LIQUIDITY_PROFILES
from tickloom.plans.shared_sql import trade_bars, typed_records_cte, utc_day


def assert_quantiles(
    estimates: list[tuple], groups: list[tuple], probabilities: tuple
) -> None:
    """Check (*key, count, *quantiles) estimates against (*key, sorted_values) groups within the rank error bound."""
    values_by_key = {tuple(key): values for *key, values in groups}
    assert len(estimates) == len(values_by_key) > 0
    for *key, count, low, middle, high in estimates:
        values = values_by_key[tuple(key)]
        assert count == len(values) and low <= middle <= high
        for probability, estimate in zip(probabilities, (low, middle, high)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_percentiles_are_observed_values_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    latencies_sql = f"""WITH {typed_records_cte()}
        SELECT symbol, list_sort(list(epoch_us(ingestion_timestamp) - epoch_us(event_time)))
        FROM trade_ticks WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL"""
    estimates = collect_sorted_tuples(audits.latency_percentiles(spark, data_dir))
    assert_quantiles(estimates, query(data_dir, latencies_sql), (0.5, 0.95, 0.99))
    spreads_sql = f"""SELECT symbol, {utc_day("ingestion_timestamp")}, list_sort(list(best_ask_price - best_bid_price))
        FROM book_ticker GROUP BY ALL"""
    estimates = collect_sorted_tuples(metrics.spread_percentiles(spark, data_dir))
    assert_quantiles(estimates, query(data_dir, spreads_sql), (0.5, 0.9, 0.99))


def brute_force_clusters(data_dir: str) -> list[tuple]:
    prices = defaultdict(dict)
    minute_bars_sql = f"WITH {trade_bars()} SELECT symbol, epoch(window_start) // 60, vwap, total_volume FROM trade_bars"
    for symbol, minute, vwap, volume in query(data_dir, minute_bars_sql):
        prices[symbol].update({minute: vwap} if volume > 0 and vwap > 0 else {})
    returns = {
        symbol: {
            minute: math.log(series[minute] / series[minute - 1])
            for minute in series
            if minute - 1 in series
        }
        for symbol, series in prices.items()
    }
    clusters = {symbol: {symbol} for symbol in returns}
    degrees = defaultdict(int)
    for left, right in combinations(returns, 2):
        common = returns[left].keys() & returns[right].keys()
        pair = np.array(
            [[returns[symbol][minute] for minute in common] for symbol in (left, right)]
        )
        if (
            len(common) >= 30
            and pair.std(axis=1).min() >= 1e-12
            and np.corrcoef(pair)[0, 1] >= 0.6
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (symbol, min(cluster), len(cluster), degrees[symbol])
        for symbol, cluster in clusters.items()
    ]


def test_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = brute_force_clusters(data_dir)
    assert max(size for _, _, size, _ in expected) > 1
    assert_same_rows(
        collect_sorted_tuples(models.co_moving_symbol_clusters(spark, data_dir)),
        expected,
    )


def test_clusters_are_transitive_across_blocks_and_weeks(spark, tmp_path):
    rng = np.random.default_rng(5)
    minutes = [week * 10_080 + minute for week in range(3) for minute in range(25)]
    factors = rng.normal(0, 0.01, (160, len(minutes)))
    log_returns = {f"S{i:03}": factors[i : i + 4].sum(axis=0) for i in range(150)}
    prices = {
        symbol: 100 * np.exp(returns.cumsum())
        for symbol, returns in log_returns.items()
    }
    prices |= {"FLAT": [5.0] * 75, "DOUBLES": [2.0**step for step in range(25)] * 3}
    prices["DOUBLES TOO"] = prices["DOUBLES"]
    rows = [
        trade(60 * minute, f"{price:.8f}", int(rng.random() > 0.03), symbol)
        for symbol, series in prices.items()
        for minute, price in zip(minutes, series)
    ]
    data_dir = append_table_file(tmp_path, "trades", rows)
    expected = brute_force_clusters(data_dir)
    assert max(size for _, _, size, _ in expected) > 20
    assert_same_rows(
        collect_sorted_tuples(models.co_moving_symbol_clusters(spark, data_dir)),
        expected,
    )


def test_forecast_beats_constant_baseline_on_holdout_and_is_deterministic(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    predictions_df = models.volatility_alert_forecast(spark, data_dir)
    assert_matches_sql(predictions_df.drop("probability"), HELD_OUT_BARS, data_dir)
    labels, probabilities = np.array(
        collect_sorted_tuples(predictions_df, "alerts_next", "probability")
    ).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    # The label variance is a lower bound on the MSE of any constant prediction.
    assert np.mean((probabilities - labels) ** 2) < 0.8 * labels.var()
    assert_same_rows(
        collect_sorted_tuples(models.volatility_alert_forecast(spark, data_dir)),
        collect_sorted_tuples(predictions_df),
    )


def test_forecast_features_do_not_leak_future_data(spark):
    rows = [
        trade(60 * minute + second, 10 + minute * second)
        for minute in range(9)
        for second in (0, 1)
    ]

    def collect_features(trades: list[dict]) -> list:
        examples_df = alert_forecast.build_labelled_examples(
            bars.trade_metrics(table(spark, "trades", trades))
        )
        return [row.features for row in examples_df.orderBy("window_start").take(5)]

    assert collect_features(rows) == collect_features(rows[:10])


def test_forecast_handles_history_without_alerts(spark, tmp_path):
    data_dir = append_table_file(
        tmp_path, "trades", [trade(60 * minute, 10) for minute in range(20)]
    )
    predictions = collect_sorted_tuples(
        models.volatility_alert_forecast(spark, data_dir), "probability"
    )
    assert len(predictions) == 5 and all(
        probability < 0.5 for (probability,) in predictions
    )


def standardise_features(tiers: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    log_features = np.log([row[1:4] for row in tiers])
    return (log_features - log_features.mean(axis=0)) / np.maximum(
        log_features.std(axis=0), 1e-9
    ), np.array([row[4] for row in tiers])


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_symbols_are_assigned_to_nearest_tier_centroid(spark, data_dir):
    tiers_df = models.symbol_liquidity_tiers(spark, data_dir)
    assert_matches_sql(tiers_df.drop("tier"), LIQUIDITY_PROFILES, data_dir)
    points, labels = standardise_features(collect_sorted_tuples(tiers_df))
    centroids = np.array([points[labels == tier].mean(axis=0) for tier in (1, 2, 3, 4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1 == labels
    ).all()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
    assert collect_sorted_tuples(
        models.symbol_liquidity_tiers(spark, data_dir), "symbol", "tier"
    ) == collect_sorted_tuples(tiers_df, "symbol", "tier")


def test_tiers_minimise_within_cluster_sum_of_squares(spark, tmp_path):
    rng = random.Random(6)
    profiles = [
        (rng.randrange(1, 500), rng.randrange(1, 9), rng.randrange(1, 30))
        for _ in range(8)
    ]
    rows = [
        quote(0, bid, bid + spread, f"S{bid}")
        for bid, spread, count in profiles
        for _ in range(count)
    ]
    tiers_df = models.symbol_liquidity_tiers(
        spark, append_table_file(tmp_path, "book_ticker", rows)
    )
    points, labels = standardise_features(collect_sorted_tuples(tiers_df))
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array([0, *assignment]))
        for assignment in product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(points, labels) == pytest.approx(min_wcss)


@pytest.mark.parametrize(
    ("asks", "expected"),
    [
        ([2, 2, 2], [1, 1, 1]),
        ([2, 9, 2], [1, 2, 1]),
        (["2", "2.0001", "2.0002", "900", "900"], [1, 2, 3, 4, 4]),
    ],
)
def test_tier_count_is_capped_by_distinct_profiles(spark, tmp_path, asks, expected):
    rows = [quote(0, 1, ask, f"S{i}") for i, ask in enumerate(asks)]
    tiers_df = models.symbol_liquidity_tiers(
        spark, append_table_file(tmp_path, "book_ticker", rows)
    )
    assert [
        tier for _, tier in collect_sorted_tuples(tiers_df, "symbol", "tier")
    ] == expected
