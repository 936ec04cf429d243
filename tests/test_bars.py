"""Tests for bar aggregation, alert flags and trailing baselines using synthetic trades and quotes."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    quote,
    topic_record,
    table,
    trade,
    trade_event,
    collect_sorted_tuples,
)
from tickloom.operators import bars, baselines, microstructure, records

DAY_SECONDS = 86_400


def test_trade_bars_include_fills_and_aggregate_trades_by_default(spark):
    rows = [
        trade(1, 100),
        trade(30, 106, 3),
        trade(30, 106, 3, event_type="aggTrade"),
        trade(60, 110, 0),
    ]
    trades = table(spark, "trades", rows)
    columns = ("window_start", "trade_count", "total_volume", "vwap", "price_stddev")
    default_bars = collect_sorted_tuples(bars.trade_bars(trades), *columns)
    assert_same_rows(
        default_bars, [(at(0), 3, 7, 736 / 7, 8**0.5), (at(60), 1, 0, None, 0.0)]
    )
    assert collect_sorted_tuples(
        bars.trade_bars(trades, event_types=["trade"]), *columns
    )[0] == (at(0), 2, 4, 104.5, 3.0)


def test_trade_bars_count_streamed_trades_with_null_price(spark):
    events = [
        trade_event(1, "10", "1"),
        trade_event(2, "x", "3"),
        trade_event(3, s=None),
        trade_event(4, E="4"),
    ]
    ticks = records.trade_ticks(
        table(spark, "topic_log", [topic_record(5, event) for event in events])
    )
    assert collect_sorted_tuples(
        bars.trade_bars(ticks), "trade_count", "total_volume", "vwap"
    ) == [(2, 4, 2.5)]


def test_volatility_alert_requires_stddev_strictly_above_threshold(spark):
    low_prices = [
        Decimal(cents) / 100 for cents in (1_210, 12_601, 102_207, 3_276_599, 6_553_433)
    ]
    rows = [
        trade(i / 100, low + side * (4 + excess), symbol=f"{low}+{excess}")
        for low in low_prices
        for excess in (0, Decimal("1e-8"))
        for side in (0, 1)
        for i in range(300)
    ]
    flags = collect_sorted_tuples(
        bars.trade_metrics(table(spark, "trades", rows).repartition(7)),
        "symbol",
        "volatility_alert",
    )
    assert len(flags) == 10
    assert all(alert != symbol.endswith("+0") for symbol, alert in flags)


def test_minimum_price_increment_on_one_trade_triggers_volatility_alert(spark):
    prices = {
        "tipped": ["100"] * 10 + ["104"] * 9 + ["104.00000001"],
        "huge": ["9e11", "8e11"],
        "flat": ["9e11"] * 2,
    }
    rows = [
        trade(0, price, symbol=symbol) for symbol in prices for price in prices[symbol]
    ]
    flags = collect_sorted_tuples(
        bars.trade_metrics(table(spark, "trades", rows)), "symbol", "volatility_alert"
    )
    assert flags == [("flat", False), ("huge", True), ("tipped", True)]


def test_constant_prices_have_zero_stddev_regardless_of_partitioning(spark):
    trades = table(
        spark, "trades", [trade(second, "40000.1") for second in range(290)]
    ).repartition(7)
    assert {row["price_stddev"] for row in collect_dicts(bars.trade_bars(trades))} == {
        0.0
    }
    assert {
        row["price_stddev"]
        for row in collect_dicts(bars.roll_up_trade_bars(trades, [60, 300]))
    } == {0.0}


def test_display_vwap_is_rounded_from_exact_sums(spark):
    rows = [
        trade(0, "40000.00499999"),
        trade(1, "40000.005"),
        trade(60, "-0.00000001"),
        trade(61, 0),
    ]
    rows += [trade(120, "9e11", "9e11"), trade(121, 1), trade(180, 5, 0)]
    display_bars = collect_sorted_tuples(
        bars.trade_bars(table(spark, "trades", rows), for_display=True),
        "window_start",
        "vwap",
    )
    overflow_fallback_vwap = pytest.approx(Decimal("9e11"))
    assert [vwap for _, vwap in display_bars] == [
        Decimal("40000.005"),
        Decimal("-1e-8"),
        overflow_fallback_vwap,
        None,
    ]


def test_rollup_rejects_bar_durations_that_are_not_multiples(spark):
    with pytest.raises(ValueError, match="multiple"):
        bars.roll_up_trade_bars(table(spark, "trades", []), [60, 90])


def test_spread_warnings_use_exact_arithmetic(spark):
    cases = {
        "widening": (["100.01", "100.01", "100.10"], "0.04", True),
        "tie": (["100.02", "100.10"], "0.06", False),
        "zero minimum": (["100", "100.01"], "0.005", True),
        "crossed": (["99.99"], "-0.01", True),
        "locked": (["100"], "0", False),
        "rounds to zero": (["100", "100", "100.00000001"], "0", True),
    }
    rows = [
        quote(1, 100, ask, symbol=name)
        for name, (asks, _, _) in cases.items()
        for ask in asks
    ]
    actual = collect_sorted_tuples(
        bars.spread_metrics(table(spark, "book_ticker", rows)),
        "symbol",
        "avg_spread",
        "spread_warning",
    )
    assert_same_rows(
        actual,
        [
            (name, Decimal(mean), has_warning)
            for name, (_, mean, has_warning) in cases.items()
        ],
    )


def test_volume_baselines_skip_empty_minutes_and_cross_midnight(spark):
    volumes = {0: 10, 1: 20, 2: 31, 6: 51, 20: 500}
    trades = table(
        spark,
        "trades",
        [
            trade(DAY_SECONDS + 60 * (minute - 2), 1, volume)
            for minute, volume in volumes.items()
        ],
    )
    flagged_df = baselines.flag_volume_spikes(bars.trade_bars(trades))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            flagged_df, "window_start", "baseline_volume", "volume_spike"
        )
    ] == [
        (None, False),
        (10.0, False),
        (15.0, True),
        (25.5, False),
        (None, False),
    ]


def test_median_of_even_spread_count_preserves_ninth_decimal_place(spark):
    rows = [
        quote(0, 1, "1.00000001"),
        quote(30, 1, "1.00000002"),
        quote(60, 1, "1.00000005"),
    ]
    flagged_df = baselines.flag_spread_over_median(
        bars.spread_bars(table(spark, "book_ticker", rows))
    )
    assert collect_sorted_tuples(
        flagged_df, "window_start", "median_spread", "spread_warning"
    )[2] == (at(60), Decimal("15e-9"), True)


def test_asof_join_matches_fill_to_prevailing_quote_regardless_of_age(spark):
    quotes = [
        quote(10, 1, 3, update_id=2),
        quote(10, 5, 7, update_id=9),
        quote(3 * DAY_SECONDS, 8, 9, update_id=1),
    ]
    fills = [
        trade(9, 6),
        trade(10, 7),
        trade(2 * DAY_SECONDS, 5),
        trade(11, 6, symbol="BBB"),
    ]
    joined_df = microstructure.with_prevailing_quote(
        table(spark, "trades", fills), table(spark, "book_ticker", quotes)
    )
    assert collect_sorted_tuples(
        joined_df, "event_time", "update_id", "effective_spread"
    ) == [
        (at(9), None, None),
        (at(10), 9, 2),
        (at(11), None, None),
        (at(2 * DAY_SECONDS), 9, 2),
    ]


def test_time_weighted_spread_carries_quote_across_windows_until_stale(spark):
    rows = [
        quote(27, 0, 9, update_id=1),
        quote(27, 0, 1, update_id=2),
        quote(31, 0, 4),
        quote(55, 0, 7),
    ]
    weighted_df = microstructure.compute_time_weighted_spread(
        table(spark, "book_ticker", rows)
    )
    assert_same_rows(
        collect_sorted_tuples(weighted_df),
        [("AAA", at(0), 3_000_000, 1.0), ("AAA", at(30), 11_000_000, 56 / 11)],
    )
