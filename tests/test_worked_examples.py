"""Job tests on small, hand-checked inputs covering ties, nulls and range boundaries. All personal data is fictional."""

import math
from decimal import Decimal

import pytest

from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    epoch_millis_at,
    quote,
    topic_record,
    trade,
    trade_event,
    collect_sorted_tuples,
)
from tickloom.cli import JOBS

DAY_SECONDS = 86_400


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            append_table_file(tmp_path / name, table, rows)
        return collect_sorted_tuples(JOBS[name](spark, str(tmp_path / name)))

    return run_job


def make_price_swing(seconds: float, deviation: float, **fields) -> list[dict]:
    return [trade(seconds, 100 + sign * deviation, **fields) for sign in (-1, 1)]


SIGNALS = [
    {"signal_id": "on", "symbol": "AAA", "enabled": True},
    {"signal_id": "off", "symbol": "BBB", "enabled": False},
    {"signal_id": "unset", "symbol": "CCC", "enabled": None},
]
MEMBERS = [
    {"member_id": key, "seq": seq, "name": key, "email": f"{key}@x"}
    for key, seq in zip("abcd", (2, 1, 2, 3))
]
GROUPS = [
    {
        "group_id": "g",
        "name": "G",
        "signal_ids": ["on", "on", "gone", None],
        "member_ids": ["c", "a", "a", "b", None],
    },
    {
        "group_id": "h",
        "name": "G",
        "signal_ids": ["on", "off"],
        "member_ids": ["a", "D"],
    },
    {"group_id": "i", "name": "I", "signal_ids": [], "member_ids": []},
]
REGISTRY = {"signals": SIGNALS, "members": MEMBERS, "member_groups": GROUPS}
DELIVERIES = [
    dict(
        zip(
            (
                "dispatch_id",
                "attempt_no",
                "attempted_at",
                "signal_name",
                "email",
                "error_text",
            ),
            attempt,
        ),
        subject="s",
    )
    for attempt in [
        (1, 1, at(1), "first", "A@x", "full"),
        *[(1, 2, at(2), "renamed", "a@x", None)] * 2,
        (1, 3, at(3.9), "renamed", "a@x", ""),
        (2, 1, at(3.1), "first", "b@x", "bounced"),
        (3, 1, at(9), "lost", "b@x", "gone"),
        (3, 2, at(9), "lost", None, "no connection"),
    ]
]


def test_subscribed_frames(run):
    payloads = ['{"stream": "aaa@trade"}'] * 2 + [
        '{"stream": "AAA@trade"}',
        '{"stream": "bbb@trade"}',
        None,
    ]
    frames = [
        {"frame_seq": seq, "received_at": at(seq), "frame": payload}
        for seq, payload in enumerate(payloads)
    ]
    assert run("subscribed_frames", signals=SIGNALS, feed_frames=frames) == [
        ("aaa@aggTrade", 0, None, None),
        ("aaa@bookTicker", 0, None, None),
        ("aaa@trade", 2, at(0), at(1)),
    ]


def test_fill_candles(run):
    trades = [
        trade(0, 12, 1, trade_id=2),
        trade(0, 11, 0, trade_id=1),
        trade(59.999999, 8, 3, is_buyer_maker=True),
    ]
    trades += [
        trade(30, 99, event_type="aggTrade"),
        trade(60, 5, 0, is_buyer_maker=True),
    ]
    assert run("fill_candles", trades=trades) == [
        ("AAA", at(0), 11, 12, 8, 8, 3, 4, 1, 9.0),
        ("AAA", at(60), 5, 5, 5, 5, 1, 0, 0, None),
    ]


def test_mid_price_bars(run):
    quotes = [
        quote(1, 9, 5, update_id=2),
        quote(1, 1, "1.00000001", update_id=1),
        quote(2, 3, 3, update_id=0),
    ]
    min_mid_price = Decimal("1.000000005")
    assert run("mid_price_bars", book_ticker=quotes) == [
        ("AAA", at(0), min_mid_price, 7, min_mid_price, 3, 3)
    ]


def test_relative_volatility(run):
    trades = [
        *make_price_swing(DAY_SECONDS - 60, 1),
        *make_price_swing(DAY_SECONDS, 2),
        *make_price_swing(DAY_SECONDS + 240, 3.5),
        *make_price_swing(DAY_SECONDS + 600, 9),
    ]
    actual = [row[2:] for row in run("relative_volatility", trades=trades)]
    assert actual == [
        (1, None, False),
        (2, 1, False),
        (3.5, 1.5, True),
        (9, None, False),
    ]


def test_smoothed_volume_baseline(run):
    trades = [
        trade(second, 1, volume)
        for second, volume in {
            0: 3,
            60: 6,
            120: 0,
            DAY_SECONDS: 100,
            DAY_SECONDS + 60: 1,
        }.items()
    ]
    actual = [row[2:] for row in run("smoothed_volume_baseline", trades=trades)]
    assert actual == [
        (3, None, False),
        (6, 3, False),
        (100, 4, True),
        (1, 16 / 3, False),
    ]


def test_anomaly_episodes(run):
    trades = [
        *make_price_swing(DAY_SECONDS - 60, 3),
        *make_price_swing(DAY_SECONDS, 5),
        *make_price_swing(DAY_SECONDS + 60, 2),
        *make_price_swing(DAY_SECONDS + 120, 4),
        *make_price_swing(DAY_SECONDS + 240, 6),
    ]
    assert run(
        "anomaly_episodes", trades=trades, book_ticker=[quote(0, 1, 1), quote(29, 1, 2)]
    ) == [
        ("spread", "AAA", at(0), at(30), 1, 0.5),
        ("volatility", "AAA", at(DAY_SECONDS - 60), at(DAY_SECONDS + 60), 2, 5),
        ("volatility", "AAA", at(DAY_SECONDS + 120), at(DAY_SECONDS + 180), 1, 4),
        ("volatility", "AAA", at(DAY_SECONDS + 240), at(DAY_SECONDS + 300), 1, 6),
    ]


def test_threshold_backtest(run):
    quotes = [quote(0, 0, 1), quote(1, 0, 5)]
    actual = run(
        "threshold_backtest",
        trades=[*make_price_swing(0, 1), *make_price_swing(60, 4)],
        book_ticker=quotes,
    )
    assert [row[3:] for row in actual] == [(1, n) for n in (1, 1, 0, 0, 0)] + [
        (2, n) for n in (2, 2, 1, 1, 0, 0)
    ]


def test_alert_routing(run):
    trades = [
        *make_price_swing(0, 3),
        *make_price_swing(60, 3),
        *make_price_swing(120, 2),
        *make_price_swing(0, 9, symbol="BBB"),
        *make_price_swing(0, 9, symbol="CCC"),
    ]
    actual = run(
        "alert_routing", trades=trades, book_ticker=[quote(90, 2, 1)], **REGISTRY
    )
    assert actual == [(member, "AAA", f"{member}@x", 2, 1, at(90)) for member in "abc"]


def test_ingest_latency(run):
    def make_record(event_time: float, ingestion_time: float, log_time: float) -> dict:
        return topic_record(
            log_time,
            trade_event(event_time, ingestion_timestamp=at(ingestion_time).isoformat()),
        )

    log = [
        make_record(59, 60, 63),
        make_record(5, 4.5, 5.5),
        topic_record(1, trade_event(1, ingestion_timestamp="soon")),
    ]
    assert run("ingest_latency", topic_log=log) == [
        ("AAA", at(0), 2, -500_000, 250_000, 10**6, 2e6, 3 * 10**6, 1)
    ]


def test_late_trade_audit(run):
    arrivals = [
        (0, 69.999, "1"),
        (10, 5, "2"),
        (19, 70, "4"),
        (20, 6, "8"),
        (21, 7, "x"),
        (22, 60, "16"),
    ]
    log = [
        topic_record(log_time, trade_event(event_time, quantity=quantity))
        for log_time, event_time, quantity in arrivals
    ]
    assert run("late_trade_audit", topic_log=log) == [("AAA", at(0), 1, 2, 8)]


def test_live_vs_landed_bars(run):
    events = [
        trade_event(60, T=epoch_millis_at(59.999)),
        *[trade_event(120, t=1)] * 2,
        trade_event(180),
    ]
    events += [trade_event(240, quantity="x")]
    actual = [
        row[2:]
        for row in run(
            "live_vs_landed_bars",
            topic_log=[topic_record(0, event) for event in events],
        )
    ]
    assert [row[:4] for row in actual] == [
        (0, 1, 0, 1),
        (1, 0, 1, 0),
        (2, 1, 2, 1),
        (1, 1, 1, 1),
        (1, 0, 0, 0),
    ]
    assert [row[4] for row in actual] == [False, False, False, True, False]


def test_alerts_on_open_bars(run):
    transient_spike_trades = [
        *make_price_swing(0, 3),
        *(trade(20, 100) for _ in range(7)),
    ]
    late_trades = make_price_swing(1, 5, symbol="BBB", ingestion_timestamp=at(40))
    assert run("alerts_on_open_bars", trades=transient_spike_trades + late_trades) == [
        (at(10), 1, 1, 1, True),
        (at(20), 1, 1, 1, True),
        (at(30), 0, 0, 1, False),
        (at(40), 0, 0, 1, False),
        (at(50), 1, 0, 0, True),
    ]


def test_feed_outages(run):
    log = [
        topic_record(second, {})
        for second in (
            DAY_SECONDS - 8,
            DAY_SECONDS - 3,
            DAY_SECONDS - 3,
            DAY_SECONDS + 2.000001,
        )
    ]
    log += [
        topic_record(DAY_SECONDS, {"p": "x"}),
        topic_record(DAY_SECONDS, {}, "market.status"),
    ]
    assert run("feed_outages", topic_log=log) == [
        (at(DAY_SECONDS - 3), at(DAY_SECONDS + 2), at(DAY_SECONDS + 2.000001), 1)
    ]


def test_latest_trades(run):
    sort_keys = [
        (9, "b", 1),
        (8, "B", 7),
        (8, "a", 1),
        (8, "a", 2),
        (7, "A", 1),
        (7, "A", 2),
    ]
    trades = [
        trade(second, 1, symbol=symbol, trade_id=trade_id)
        for second, symbol, trade_id in reversed(sort_keys)
    ]
    expected = [
        (rank, at(second), *rest, 1)
        for rank, (second, *rest) in enumerate(sort_keys[:5], 1)
    ]
    assert run("latest_trades", trades=trades) == expected


def test_latest_bars(run):
    trades = [
        trade(60, "1.005", symbol="a"),
        trade(119, 7, 0, "Z"),
        *(trade(0, 1, symbol=symbol) for symbol in "EDCBA"),
    ]
    expected_latest = [(1, at(60), "Z", None, 1), (2, at(60), "a", Decimal("1.01"), 1)]
    assert run("latest_bars", trades=trades) == expected_latest + [
        (rank, at(0), symbol, 1, 1) for rank, symbol in enumerate("ABCD", 3)
    ]


def test_unassigned_members(run):
    assert run("unassigned_members", **REGISTRY) == [("d", "d", "d@x")]


def test_group_roster(run):
    expected = [
        ("g", "G", 3, ["b@x", "a@x", "c@x"], 4),
        ("h", "G", 1, ["a@x"], 2),
        ("i", "I", 0, [], 0),
    ]
    assert run("group_roster", **REGISTRY) == expected


def test_group_signal_matrix(run):
    matrix = run("group_signal_matrix", **REGISTRY)
    assert [row[:2] for row in matrix if row[3]] == [
        ("g", "on"),
        ("h", "off"),
        ("h", "on"),
    ]
    assert [(row[1], row[4]) for row in matrix] == [
        ("off", True),
        ("on", False),
        ("unset", True),
    ] * 3


def test_registry_counts(run):
    assert run("registry_counts", **REGISTRY) == [(1, 2, 3, 4, 6, 1)]


def test_group_reference_audit(run):
    assert run("group_reference_audit", **REGISTRY) == [
        ("g", "repeated_member", "a", 2),
        ("g", "repeated_signal", "on", 2),
        ("g", "shared_member", "a", 2),
        ("g", "unknown_signal", "gone", 1),
        ("h", "shared_member", "a", 1),
        ("h", "unknown_member", "D", 1),
    ]


def test_dispatch_totals(run):
    assert run("dispatch_totals", deliveries=DELIVERIES) == [
        ("all", "", 2, 1, 3),
        ("signal", "first", 2, 1, 3),
    ]


def test_recent_dispatches(run):
    common_fields = (at(3), "Jan 1, 00:00", "first", "s")
    assert run("recent_dispatches", deliveries=DELIVERIES) == [
        (1, 2, *common_fields, 0, 1),
        (2, 1, *common_fields, 1, 2),
    ]


def test_member_delivery_health(run):
    actual = run("member_delivery_health", deliveries=DELIVERIES, members=MEMBERS[:3])
    assert actual == [("a", 1, 2, 1, ""), ("b", 0, 2, 2, "gone"), ("c", 0, 0, 0, None)]


def test_volume_baseline_regression(run):
    def make_trade_pairs(symbol: str, baselines: list[int]) -> list[dict]:
        volumes = [
            (base, base * base * factor) for base in baselines for factor in (1, 4)
        ]
        return [
            trade(600 * n + 60 * lag, 1, pair[lag], symbol)
            for n, pair in enumerate(volumes)
            for lag in (0, 1)
        ]

    trades = (
        make_trade_pairs("AAA", [1, 2, 3, 4, 5])
        + make_trade_pairs("FEW", [1, 2, 3, 4])
        + make_trade_pairs("FLAT", [3] * 5)
    )
    assert_same_rows(
        run("volume_baseline_regression", trades=trades),
        [("AAA", 10, 2, math.log(2), math.log(2))],
    )
