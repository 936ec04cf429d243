"""Tests for alert states and notifications, in batch jobs and across streaming restarts."""

import re
import time
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest

from tests import brute_force
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_dicts,
    last_executed_plan,
    query,
    quote,
    topic_record,
    trade,
    trade_event,
    collect_sorted_tuples,
)
from tickloom.functions.times import from_micros
from tickloom.plans import alerting, anomalies, metrics
from tickloom.plans.alerting_sql import OPEN_BAR_STATES
from tickloom.plans.shared_sql import RISK_BARS_CTE
from tickloom.settings import DEFAULTS, Alerting
from tickloom.sources.schemas import EVALUATION_FAILURES
from tickloom.sources.store import Store
from tickloom.streaming.open_bars import RuleEvaluator
from tickloom.streaming.runtime import Pace


def make_volatile_trades(*minutes: int, symbol: str = "AAA") -> list[dict]:
    return [
        trade(60 * minute + 1, price, symbol=symbol)
        for minute in minutes
        for price in (10, 20)
    ]


def market(base_dir, trades: list[dict], quotes: list[dict] = ()) -> str:
    append_table_file(base_dir, "trades", trades)
    return append_table_file(base_dir, "book_ticker", quotes)


def expected_notifications(data_dir: str, key_columns: str) -> list[tuple]:
    starts_by_alert = defaultdict(set)
    flagged_sql = f"WITH {RISK_BARS_CTE} SELECT {key_columns}, epoch(window_start)::BIGINT FROM risk_bars WHERE flagged"
    for *alert_key, start in query(data_dir, flagged_sql):
        starts_by_alert[tuple(alert_key)].add(start)
    return [
        (*alert_key, from_micros(second * 10**6), kind)
        for alert_key, starts in starts_by_alert.items()
        for second, kind in brute_force.simulate_notifications(starts)
    ]


def test_outbox_matches_simulation_and_is_idempotent(spark, data_dir, tmp_path):
    expected = expected_notifications(data_dir, "alert_name")
    assert expected
    for _ in range(2):
        outbox = collect_sorted_tuples(
            alerting.alert_mail_outbox(spark, data_dir, tmp_path)
        )
        assert_same_rows([email[:3] for email in outbox], expected)
    rules = {rule.name: rule for rule in DEFAULTS.alerting.rules}
    for name, _, _, subject, body in outbox:
        assert subject == f"[Crypto Alert] {name} triggered"
        assert all(
            part in body
            for part in (name, rules[name].summary, rules[name].details, "https://")
        )


@pytest.mark.parametrize(
    "job", [alerting.symbol_alert_notices, alerting.symbol_alert_notices_stream]
)
def test_symbol_notifications_match_simulation(spark, data_dir, job):
    notifications = collect_sorted_tuples(job(spark, data_dir))
    assert notifications
    assert_same_rows(
        notifications, expected_notifications(data_dir, "alert_name, symbol")
    )


def test_rule_fires_only_after_hold_period(spark, tmp_path):
    data_dir = market(tmp_path, make_volatile_trades(0, 2, 3))
    outbox = alerting.alert_mail_outbox(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(outbox, "sent_at", "kind") == [
        (at(210), "firing"),
        (at(510), "resolved"),
    ]
    states = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/alert_states"), "tick", "state"
    )
    transitions = {
        0: "Pending",
        60: "Normal",
        120: "Pending",
        180: "Firing",
        240: "Normal",
    }
    assert states == [(at(second), state) for second, state in transitions.items()]


def test_alert_timing_is_configurable(spark, tmp_path):
    timing = Alerting(
        tick_seconds=10,
        hold_seconds=0,
        wait_seconds=5,
        check_seconds=20,
        repeat_seconds=40,
    )
    settings = replace(DEFAULTS, alerting=timing)
    outbox = alerting.alert_mail_outbox(
        spark, market(tmp_path, make_volatile_trades(0)), settings=settings
    )
    assert collect_sorted_tuples(outbox, "sent_at", "kind") == [
        (at(5), "firing"),
        (at(45), "repeat"),
        (at(65), "resolved"),
    ]


def test_rejects_tick_interval_misaligned_with_bars(spark, tmp_path):
    settings = replace(DEFAULTS, alerting=Alerting(tick_seconds=20))
    with pytest.raises(ValueError, match="tick_seconds"):
        alerting.alert_rule_evaluations(spark, market(tmp_path, []), settings)


def test_notifier_state_persists_across_restarts(spark, tmp_path):
    def run(minutes: range, run_mode: Pace) -> list[tuple]:
        data_dir = market(
            tmp_path, make_volatile_trades(*minutes), [quote(60 * minutes[-1], 1, 2)]
        )
        notifications = alerting.symbol_alert_notices_stream(
            spark, data_dir, tmp_path / "out", pace=run_mode
        )
        return collect_sorted_tuples(notifications, "sent_at", "kind")

    expected = [(at(90), "firing"), (at(3_690), "repeat"), (at(4_890), "resolved")]
    assert run(range(10), Pace.CATCH_UP) == expected[:1]
    assert run(range(10, 70), Pace.CATCH_UP) == expected[:2]
    assert run(range(70, 80), Pace.FINAL) == expected


def test_rule_states_resume_after_restart_and_resolve_without_new_events(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    data_dir = market(
        tmp_path,
        [*make_volatile_trades(0), trade(80, 10, symbol="BBB")],
        [quote(80, 1, 2)],
    )
    states = alerting.alert_states_stream(spark, data_dir, out_dir, pace=Pace.CATCH_UP)
    assert collect_sorted_tuples(states, "tick", "state") == [(at(0), "Pending")]
    market(tmp_path, [trade(90, 20, symbol="BBB")])
    states = alerting.alert_states_stream(spark, data_dir, out_dir)
    assert collect_sorted_tuples(states, "tick", "state") == [
        (at(0), "Pending"),
        (at(60), "Firing"),
        (at(120), "Normal"),
    ]


def test_open_stress_window_survives_restart(spark, tmp_path):
    out_dir = tmp_path / "out"
    data_dir = market(
        tmp_path, [trade(45, 10)], [quote(1, 1, 1), quote(2, 1, 4), quote(45, 1, 9)]
    )
    assert anomalies.stress_minutes_stream(
        spark, data_dir, out_dir, pace=Pace.CATCH_UP
    ).isEmpty()
    market(tmp_path, [trade(50, 20)])
    assert collect_sorted_tuples(
        anomalies.stress_minutes_stream(spark, data_dir, out_dir)
    ) == [("AAA", at(0), 5.0, 1, 3)]


def test_alerts_use_per_signal_thresholds(spark, tmp_path):
    signal_configs = {
        "low": (True, 4.9),
        "tie": (True, 5.0),
        "default": (True, None),
        "nan": (True, float("nan")),
    }
    signal_configs |= {"paused": (False, 0.0), "unset": (None, 0.0)}
    signals = [
        {
            "signal_id": name,
            "symbol": "AAA",
            "enabled": enabled,
            "threshold_vol": threshold,
        }
        for name, (enabled, threshold) in signal_configs.items()
    ]
    append_table_file(tmp_path, "signals", signals)
    alerts = anomalies.signal_threshold_alerts_stream(
        spark, market(tmp_path, make_volatile_trades(0))
    )
    assert collect_sorted_tuples(alerts, "signal_id", "alert_limit") == [
        ("default", 2.0),
        ("low", 4.9),
    ]


@pytest.mark.parametrize("other_signals", [0, 100_001])
def test_unwatched_symbols_do_not_advance_watermark_and_restart_adds_no_duplicates(
    spark, tmp_path, other_signals
):
    symbols = ["AAA", *(f"IDLE{i}" for i in range(other_signals))]
    append_table_file(
        tmp_path,
        "signals",
        [
            {"signal_id": symbol, "symbol": symbol, "enabled": True}
            for symbol in symbols
        ],
    )

    def run(trades: list[dict], quotes: list[dict], run_mode: Pace) -> list[tuple]:
        data_dir = market(tmp_path, trades, quotes)
        alerts = anomalies.signal_threshold_alerts_stream(
            spark, data_dir, tmp_path / "out", pace=run_mode
        )
        return collect_sorted_tuples(alerts, "window_start", "measure")

    initial_trades = [
        *make_volatile_trades(0),
        trade(121, 10),
        trade(600, 1, symbol="UNWATCHED"),
    ]
    assert run(
        initial_trades, [quote(121, 1, 2), quote(600, 1, 2, "UNWATCHED")], Pace.CATCH_UP
    ) == [(at(0), 5)]
    assert run([trade(122, 30)], [], Pace.FINAL) == [(at(0), 5), (at(120), 10)]


@pytest.mark.parametrize(
    "job", [alerting.alert_state_history, alerting.alert_states_stream]
)
def test_rule_fires_after_one_hour_hold_period(spark, tmp_path, job):
    settings = replace(DEFAULTS, alerting=Alerting(hold_seconds=3_600))
    states = job(
        spark, market(tmp_path, make_volatile_trades(*range(62))), settings=settings
    )
    assert collect_sorted_tuples(states, "tick", "state") == [
        (at(0), "Pending"),
        (at(3_600), "Firing"),
        (at(3_720), "Normal"),
    ]


def test_rerun_with_new_data_retracts_premature_resolution(spark, tmp_path):
    for minutes, resolved_at in ((range(5), 390), (range(5, 20), 1_290)):
        data_dir = market(tmp_path, make_volatile_trades(*minutes))
        outbox = alerting.alert_mail_outbox(spark, data_dir, tmp_path / "out")
        assert collect_sorted_tuples(outbox, "sent_at", "kind") == [
            (at(90), "firing"),
            (at(resolved_at), "resolved"),
        ]
    assert collect_sorted_tuples(outbox) == collect_sorted_tuples(
        alerting.alert_mail_outbox(spark, data_dir)
    )


def test_failed_evaluation_sets_error_state_and_resets_hold_period(spark, tmp_path):
    failures = [("Volatility Alert", at(90), "made-up failure")] * 2 + [
        ("Spread Warning", at(30), "elsewhere")
    ]
    spark.createDataFrame(failures, EVALUATION_FAILURES).write.parquet(
        f"{tmp_path}/failures"
    )
    data_dir = market(tmp_path, make_volatile_trades(*range(4)))
    states = alerting.alert_states_with_failures(
        spark, data_dir, failures_path=f"{tmp_path}/failures"
    )
    transitions = {
        0: "Pending",
        60: "Firing",
        90: "Error",
        120: "Pending",
        180: "Firing",
        240: "Normal",
    }
    assert collect_sorted_tuples(states, "tick", "state") == [
        (at(second), state) for second, state in transitions.items()
    ]
    assert collect_sorted_tuples(states.dropna(), "previous_state", "error_text") == [
        ("Firing", "made-up failure")
    ]


def test_subscribers_receive_each_notification_once_when_due(spark, tmp_path):
    # Synthetic member data.
    append_table_file(
        tmp_path,
        "members",
        [
            {"member_id": key, "name": "<Kim>", "email": "k@example.com"}
            for key in "abc"
        ],
    )
    signal = {
        "signal_id": "s",
        "symbol": "AAA",
        "name": "A & A",
        "enabled": True,
        "threshold_vol": 4.0,
    }
    append_table_file(
        tmp_path,
        "signals",
        [signal, {**signal, "signal_id": "calm", "threshold_vol": 5.0}],
    )
    subscriptions = [
        (["s", "s"], ["a", "a", None, "gone"]),
        (["s"], ["a", "b"]),
        (["calm"], ["c"]),
    ]
    groups = [
        {"group_id": str(i), "signal_ids": ids[0], "member_ids": ids[1]}
        for i, ids in enumerate(subscriptions)
    ]
    append_table_file(tmp_path, "member_groups", groups)

    def run(trades: list[dict]) -> list[tuple]:
        outbox = alerting.subscriber_alert_outbox(
            spark, market(tmp_path, trades), tmp_path / "out"
        )
        return collect_sorted_tuples(outbox, "sent_at", "member_id", "kind")

    firing = [(at(90), member, "firing") for member in "ab"]
    assert run([*make_volatile_trades(0, 1), trade(449, 1)]) == firing
    assert run([trade(450, 1)]) == firing + [
        (at(390), member, "resolved") for member in "ab"
    ]
    for email in collect_dicts(
        Store.at(spark, tmp_path / "out").table("subscriber_outbox").read()
    ):
        assert all(
            text in email["body"]
            for text in ("&lt;Kim&gt;", "A &amp; A", "Volatility Alert", email["kind"])
        )


def subscribe(base_dir, member_ids: list[str]) -> None:
    """Add synthetic members and a group that subscribes them to signal ``s``."""
    append_table_file(
        base_dir,
        "members",
        [
            {"member_id": key, "name": key, "email": f"{key}@example.com"}
            for key in member_ids
        ],
    )
    append_table_file(
        base_dir,
        "member_groups",
        [{"group_id": member_ids[0], "signal_ids": ["s"], "member_ids": member_ids}],
    )


def make_alert_cycle_trades(start_minutes: range) -> list[dict]:
    """Build trades whose alert fires 90 seconds after each start minute and resolves five minutes later."""
    return [
        *make_volatile_trades(
            *(start + offset for start in start_minutes for offset in (0, 1))
        ),
        trade(60 * start_minutes[-1] + 450, 1),
    ]


def test_subscriber_outbox_compresses_well_without_extra_sort(spark, tmp_path):
    append_table_file(
        tmp_path,
        "signals",
        [{"signal_id": "s", "symbol": "AAA", "name": "A", "enabled": True}],
    )
    subscribe(tmp_path, [sha256(b"%d" % i).hexdigest()[:32] for i in range(4_000)])
    outbox = alerting.subscriber_alert_outbox(
        spark,
        market(tmp_path, make_alert_cycle_trades(range(1290, 1590, 10))),
        tmp_path / "out",
    )
    assert outbox.count() == outbox.distinct().count() == 4_000 * 60
    assert (
        sum(file.stat().st_size for file in (tmp_path / "out").rglob("*.parquet"))
        < 10 * 4_000 * 60
    )

    write_plan = last_executed_plan(
        spark,
        f"InsertIntoHadoopFsRelationCommand.*{tmp_path.name}/out/subscriber_outbox",
    )
    assert (
        re.search(r"\b(Sort|Exchange|SortMergeJoin)\b", write_plan)[1]
        == "SortMergeJoin"
    )


def test_rerun_appends_only_missing_subscriber_emails(spark, tmp_path):
    append_table_file(
        tmp_path,
        "signals",
        [{"signal_id": "s", "symbol": "AAA", "name": "A", "enabled": True}],
    )

    def run(trades: list[dict]) -> list[tuple]:
        outbox = alerting.subscriber_alert_outbox(
            spark, market(tmp_path, trades), tmp_path / "out"
        )
        return collect_sorted_tuples(outbox, "sent_at", "member_id", "kind")

    def expected_emails(start_minutes: range, members: str) -> list[tuple]:
        notifications = [
            (60 * start + delay, kind)
            for start in start_minutes
            for delay, kind in ((90, "firing"), (390, "resolved"))
        ]
        return [
            (at(second), member, kind)
            for second, kind in notifications
            for member in members
        ]

    # The first day has more than 64 notifications. The rerun adds earlier ones, next-day ones and a new member.
    subscribe(tmp_path, ["a"])
    assert run(make_alert_cycle_trades(range(1000, 1400, 10))) == expected_emails(
        range(1000, 1400, 10), "a"
    )
    subscribe(tmp_path, ["b"])
    new_trades = make_alert_cycle_trades(
        range(950, 1000, 10)
    ) + make_alert_cycle_trades(range(1400, 1500, 10))
    assert run(new_trades) == run([]) == expected_emails(range(950, 1500, 10), "ab")


def test_open_bar_rules_evaluate_records_logged_before_each_tick(spark, data_dir):
    evaluations = alerting.open_bar_alerting_stream(spark, data_dir)
    assert assert_matches_sql(evaluations.drop("notice"), OPEN_BAR_STATES, data_dir) > 0


def test_open_bar_rules_persist_hold_and_throttle_state_across_restarts(
    spark, tmp_path
):
    def run(*minutes: int, until: int) -> list[tuple]:
        records = [
            topic_record(60 * minute + 1, trade_event(60 * minute, price))
            for minute in minutes
            for price in ("10", "20")
        ]
        data_dir = append_table_file(
            tmp_path, "topic_log", [*records, topic_record(until, None)]
        )
        evaluations = alerting.open_bar_alerting_stream(
            spark, data_dir, tmp_path / "out", pace=Pace.CATCH_UP
        )
        volatility_df = evaluations.filter("alert_name = 'Volatility Alert'")
        return [
            row[1:]
            for row in collect_sorted_tuples(volatility_df, "tick", "state", "notice")
        ]

    expected = (
        [("Pending", None)] * 2
        + [("Firing", None), ("Firing", "firing")]
        + [("Normal", None)] * 9
    )
    assert run(0, until=50) == expected[:2]
    assert run(1, until=409) == expected
    assert run(until=410) == [*expected, ("Normal", "resolved")]
    outbox = Store.at(spark, tmp_path / "out").table("live_alert_outbox").read()
    assert collect_sorted_tuples(outbox, "sent_at", "kind") == [
        (at(110), "firing"),
        (at(410), "resolved"),
    ]


def test_live_rule_returns_to_normal_when_stored_open_bar_flag_clears(spark, tmp_path):
    store = Store.at(spark, tmp_path / "out")
    for prices, now in ((["10", "16"], 21), (["13"] * 20, 50)):
        data_dir = append_table_file(
            tmp_path,
            "topic_log",
            [topic_record(1, trade_event(1, price)) for price in prices],
        )
        metrics.trade_metrics_stream(spark, data_dir, store.root)
        RuleEvaluator(store, DEFAULTS).evaluate_stored(at(now))
    evaluations = (
        store.table("rule_evaluations").read().filter("alert_name = 'Volatility Alert'")
    )
    assert collect_sorted_tuples(evaluations, "tick", "flagged_bars", "state") == [
        (at(20), 1, "Pending"),
        (at(50), 0, "Normal"),
    ]


def test_live_rule_keeps_evaluating_while_feed_is_idle(spark, tmp_path):
    store = Store.at(spark, tmp_path)
    query = RuleEvaluator(
        store, replace(DEFAULTS, alerting=Alerting(tick_seconds=2))
    ).start_live()
    try:
        deadline = time.monotonic() + 120
        while (
            len(
                states := collect_sorted_tuples(
                    store.table("rule_evaluations").read(), "state"
                )
            )
            < 4
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        query.stop()
    assert set(states) == {("Normal",)}
