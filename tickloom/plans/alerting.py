"""Jobs that turn flagged bars into alert states, notifications and emails."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.times import EPOCH
from tickloom.operators import alerts, audience, notices
from tickloom.operators.bars import TRADE_BAR_SECONDS
from tickloom.plans import shared
from tickloom.session import materialize, run_concurrently
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import get_latest_timestamp, read_tables
from tickloom.sources.parquet import DAY_COLUMN, SLOT_COLUMN, empty
from tickloom.sources.schemas import EVALUATION_FAILURES
from tickloom.sources.store import Store
from tickloom.streaming.alerts import (
    start_rule_states,
    start_symbol_notices,
    start_symbol_states,
)
from tickloom.streaming.metrics import start_metrics_service
from tickloom.streaming.open_bars import RuleEvaluator
from tickloom.streaming.runtime import Pace, run_stages, await_queries


def alert_rule_evaluations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the rules every 30 seconds over all history, counting flagged bars in the last minute."""
    return alerts.evaluate_rules(
        shared.risk_bars(spark, data_dir, settings), settings.alerting
    )


def alert_state_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each rule's historical state transitions between Normal, Pending and Firing."""
    return alerts.get_state_transitions(
        shared.risk_bars(spark, data_dir, settings), settings.alerting
    )


def alert_states_with_failures(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    failures_path: str | None = None,
) -> DataFrame:
    """Return each rule's state transitions, accounting for a log of failed evaluations.

    A failure sets the state to Error and restarts the pending period.
    """
    reader = spark.read.schema(EVALUATION_FAILURES)
    failures = (
        reader.parquet(failures_path)
        if failures_path
        else empty(spark, EVALUATION_FAILURES)
    )
    return alerts.get_transitions_with_failures(
        alert_rule_evaluations(spark, data_dir, settings), failures, settings.alerting
    )


def symbol_alert_notices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the notifications each symbol would have triggered, to backtest timing settings on stored history."""
    transitions = alerts.get_state_transitions(
        shared.risk_bars(spark, data_dir, settings), settings.alerting, ["symbol"]
    )
    return notices.throttle_notices(transitions, settings.alerting, ["symbol"])


def alert_mail_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build an email outbox from stored trades and quotes, applying the rules, pending period and throttling.

    Notifications past the end of the data assume that the feed stays idle. A rerun on more data retracts those
    that no longer apply, so the outbox always matches that of a fresh run.
    """
    store = Store.at(spark, out_dir)
    alerting = settings.alerting
    transitions = materialize(
        alerts.get_state_transitions(
            shared.risk_bars(spark, data_dir, settings), alerting
        )
    )
    emails = notices.render_notices(
        notices.throttle_notices(transitions, alerting), alerting
    )
    history = store.table("alert_states")
    outbox = store.table("alert_outbox")
    run_concurrently(
        spark,
        lambda: history.revise(history.read(), transitions),
        lambda: outbox.revise(outbox.read(), emails),
    )
    return outbox.read().drop("recipient")


def subscriber_alert_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build an outbox with one email per subscribed group member and notification.

    Applies per-signal thresholds, the pending period and throttling. A notification is deferred until its
    underlying bars are complete, so later data never retracts an email.
    """
    signals, groups, members = read_tables(
        spark, data_dir, "signals", "member_groups", "members"
    )
    flagged = alerts.signal_alerts(
        shared.risk_bars(spark, data_dir, settings), signals, settings.thresholds
    )
    transitions = alerts.get_state_transitions(
        flagged, settings.alerting, ["signal_id"]
    )
    latest_timestamp = max(
        get_latest_timestamp(spark, data_dir, name) or EPOCH
        for name in ("trades", "book_ticker")
    )
    is_due = col("sent_at") <= latest_timestamp - timedelta(seconds=TRADE_BAR_SECONDS)
    due_notices = materialize(
        notices.throttle_notices(transitions, settings.alerting, ["signal_id"]).filter(
            is_due
        )
    )
    subscribers = audience.get_subscribers(due_notices, groups, members)
    outbox = Store.at(spark, out_dir).table("subscriber_outbox")
    emails = notices.render_subscriber_notices(
        outbox.placed(due_notices),
        signals,
        subscribers,
        settings.subscribers.sender,
        written=outbox.read(),
        order=[DAY_COLUMN, SLOT_COLUMN],
    )
    outbox.append_new(emails)
    return outbox.read().drop("sender", "subject", "body")


def open_bar_alerting_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Run the metric streams and evaluate the rules on bars that are still open.

    On a live feed the rules read the stored metric tables. A backlog is replayed tick by tick instead.
    """
    store = Store.at(spark, out_dir)
    evaluator = RuleEvaluator(store, settings)
    metric_queries = start_metrics_service(
        shared.read_topic_stream(spark, data_dir, settings), store, settings, pace
    )
    if pace is Pace.LIVE:
        await_queries(*metric_queries, evaluator.start_live())
    else:
        await_queries(*metric_queries)
        evaluator.catch_up(shared.read_topic_batch(spark, data_dir, settings))
    return store.table("rule_evaluations").read()


def alert_states_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Track each rule through Normal, Pending and Firing, resolving alerts even when the feed is idle."""
    store = Store.at(spark, out_dir)
    await_queries(
        *start_rule_states(
            *shared.read_market_streams(spark, data_dir), store, settings, pace
        )
    )
    return store.streamed("rule_states")


def symbol_alert_notices_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Throttle notifications per alert and symbol: initial delay, periodic checks, reminders and resolution."""
    store = Store.at(spark, out_dir)
    run_stages(
        pace,
        lambda: start_symbol_states(
            *shared.read_market_streams(spark, data_dir), store, settings, pace
        ),
        lambda: [start_symbol_notices(store, settings, pace)],
    )
    return store.streamed("symbol_notices")


def alert_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route flagged bars through signals and groups, returning one digest row per member and symbol."""
    registry_tables = read_tables(
        spark, data_dir, "signals", "member_groups", "members"
    )
    return audience.route_alerts(
        shared.risk_bars(spark, data_dir, settings), *registry_tables
    )
