"""Alerting on closed bars. Every result is appended to its table exactly once.

Each market data job starts two queries: a late-row log and the main query.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.operators import alerts, bars, baselines
from tickloom.operators.notices import NotificationThrottle, is_firing_transition
from tickloom.operators.records import trade_ticks
from tickloom.operators.sets import union_by_name
from tickloom.settings import Alerting, Settings
from tickloom.sources.store import Store
from tickloom.streaming.late_rows import start_late_row_log, with_window_end
from tickloom.streaming.runtime import (
    Pace,
    append_by_day,
    end_of_input_timestamp,
    start,
    with_heartbeat_watermark,
)

_NOTIFICATION_SCHEMA = "alert_name string, symbol string, sent_at bigint, kind string"
_NOTIFIER_STATE_SCHEMA = (
    "delay bigint, firing boolean, next_check bigint, last_sent bigint"
)


def stream_closed_bars(
    trades: DataFrame, quotes: DataFrame, settings: Settings, mode: Pace
) -> DataFrame:
    """Aggregate trade and quote streams into risk bars, emitting each bar once its window closes."""
    lateness = settings.streams.lateness_seconds
    thresholds = settings.thresholds
    return bars.risk_bars(
        bars.trade_metrics(
            with_heartbeat_watermark(trades, "event_time", mode, lateness), thresholds
        ),
        bars.spread_metrics(
            with_heartbeat_watermark(quotes, "ingestion_timestamp", mode, lateness),
            thresholds,
        ),
    )


def start_volume_spikes(
    records: DataFrame, store: Store, settings: Settings, mode: Pace
) -> list[StreamingQuery]:
    """Append minutes whose trade volume spikes above the baseline to ``volume_spikes``."""
    ticks = trade_ticks(records, settings.topics).dropna(subset="quantity")
    watermarked = with_heartbeat_watermark(
        ticks, "event_time", mode, settings.streams.lateness_seconds
    )
    flagged = baselines.flag_streamed_volume_spikes(
        bars.trade_bars(watermarked), settings.thresholds
    )
    spikes = flagged.where("volume_spike").select(
        "symbol", "window_start", "total_volume", "baseline_volume"
    )
    return _append_with_late_log(
        spikes, "window_start", "volume_spikes", store, settings, mode, ticks
    )


def start_signal_alerts(
    trades: DataFrame,
    quotes: DataFrame,
    signals: DataFrame,
    store: Store,
    settings: Settings,
    mode: Pace,
) -> list[StreamingQuery]:
    """Append bars that breach their signal's thresholds to ``signal_alerts``."""
    enabled_symbols = signals.where("enabled").select("symbol")
    trades, quotes = (
        df.join(enabled_symbols, "symbol", "left_semi") for df in (trades, quotes)
    )
    breaches = alerts.signal_alerts(
        stream_closed_bars(trades, quotes, settings, mode), signals, settings.thresholds
    )
    breaches = breaches.select(
        "signal_id", "symbol", "kind", "window_start", "measure", "alert_limit"
    )
    return _append_with_late_log(
        breaches, "window_start", "signal_alerts", store, settings, mode, trades, quotes
    )


def start_stress_minutes(
    trades: DataFrame, quotes: DataFrame, store: Store, settings: Settings, mode: Pace
) -> list[StreamingQuery]:
    """Append minutes in which a symbol is both volatile and illiquid to ``stress_minutes``."""
    stressed = alerts.stress_minutes(stream_closed_bars(trades, quotes, settings, mode))
    return _append_with_late_log(
        stressed,
        "window_start",
        "stress_minutes",
        store,
        settings,
        mode,
        trades,
        quotes,
    )


def start_rule_states(
    trades: DataFrame, quotes: DataFrame, store: Store, settings: Settings, mode: Pace
) -> list[StreamingQuery]:
    """Evaluate the rules across all symbols and append their state transitions to ``rule_states``."""
    transitions = alerts.get_state_transitions(
        stream_closed_bars(trades, quotes, settings, mode), settings.alerting
    )
    return _append_with_late_log(
        transitions, "tick", "rule_states", store, settings, mode, trades, quotes
    )


def start_symbol_states(
    trades: DataFrame, quotes: DataFrame, store: Store, settings: Settings, mode: Pace
) -> list[StreamingQuery]:
    """Append each tick at which a symbol's alert starts or stops firing to ``symbol_states``.

    Every closed bar also produces a progress marker with a null symbol. These markers report this
    query's progress to the notifier, so it never runs a check before the relevant states are written.
    """
    is_progress_marker = isnull("symbol")
    symbols = array_distinct(array(when(col("flagged"), col("symbol")), lit(None)))
    bars_with_markers = (
        stream_closed_bars(trades, quotes, settings, mode)
        .withColumn("symbol", explode(symbols))
        .withColumn("flagged", ~is_progress_marker)
    )
    states = alerts.compute_tick_states(
        bars_with_markers, settings.alerting, by=["symbol"]
    )
    transitions = states.where(is_firing_transition() | is_progress_marker)
    return _append_with_late_log(
        transitions, "tick", "symbol_states", store, settings, mode, trades, quotes
    )


def start_symbol_notices(
    store: Store, settings: Settings, mode: Pace
) -> StreamingQuery:
    """Stream from ``symbol_states`` and append throttled notifications to ``symbol_notices``.

    This is a separate query because Spark does not allow custom stateful processing after a streaming aggregation.
    """
    heartbeat_mode = Pace.FINAL if mode is Pace.FINAL else Pace.CATCH_UP
    states = with_heartbeat_watermark(
        store.follow("symbol_states"), "decided_at", heartbeat_mode, lateness_seconds=0
    )
    notifications = (
        states.where(col("decided_at") < end_of_input_timestamp())
        .select(
            "alert_name",
            "symbol",
            "decided_at",
            unix_seconds("tick").alias("tick"),
            (unix_seconds("decided_at") - unix_seconds("tick")).alias("delay"),
            (col("state") == alerts.FIRING).alias("firing"),
        )
        .groupBy("alert_name", "symbol")
        .applyInPandasWithState(
            partial(_update_notifier_state, settings.alerting),
            _NOTIFICATION_SCHEMA,
            _NOTIFIER_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("sent_at", timestamp_seconds("sent_at"))
    )
    return _append(notifications, "sent_at", "symbol_notices", store, settings, mode)


def _update_notifier_state(
    alerting: Alerting, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the throttle state for one alert and symbol, and yield any notifications due.

    A tick's state is only known ``delay`` seconds later, when its bar closes.
    """
    delay, *throttle_state = state.get if state.exists else (0,)
    throttle = NotificationThrottle(alerting, *throttle_state)
    notifications = []
    if not state.hasTimedOut:
        for transition in pd.concat(batches).sort_values("tick").itertuples():
            delay = int(transition.delay)
            notifications += throttle.observe(
                int(transition.tick), bool(transition.firing)
            )
    notifications += throttle.run_checks(
        until=state.getCurrentWatermarkMs() // 1_000 - delay
    )

    if throttle.next_check is None:
        state.remove()
    else:
        state.update((delay, throttle.firing, throttle.next_check, throttle.last_sent))
        state.setTimeoutTimestamp((throttle.next_check + delay) * 1_000 - 1)
    if notifications:
        columns = ["alert_name", "symbol", "sent_at", "kind"]
        yield pd.DataFrame(
            [(*key, *notification) for notification in notifications], columns=columns
        )


def _append(
    df: DataFrame,
    time_col: str,
    table_name: str,
    store: Store,
    settings: Settings,
    mode: Pace,
) -> StreamingQuery:
    writer = append_by_day(df, time_col, store.path(table_name))
    return start(
        writer, store, table_name, mode, settings.streams.metrics_trigger_seconds
    )


def _append_with_late_log(
    df: DataFrame,
    time_col: str,
    table_name: str,
    store: Store,
    settings: Settings,
    mode: Pace,
    trades: DataFrame,
    quotes: DataFrame | None = None,
) -> list[StreamingQuery]:
    inputs = with_window_end(trades, "event_time", bars.TRADE_BAR_SECONDS)
    if quotes is not None:
        inputs = union_by_name(
            inputs,
            with_window_end(quotes, "ingestion_timestamp", bars.SPREAD_BAR_SECONDS),
        )
    late_row_query = start_late_row_log(
        inputs, store, table_name, mode, settings.streams.metrics_trigger_seconds
    )
    return [late_row_query, _append(df, time_col, table_name, store, settings, mode)]
