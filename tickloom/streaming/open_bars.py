"""Rule evaluator that runs alongside the metrics queries and persists all state in its own tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import EPOCH, MAX_EPOCH_MILLIS, from_micros
from tickloom.operators import alerts, notices, open_bars
from tickloom.operators.records import quote_ticks, trade_ticks
from tickloom.session import materialize
from tickloom.settings import Settings
from tickloom.sources.parquet import newest_time, compute_time_extent
from tickloom.sources.store import Store
from tickloom.streaming.runtime import Pace, stream_heartbeats, start


@dataclass(frozen=True)
class RuleEvaluator:
    """Appends each tick's evaluation to ``rule_evaluations`` and its notifications to ``live_alert_outbox``.

    Evaluations are written last and processing resumes after the latest stored one, so a crash causes no duplicates.
    """

    store: Store
    settings: Settings

    def catch_up(self, records: DataFrame) -> None:
        """Evaluate each tick in the log's time range against point-in-time bars."""
        topics = self.settings.topics

        def get_flags(first_tick: datetime, last_tick: datetime) -> DataFrame:
            trades = trade_ticks(records, topics)
            quotes = quote_ticks(records, topics)
            return open_bars.compute_point_in_time_flags(
                trades, quotes, first_tick, last_tick, self.settings
            )

        if extent := compute_time_extent(records, "logged_at"):
            self._advance(extent.first, extent.last, get_flags)

    def evaluate_stored(self, now: datetime) -> None:
        """Evaluate ticks up to ``now`` against the current metrics tables, including open bars."""
        alerting = self.settings.alerting

        def get_flags(first_tick: datetime, last_tick: datetime) -> DataFrame:
            bounds = first_tick - timedelta(
                seconds=alerting.lookback_seconds
            ), from_micros(1_000 * MAX_EPOCH_MILLIS)
            metric_dfs = (
                self.store.table(name).scan(*bounds)
                for name in ("trade_metrics", "spread_metrics")
            )
            return open_bars.get_stored_flags(
                *metric_dfs, first_tick, last_tick, alerting
            )

        self._advance(self._tick_at_or_before(now), now, get_flags)

    def start_live(self) -> StreamingQuery:
        """Evaluate ticks in wall-clock time, even when the feed is idle."""
        clock = stream_heartbeats(self.store.spark).select(
            current_timestamp().alias("now")
        )
        writer = clock.writeStream.foreachBatch(
            lambda batch_df, _: self.evaluate_stored(newest_time(batch_df, "now"))
        )
        return start(
            writer,
            self.store,
            "rule_evaluator",
            Pace.LIVE,
            self.settings.streams.live_trigger_seconds,
        )

    def _advance(
        self,
        begin: datetime,
        end: datetime,
        get_flags: Callable[[datetime, datetime], DataFrame],
    ) -> None:
        alerting = self.settings.alerting
        history = self.store.table("rule_evaluations")
        tick_interval = timedelta(seconds=alerting.tick_seconds)
        prev_tick = history.newest_time() or self._tick_at_or_before(
            begin - timedelta(microseconds=1)
        )
        first_tick = prev_tick + tick_interval
        last_tick = self._tick_at_or_before(end)
        if first_tick > last_tick:
            return

        counts = open_bars.count_flags(
            get_flags(first_tick, last_tick), first_tick, last_tick, alerting
        )
        lookback = history.scan(
            prev_tick - timedelta(seconds=alerting.hold_seconds), prev_tick
        ).select(*counts.columns)
        states = materialize(
            alerts.add_alert_states(lookback.union(counts), alerting).filter(
                col("tick") > prev_tick
            )
        )
        # Replay the throttle over all firing transitions, which is cheap because there are few of them.
        transitions = self.store.table("firing_changes")
        transitions.append_new(states.filter(notices.is_firing_transition()))
        notifications = notices.throttle_notices(
            transitions.read(), alerting, until=last_tick
        ).filter(col("sent_at") > prev_tick)
        notifications = materialize(notices.render_notices(notifications, alerting))
        self.store.table("live_alert_outbox").append_new(notifications)
        sent_df = notifications.select(
            "alert_name", col("sent_at").alias("tick"), col("kind").alias("notice")
        )
        history.append_new(states.join(sent_df, ["alert_name", "tick"], "left"))

    def _tick_at_or_before(self, timestamp: datetime) -> datetime:
        alerting = self.settings.alerting
        origin = EPOCH + timedelta(seconds=alerting.tick_offset_seconds)
        return timestamp - (timestamp - origin) % timedelta(
            seconds=alerting.tick_seconds
        )
