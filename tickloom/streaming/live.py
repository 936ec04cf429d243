"""Streaming jobs for the live dashboard. Each also starts a late-row log."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.operators import live
from tickloom.session import run_concurrently
from tickloom.settings import Settings
from tickloom.sources.parquet import (
    cached,
    empty,
    newest_time,
    compute_time_extent,
    write_snapshot,
)
from tickloom.sources.store import Store
from tickloom.streaming.late_rows import start_late_row_log, with_window_end
from tickloom.streaming.runtime import (
    Pace,
    append_by_day,
    start,
    with_heartbeat_watermark,
)


def start_message_rate(
    records: DataFrame, store: Store, settings: Settings, mode: Pace
) -> list[StreamingQuery]:
    """Append per-symbol message counts to ``message_rates`` as each one-second window closes."""
    ticks = live.parse_live_ticks(records, settings.topics)
    rates = live.compute_message_rate(
        with_heartbeat_watermark(
            ticks, "logged_at", mode, settings.streams.live_lateness_seconds
        )
    )
    writer = append_by_day(rates, "second_start", store.path("message_rates"))
    return _start(writer, ticks, store, "message_rates", settings, mode)


def start_live_snapshots(
    records: DataFrame, store: Store, settings: Settings, mode: Pace
) -> list[StreamingQuery]:
    """Append one row per second to ``live_snapshots``, even when the feed is idle."""
    ticks = live.parse_live_ticks(records, settings.topics)
    activity = live.aggregate_activity_per_second(
        with_heartbeat_watermark(
            ticks, "logged_at", mode, settings.streams.live_lateness_seconds
        )
    )
    writer = activity.writeStream.foreachBatch(
        _SnapshotSink(store, settings.streams.stale_after_seconds)
    )
    return _start(writer, ticks, store, "live_snapshots", settings, mode)


@dataclass
class _SnapshotSink:
    """Builds snapshots from closed one-second windows, persisting last prices as state between batches.

    State alternates between two directories, so a replayed batch can still read the previous batch's state. Only the
    first batch of a run can be a replay, so later batches append without deduplicating against stored rows.
    """

    store: Store
    stale_after: int
    written_until: datetime | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        if batch_id == 0:
            previous_state = empty(spark, batch_df.schema.toDDL())
        else:
            previous_state = spark.read.schema(batch_df.schema).parquet(
                self._hand_over(batch_id - 1)
            )
        with cached(batch_df):
            if not (extent := compute_time_extent(batch_df, "second_start")):
                write_snapshot(previous_state, self._hand_over(batch_id))
                return
            start_time = (
                self.written_until
                or newest_time(previous_state, "second_start")
                or extent.first
            )
            activity = previous_state.unionByName(batch_df)
            run_concurrently(
                spark,
                lambda: self._append(
                    live.build_snapshots(
                        activity, start_time, extent.last, self.stale_after
                    )
                ),
                lambda: write_snapshot(
                    live.compact_activity(activity, extent.last),
                    self._hand_over(batch_id),
                ),
            )
            self.written_until = extent.last

    def _append(self, snapshots: DataFrame) -> None:
        table = self.store.table("live_snapshots")
        if self.written_until:
            table.append(snapshots.filter(col("second_start") > self.written_until))
        else:
            table.append_new(snapshots)

    def _hand_over(self, batch_id: int) -> str:
        return self.store.progress_path(f"live_prices_{batch_id % 2}")


def _start(
    writer: DataStreamWriter,
    ticks: DataFrame,
    store: Store,
    job_name: str,
    settings: Settings,
    mode: Pace,
) -> list[StreamingQuery]:
    trigger_seconds = settings.streams.live_trigger_seconds
    late_row_query = start_late_row_log(
        with_window_end(ticks, "logged_at", 1), store, job_name, mode, trigger_seconds
    )
    return [late_row_query, start(writer, store, job_name, mode, trigger_seconds)]
