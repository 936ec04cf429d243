"""Streaming metrics jobs. Open bars are upserted on every trigger until their window closes.

A window closes once the watermark (the latest event time minus the allowed lateness) passes its end.
Until then, records are included no matter how late they are; afterwards they are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, isnull
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import bars
from tickloom.operators.records import quote_ticks, trade_ticks
from tickloom.settings import Settings
from tickloom.sources.relational import sinks
from tickloom.sources.store import Store
from tickloom.streaming.runtime import Pace, foreach_nonempty_batch, start


def start_trade_metrics(
    records: DataFrame, store: Store, settings: Settings, pace: Pace
) -> StreamingQuery:
    """Upsert bars into ``trade_metrics``, retracting a bar while its VWAP is null."""
    streams = settings.streams
    ticks = trade_ticks(records, settings.topics)
    ticks = ticks.withWatermark("event_time", f"{streams.lateness_seconds} seconds")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        primary, *mirrors = sinks(store, settings.database, "trade_metrics")
        primary.upsert(batch_df, withdrawn=isnull("vwap"))
        for mirror in mirrors:
            mirror.upsert(batch_df.dropna(subset="vwap"))

    writer = foreach_nonempty_batch(
        bars.trade_metrics(ticks, settings.thresholds), upsert_batch
    )
    return start(
        writer.outputMode("update"),
        store,
        "trade_metrics",
        pace,
        streams.metrics_trigger_seconds,
    )


def start_spread_metrics(
    records: DataFrame,
    store: Store,
    settings: Settings,
    pace: Pace,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Upsert bars into ``spread_metrics``.

    Quotes have no exchange timestamp, so they use the collector's ingestion timestamp. With ``wall_clock``
    they use the micro-batch's processing time, which needs no ingestion timestamp but differs on every replay.
    """
    streams = settings.streams
    ticks = quote_ticks(
        records, settings.topics, current_timestamp() if wall_clock else None
    )
    ticks = ticks.withWatermark(
        "ingestion_timestamp", f"{streams.lateness_seconds} seconds"
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        for table in sinks(store, settings.database, "spread_metrics"):
            table.upsert(batch_df)

    writer = foreach_nonempty_batch(
        bars.spread_metrics(ticks, settings.thresholds), upsert_batch
    )
    return start(
        writer.outputMode("update"),
        store,
        "spread_metrics",
        pace,
        streams.metrics_trigger_seconds,
    )


def start_metrics_service(
    records: DataFrame, store: Store, settings: Settings, pace: Pace
) -> list[StreamingQuery]:
    """Start both metrics queries, each with its own checkpoint and aggregation state."""
    return [
        start_query(records, store, settings, pace)
        for start_query in (start_trade_metrics, start_spread_metrics)
    ]
