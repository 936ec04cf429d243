"""Jobs for the live dashboard: throughput, latest prices and feed health."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import live
from tickloom.plans.shared import read_topic_stream
from tickloom.session import materialize
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import read_table
from tickloom.sources.parquet import compute_time_extent
from tickloom.sources.store import Store
from tickloom.streaming.live import start_live_snapshots, start_message_rate
from tickloom.streaming.runtime import Pace, await_queries


def live_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Stream the trade and quote topics into per-second snapshots and return their summary metrics."""
    store = Store.at(spark, out_dir)
    await_queries(
        *start_live_snapshots(
            read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    return live.summarise_snapshots(store.table("live_snapshots").read())


def live_snapshot_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Stream per-second snapshots and return their message counts and latest prices by symbol."""
    store = Store.at(spark, out_dir)
    await_queries(
        *start_live_snapshots(
            read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    return live.snapshot_maps_to_lists(store.table("live_snapshots").read())


def live_snapshots_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill per-second snapshots from the full topic log, overwriting the affected days."""
    table = Store.at(spark, out_dir).table("live_snapshots")
    activity = _materialize_activity(spark, data_dir, settings)
    if extent := compute_time_extent(activity, "second_start"):
        table.replace_days(
            live.build_snapshots(
                activity,
                extent.first,
                extent.last,
                settings.streams.stale_after_seconds,
            )
        )
    return live.summarise_snapshots(table.read())


def message_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Stream message counts per symbol and second across the trade and quote topics."""
    store = Store.at(spark, out_dir)
    await_queries(
        *start_message_rate(
            read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    return store.streamed("message_rates")


def last_price_tiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's latest trade price or bid, with display labels for its dashboard tile."""
    return live.get_latest_prices(_read_ticks(spark, data_dir, settings))


def price_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's last known price per second, forward-filling gaps."""
    return live.forward_fill_prices(_materialize_activity(spark, data_dir, settings))


def intraday_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return message counts and active symbols per second for the intraday throughput chart."""
    return live.compute_intraday_rate(_materialize_activity(spark, data_dir, settings))


def feed_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find feed-wide message gaps longer than the staleness threshold (five seconds by default)."""
    return live.find_outages(
        _read_ticks(spark, data_dir, settings), settings.streams.stale_after_seconds
    )


def _read_ticks(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return live.parse_live_ticks(
        read_table(spark, data_dir, "topic_log"), settings.topics
    )


def _materialize_activity(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Aggregate activity per second and checkpoint it, since callers scan it several times."""
    return materialize(
        live.aggregate_activity_per_second(_read_ticks(spark, data_dir, settings))
    )
