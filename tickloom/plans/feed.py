"""Feed ingestion jobs that publish exchange frames to topics and consume them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickloom.functions.times import EPOCH, floor_time, midpoint
from tickloom.operators import frames, records
from tickloom.operators.bars import TRADE_BAR_SECONDS
from tickloom.operators.sets import union_by_name
from tickloom.plans.shared import get_output_broker, kafka, read_topic_stream
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.parquet import compute_time_extent
from tickloom.sources.store import RECORD_KEY, Store
from tickloom.streaming import ingest
from tickloom.streaming.metrics import start_metrics_service
from tickloom.streaming.runtime import Pace, run_stages, await_queries


def feed_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Unwrap exchange frames, add an ingestion timestamp, key by symbol and publish to the two topics."""
    store = Store.at(spark, out_dir)
    broker = get_output_broker(store, settings)
    frame_stream = stream_table(spark, data_dir, "feed_frames")
    await_queries(ingest.start_collector(frame_stream, broker, store, settings, pace))
    return broker.read(spark, settings.topics.market).select(
        col("log_offset").alias("frame_seq"),
        "topic",
        "msg_key",
        col("logged_at").alias("ingestion_timestamp"),
        col("payload").cast("string"),
    )


def subscribed_frames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the frames from enabled signals' streams and report activity per subscription, including idle ones."""
    enabled_signals = read_table(spark, data_dir, "signals").filter("enabled")
    subscriptions = frames.subscriptions(enabled_signals, settings.topics.stream_types)
    matched_frames = frames.filter_subscribed_frames(
        read_table(spark, data_dir, "feed_frames"), subscriptions
    )
    return frames.summarise_subscription_activity(
        Store.at(spark, out_dir).save("subscribed_frames", matched_frames),
        subscriptions,
    )


def topic_tail_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
    started_at: datetime | None = None,
) -> DataFrame:
    """Tail both topics from their latest offsets at ``started_at`` (default: now for Kafka, midpoint for a log)."""
    store = Store.at(spark, out_dir)
    if settings.kafka.servers:
        start_options = started_at and {
            "startingTimestamp": str(round(started_at.timestamp() * 1_000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        topic_stream = kafka(settings, **start_options or {}).subscribe(
            spark, settings.topics.market
        )
    else:
        topic_log = read_table(spark, data_dir, "topic_log", *RECORD_KEY, "logged_at")
        if started_at is None:
            extent = compute_time_extent(topic_log, "logged_at")
            started_at = midpoint(extent.first, extent.last) if extent else EPOCH
        # Save the first run's starting offsets so a restart does not skip records that arrived in between.
        starting_offsets = store.save_once(
            "tail_heads", ingest.get_latest_offsets(topic_log, started_at)
        )
        topic_stream = ingest.filter_after_offsets(
            stream_table(spark, data_dir, "topic_log"), starting_offsets
        )
    await_queries(ingest.start_tail(topic_stream, store, settings, pace))
    return store.table("tailed_records").read()


def unusable_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every captured frame that the collector cannot publish, with the reason."""
    quarantine = Store.at(spark, out_dir).table("unusable_frames")
    quarantine.append_new(
        frames.unusable_frames(read_table(spark, data_dir, "feed_frames"))
    )
    return quarantine.read()


def rejected_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine every record that fails validation, with the reason and the invalid fields."""
    store = Store.at(spark, out_dir)
    checked_records = records.validate_records(
        read_table(spark, data_dir, "topic_log"), settings.topics
    )
    ingest.LandingWriter(store, settings).quarantine(checked_records)
    return (
        store.table("rejected_records")
        .read()
        .select(*RECORD_KEY, "reason", "bad_fields")
    )


def consumer_lag_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Monitor consumer lag relative to the collector, per micro-batch and topic partition."""
    store = Store.at(spark, out_dir)
    await_queries(
        ingest.start_lag_monitor(
            read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    return store.batch_log("consumer_lag").read()


def feed_to_metrics_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Run the collector, the landing stream and both metric streams, and summarise the four output tables."""
    store = Store.at(spark, out_dir)
    broker = get_output_broker(store, settings)

    def start_producer() -> list:
        frame_stream = stream_table(spark, data_dir, "feed_frames")
        return [ingest.start_collector(frame_stream, broker, store, settings, pace)]

    def start_consumers() -> list:
        topic_stream = broker.subscribe(spark, settings.topics.market)
        # Offsets are frame sequence numbers here, so they alone determine arrival order.
        landing_writer = ingest.LandingWriter(store, settings, arrival=["log_offset"])
        landing_query = ingest.start_landing(
            topic_stream, store, settings, pace, landing_writer
        )
        return [
            landing_query,
            *start_metrics_service(topic_stream, store, settings, pace),
        ]

    run_stages(pace, start_producer, start_consumers)
    return _summarise_by_minute(store)


def _summarise_by_minute(store: Store) -> DataFrame:
    def read_with_minute_start(table_name: str, *columns: str) -> DataFrame:
        table = store.table(table_name)
        minute_start = floor_time(table.layout.time, TRADE_BAR_SECONDS).alias(
            "minute_start"
        )
        return table.read().select("symbol", minute_start, *columns)

    metric_cols = ("trade_count", "vwap", "volatility_alert")
    combined_df = union_by_name(
        read_with_minute_start("trades", "trade_id"),
        read_with_minute_start("book_ticker", "update_id"),
        read_with_minute_start("trade_metrics", *metric_cols),
        read_with_minute_start("spread_metrics", "spread_warning"),
    )
    return combined_df.groupBy("symbol", "minute_start").agg(
        count("trade_id").alias("landed_trades"),
        count("update_id").alias("landed_quotes"),
        *(F.max(column).alias(column) for column in metric_cols),
        count("spread_warning").alias("spread_bars"),
        count_if("spread_warning").alias("spread_warnings"),
    )
