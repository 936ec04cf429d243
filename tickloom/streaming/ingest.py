"""Streaming ingestion jobs: collector, landing worker, topic tail and lag monitor."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    try_validate_utf8,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import json_fields as js
from tickloom.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from tickloom.operators import records as rec
from tickloom.operators.frames import INGESTION_TIMESTAMP_FIELD, frames_to_records
from tickloom.session import run_concurrently
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.relational import sinks
from tickloom.sources.store import LAYOUTS, RECORD_KEY, Store
from tickloom.sources.topics import Broker
from tickloom.streaming.runtime import Pace, foreach_nonempty_batch, start


def start_collector(
    frames: DataFrame, broker: Broker, store: Store, settings: Settings, mode: Pace
) -> StreamingQuery:
    """Publish a stream of exchange frames to the topics."""
    publisher = broker.publisher(frames_to_records(frames, settings.topics))
    return start(
        publisher, store, "collector", mode, settings.streams.live_trigger_seconds
    )


@dataclass(frozen=True)
class LandingWriter:
    """Writes a micro-batch of validated records to the raw tables and the quarantine table.

    Only new keys are appended, so replaying a batch after a crash is idempotent.
    """

    store: Store
    settings: Settings = DEFAULTS
    arrival: Sequence[str] = rec.ARRIVAL_ORDER

    def __call__(self, validated_df: DataFrame, batch_id: int) -> None:
        trades, quotes = (
            validated_df.filter(col("topic") == topic)
            for topic in self.settings.topics.market
        )
        input_counts = _count_valid_records("trades", trades).union(
            _count_valid_records("book_ticker", quotes)
        )
        run_concurrently(
            self.store.spark,
            lambda: self.insert("trades", trades),
            lambda: self.insert("book_ticker", quotes),
            lambda: self.quarantine(validated_df),
            lambda: self.store.batch_log("landing_offers").write(
                input_counts, batch_id
            ),
        )

    def insert(self, table_name: str, validated_df: DataFrame) -> None:
        for table in sinks(self.store, self.settings.database, table_name):
            table.append_new(
                rec.deduplicate_by_arrival(validated_df, table.layout, self.arrival)
            )

    def quarantine(self, validated_df: DataFrame) -> None:
        self.store.table("rejected_records").append_new(
            rec.get_rejected_records(validated_df)
        )


def start_landing(
    records: DataFrame,
    store: Store,
    settings: Settings,
    mode: Pace,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Ingest both market topics. Offsets are committed only after all writes for a batch succeed."""
    writer = foreach_nonempty_batch(
        rec.validate_records(records, settings.topics),
        write_batch or LandingWriter(store, settings),
    )
    return start(
        writer, store, "landing", mode, settings.streams.landing_trigger_seconds
    )


def get_latest_offsets(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the highest offset logged before ``cutoff`` for each topic partition."""
    before_cutoff = records.filter(col("logged_at") < cutoff)
    return before_cutoff.groupBy("topic", "partition_no").agg(
        F.max("log_offset").alias("head")
    )


def filter_after_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records after their partition's given offset. Partitions missing from ``offsets`` are kept in full."""
    joined = records.join(offsets, ["topic", "partition_no"], "left")
    return joined.filter(isnull("head") | (col("log_offset") > col("head"))).drop(
        "head"
    )


def start_tail(
    records: DataFrame, store: Store, settings: Settings, mode: Pace
) -> StreamingQuery:
    """Append each market topic record to ``tailed_records`` once, with its payload decoded as text."""
    payload_text = try_validate_utf8(col("payload").cast("string"))
    market_df = records.filter(col("topic").isin(*settings.topics.market))
    decoded_df = market_df.select(
        *RECORD_KEY, "logged_at", "msg_key", payload_text.alias("payload_text")
    )
    table = store.table("tailed_records")
    writer = decoded_df.writeStream.foreachBatch(
        lambda batch_df, _: table.append_new(batch_df.distinct())
    )
    return start(writer, store, "tail", mode, settings.streams.landing_trigger_seconds)


def start_lag_monitor(
    records: DataFrame, store: Store, settings: Settings, mode: Pace
) -> StreamingQuery:
    """Log the lag between ingestion and processing time for each micro-batch and topic partition."""
    market_df = records.filter(col("topic").isin(*settings.topics.market))
    parsed_df = js.parse_json_object(
        market_df, col("payload"), stamp=js.iso_timestamp(INGESTION_TIMESTAMP_FIELD)
    )
    parsed_df = parsed_df.select(
        *RECORD_KEY, "stamp", current_timestamp().alias("processed_at")
    )

    def log_lag(batch_df: DataFrame, batch_id: int) -> None:
        lag = micros_between("stamp", "processed_at") / MICROS_PER_SECOND
        summary = batch_df.groupBy("topic", "partition_no", "processed_at").agg(
            count("*").alias("records"),
            count_if(isnull("stamp")).alias("unstamped_records"),
            (F.max("log_offset") + 1).alias("next_offset"),
            F.min(lag).alias("min_lag_seconds"),
            avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
        store.batch_log("consumer_lag").write(summary, batch_id)

    writer = parsed_df.writeStream.foreachBatch(log_lag)
    return start(
        writer, store, "lag_monitor", mode, settings.streams.metrics_trigger_seconds
    )


def _count_valid_records(table_name: str, validated_df: DataFrame) -> DataFrame:
    """Count a batch's valid records for a table by day and symbol, including duplicates."""
    day = utc_day(LAYOUTS[table_name].time).alias("day")
    grouped = rec.get_valid_records(validated_df).groupBy(
        lit(table_name).alias("table_name"), day, "symbol"
    )
    return grouped.agg(count("*").alias("offered"))
