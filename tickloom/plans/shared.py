"""Inputs shared by multiple jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars
from tickloom.settings import Settings
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.store import Store
from tickloom.sources.topics import Broker, ParquetBroker, KafkaTopics


def trade_metrics(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return bars.trade_metrics(
        read_table(spark, data_dir, "trades"), settings.thresholds
    )


def spread_metrics(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return bars.spread_metrics(
        read_table(spark, data_dir, "book_ticker"), settings.thresholds
    )


def risk_bars(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return bars.risk_bars(
        trade_metrics(spark, data_dir, settings),
        spread_metrics(spark, data_dir, settings),
    )


def read_market_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored trades and quotes as two streaming DataFrames."""
    return stream_table(spark, data_dir, "trades"), stream_table(
        spark, data_dir, "book_ticker"
    )


def read_topic_stream(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Stream topic records from Kafka if configured, otherwise from the topic log in ``data_dir``."""
    if settings.kafka.servers:
        return kafka(settings).subscribe(spark, settings.topics.market)
    return stream_table(spark, data_dir, "topic_log")


def read_topic_batch(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Batch-read all currently available records from the same source as ``read_topic_stream``."""
    if settings.kafka.servers:
        return kafka(settings).read(spark, settings.topics.market)
    return read_table(spark, data_dir, "topic_log")


def get_output_broker(store: Store, settings: Settings) -> Broker:
    """Return the collector's output broker: Kafka if configured, otherwise a Parquet folder in the store.

    In both cases, consumers receive every published record in frame order, regardless of when they start.
    """
    if settings.kafka.servers:
        return replace(kafka(settings, startingOffsets="earliest"), in_frame_order=True)
    return ParquetBroker(store.path("topics"))


def kafka(settings: Settings, **default_options: str) -> KafkaTopics:
    return KafkaTopics(
        settings.kafka.servers, {**default_options, **settings.kafka.options}
    )
