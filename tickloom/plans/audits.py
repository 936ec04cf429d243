"""Jobs that audit the feed and stored tables for missing, late and inconsistent data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import json_fields as js
from tickloom.operators import audits, records
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import read_table
from tickloom.sources.store import RECORD_KEY


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost offsets, redelivered offsets and the resume offset for each topic partition."""
    return audits.offset_audit(read_table(spark, data_dir, "topic_log", *RECORD_KEY))


def ingest_latency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exchange-to-collector and collector-to-broker trade latency per symbol and minute."""
    topic_log = read_table(spark, data_dir, "topic_log")
    return audits.latency_per_minute(
        records.extract_trade_timings(topic_log, settings.topics)
    )


def latency_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate median and tail latency per symbol to check the sub-second target."""
    topic_log = read_table(spark, data_dir, "topic_log")
    return audits.latency_percentiles(
        records.extract_trade_timings(topic_log, settings.topics)
    )


def late_trade_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report trade bars that lose late records to the streaming watermark, with the dropped volume."""
    topic_log = read_table(spark, data_dir, "topic_log")
    return audits.late_trades(
        records.trade_ticks(topic_log, settings.topics), settings.streams
    )


def live_vs_landed_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile live bars (event time, replays included) with landed trades (trade time, deduplicated)."""
    topic_log = read_table(spark, data_dir, "topic_log")
    checked_trades = records.check_trades(
        topic_log, settings.topics, exchange_time=js.epoch_millis("E")
    )
    return audits.compare_live_with_landed(checked_trades)


def alerts_on_open_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the volatility rule on open bars and compare its alerts with those on the final bars."""
    trades = read_table(spark, data_dir, "trades")
    trigger_seconds = settings.streams.metrics_trigger_seconds
    return audits.open_bar_alerts(
        trades, settings.thresholds.volatility, trigger_seconds
    )


def agg_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each aggregate trade with the individual fills in its trade ID range."""
    return audits.reconcile_aggregates(read_table(spark, data_dir, "trades"))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trades missed during disconnects from gaps in each symbol's exchange trade IDs."""
    return audits.trade_id_gaps(read_table(spark, data_dir, "trades"))
