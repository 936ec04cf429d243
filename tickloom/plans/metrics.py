"""Jobs that compute bars, either streaming from the topics or in batch from stored trades and quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators import bars, microstructure
from tickloom.plans import shared
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import read_table
from tickloom.sources.store import Store
from tickloom.streaming.metrics import (
    start_metrics_service,
    start_spread_metrics,
    start_trade_metrics,
)
from tickloom.streaming.runtime import Pace, await_queries


def trade_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Stream the trade topic and upsert one-minute bars of VWAP, volume and volatility."""
    store = Store.at(spark, out_dir)
    await_queries(
        start_trade_metrics(
            shared.read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    return store.table("trade_metrics").read()


def spread_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Stream the quote topic and upsert 30-second spread bars, flagging spread widening."""
    store = Store.at(spark, out_dir)
    await_queries(
        start_spread_metrics(
            shared.read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    return store.table("spread_metrics").read()


def spread_metrics_wall_clock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Stream spread bars windowed by processing time, for quotes without a usable timestamp."""
    store = Store.at(spark, out_dir)
    records = shared.read_topic_stream(spark, data_dir, settings)
    await_queries(start_spread_metrics(records, store, settings, pace, wall_clock=True))
    return store.table("spread_metrics").read()


def metrics_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Run the trade and spread streams concurrently and return the stored bars. Stop if either fails."""
    store = Store.at(spark, out_dir)
    await_queries(
        *start_metrics_service(
            shared.read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    trade_bars = store.table("trade_metrics").read()
    spread_bars = store.table("spread_metrics").read()
    key_columns = ("symbol", "window_start")
    mean_spread = col("avg_spread").cast("double")
    return (
        trade_bars.select(
            lit("trade"), *key_columns, "trade_count", "vwap", "volatility_alert"
        )
        .union(
            spread_bars.select(
                lit("spread"), *key_columns, lit(None), mean_spread, "spread_warning"
            )
        )
        .toDF("metric", *key_columns, "trade_count", "measure", "flagged")
    )


def trade_bars_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill one-minute bars and their alert flags from stored trades, overwriting the affected days."""
    table = Store.at(spark, out_dir).table("trade_metrics")
    table.replace_days(shared.trade_metrics(spark, data_dir, settings))
    return table.read()


def spread_bars_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill spread bars from stored quotes, overwriting the affected days."""
    table = Store.at(spark, out_dir).table("spread_metrics")
    table.replace_days(shared.spread_metrics(spark, data_dir, settings))
    return table.read()


def trade_bars_by_length(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (60, 300, 3_600, 86_400),
) -> DataFrame:
    """Roll up trade bars for the dashboard zoom levels (by default 1 minute, 5 minutes, 1 hour and 1 day)."""
    return bars.roll_up_trade_bars(read_table(spark, data_dir, "trades"), lengths)


def fill_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC candles and taker buy volume from individual fills only."""
    return microstructure.fill_candles(read_table(spark, data_dir, "trades"))


def mid_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC candles of the midpoint between best bid and best ask."""
    return microstructure.mid_price_bars(read_table(spark, data_dir, "book_ticker"))


def time_weighted_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute spread bars weighted by quote duration, so that bursts of updates don't dominate."""
    quotes = read_table(spark, data_dir, "book_ticker")
    return microstructure.compute_time_weighted_spread(
        quotes, stale_after=settings.streams.stale_after_seconds
    )


def spread_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily spread percentiles per symbol, for calibrating warning thresholds."""
    return microstructure.compute_spread_percentiles(
        read_table(spark, data_dir, "book_ticker")
    )


def trades_with_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each fill to the best bid and ask at ingestion time, and compute its effective spread."""
    trades = read_table(spark, data_dir, "trades")
    quotes = read_table(spark, data_dir, "book_ticker")
    return microstructure.with_prevailing_quote(trades, quotes)
