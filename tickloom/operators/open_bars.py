"""Evaluate alert rules on bars that are still open, so a flag takes effect immediately and may clear later."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickloom.functions.times import add_seconds, floor_time
from tickloom.operators import bars
from tickloom.operators.alerts import join_alert_rules
from tickloom.operators.ordered import explode_time_grid
from tickloom.settings import Alerting, Settings


def compute_point_in_time_flags(
    trades: DataFrame,
    quotes: DataFrame,
    start: datetime,
    end: datetime,
    settings: Settings,
) -> DataFrame:
    """Return ``kind`` and ``tick`` for each flagged bar in a tick's lookback, using only rows logged before that tick.

    Each row is replicated for every later tick whose lookback window includes its bar, usually one or two.
    """
    alerting = settings.alerting

    def replicate_per_tick(
        df: DataFrame, time_column: str, window_seconds: int
    ) -> DataFrame:
        next_tick = add_seconds(
            _tick_at_or_before(col("logged_at"), alerting), alerting.tick_seconds
        )
        first_tick = greatest(next_tick, lit(start))
        exploded = _explode_evaluation_ticks(
            df.withColumn("window_start", floor_time(time_column, window_seconds)),
            first_tick,
            end,
            alerting,
        )
        return exploded.withColumn("symbol", struct("symbol", "tick"))

    trades = replicate_per_tick(trades, "event_time", bars.TRADE_BAR_SECONDS)
    quotes = replicate_per_tick(quotes, "ingestion_timestamp", bars.SPREAD_BAR_SECONDS)
    trade_bars = bars.trade_metrics(trades, settings.thresholds).dropna(subset="vwap")
    return _union_flagged_bars(
        trade_bars, bars.spread_metrics(quotes, settings.thresholds)
    ).select("kind", "symbol.tick")


def get_stored_flags(
    trade_bars: DataFrame,
    spread_bars: DataFrame,
    start: datetime,
    end: datetime,
    alerting: Alerting,
) -> DataFrame:
    """Return ``kind`` and ``tick`` for each flagged bar in a tick's lookback, using the current metric tables."""
    return _explode_evaluation_ticks(
        _union_flagged_bars(trade_bars, spread_bars), lit(start), end, alerting
    ).select("kind", "tick")


def count_flags(
    flags: DataFrame, start: datetime, end: datetime, alerting: Alerting
) -> DataFrame:
    """Count ``flagged_bars`` for each rule at every tick from ``start`` to ``end``, inclusive."""
    rule_names = explode(lit([rule.name for rule in alerting.rules])).alias(
        "alert_name"
    )
    rules = flags.sparkSession.range(1).select(rule_names)
    ticks = explode_time_grid(
        rules, "tick", lit(start), lit(end), alerting.tick_seconds
    )
    padded_flags = join_alert_rules(flags, alerting).unionByName(
        ticks, allowMissingColumns=True
    )
    return padded_flags.groupBy("alert_name", "tick").agg(
        count("kind").alias("flagged_bars")
    )


def _union_flagged_bars(trade_bars: DataFrame, spread_bars: DataFrame) -> DataFrame:
    bar_key = ("symbol", "window_start")
    volatile_bars = trade_bars.filter("volatility_alert").select(
        lit(bars.VOLATILITY).alias("kind"), *bar_key
    )
    return volatile_bars.union(
        spread_bars.filter("spread_warning").select(lit(bars.SPREAD), *bar_key)
    )


def _explode_evaluation_ticks(
    df: DataFrame, first_tick: Column, end: datetime, alerting: Alerting
) -> DataFrame:
    last_lookback_tick = _tick_at_or_before(
        add_seconds("window_start", alerting.lookback_seconds - 1), alerting
    )
    first_tick = unix_seconds(first_tick)
    last_tick = unix_seconds(least(last_lookback_tick, lit(end)))
    ticks = when(
        first_tick <= last_tick,
        sequence(first_tick, last_tick, lit(alerting.tick_seconds)),
    )
    return df.withColumn("tick", explode(ticks)).withColumn(
        "tick", timestamp_seconds("tick")
    )


def _tick_at_or_before(timestamp: Column, alerting: Alerting) -> Column:
    offset = alerting.tick_offset_seconds
    return add_seconds(
        floor_time(add_seconds(timestamp, -offset), alerting.tick_seconds), offset
    )
