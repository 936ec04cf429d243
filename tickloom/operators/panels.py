"""Dashboard panels over trade and spread bars, for all symbols at once."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    max_by,
    row_number,
    when,
)

from tickloom.functions.numbers import round_for_display
from tickloom.functions.text import QUOTE_CURRENCY
from tickloom.functions.times import floor_time
from tickloom.operators.bars import TRADE_BAR_SECONDS
from tickloom.operators.ordered import rank_top_n
from tickloom.operators.sets import union_by_name

VWAP_PLACES = 2
STDDEV_PLACES = 4
SPREAD_PLACES = 5

_COUNTED_FLAGS = {
    "Volatility Alerts": "volatility_alert",
    "Volume Spikes": "volume_spike",
    "Spread Warnings": "spread_warning",
}


def in_range(bars: DataFrame, as_of: datetime, lookback_seconds: int) -> DataFrame:
    """Filter bars for a chart, keeping those that start in ``[as_of - lookback_seconds, as_of]``."""
    return bars.filter(
        col("window_start").between(as_of - timedelta(seconds=lookback_seconds), as_of)
    )


def filter_recent_bars(
    bars: DataFrame, as_of: datetime, lookback_seconds: int
) -> DataFrame:
    """Filter bars for a tile, keeping those that start in ``(as_of - lookback_seconds, as_of]``."""
    start = col("window_start")
    return bars.filter(
        (start > as_of - timedelta(seconds=lookback_seconds)) & (start <= as_of)
    )


def current_vwap(
    trade_bars: DataFrame, as_of: datetime, lookback_seconds: int
) -> DataFrame:
    """Return each symbol's latest VWAP, omitting symbols with none in the lookback window."""
    return get_current_vwap_bars(trade_bars, as_of, lookback_seconds).drop(
        "window_start"
    )


def get_current_vwap_bars(
    trade_bars: DataFrame, as_of: datetime, lookback_seconds: int
) -> DataFrame:
    """Return each symbol's latest VWAP in the lookback window, with the ``window_start`` of its bar."""
    vwap_bars = filter_recent_bars(trade_bars, as_of, lookback_seconds).filter(
        isnotnull("vwap")
    )
    latest = round_for_display(max_by("vwap", "window_start"), VWAP_PLACES)
    return vwap_bars.groupBy("symbol").agg(
        latest.alias("current_vwap"), F.max("window_start").alias("window_start")
    )


def build_vwap_series(trade_bars: DataFrame) -> DataFrame:
    """Build each symbol's VWAP time series, with one numbered point per bar that has volume."""
    point_no = row_number().over(Window.partitionBy("symbol").orderBy("window_start"))
    return trade_bars.filter(isnotnull("vwap")).select(
        "symbol",
        "window_start",
        point_no.alias("point_no"),
        round_for_display("vwap", VWAP_PLACES).alias("vwap"),
    )


def build_trade_count_series(trade_bars: DataFrame) -> DataFrame:
    return trade_bars.select("symbol", "window_start", "trade_count")


def build_spread_series(spread_bars: DataFrame) -> DataFrame:
    rounded_spread = round_for_display("avg_spread", SPREAD_PLACES).alias("avg_spread")
    return spread_bars.select("symbol", "window_start", rounded_spread)


def pivot_by_symbol(
    series: DataFrame, value_column: str, symbols: Sequence[str]
) -> DataFrame:
    """Pivot to one row per window and one column per symbol, named by its lower-case ticker."""

    def pivot_column(symbol: str) -> Column:
        ticker = symbol.replace(QUOTE_CURRENCY, "", 1).lower()
        return F.max(when(col("symbol") == symbol, col(value_column))).alias(ticker)

    return (
        series.filter(col("symbol").isin(*symbols))
        .groupBy("window_start")
        .agg(*map(pivot_column, symbols))
    )


def build_market_overview(
    vwap_tiles: DataFrame, trade_counts: DataFrame, spreads: DataFrame
) -> DataFrame:
    """Join each symbol's current VWAP with the legend statistics of the trade count and spread charts."""
    trade_totals = trade_counts.groupBy("symbol").agg(
        F.sum("trade_count").alias("total_trades")
    )
    spread_stats = spreads.groupBy("symbol").agg(
        max_by("avg_spread", "window_start").alias("last_spread"),
        (F.sum("avg_spread").cast("double") / count("avg_spread")).alias("mean_spread"),
    )
    chart_stats = trade_totals.join(spread_stats, "symbol", "full").fillna(
        {"total_trades": 0}
    )
    return vwap_tiles.join(chart_stats, "symbol", "right")


def count_recent_flags(
    trade_bars: DataFrame,
    spread_bars: DataFrame,
    as_of: datetime,
    lookback_seconds: int,
) -> DataFrame:
    """Count the recent bars with each flag set. ``status`` is green for a count of zero and red otherwise."""
    bars = filter_recent_bars(
        trade_bars.unionByName(spread_bars, allowMissingColumns=True),
        as_of,
        lookback_seconds,
    )
    counts = bars.agg(
        *(count_if(flag).alias(panel) for panel, flag in _COUNTED_FLAGS.items())
    )
    status = when(col("flagged_bars") == 0, "green").otherwise("red")
    return counts.unpivot([], list(_COUNTED_FLAGS), "panel", "flagged_bars").withColumn(
        "status", status
    )


def build_volatility_timeline(trade_bars: DataFrame) -> DataFrame:
    """Return the price standard deviation of bars with a volatility alert; other bars get null and plot as gaps."""
    alert_stddev = when(col("volatility_alert"), col("price_stddev")).alias(
        "alert_stddev"
    )
    return trade_bars.select("symbol", "window_start", alert_stddev)


def recent_anomalies(trade_bars: DataFrame, limit: int = 100) -> DataFrame:
    is_volatile = col("volatility_alert")
    is_spike = col("volume_spike")
    label = when(is_volatile & is_spike, "Volatility + Spike").when(
        is_volatile, "Volatility"
    )
    return _newest(
        trade_bars.filter(is_volatile | is_spike),
        limit,
        label.otherwise("Volume Spike").alias("alert_type"),
        round_for_display("vwap", VWAP_PLACES).alias("vwap"),
        round_for_display("price_stddev", STDDEV_PLACES).alias("price_stddev"),
        "trade_count",
    )


def get_recent_spread_warnings(spread_bars: DataFrame, limit: int = 50) -> DataFrame:
    metrics = ("avg_spread", "max_spread", "min_spread")
    rounded_metrics = (
        round_for_display(metric, SPREAD_PLACES).alias(metric) for metric in metrics
    )
    return _newest(spread_bars.filter("spread_warning"), limit, *rounded_metrics)


def latest_bars(trade_bars: DataFrame, limit: int = 6) -> DataFrame:
    return _newest(
        trade_bars,
        limit,
        round_for_display("vwap", VWAP_PLACES).alias("vwap"),
        "trade_count",
    )


def filter_trades_for_latest_bars(trades: DataFrame, limit: int) -> DataFrame:
    """Keep trades at or after the earliest minute that can contain one of the latest ``limit`` bars."""
    bar_keys = trades.select(
        floor_time("event_time", TRADE_BAR_SECONDS).alias("minute"), "symbol"
    ).distinct()
    cutoff = bar_keys.orderBy(desc("minute")).limit(limit).agg(F.min("minute"))
    return trades.filter(col("event_time") >= cutoff.scalar())


def latest_trades(trades: DataFrame, limit: int = 5) -> DataFrame:
    projected = trades.select("event_time", "symbol", "trade_id", "price")
    return rank_top_n(projected, limit, desc("event_time"), "symbol", "trade_id")


def panels_to_points(**panels: tuple[DataFrame, str]) -> DataFrame:
    """Union named (DataFrame, value column) pairs into rows of ``panel``, ``symbol``, ``window_start``, ``value``."""
    points = (
        df.select(
            lit(panel).alias("panel"),
            "symbol",
            "window_start",
            col(column).cast("double").alias("value"),
        )
        for panel, (df, column) in panels.items()
    )
    return union_by_name(*points)


def flag_counts_to_points(counts: DataFrame) -> DataFrame:
    """Convert published flag counts to panel points, with the flag name as the panel and ``ALL`` as the symbol."""
    renamed = counts.replace(_COUNTED_FLAGS, subset="panel")
    return renamed.selectExpr(
        "panel",
        "'ALL' as symbol",
        "as_of as window_start",
        "double(flagged_bars) as value",
    )


def _newest(bars: DataFrame, limit: int, *columns: Column | str) -> DataFrame:
    return rank_top_n(
        bars.select("window_start", "symbol", *columns),
        limit,
        desc("window_start"),
        "symbol",
    )
