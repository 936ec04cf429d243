"""Trade and spread bars per symbol and epoch-aligned window, and their anomaly flags.

Every bar is a plain aggregate: each task partially aggregates its rows to one bar per window before
the shuffle, so a high-volume symbol shuffles no more data than a low-volume one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    try_sum,
    var_pop,
    when,
    window,
    window_time,
)

from tickloom.functions import numbers as num
from tickloom.functions.times import floor_time
from tickloom.settings import Thresholds

TRADE_BAR_SECONDS = 60
SPREAD_BAR_SECONDS = 30

# The two kinds of flagged bar.
VOLATILITY = "volatility"
SPREAD = "spread"

# Column holding a streaming bar's last instant, used as the event time of downstream aggregations.
WINDOW_TIME = "window_time"


def spread() -> Column:
    """Return ask minus bid: zero for a locked book and negative for a crossed one."""
    return col("best_ask_price") - col("best_bid_price")


def turnover() -> Column:
    """Sum price times quantity, falling back to doubles only for trades that overflow the decimal types."""
    price = col("price")
    quantity = col("quantity")
    notional = price.try_cast("decimal(15,8)") * quantity.try_cast("decimal(18,8)")
    exact_sum = F.sum(notional).cast("double")
    overflow_sum = F.sum(
        when(notional.isNull(), price.cast("double") * quantity.cast("double"))
    )
    return coalesce(exact_sum + overflow_sum, exact_sum, overflow_sum)


def vwap(turnover_sum: Column, volume: Column) -> Column:
    """Return the volume-weighted average price, or null if the volume is zero."""
    return try_divide(turnover_sum, volume.cast("double"))


def rounded_vwap() -> Column:
    """Compute the VWAP to eight decimal places from exact sums. This is slower, but rounds ties correctly."""
    price = num.to_scaled_units(col("price"))
    quantity = num.to_scaled_units(col("quantity"))
    notional = try_multiply(price, quantity)
    exact_vwap = num.rounded_quotient(
        try_sum(notional), num.to_scaled_units(F.sum("quantity"))
    )
    all_rows_exact = count(notional) == count("*")
    return coalesce(
        when(all_rows_exact, exact_vwap),
        vwap(turnover(), F.sum("quantity")).try_cast(num.TOTAL_TYPE),
    )


def mean_spread() -> Column:
    """Return a spread bar's unrounded mean."""
    return col("spread_sum").cast("double") / col("quote_count")


def aggregate_by_window(
    rows: DataFrame, time: str, seconds: int, /, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per symbol and tumbling window, in batch or streaming mode."""
    grouped = rows.groupBy(window(time, f"{seconds} seconds"), "symbol")
    event_time = [window_time("window").alias(WINDOW_TIME)] if rows.isStreaming else []
    return grouped.agg(
        *(measure.alias(name) for name, measure in measures.items())
    ).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "symbol",
        lit(seconds).alias("window_seconds"),
        *measures,
        *event_time,
    )


def trade_bars(
    trades: DataFrame,
    seconds: int = TRADE_BAR_SECONDS,
    event_types: Sequence[str] | None = None,
    for_display: bool = False,
    **extra_measures: Column,
) -> DataFrame:
    """Compute count, volume, VWAP, price range and unweighted price standard deviation per window.

    Aggregate trades duplicate their fills and both are counted, unless ``event_types`` selects one.
    A row with a null price still adds to the count and the volume. The VWAP is a double, or a
    decimal with scale 8 if ``for_display`` is set.
    """
    if event_types is not None:
        trades = trades.filter(col("event_type").isin(*event_types))
    return aggregate_by_window(
        trades,
        "event_time",
        seconds,
        trade_count=count("*"),
        total_volume=num.total("quantity"),
        vwap=rounded_vwap() if for_display else vwap(turnover(), F.sum("quantity")),
        price_high=F.max("price"),
        price_low=F.min("price"),
        price_stddev=num.population_stddev(col("price")),
        **extra_measures,
    )


def spread_bars(quotes: DataFrame, seconds: int = SPREAD_BAR_SECONDS) -> DataFrame:
    """Compute the mean, maximum and minimum spread per window, plus the exact sum and count used for the mean."""
    bars = aggregate_by_window(
        quotes.withColumn("spread", spread()),
        "ingestion_timestamp",
        seconds,
        quote_count=count("*"),
        spread_sum=F.sum("spread"),
        max_spread=F.max("spread").try_cast(num.AMOUNT_TYPE),
        min_spread=F.min("spread").try_cast(num.AMOUNT_TYPE),
    )
    return bars.withColumn(
        "avg_spread", num.rounded_mean(col("spread_sum"), col("quote_count"))
    )


def flag_spread(
    bars: DataFrame, multiplier: float = Thresholds.spread_multiplier
) -> DataFrame:
    """Set ``spread_warning`` where the exact mean spread exceeds a multiple of the bar's minimum spread."""
    baseline_sum = num.to_scaled_units(col("min_spread")) * col("quote_count")
    warning = num.exceeds_multiple(
        num.to_scaled_units(col("spread_sum")), multiplier, baseline_sum
    )
    return bars.withColumn("spread_warning", warning)


def trade_metrics(
    trades: DataFrame, thresholds: Thresholds = Thresholds(), for_display: bool = False
) -> DataFrame:
    """Build minute bars, setting ``volatility_alert`` where the price stddev exceeds a threshold in price units.

    ``volume_spike`` depends on earlier bars, so it is initialized to false.
    """
    alert = num.stddev_exceeds(col("price"), thresholds.volatility)
    return trade_bars(
        trades, for_display=for_display, volatility_alert=alert
    ).withColumn("volume_spike", lit(False))


def spread_metrics(
    quotes: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build 30-second spread bars with a ``spread_warning`` flag."""
    return flag_spread(spread_bars(quotes), thresholds.spread_multiplier)


def risk_bars(trade_metric_bars: DataFrame, spread_metric_bars: DataFrame) -> DataFrame:
    """Union trade and spread bars into a common schema with ``kind``, ``measure`` and ``flagged``.

    A threshold applies to ``measure`` in multiples of ``threshold_unit``: one price unit for
    volatility and the bar's minimum spread for spreads.
    """
    common_cols = ["symbol", "window_start", "window_end", "window_seconds"]
    if trade_metric_bars.isStreaming:
        common_cols.append(WINDOW_TIME)
    volatility = trade_metric_bars.select(
        lit(VOLATILITY).alias("kind"),
        *common_cols,
        col("price_stddev").alias("measure"),
        lit(1.0).alias("threshold_unit"),
        col("volatility_alert").alias("flagged"),
    )
    spreads = spread_metric_bars.select(
        lit(SPREAD).alias("kind"),
        *common_cols,
        mean_spread().alias("measure"),
        col("min_spread").cast("double").alias("threshold_unit"),
        col("spread_warning").alias("flagged"),
        "max_spread",
    )
    return volatility.unionByName(spreads, allowMissingColumns=True)


def roll_up_trade_bars(trades: DataFrame, durations: Sequence[int]) -> DataFrame:
    """Build bars of several durations in one pass over the trades by rolling up the shortest bars.

    Variances are pooled around each rolled-up bar's mean, which avoids the catastrophic
    cancellation of using sums of squared prices.
    """
    base_duration = min(durations)
    if any(duration % base_duration for duration in durations):
        raise ValueError("Every bar length must be a multiple of the shortest")
    price = col("price").cast("double")
    base_bars = aggregate_by_window(
        trades,
        "event_time",
        base_duration,
        rows=count("*"),
        volume=F.sum("quantity"),
        turnover=turnover(),
        high=F.max("price"),
        low=F.min("price"),
        mean=avg(price),
        variance=var_pop(price),
    )
    base_bars = base_bars.withColumn("window_seconds", explode(lit(list(durations))))
    base_bars = base_bars.withColumn(
        "window_start", floor_time("window_start", col("window_seconds"))
    )
    group_keys = ("window_start", "symbol", "window_seconds")
    bar_window = Window.partitionBy(*group_keys)
    row_count = col("rows")
    mean_offset = col("mean") - F.sum(row_count * col("mean")).over(bar_window) / F.sum(
        row_count
    ).over(bar_window)
    stddev = sqrt(F.sum("squares") / F.sum(row_count))
    return (
        base_bars.withColumn("squares", row_count * (col("variance") + mean_offset**2))
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("trade_count"),
            num.total("volume").alias("total_volume"),
            vwap(F.sum("turnover"), F.sum("volume")).alias("vwap"),
            F.max("high").alias("price_high"),
            F.min("low").alias("price_low"),
            when(F.max("high") == F.min("low"), 0.0)
            .otherwise(stddev)
            .alias("price_stddev"),
        )
    )
