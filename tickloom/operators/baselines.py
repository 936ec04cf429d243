"""Anomaly flags that compare a bar with a baseline from the same symbol's recent history."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    max_by,
    shiftright,
    sort_array,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_millis,
    window,
)

from tickloom.functions import numbers as num
from tickloom.functions.times import DAY_SECONDS, add_seconds, floor_time
from tickloom.operators.bars import TRADE_BAR_SECONDS, WINDOW_TIME
from tickloom.operators.folds import fold_in_order
from tickloom.settings import Thresholds

# Relative tolerance within which floating-point measures are treated as equal.
TIE_TOLERANCE = 1e-6


def with_trailing_aggregates(
    bars: DataFrame,
    seconds: int,
    key: str = "symbol",
    time: str = "window_start",
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over the existing rows of the same ``key`` that are up to ``seconds`` earlier.

    Rows are partitioned by key and day, with the preceding lookback rows copied in, so each window
    partition holds about a day of bars regardless of the length of the history.
    """
    period_seconds = max(seconds, DAY_SECONDS)
    row_period = floor_time(time, period_seconds)
    overlap_period = floor_time(add_seconds(time, seconds), period_seconds)
    trailing = (
        Window.partitionBy(key, "_period")
        .orderBy(unix_millis(time))
        .rangeBetween(-1_000 * seconds - 1, -1)
    )
    return (
        bars.withColumn(
            "_period", explode(array_distinct(array(row_period, overlap_period)))
        )
        .withColumns(
            {name: aggregate.over(trailing) for name, aggregate in aggregates.items()}
        )
        .filter(col("_period") == row_period)
        .drop("_period")
    )


def flag_volume_spikes(
    bars: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Set ``volume_spike`` where the volume exceeds a multiple of the trailing mean volume."""
    with_baseline = with_trailing_aggregates(
        bars,
        thresholds.trailing_seconds,
        baseline_bars=count("total_volume"),
        baseline_sum=F.sum("total_volume"),
    )
    return _add_volume_spike_columns(with_baseline, thresholds.volume_multiplier)


def flag_streamed_volume_spikes(
    bars: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Set ``volume_spike`` on a stream of closed minute bars, where window functions are not available.

    The bars are regrouped into sliding windows. If a window's last minute has a bar, the other
    bars form that bar's baseline, and the window closes at the same time as the bar.
    """
    duration = (
        thresholds.trailing_seconds // TRADE_BAR_SECONDS * TRADE_BAR_SECONDS
        + TRADE_BAR_SECONDS
    )
    sliding_window = window(
        WINDOW_TIME, f"{duration} seconds", f"{TRADE_BAR_SECONDS} seconds"
    )
    windowed = bars.groupBy(sliding_window, "symbol").agg(
        F.max("window_start").alias("window_start"),
        max_by("total_volume", "window_start").alias("total_volume"),
        (count("*") - 1).alias("baseline_bars"),
        F.sum("total_volume").alias("span_volume"),
    )
    # Reserve one digit of precision for the carry so the subtraction keeps a scale of 8.
    window_volume, bar_volume = (
        col(c).cast("decimal(37,8)") for c in ("span_volume", "total_volume")
    )
    with_baseline = (
        windowed.filter(
            add_seconds("window_start", TRADE_BAR_SECONDS) == col("window.end")
        )
        .withColumn("baseline_sum", window_volume - bar_volume)
        .drop("window", "span_volume")
    )
    return _add_volume_spike_columns(with_baseline, thresholds.volume_multiplier)


def flag_relative_volatility(
    bars: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Set ``volatility_alert`` where the price standard deviation exceeds a multiple of its trailing mean."""
    with_baseline = with_trailing_aggregates(
        bars, thresholds.trailing_seconds, baseline_stddev=avg("price_stddev")
    )
    alert = _exceeds_baseline(
        "price_stddev", "baseline_stddev", thresholds.volatility_multiplier
    )
    return with_baseline.withColumn("volatility_alert", alert)


def flag_spread_over_median(
    bars: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Set ``spread_warning`` where the mean spread exceeds a multiple of its trailing median."""
    with_history = with_trailing_aggregates(
        bars, thresholds.trailing_seconds, _past=collect_list("avg_spread")
    )
    sorted_spreads = sort_array("_past")
    size = F.size("_past")
    lower = get(sorted_spreads, shiftright(size - 1, 1))
    upper = get(sorted_spreads, shiftright(size, 1))
    middle_sum = col("_middle_pair")
    warning = num.exceeds_multiple(
        num.to_scaled_units(col("avg_spread")) * 2,
        thresholds.spread_multiplier,
        num.to_scaled_units(middle_sum),
    )
    return (
        with_history.withColumn("_middle_pair", lower + upper)
        .withColumn("median_spread", (middle_sum / 2).cast("decimal(21,9)"))
        .withColumn("spread_warning", warning)
        .drop("_past", "_middle_pair")
    )


def flag_volume_surges(
    bars: DataFrame, multiplier: float = Thresholds.volume_multiplier
) -> DataFrame:
    """Compare each bar with positive volume against an outlier-resistant exponential moving average.

    The smoothing factor is 1/3, and each volume is clipped to ``multiplier`` times the baseline.
    Clipping makes the recurrence sequential, so each symbol's bars are processed in order:
    at most 1,440 rows a day, regardless of the number of trades.
    """

    def compute_clipped_ema(volumes: Iterator[tuple]) -> Iterator[tuple]:
        baseline = None
        for start, volume in volumes:
            yield start, volume, baseline
            if baseline is None:
                baseline = float(volume)
            else:
                baseline = (
                    2 * baseline + min(float(volume), multiplier * baseline)
                ) / 3

    smoothed = fold_in_order(
        bars.filter(col("total_volume") > 0).withColumn(
            "start", unix_micros("window_start")
        ),
        compute_clipped_ema,
        keys=["symbol"],
        values=["start", "total_volume"],
        result=f"start bigint, total_volume {num.TOTAL_TYPE}, baseline_volume double",
    )
    return smoothed.select(
        "symbol",
        timestamp_micros("start").alias("window_start"),
        "total_volume",
        "baseline_volume",
        _exceeds_baseline("total_volume", "baseline_volume", multiplier).alias(
            "volume_spike"
        ),
    )


def _add_volume_spike_columns(with_baseline: DataFrame, multiplier: float) -> DataFrame:
    bar_count = col("baseline_bars")
    volume_sum = col("baseline_sum")
    scaled_volume = num.to_scaled_units(col("total_volume")) * bar_count
    return with_baseline.withColumns(
        {
            "baseline_bars": bar_count.cast("int"),
            "baseline_volume": try_divide(volume_sum.cast("double"), bar_count),
            "volume_spike": num.exceeds_multiple(
                scaled_volume, multiplier, num.to_scaled_units(volume_sum)
            ),
        }
    ).drop("baseline_sum")


def _exceeds_baseline(measure_col: str, baseline_col: str, multiplier: float) -> Column:
    value = col(measure_col).cast("double")
    return coalesce(
        value - multiplier * col(baseline_col) > value * TIE_TOLERANCE, lit(False)
    )
