"""Jobs that detect anomalous bars and help tune the detection thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import alerts, baselines
from tickloom.operators.bars import SPREAD, VOLATILITY
from tickloom.plans import shared
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import read_table
from tickloom.sources.store import Store
from tickloom.streaming.alerts import (
    start_signal_alerts,
    start_stress_minutes,
    start_volume_spikes,
)
from tickloom.streaming.runtime import Pace, await_queries

CANDIDATE_THRESHOLDS = {VOLATILITY: (0.01, 0.1, 1, 2, 4, 8), SPREAD: (1.5, 2, 3, 4, 6)}

_BAR = ("symbol", "window_start")


def volume_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag minutes whose volume is more than twice the symbol's trailing five-minute mean."""
    bars = shared.trade_metrics(spark, data_dir, settings)
    flagged = baselines.flag_volume_spikes(bars, settings.thresholds)
    return flagged.select(
        *_BAR, "total_volume", "baseline_bars", "baseline_volume", "volume_spike"
    )


def relative_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag minutes whose price standard deviation is over twice its trailing mean, so low-priced symbols alert too."""
    bars = shared.trade_metrics(spark, data_dir, settings)
    flagged = baselines.flag_relative_volatility(bars, settings.thresholds)
    return flagged.select(*_BAR, "price_stddev", "baseline_stddev", "volatility_alert")


def spread_vs_median(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag windows whose mean spread is over three times the symbol's trailing five-minute median."""
    bars = shared.spread_metrics(spark, data_dir, settings)
    flagged = baselines.flag_spread_over_median(bars, settings.thresholds)
    return flagged.select(*_BAR, "avg_spread", "median_spread", "spread_warning")


def smoothed_volume_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag sustained volume surges against an exponentially smoothed baseline that caps the effect of spikes."""
    bars = shared.trade_metrics(spark, data_dir, settings)
    return baselines.flag_volume_surges(bars, settings.thresholds.volume_multiplier)


def anomaly_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each symbol's consecutive flagged bars into episodes with a start, end and peak value."""
    return alerts.find_anomaly_episodes(shared.risk_bars(spark, data_dir, settings))


def threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the bars that each candidate threshold would have flagged, per symbol."""
    counts = alerts.backtest_thresholds(
        shared.risk_bars(spark, data_dir, DEFAULTS), candidates
    )
    return counts.withColumn("threshold", col("threshold").cast("decimal(4,2)"))


def volume_spikes_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Detect volume spikes on the trade topic as each one-minute window closes."""
    store = Store.at(spark, out_dir)
    await_queries(
        *start_volume_spikes(
            shared.read_topic_stream(spark, data_dir, settings), store, settings, pace
        )
    )
    return store.streamed("volume_spikes")


def signal_threshold_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Flag streamed trade and spread bars using each enabled signal's thresholds."""
    store = Store.at(spark, out_dir)
    signals = read_table(spark, data_dir, "signals")
    await_queries(
        *start_signal_alerts(
            *shared.read_market_streams(spark, data_dir), signals, store, settings, pace
        )
    )
    return store.streamed("signal_alerts")


def stress_minutes_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = Pace.FINAL,
) -> DataFrame:
    """Combine the trade and quote streams to find minutes that are both volatile and illiquid."""
    store = Store.at(spark, out_dir)
    await_queries(
        *start_stress_minutes(
            *shared.read_market_streams(spark, data_dir), store, settings, pace
        )
    )
    return store.streamed("stress_minutes")
