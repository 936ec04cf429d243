"""Jobs that fit models to the stored trades and quotes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import alert_forecast
from tickloom.models.co_movement import cluster_correlated_symbols
from tickloom.models.liquidity_tiers import assign_tiers, build_liquidity_profiles
from tickloom.models.volume_regression import fit_volume_baselines
from tickloom.operators.baselines import flag_volume_spikes
from tickloom.plans.shared import trade_metrics
from tickloom.session import materialize
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import read_table
from tickloom.sources.store import Store


def co_moving_symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols with correlated one-minute VWAP moves, so their alerts can be treated as one event."""
    return cluster_correlated_symbols(trade_metrics(spark, data_dir, DEFAULTS))


def volume_baseline_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a per-symbol regression to measure how well the trailing mean predicts one-minute volume."""
    bars = trade_metrics(spark, data_dir, settings)
    return fit_volume_baselines(flag_volume_spikes(bars, settings.thresholds))


def volatility_alert_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a volatility alert model using a chronological split, then score the holdout set."""
    bars = materialize(
        trade_metrics(spark, data_dir, settings).select(*alert_forecast.BAR_COLUMNS)
    )
    train_df, holdout_df = alert_forecast.split_by_time(
        materialize(alert_forecast.build_labelled_examples(bars))
    )
    model_path = Store.at(spark, out_dir).path(
        f"volatility_alert_models/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    alert_forecast.train(train_df, model_path)
    return alert_forecast.score(holdout_df, model_path)


def symbol_liquidity_tiers(
    spark: SparkSession, data_dir: str, tiers: int = 4
) -> DataFrame:
    """Cluster symbols by quote activity, spread and depth into tiers that can share alert settings."""
    return assign_tiers(
        build_liquidity_profiles(read_table(spark, data_dir, "book_ticker")), tiers
    )
