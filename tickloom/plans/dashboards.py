"""Jobs that build the market overview and risk dashboards, in full or per panel.

Charts cover the 30 minutes up to ``dashboard.as_of``, which defaults to the latest stored timestamp.
The time filter is pushed down to the scans, so only trades and quotes in range are aggregated into bars.
"""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.functions.times import EPOCH
from tickloom.operators import bars, baselines, panels
from tickloom.plans.shared import read_topic_stream
from tickloom.session import materialize, run_concurrently
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import (
    get_latest_timestamp,
    read_recent_days,
    read_time_range,
)
from tickloom.sources.store import Store
from tickloom.streaming.metrics import start_metrics_service
from tickloom.streaming.runtime import Pace, await_queries


def market_overview_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the overview's tiles and three charts, and return summary metrics per symbol."""
    view = _View.over(spark, data_dir, settings, "trades", "book_ticker")
    tile_seconds = settings.dashboard.tile_seconds
    trade_bars, spread_bars = view.computed_once(
        view.covering(tile_seconds).trade_bars(), view.spread_bars()
    )
    tiles, _, trade_counts, spreads = view.publish(
        Store.at(spark, out_dir),
        "market_overview",
        current_vwap=panels.current_vwap(trade_bars, view.end, tile_seconds),
        vwap=panels.build_vwap_series(view.in_range(trade_bars)),
        trades_per_minute=panels.build_trade_count_series(view.in_range(trade_bars)),
        spread=panels.build_spread_series(spread_bars),
    )
    metric_cols = ("current_vwap", "total_trades", "last_spread", "mean_spread")
    return panels.build_market_overview(tiles, trade_counts, spreads).select(
        "symbol", view.stamp, *metric_cols
    )


def risk_monitor_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the risk dashboard's flag counts, timeline and event tables, and return the three counts."""
    view = _View.over(spark, data_dir, settings, "trades", "book_ticker")
    lookback_seconds = settings.dashboard.flag_count_seconds
    count_view = view.covering(lookback_seconds)
    trade_bars, spread_bars = view.computed_once(
        count_view.trade_bars_with_spikes(), count_view.spread_bars()
    )
    flag_counts, *_ = view.publish(
        Store.at(spark, out_dir),
        "risk_monitor",
        flag_counts=panels.count_recent_flags(
            trade_bars, spread_bars, view.end, lookback_seconds
        ),
        volatility_timeline=panels.build_volatility_timeline(view.in_range(trade_bars)),
        recent_anomalies=panels.recent_anomalies(view.in_range(trade_bars)),
        recent_spread_warnings=panels.get_recent_spread_warnings(
            view.in_range(spread_bars)
        ),
    )
    return flag_counts.select("panel", "as_of", "flagged_bars", "status")


def dashboards_from_metric_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Refresh both dashboards from the stored metric tables, including open bars, and return all data points.

    If ``metrics_dir`` (a metrics service's output directory) is given, only its two tables are read. Otherwise
    the metric streams first catch up with the topics.
    """
    store = Store.at(spark, out_dir)
    dashboard = settings.dashboard
    metrics_store = Store.at(spark, metrics_dir or store.root)
    if not metrics_dir:
        await_queries(
            *start_metrics_service(
                read_topic_stream(spark, data_dir, settings),
                store,
                settings,
                Pace.CATCH_UP,
            )
        )
    tables = metrics_store.table("trade_metrics"), metrics_store.table("spread_metrics")
    as_of = dashboard.as_of or max(
        filter(None, (table.newest_time() for table in tables)), default=None
    )
    view = _View(spark, data_dir, settings, as_of, dashboard.range_seconds)
    start = view.end - timedelta(
        seconds=max(view.seconds, dashboard.tile_seconds, dashboard.flag_count_seconds)
    )
    trade_bars, spread_bars = view.computed_once(
        *(table.scan(start, view.end) for table in tables)
    )
    chart_trade_bars = view.in_range(trade_bars)
    chart_spread_bars = view.in_range(spread_bars)

    tiles, vwaps, trade_counts, spreads = view.publish(
        store,
        "market_overview",
        current_vwap=panels.get_current_vwap_bars(
            trade_bars, view.end, dashboard.tile_seconds
        ),
        vwap=panels.build_vwap_series(chart_trade_bars),
        trades_per_minute=panels.build_trade_count_series(chart_trade_bars),
        spread=panels.build_spread_series(chart_spread_bars),
    )
    flag_counts, timeline, anomalies, warnings = view.publish(
        store,
        "risk_monitor",
        flag_counts=panels.count_recent_flags(
            trade_bars, spread_bars, view.end, dashboard.flag_count_seconds
        ),
        volatility_timeline=panels.build_volatility_timeline(chart_trade_bars),
        recent_anomalies=panels.recent_anomalies(chart_trade_bars),
        recent_spread_warnings=panels.get_recent_spread_warnings(chart_spread_bars),
    )
    points = panels.panels_to_points(
        current_vwap=(tiles, "current_vwap"),
        vwap=(vwaps, "vwap"),
        trade_count=(trade_counts, "trade_count"),
        spread=(spreads, "avg_spread"),
        volatility=(timeline, "alert_stddev"),
        anomalies=(anomalies, "price_stddev"),
        warnings=(warnings, "avg_spread"),
    )
    return points.union(panels.flag_counts_to_points(flag_counts))


def current_vwap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's latest VWAP for the price tiles, if it is less than two minutes old."""
    view = replace(
        _View.over(spark, data_dir, settings, "trades"),
        seconds=settings.dashboard.tile_seconds,
    )
    return panels.current_vwap(view.trade_bars(), view.end, view.seconds)


def vwap_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's per-minute VWAP over the dashboard's time range."""
    return panels.build_vwap_series(
        _View.over(spark, data_dir, settings, "trades").trade_bars()
    )


def trade_count_by_symbol_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trades per minute, pivoted to one column per dashboard symbol."""
    series = panels.build_trade_count_series(
        _View.over(spark, data_dir, settings, "trades").trade_bars()
    )
    return panels.pivot_by_symbol(series, "trade_count", settings.dashboard.symbols)


def spread_by_symbol_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the average spread per window, pivoted to one column per dashboard symbol."""
    series = panels.build_spread_series(
        _View.over(spark, data_dir, settings, "book_ticker").spread_bars()
    )
    return panels.pivot_by_symbol(series, "avg_spread", settings.dashboard.symbols)


def volatility_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the price standard deviation for minutes with a volatility alert, and null otherwise."""
    return panels.build_volatility_timeline(
        _View.over(spark, data_dir, settings, "trades").trade_bars()
    )


def recent_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest 100 anomalous minute bars, labelled as volatility, volume spike or both."""
    return panels.recent_anomalies(
        _View.over(spark, data_dir, settings, "trades").trade_bars_with_spikes()
    )


def recent_spread_warnings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest 50 windows in which a symbol's spread widened."""
    return panels.get_recent_spread_warnings(
        _View.over(spark, data_dir, settings, "book_ticker").spread_bars()
    )


def latest_trades(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest stored trades (five by default) to check that raw data is landing."""
    recent_trades = read_recent_days(
        spark, data_dir, "trades", lambda df: df.limit(count).count() == count
    )
    return panels.latest_trades(recent_trades, count)


def latest_bars(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Return the latest minute bars (six by default) to check that metrics can be computed."""
    recent_trades = read_recent_days(
        spark, data_dir, "trades", lambda df: bars.trade_bars(df).count() >= count
    )
    trades = panels.filter_trades_for_latest_bars(recent_trades, count)
    return panels.latest_bars(bars.trade_bars(trades, for_display=True), count)


@dataclass(frozen=True)
class _View:
    """A view of the trade and spread bars in the ``seconds`` up to ``as_of``."""

    spark: SparkSession
    data_dir: str
    settings: Settings
    as_of: datetime | None
    seconds: int

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, settings: Settings, *tables: str
    ) -> "_View":
        latest_timestamps = (
            get_latest_timestamp(spark, data_dir, name) for name in tables
        )
        as_of = settings.dashboard.as_of or max(
            filter(None, latest_timestamps), default=None
        )
        return cls(spark, data_dir, settings, as_of, settings.dashboard.range_seconds)

    def covering(self, seconds: int) -> "_View":
        """Return a view of at least ``seconds``, so tiles and counts keep their lookback when charts zoom in."""
        return replace(self, seconds=max(self.seconds, seconds))

    @property
    def end(self) -> datetime:
        """The end of the time range. Empty tables give no ``as_of``, so the epoch serves as a placeholder."""
        return self.as_of or EPOCH

    @property
    def stamp(self) -> Column:
        return lit(self.as_of).cast("timestamp").alias("as_of")

    def trade_bars(self) -> DataFrame:
        return self.in_range(
            bars.trade_metrics(
                self._rows("trades"), self.settings.thresholds, for_display=True
            )
        )

    def trade_bars_with_spikes(self) -> DataFrame:
        thresholds = self.settings.thresholds
        trades = self._rows("trades", lead_in_seconds=thresholds.trailing_seconds)
        bars_with_lookback = bars.trade_metrics(trades, thresholds, for_display=True)
        return self.in_range(
            baselines.flag_volume_spikes(bars_with_lookback, thresholds)
        )

    def spread_bars(self) -> DataFrame:
        return self.in_range(
            bars.spread_metrics(self._rows("book_ticker"), self.settings.thresholds)
        )

    def in_range(self, rows: DataFrame) -> DataFrame:
        return panels.in_range(rows, self.end, self.seconds)

    def computed_once(self, *shared_bars: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *(partial(materialize, df) for df in shared_bars)
        )

    def publish(
        self, store: Store, dashboard: str, **datasets: DataFrame
    ) -> list[DataFrame]:
        """Overwrite each panel's dataset and return the DataFrames read back from the store."""
        write_tasks = (
            partial(store.save, f"{dashboard}/{panel}", df.select("*", self.stamp))
            for panel, df in datasets.items()
        )
        return run_concurrently(self.spark, *write_tasks)

    def _rows(self, table: str, lead_in_seconds: int = 0) -> DataFrame:
        start = self.end - timedelta(seconds=self.seconds + lead_in_seconds)
        return read_time_range(self.spark, self.data_dir, table, start, self.end)
