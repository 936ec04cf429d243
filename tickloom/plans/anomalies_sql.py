"""DuckDB reference queries for the anomaly jobs."""

from tickloom.plans.shared_sql import (
    RISK_BARS_CTE,
    SPIKE_BARS_CTE,
    TRAILING_WINDOW,
    floor_time,
    spread_bars,
    trade_bars,
    typed_records_cte,
)

VOLUME_SPIKES = f"""
    WITH {trade_bars()}, {SPIKE_BARS_CTE}
    SELECT symbol, window_start, total_volume, baseline_bars, baseline_volume, volume_spike FROM spike_bars"""

RELATIVE_VOLATILITY = f"""
    WITH {trade_bars()}
    SELECT symbol, window_start, price_stddev, avg(price_stddev) OVER {TRAILING_WINDOW} AS baseline_stddev,
        coalesce(price_stddev - 2 * baseline_stddev > 1e-6 * price_stddev, false) AS volatility_alert
    FROM trade_bars"""

SPREAD_VS_MEDIAN = f"""
    WITH {spread_bars()}
    SELECT symbol, window_start, avg_spread,
        median(avg_spread::DECIMAL(21, 9)) OVER {TRAILING_WINDOW} AS median_spread,
        coalesce(avg_spread > 3 * median_spread, false) AS spread_warning
    FROM spread_bars"""

SMOOTHED_VOLUME_BASELINE = f"""
    WITH RECURSIVE {trade_bars()},
    numbered AS MATERIALIZED (
        SELECT symbol, window_start, total_volume,
            row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS bar_no
        FROM trade_bars WHERE total_volume > 0),
    baselines(symbol, bar_no, baseline) AS (
        SELECT symbol, bar_no + 1, total_volume::DOUBLE FROM numbered WHERE bar_no = 1
        UNION ALL
        SELECT symbol, bar_no + 1, (2 * baseline + least(total_volume::DOUBLE, 2 * baseline)) / 3
        FROM baselines JOIN numbered USING (symbol, bar_no))
    SELECT symbol, window_start, total_volume, baseline AS baseline_volume,
        coalesce(total_volume - 2 * baseline > 1e-6 * total_volume::DOUBLE, false) AS volume_spike
    FROM numbered LEFT JOIN baselines USING (symbol, bar_no)"""

ANOMALY_EPISODES = f"""
    WITH {RISK_BARS_CTE},
    marked AS (
        SELECT *, window_start IS DISTINCT FROM
            lag(window_end) OVER (PARTITION BY kind, symbol ORDER BY window_start) AS begins
        FROM risk_bars WHERE flagged),
    numbered AS (
        SELECT *, count_if(begins) OVER (PARTITION BY kind, symbol ORDER BY window_start) AS episode
        FROM marked)
    SELECT kind, symbol, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS bars, max(measure) AS peak
    FROM numbered GROUP BY kind, symbol, episode"""

THRESHOLD_BACKTEST = f"""
    WITH {RISK_BARS_CTE},
    tried AS (
        SELECT *, unnest(if(kind = 'volatility', [0.01, 0.1, 1, 2, 4, 8], [1.5, 2, 3, 4, 6]))::DECIMAL(4, 2)
            AS threshold
        FROM risk_bars),
    limits AS (SELECT *, threshold * threshold_unit AS alert_limit FROM tried)
    SELECT kind, symbol, threshold, count(*) AS bars,
        count(*) FILTER (measure - alert_limit > 1e-6 * abs(alert_limit)) AS flagged_bars
    FROM limits GROUP BY ALL"""

VOLUME_SPIKES_STREAM = f"""
    WITH {typed_records_cte()}, {trade_bars("trade_ticks WHERE quantity IS NOT NULL")}, {SPIKE_BARS_CTE}
    SELECT symbol, window_start, total_volume, baseline_volume FROM spike_bars WHERE volume_spike"""

SIGNAL_THRESHOLD_ALERTS_STREAM = f"""
    WITH {RISK_BARS_CTE}
    SELECT signal_id, symbol, kind, window_start, measure,
        if(kind = 'volatility', coalesce(threshold_vol, 2), coalesce(threshold_spread, 3)) * threshold_unit
            AS alert_limit
    FROM risk_bars JOIN signals USING (symbol)
    WHERE enabled AND NOT isnan(alert_limit) AND measure - alert_limit > 1e-6 * abs(alert_limit)"""

STRESS_MINUTES_STREAM = f"""
    WITH {trade_bars()}, {spread_bars()},
    warned AS (
        SELECT symbol, {floor_time("window_start", 60)} AS window_start,
            count(*) AS spread_warnings, max(max_spread) AS max_spread
        FROM spread_bars WHERE spread_warning GROUP BY ALL)
    SELECT symbol, window_start, price_stddev, spread_warnings, max_spread
    FROM trade_bars JOIN warned USING (symbol, window_start) WHERE volatility_alert"""
