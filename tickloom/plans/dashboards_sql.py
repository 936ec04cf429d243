"""DuckDB reference queries for the dashboard jobs."""

from tickloom.plans.shared_sql import (
    SPIKE_BARS_CTE,
    round_for_display,
    spread_bars,
    trade_bars,
    typed_records_cte,
)

_LAST_TRADE_TIME = "(SELECT max(event_time) FROM trades)"
_LAST_QUOTE_TIME = "(SELECT max(ingestion_timestamp) FROM book_ticker)"
_AS_OF = f"greatest({_LAST_TRADE_TIME}, {_LAST_QUOTE_TIME})"
_ROW_NUMBER = "(row_number() OVER (ORDER BY window_start DESC, symbol))::INT AS place"


def _time_range_predicate(as_of: str) -> str:
    return f"window_start >= {as_of} - INTERVAL 30 MINUTE"


def _pivot_by_symbol(value_expr: str, bars: str, as_of: str) -> str:
    return f"""
    SELECT window_start, max({value_expr}) FILTER (symbol = 'VELQUSDT') AS velq,
        max({value_expr}) FILTER (symbol = 'ORZAUSDT') AS orza, max({value_expr}) FILTER (symbol = 'NUMKUSDT') AS numk
    FROM {bars} WHERE symbol IN ('VELQUSDT', 'ORZAUSDT', 'NUMKUSDT') AND {_time_range_predicate(as_of)} GROUP BY ALL"""


MARKET_OVERVIEW_REFRESH = f"""
    WITH {trade_bars()}, {spread_bars()},
    traded AS (
        SELECT symbol, sum(trade_count)::BIGINT AS total_trades,
            arg_max({round_for_display("vwap", 2)}, window_start)
                FILTER (vwap IS NOT NULL AND window_start > {_AS_OF} - INTERVAL 2 MINUTE) AS current_vwap
        FROM trade_bars WHERE {_time_range_predicate(_AS_OF)} GROUP BY symbol),
    quoted AS (
        SELECT symbol, arg_max({round_for_display("avg_spread", 5)}, window_start) AS last_spread,
            avg({round_for_display("avg_spread", 5)}) AS mean_spread
        FROM spread_bars WHERE {_time_range_predicate(_AS_OF)} GROUP BY symbol)
    SELECT symbol, {_AS_OF} AS as_of, current_vwap, coalesce(total_trades, 0) AS total_trades,
        last_spread, mean_spread
    FROM traded FULL JOIN quoted USING (symbol)"""

RISK_MONITOR_REFRESH = f"""
    WITH {trade_bars()}, {spread_bars()}, {SPIKE_BARS_CTE},
    flags(panel, window_start) AS (
        SELECT 'Volatility Alerts', window_start FROM spike_bars WHERE volatility_alert
        UNION ALL SELECT 'Volume Spikes', window_start FROM spike_bars WHERE volume_spike
        UNION ALL SELECT 'Spread Warnings', window_start FROM spread_bars WHERE spread_warning
        UNION ALL SELECT unnest(['Volatility Alerts', 'Volume Spikes', 'Spread Warnings']), NULL),
    counts AS (
        SELECT panel, count(*) FILTER (window_start > {_AS_OF} - INTERVAL 5 MINUTE) AS flagged_bars
        FROM flags GROUP BY panel)
    SELECT panel, {_AS_OF} AS as_of, flagged_bars, if(flagged_bars = 0, 'green', 'red') AS status
    FROM counts"""

DASHBOARDS_FROM_METRIC_TABLES = f"""
    WITH {typed_records_cte()}, {trade_bars("trade_ticks")}, {spread_bars("quote_ticks")},
    clock AS (
        SELECT greatest(max(window_start), (SELECT max(window_start) FROM spread_bars)) AS as_of
        FROM trade_bars WHERE vwap IS NOT NULL),
    traded AS (FROM trade_bars, clock WHERE vwap IS NOT NULL AND {_time_range_predicate("as_of")}),
    quoted AS (FROM spread_bars, clock WHERE {_time_range_predicate("as_of")}),
    flags(panel, window_start) AS (
        SELECT 'volatility_alert', window_start FROM traded WHERE volatility_alert
        UNION ALL SELECT 'spread_warning', window_start FROM quoted WHERE spread_warning
        UNION ALL SELECT unnest(['volatility_alert', 'volume_spike', 'spread_warning']), NULL)
    SELECT 'vwap' AS panel, symbol, window_start, {round_for_display("vwap", 2)}::DOUBLE AS value FROM traded
    UNION ALL SELECT 'trade_count', symbol, window_start, trade_count FROM traded
    UNION ALL SELECT 'volatility', symbol, window_start, if(volatility_alert, price_stddev, NULL) FROM traded
    UNION ALL SELECT 'spread', symbol, window_start, {round_for_display("avg_spread", 5)} FROM quoted
    UNION ALL (SELECT DISTINCT ON (symbol) 'current_vwap', symbol, window_start, {round_for_display("vwap", 2)} FROM traded
        WHERE window_start > as_of - INTERVAL 2 MINUTE ORDER BY window_start DESC)
    UNION ALL (SELECT 'anomalies', symbol, window_start, {round_for_display("price_stddev", 4)} FROM traded
        WHERE volatility_alert ORDER BY window_start DESC, symbol LIMIT 100)
    UNION ALL (SELECT 'warnings', symbol, window_start, {round_for_display("avg_spread", 5)} FROM quoted
        WHERE spread_warning ORDER BY window_start DESC, symbol LIMIT 50)
    UNION ALL SELECT panel, 'ALL', as_of, count(*) FILTER (window_start > as_of - INTERVAL 5 MINUTE)
        FROM flags, clock GROUP BY ALL"""

CURRENT_VWAP = f"""
    WITH {trade_bars()}
    SELECT DISTINCT ON (symbol) symbol, {round_for_display("vwap", 2)} AS current_vwap FROM trade_bars
    WHERE vwap IS NOT NULL AND window_start > {_LAST_TRADE_TIME} - INTERVAL 2 MINUTE ORDER BY window_start DESC"""

VWAP_SERIES = f"""
    WITH {trade_bars()}
    SELECT symbol, window_start,
        (row_number() OVER (PARTITION BY symbol ORDER BY window_start))::INT AS point_no,
        {round_for_display("vwap", 2)} AS vwap
    FROM trade_bars WHERE total_volume <> 0 AND {_time_range_predicate(_LAST_TRADE_TIME)}"""

TRADE_COUNT_BY_SYMBOL_PANEL = f"WITH {trade_bars()} {_pivot_by_symbol('trade_count', 'trade_bars', _LAST_TRADE_TIME)}"

SPREAD_BY_SYMBOL_PANEL = f"""
    WITH {spread_bars()} {_pivot_by_symbol(round_for_display("avg_spread", 5), "spread_bars", _LAST_QUOTE_TIME)}"""

VOLATILITY_TIMELINE = f"""
    WITH {trade_bars()}
    SELECT symbol, window_start, if(volatility_alert, price_stddev, NULL) AS alert_stddev
    FROM trade_bars WHERE {_time_range_predicate(_LAST_TRADE_TIME)}"""

RECENT_ANOMALIES = f"""
    WITH {trade_bars()}, {SPIKE_BARS_CTE}
    SELECT {_ROW_NUMBER}, window_start, symbol,
        CASE WHEN NOT volume_spike THEN 'Volatility' WHEN NOT volatility_alert THEN 'Volume Spike'
            ELSE 'Volatility + Spike' END AS alert_type,
        {round_for_display("vwap", 2)} AS vwap, {round_for_display("price_stddev", 4)} AS price_stddev, trade_count
    FROM spike_bars WHERE (volatility_alert OR volume_spike) AND {_time_range_predicate(_LAST_TRADE_TIME)}
    QUALIFY place <= 100"""

RECENT_SPREAD_WARNINGS = f"""
    WITH {spread_bars()}
    SELECT {_ROW_NUMBER}, window_start, symbol, {round_for_display("avg_spread", 5)} AS avg_spread,
        {round_for_display("max_spread", 5)} AS max_spread, {round_for_display("min_spread", 5)} AS min_spread
    FROM spread_bars WHERE spread_warning AND {_time_range_predicate(_LAST_QUOTE_TIME)} QUALIFY place <= 50"""

LATEST_TRADES = """
    SELECT (row_number() OVER (ORDER BY event_time DESC, symbol, trade_id))::INT AS place,
        event_time, symbol, trade_id, price
    FROM trades QUALIFY place <= 5"""

LATEST_BARS = f"""
    WITH {trade_bars()}
    SELECT {_ROW_NUMBER}, window_start, symbol, {round_for_display("vwap", 2)} AS vwap, trade_count
    FROM trade_bars QUALIFY place <= 6"""
