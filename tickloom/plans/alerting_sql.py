"""DuckDB reference queries for the alerting jobs."""

from tickloom.plans.shared_sql import (
    RISK_BARS_CTE,
    floor_time,
    spread_bars,
    trade_bars,
    typed_records_cte,
)

_EVALUATIONS_CTE = f"""{RISK_BARS_CTE},
    ticks AS (
        SELECT alert_name, unnest(generate_series(
            min(window_start), max(window_start) + INTERVAL 60 SECOND, INTERVAL 30 SECOND)) AS tick
        FROM risk_bars GROUP BY alert_name),
    sightings AS (
        SELECT alert_name, symbol, window_start + to_seconds(unnest([0, 30])) AS tick
        FROM risk_bars WHERE flagged),
    evaluations AS (
        SELECT alert_name, tick, count(symbol) AS flagged_bars, count(symbol) > 0 AS breached
        FROM ticks LEFT JOIN sightings USING (alert_name, tick) GROUP BY ALL)"""

ALERT_RULE_EVALUATIONS = f"WITH {_EVALUATIONS_CTE} FROM evaluations"

ALERT_STATE_HISTORY = ALERT_STATES_STREAM = f"""
    WITH {_EVALUATIONS_CTE},
    states AS (
        SELECT *, CASE WHEN NOT breached THEN 'Normal'
            WHEN count_if(breached) OVER (PARTITION BY alert_name ORDER BY tick ROWS 2 PRECEDING) = 3
            THEN 'Firing' ELSE 'Pending' END AS state
        FROM evaluations)
    SELECT alert_name, tick,
        lag(state, 1, 'Normal') OVER (PARTITION BY alert_name ORDER BY tick) AS previous_state, state
    FROM states QUALIFY state <> previous_state"""

ALERT_ROUTING = f"""
    WITH {RISK_BARS_CTE},
    digests AS (
        SELECT symbol, count(*) FILTER (kind = 'volatility') AS volatility_alerts,
            count(*) FILTER (kind = 'spread') AS spread_warnings, max(window_start) AS last_alert
        FROM risk_bars WHERE flagged GROUP BY symbol)
    SELECT DISTINCT member_id, symbol, email, volatility_alerts, spread_warnings, last_alert
    FROM digests JOIN signals USING (symbol)
    JOIN (SELECT group_id, unnest(signal_ids) AS signal_id FROM member_groups) USING (signal_id)
    JOIN (SELECT group_id, unnest(member_ids) AS member_id FROM member_groups) USING (group_id)
    JOIN members USING (member_id)
    WHERE enabled"""

# Live rule states only. Notifications are omitted because a replay expresses them better than SQL.
OPEN_BAR_STATES = f"""
    WITH {typed_records_cte()},
    ticks AS (
        SELECT tick FROM (
            SELECT min(logged_at) AS first, unnest(generate_series(
                {floor_time("min(logged_at)", 30)} + INTERVAL 20 SECOND, max(logged_at), INTERVAL 30 SECOND)) AS tick
            FROM topic_log)
        WHERE tick >= first),
    seen_trades AS (
        SELECT * REPLACE (struct_pack(symbol, tick) AS symbol) FROM trade_ticks JOIN ticks ON logged_at < tick),
    seen_quotes AS (
        SELECT * REPLACE (struct_pack(symbol, tick) AS symbol) FROM quote_ticks JOIN ticks ON logged_at < tick),
    {trade_bars("seen_trades")}, {spread_bars("seen_quotes")},
    flags(alert_name, tick, window_start) AS (
        SELECT 'Volatility Alert', symbol.tick, window_start FROM trade_bars WHERE volatility_alert AND vwap IS NOT NULL
        UNION ALL SELECT 'Spread Warning', symbol.tick, window_start FROM spread_bars WHERE spread_warning
        UNION ALL SELECT unnest(['Volatility Alert', 'Spread Warning']), tick, NULL FROM ticks),
    counts AS (
        SELECT alert_name, tick, count(*) FILTER (window_start > tick - INTERVAL 60 SECOND) AS flagged_bars
        FROM flags GROUP BY ALL)
    SELECT *, CASE WHEN flagged_bars = 0 THEN 'Normal'
        WHEN count_if(flagged_bars > 0) OVER (PARTITION BY alert_name ORDER BY tick ROWS 2 PRECEDING) = 3
        THEN 'Firing' ELSE 'Pending' END AS state
    FROM counts"""
