"""DuckDB reference queries for the audit jobs."""

from tickloom.plans.shared_sql import floor_time, trade_bars, typed_records_cte

_MINUTE = floor_time("event_time", 60)

TOPIC_OFFSET_AUDIT = """
    WITH steps AS (
        SELECT topic, partition_no, log_offset, greatest(0, log_offset - 1
            - lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset)) AS hole
        FROM topic_log)
    SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) + 1 AS next_offset,
        count(DISTINCT log_offset) AS records, count(*) - count(DISTINCT log_offset) AS redelivered,
        sum(hole)::BIGINT AS lost_offsets, count(*) FILTER (hole > 0) AS holes, max(hole) AS longest_hole
    FROM steps GROUP BY ALL"""

INGEST_LATENCY = f"""
    WITH {typed_records_cte()},
    timings AS (
        SELECT *, epoch_us(ingestion_timestamp) - epoch_us(event_time) AS latency,
            epoch_us(logged_at) - epoch_us(ingestion_timestamp) AS lag
        FROM trade_ticks WHERE ingestion_timestamp IS NOT NULL)
    SELECT symbol, {_MINUTE} AS minute_start, count(*) AS records, min(latency) AS min_latency_us,
        avg(latency) AS avg_latency_us, max(latency) AS max_latency_us, avg(lag) AS avg_lag_us,
        max(lag) AS max_lag_us, count(*) FILTER (latency >= 1000000) AS slow_records
    FROM timings GROUP BY ALL"""

LATE_TRADE_AUDIT = f"""
    WITH {typed_records_cte()},
    decided AS (
        SELECT symbol, {_MINUTE} AS window_start, quantity,
            coalesce(window_start + INTERVAL 70 SECOND <= max(event_time) OVER (
                ORDER BY epoch_us(logged_at) // 10000000
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS dropped
        FROM trade_ticks)
    SELECT symbol, window_start, count(*) FILTER (NOT dropped) AS kept_records,
        count(*) FILTER (dropped) AS dropped_records,
        coalesce(sum(quantity) FILTER (dropped), 0) AS dropped_volume
    FROM decided GROUP BY ALL HAVING dropped_records > 0"""

LIVE_VS_LANDED_BARS = f"""
    WITH {typed_records_cte()},
    live AS (
        SELECT symbol, {_MINUTE} AS window_start, count(*) AS trades, sum(quantity) AS volume
        FROM trade_ticks GROUP BY ALL),
    landed AS (
        SELECT symbol, {_MINUTE} AS window_start, count(*) AS trades, sum(quantity) AS volume
        FROM first_trades GROUP BY ALL)
    SELECT symbol, window_start, coalesce(live.trades, 0) AS live_count,
        coalesce(landed.trades, 0) AS landed_count, coalesce(live.volume, 0) AS live_volume,
        coalesce(landed.volume, 0) AS landed_volume,
        live_count = landed_count AND live_volume = landed_volume AS agrees
    FROM live FULL JOIN landed USING (symbol, window_start)"""

_PARTIAL_BARS = " UNION ALL ".join(
    f"""(WITH {trade_bars(f"trades WHERE ingestion_timestamp < {_MINUTE} + INTERVAL {age} SECOND")}
    SELECT symbol, window_start, {age} AS age, volatility_alert AS open_alert FROM trade_bars)"""
    for age in (10, 20, 30, 40, 50)
)

ALERTS_ON_OPEN_BARS = f"""
    WITH partial_bars AS ({_PARTIAL_BARS}), {trade_bars()},
    looks AS (SELECT *, unnest([10, 20, 30, 40, 50]) AS age FROM trade_bars)
    SELECT window_start + to_seconds(age) AS seen_at, count(*) FILTER (open_alert) AS open_flagged,
        count(*) FILTER (open_alert AND NOT volatility_alert) AS withdrawn,
        count(*) FILTER (volatility_alert AND open_alert IS NOT TRUE) AS not_yet,
        count(*) FILTER (open_alert) > 0 AS breached
    FROM looks LEFT JOIN partial_bars USING (symbol, window_start, age) GROUP BY ALL"""

AGG_TRADE_RECONCILIATION = """
    WITH fills AS (
        SELECT DISTINCT ON (symbol, trade_id) * FROM trades WHERE event_type = 'trade' ORDER BY event_time),
    covered AS (
        SELECT claim.event_time, claim.symbol, claim.trade_id, claim.quantity,
            claim.last_trade_id::HUGEINT - claim.first_trade_id + 1 AS ids,
            count(fill.trade_id) AS found_fills, coalesce(sum(fill.quantity), 0) AS found_quantity,
            bool_or(fill.price <> claim.price) AS other_price
        FROM trades AS claim LEFT JOIN fills AS fill
            ON fill.symbol = claim.symbol
            AND fill.trade_id BETWEEN claim.first_trade_id AND claim.last_trade_id
        WHERE claim.event_type = 'aggTrade' GROUP BY ALL)
    SELECT event_time, symbol, trade_id, found_fills, found_quantity,
        CASE WHEN ids IS NULL OR ids < 1 THEN 'bad_range' WHEN found_fills < ids THEN 'missing_fills'
            WHEN found_quantity <> quantity OR other_price THEN 'mismatch' ELSE 'ok' END AS status
    FROM covered"""

TRADE_ID_GAPS = """
    WITH ids AS (SELECT symbol, event_type, trade_id, min(event_time) AS event_time FROM trades GROUP BY ALL)
    SELECT symbol, event_type, lag(trade_id) OVER along + 1 AS first_missing, trade_id - 1 AS last_missing,
        trade_id - first_missing AS missing_count, lag(event_time) OVER along AS time_before,
        event_time AS time_after
    FROM ids WINDOW along AS (PARTITION BY symbol, event_type ORDER BY trade_id) QUALIFY missing_count > 0"""
