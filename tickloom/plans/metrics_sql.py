"""DuckDB reference queries for the bar jobs."""

from tickloom.plans.shared_sql import (
    floor_time,
    spread_bars,
    trade_bars,
    typed_records_cte,
    to_scaled_integer,
)

TRADE_METRICS_STREAM = f"""
    WITH {typed_records_cte()}, {trade_bars("trade_ticks")} FROM trade_bars WHERE vwap IS NOT NULL"""

SPREAD_METRICS_STREAM = f"""
    WITH {typed_records_cte()}, {spread_bars("quote_ticks")} SELECT * EXCLUDE (mean_spread) FROM spread_bars"""

BOTH_METRICS = """
    SELECT 'trade' AS metric, symbol, window_start, trade_count, vwap AS measure, volatility_alert AS flagged
    FROM trade_bars WHERE vwap IS NOT NULL
    UNION ALL SELECT 'spread', symbol, window_start, NULL, avg_spread, spread_warning FROM spread_bars"""

METRICS_SERVICE = f"""
    WITH {typed_records_cte()}, {trade_bars("trade_ticks")}, {spread_bars("quote_ticks")} {BOTH_METRICS}"""

TRADE_BARS_BACKFILL = f"WITH {trade_bars()} FROM trade_bars"

SPREAD_BARS_BACKFILL = (
    f"WITH {spread_bars()} SELECT * EXCLUDE (mean_spread) FROM spread_bars"
)

TRADE_BARS_BY_LENGTH = " UNION ALL ".join(
    f"""(WITH {trade_bars(seconds=window_seconds)}
    SELECT * EXCLUDE (window_end, volume_spike, volatility_alert) FROM trade_bars)"""
    for window_seconds in (60, 300, 3_600, 86_400)
)

FILL_CANDLES = f"""
    SELECT symbol, {floor_time("event_time", 60)} AS window_start,
        first(price ORDER BY event_time, trade_id) AS price_open, max(price) AS price_high,
        min(price) AS price_low, last(price ORDER BY event_time, trade_id) AS price_close,
        count(*) AS fill_count, sum(quantity) AS total_volume,
        sum(if(is_buyer_maker, 0, quantity)) AS taker_buy_volume,
        sum({to_scaled_integer("price")} * {to_scaled_integer("quantity")}) / nullif(sum({to_scaled_integer("quantity")}) * 100000000, 0) AS vwap
    FROM trades WHERE event_type = 'trade' GROUP BY ALL"""

MID_PRICE_BARS = f"""
    WITH mids AS (SELECT *, ((best_bid_price + best_ask_price) * 0.5)::DECIMAL(21, 9) AS mid FROM book_ticker)
    SELECT symbol, {floor_time("ingestion_timestamp", 60)} AS window_start,
        first(mid ORDER BY ingestion_timestamp, update_id) AS mid_open, max(mid) AS mid_high,
        min(mid) AS mid_low, last(mid ORDER BY ingestion_timestamp, update_id) AS mid_close,
        count(*) AS quote_count
    FROM mids GROUP BY ALL"""

TIME_WEIGHTED_SPREAD = f"""
    WITH stands AS (
        SELECT symbol, {to_scaled_integer("best_ask_price - best_bid_price")} AS spread,
            epoch_us(ingestion_timestamp) AS since,
            least(since + 5000000, epoch_us(lead(ingestion_timestamp) OVER (
                PARTITION BY symbol ORDER BY ingestion_timestamp, update_id))) AS until
        FROM book_ticker),
    windows AS (SELECT *, (since // 30000000 + unnest([0, 1])) * 30000000 AS start FROM stands),
    shares AS (SELECT *, least(until, start + 30000000) - greatest(since, start) AS stood FROM windows)
    SELECT symbol, make_timestamptz(start) AS window_start, sum(stood)::BIGINT AS covered_us,
        sum(spread * stood) / sum(stood) / 1e8 AS weighted_spread
    FROM shares WHERE stood > 0 GROUP BY ALL"""

TRADES_WITH_PREVAILING_QUOTE = """
    WITH quotes AS (
        SELECT DISTINCT ON (symbol, ingestion_timestamp) * FROM book_ticker ORDER BY update_id DESC)
    SELECT event_time, fill.symbol, trade_id, price, update_id, best_bid_price, best_ask_price,
        epoch_us(fill.ingestion_timestamp) - epoch_us(quotes.ingestion_timestamp) AS quote_age_us,
        abs(2 * price - best_bid_price - best_ask_price)::DECIMAL(22, 8) AS effective_spread
    FROM trades AS fill ASOF LEFT JOIN quotes
        ON fill.symbol = quotes.symbol AND fill.ingestion_timestamp >= quotes.ingestion_timestamp
    WHERE event_type = 'trade'"""
