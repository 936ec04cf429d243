"""DuckDB reference queries for the storage jobs."""

from tickloom.plans.shared_sql import (
    spread_bars,
    trade_bars,
    typed_records_cte,
    utc_day,
)

_LANDED_CTE = f"""{typed_records_cte()},
    landed_trades AS (
        FROM trades UNION ALL FROM first_trades ANTI JOIN trades USING (event_time, symbol, trade_id)),
    landed_quotes AS (
        FROM book_ticker
        UNION ALL FROM first_quotes ANTI JOIN book_ticker USING (ingestion_timestamp, symbol, update_id))"""

LAND_TRADES = f"WITH {_LANDED_CTE} FROM landed_trades"

LAND_QUOTES = f"WITH {_LANDED_CTE} FROM landed_quotes"

RAW_LANDING_STREAM = f"""
    WITH {_LANDED_CTE},
    tallies(table_name, tally, time, symbol) AS (
        SELECT 'trades', 'before', event_time, symbol FROM trades
        UNION ALL SELECT 'trades', 'offered', event_time, symbol FROM valid_trades
        UNION ALL SELECT 'trades', 'after', event_time, symbol FROM landed_trades
        UNION ALL SELECT 'book_ticker', 'before', ingestion_timestamp, symbol FROM book_ticker
        UNION ALL SELECT 'book_ticker', 'offered', ingestion_timestamp, symbol FROM valid_quotes
        UNION ALL SELECT 'book_ticker', 'after', ingestion_timestamp, symbol FROM landed_quotes)
    SELECT table_name, {utc_day("time")} AS day, symbol,
        count(*) FILTER (tally = 'before') AS rows_before, count(*) FILTER (tally = 'offered') AS offered,
        count(*) FILTER (tally = 'after') - count(*) FILTER (tally = 'before') AS inserted,
        count(*) FILTER (tally = 'after') AS rows_after
    FROM tallies GROUP BY ALL"""

DAILY_LAYOUT_WRITE = f"""
    WITH series(table_name, time, symbol, quantity) AS (
        SELECT 'trades', event_time, symbol, quantity FROM trades
        UNION ALL SELECT 'book_ticker', ingestion_timestamp, symbol, best_bid_qty FROM book_ticker)
    SELECT table_name, {utc_day("time")} AS day, symbol, count(*) AS row_count,
        min(time) AS first_time, max(time) AS last_time, sum(quantity) AS quantity_sum
    FROM series GROUP BY ALL"""

TRADES_RANGE_SCAN = """
    SELECT event_time, symbol, trade_id, event_type, price, quantity, is_buyer_maker FROM trades
    WHERE symbol IN ('VELQUSDT', 'ORZAUSDT', 'NUMKUSDT')
        AND event_time >= (SELECT max(event_time) FROM trades) - INTERVAL 30 MINUTE"""

RELATIONAL_STORE_SYNC = f"""
    WITH {trade_bars()}, {spread_bars()},
    series(table_name, time, symbol, value) AS (
        SELECT 'trades', event_time, symbol, price FROM trades
        UNION ALL SELECT 'book_ticker', ingestion_timestamp, symbol, best_ask_price FROM book_ticker
        UNION ALL SELECT 'spread_metrics', window_start, symbol, max_spread FROM spread_bars
        UNION ALL SELECT 'trade_metrics', window_start, symbol, price_high FROM trade_bars
            WHERE vwap IS NOT NULL)
    SELECT table_name, symbol, count(*) AS row_count,
        min(time) AS first_time, max(time) AS last_time, sum(value) AS value_sum
    FROM series GROUP BY ALL"""
