"""DuckDB reference queries for the feed jobs."""

from tickloom.plans.shared_sql import (
    floor_time,
    json_string,
    spread_bars,
    trade_bars,
    typed_records_cte,
)

_FRAMES_CTE = """
    frames AS MATERIALIZED (
        SELECT frame_seq, received_at, frame AS doc FROM feed_frames
        WHERE json_valid(frame) AND ltrim(frame) LIKE '{%')"""

SUBSCRIBED_FRAMES = f"""
    WITH {_FRAMES_CTE},
    subscriptions AS (
        SELECT DISTINCT lower(symbol) || '@' || unnest(['trade', 'aggTrade', 'bookTicker']) AS stream_name
        FROM signals WHERE enabled)
    SELECT stream_name, count(frame_seq) AS frame_count,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM subscriptions LEFT JOIN frames ON stream_name = {json_string("stream")}
    GROUP BY ALL"""

TOPIC_TAIL_STREAM = """
    WITH heads AS (
        SELECT topic, partition_no, max(log_offset) AS head FROM topic_log
        WHERE 2 * epoch_us(logged_at)
            < (SELECT epoch_us(min(logged_at)) + epoch_us(max(logged_at)) FROM topic_log)
        GROUP BY ALL)
    SELECT DISTINCT topic, partition_no, log_offset, logged_at, msg_key, try(decode(payload)) AS payload_text
    FROM topic_log LEFT JOIN heads USING (topic, partition_no)
    WHERE topic IN ('market.trades', 'market.book_ticker') AND (head IS NULL OR log_offset > head)"""

REJECTED_RECORDS = f"""
    WITH {typed_records_cte()},
    faults AS (
        SELECT *, CASE topic
            WHEN 'market.trades' THEN concat_ws(',',
                if(trade_time IS NULL, 'T', NULL),
                if(ingestion_timestamp IS NULL, 'ingestion_timestamp', NULL), if(symbol IS NULL, 's', NULL),
                if(trade_id IS NULL, if(event_type = 'trade', 't', 'a'), NULL), if(price IS NULL, 'p', NULL),
                if(quantity IS NULL, 'q', NULL), if(is_buyer_maker IS NULL, 'm', NULL))
            WHEN 'market.book_ticker' THEN concat_ws(',',
                if(ingestion_timestamp IS NULL, 'ingestion_timestamp', NULL), if(symbol IS NULL, 's', NULL),
                if(update_id IS NULL, 'u', NULL),
                if(best_bid_price IS NULL, 'b', NULL), if(best_bid_qty IS NULL, 'B', NULL),
                if(best_ask_price IS NULL, 'a', NULL), if(best_ask_qty IS NULL, 'A', NULL))
            END AS names
        FROM records)
    SELECT DISTINCT topic, partition_no, log_offset,
        CASE WHEN doc IS NULL THEN 'undecodable' WHEN names IS NULL THEN 'unknown_topic'
            ELSE 'bad_fields' END AS reason,
        if(doc IS NULL, NULL, names) AS bad_fields
    FROM faults WHERE names IS DISTINCT FROM ''"""

FEED_TO_METRICS_END_TO_END = f"""
    WITH {_FRAMES_CTE},
    events AS (
        SELECT *, if(json_exists(doc, '$.stream'), {json_string("stream")}, '') AS stream,
            if(json_exists(doc, '$.data'), doc -> '$.data', doc::JSON) AS event
        FROM frames),
    published AS (
        SELECT if(stream LIKE '%@bookTicker', 'market.book_ticker', 'market.trades') AS topic,
            0 AS logged_at, 0 AS partition_no, frame_seq AS log_offset,
            encode(json_merge_patch(event, json_object('ingestion_timestamp', received_at))) AS payload
        FROM events WHERE stream IS NOT NULL AND json_type(event) = 'OBJECT'),
    {typed_records_cte("published")}, {trade_bars("trade_ticks")}, {spread_bars("quote_ticks")},
    landed_trades AS (
        SELECT symbol, {floor_time("event_time", 60)} AS minute_start, count(*) AS trade_rows
        FROM first_trades GROUP BY ALL),
    landed_quotes AS (
        SELECT symbol, {floor_time("ingestion_timestamp", 60)} AS minute_start, count(*) AS quote_rows
        FROM first_quotes GROUP BY ALL),
    spread_minutes AS (
        SELECT symbol, {floor_time("window_start", 60)} AS minute_start, count(*) AS bars,
            count(*) FILTER (spread_warning) AS warnings
        FROM spread_bars GROUP BY ALL)
    SELECT symbol, minute_start, coalesce(trade_rows, 0) AS landed_trades,
        coalesce(quote_rows, 0) AS landed_quotes, trade_count, vwap, volatility_alert,
        coalesce(bars, 0) AS spread_bars, coalesce(warnings, 0) AS spread_warnings
    FROM (SELECT *, window_start AS minute_start FROM trade_bars WHERE vwap IS NOT NULL)
    FULL JOIN landed_trades USING (symbol, minute_start)
    FULL JOIN landed_quotes USING (symbol, minute_start)
    FULL JOIN spread_minutes USING (symbol, minute_start)"""
