"""DuckDB reference queries for the live dashboard jobs."""

from tickloom.plans.shared_sql import (
    floor_time,
    json_string,
    typed_records_cte,
    utc_day,
)


def _null_if_falsy(field: str) -> str:
    falsy = """('null', 'false', '""', '[]', '{}', '0', '0.0')"""
    return f"CASE WHEN (doc -> '$.{field}')::VARCHAR NOT IN {falsy} THEN doc ->> '$.{field}' END"


_TICKS_CTE = f"""{typed_records_cte()},
    messages AS (
        SELECT logged_at, (logged_at, topic, partition_no, log_offset) AS arrival,
            {floor_time("logged_at", 1)} AS second_start,
            upper(coalesce(nullif(symbol, ''), nullif({json_string("symbol")}, ''), 'UNKNOWN')) AS symbol,
            coalesce({_null_if_falsy("p")}, {_null_if_falsy("b")}, {_null_if_falsy("price")}, '0') AS numeral
        FROM records WHERE doc IS NOT NULL AND topic IN ('market.trades', 'market.book_ticker')),
    ticks AS MATERIALIZED (
        SELECT *, if(numeral = 'NaN', 0, TRY_CAST(numeral AS DOUBLE)) AS price
        FROM messages WHERE price IS NOT NULL),
    seconds AS (
        SELECT unnest(generate_series(min(second_start), max(second_start), INTERVAL 1 SECOND))
            AS second_start
        FROM ticks)"""

LIVE_SNAPSHOTS_BACKFILL = LIVE_METRICS_STREAM = f"""
    WITH {_TICKS_CTE},
    counts AS (
        SELECT second_start, count(symbol) AS total_per_sec, count(DISTINCT symbol) AS active_symbols,
            max(logged_at) AS newest
        FROM seconds LEFT JOIN ticks USING (second_start) GROUP BY ALL),
    first_prices AS (SELECT min(second_start) AS since FROM ticks WHERE price > 0 GROUP BY symbol)
    SELECT second_start, total_per_sec, active_symbols,
        (SELECT count(*) FROM first_prices WHERE since <= second_start) AS priced_symbols,
        max(newest) OVER (ORDER BY second_start) > second_start - INTERVAL 4 SECOND AS feed_live
    FROM counts"""

MESSAGE_RATE_STREAM = f"""
    WITH {_TICKS_CTE} SELECT second_start, symbol, count(*) AS messages FROM ticks GROUP BY ALL"""

LAST_PRICE_TILES = f"""
    WITH {_TICKS_CTE},
    latest AS (
        SELECT DISTINCT ON (symbol) *, (numeral::DECIMAL(36, 2) * 100)::HUGEINT AS cents
        FROM ticks WHERE price > 0 ORDER BY arrival DESC)
    SELECT symbol, regexp_replace(symbol, 'USDT', '') AS ticker, price, logged_at AS priced_at,
        '$' || format('{{:,}}', (cents // 100)::BIGINT)
            || rtrim(format('.{{:02d}}', (cents % 100)::INT), '.0') AS price_label
    FROM latest"""

PRICE_SNAPSHOTS = f"""
    WITH {_TICKS_CTE},
    changes AS (
        SELECT symbol, second_start AS since, last(price ORDER BY arrival) AS price
        FROM ticks WHERE price > 0 GROUP BY ALL),
    grid AS (
        SELECT symbol, unnest(generate_series(
            min(since), (SELECT max(second_start) FROM ticks), INTERVAL 1 SECOND)) AS second_start
        FROM changes GROUP BY symbol)
    SELECT second_start, grid.symbol, price, since < second_start AS carried
    FROM grid ASOF JOIN changes ON grid.symbol = changes.symbol AND second_start >= since"""

LIVE_SNAPSHOT_MAPS = f"""
    WITH {_TICKS_CTE},
    counts AS (
        SELECT second_start, list(struct_pack(symbol, messages) ORDER BY symbol) AS per_symbol
        FROM ({MESSAGE_RATE_STREAM}) GROUP BY ALL),
    known AS (
        SELECT second_start, list(struct_pack(symbol, price) ORDER BY symbol) AS prices
        FROM ({PRICE_SNAPSHOTS}) GROUP BY ALL)
    SELECT second_start, coalesce(per_symbol, []) AS per_symbol, coalesce(prices, []) AS prices
    FROM seconds LEFT JOIN counts USING (second_start) LEFT JOIN known USING (second_start)"""

INTRADAY_RATE = f"""
    WITH {_TICKS_CTE}
    SELECT {utc_day("second_start")} AS day, (epoch(second_start) % 86400)::INT AS second_of_day,
        strftime(second_start AT TIME ZONE 'UTC', '%H:%M') AS clock_label, count(symbol) AS messages,
        list_sort(list_distinct(list(symbol))) AS symbols
    FROM seconds LEFT JOIN ticks USING (second_start) GROUP BY second_start"""

FEED_OUTAGES = f"""
    WITH {_TICKS_CTE}
    SELECT logged_at AS last_seen, logged_at + INTERVAL 5 SECOND AS stale_from,
        lead(logged_at) OVER (ORDER BY logged_at) AS live_again,
        epoch_us(live_again) - epoch_us(stale_from) AS stale_micros
    FROM ticks QUALIFY stale_micros > 0"""
