"""DuckDB SQL fragments for the ``*_sql`` modules, which define each job's expected output.

The SQL is written for clarity, not for scale, and shares no code with the Spark jobs; the tests
compare the two. Fragments are SQL expressions or lists of CTEs over the input tables.
"""


def floor_time(timestamp: str, seconds: int | str) -> str:
    return f"to_timestamp(epoch_us({timestamp}) // 1000000 // {seconds} * {seconds})"


def utc_day(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def to_scaled_integer(amount: str) -> str:
    return f"CAST(CAST({amount} AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)"


def round_for_display(measure: str, scale: int) -> str:
    return f"CAST(round({measure}::VARCHAR::DECIMAL(38, 8), {scale}) AS DECIMAL(20, {scale}))"


def json_string(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def json_integer(field: str) -> str:
    is_integer = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{field}' AS BIGINT) END"


def json_time(field: str) -> str:
    return f"make_timestamptz({json_integer(field)} * 1000)"


def json_amount(field: str) -> str:
    return f"TRY_CAST(doc ->> '$.{field}' AS DECIMAL(20, 8))"


def trade_bars(source: str = "trades", seconds: int = 60) -> str:
    """Build the ``trade_bars`` CTE. Variance uses integer arithmetic, so threshold comparisons are exact."""
    price = to_scaled_integer("price")
    quantity = to_scaled_integer("quantity")
    return f"""
    trade_sums AS (
        SELECT {floor_time("event_time", seconds)} AS window_start, symbol,
            count(*) AS trade_count, sum(quantity) AS total_volume,
            sum({price} * {quantity}) / nullif(sum({quantity}) * 100000000, 0) AS vwap,
            max(price) AS price_high, min(price) AS price_low, count(price)::HUGEINT AS priced,
            count(price) * sum({price} * {price}) - sum({price}) * sum({price}) AS scatter
        FROM {source} GROUP BY ALL),
    trade_bars AS (
        SELECT window_start, window_start + INTERVAL {seconds} SECOND AS window_end, symbol,
            {seconds} AS window_seconds, trade_count, total_volume, vwap, price_high, price_low,
            sqrt(scatter::DOUBLE) / priced / 1e8 AS price_stddev, false AS volume_spike,
            coalesce(scatter > priced * priced * 40000000000000000, false) AS volatility_alert
        FROM trade_sums)"""


def spread_bars(source: str = "book_ticker") -> str:
    """Build the ``spread_bars`` CTE, with the unrounded ``mean_spread`` as its last column."""
    return f"""
    spread_sums AS (
        SELECT {floor_time("ingestion_timestamp", 30)} AS window_start, symbol, count(*) AS quotes,
            {to_scaled_integer("sum(best_ask_price - best_bid_price)")} AS total,
            max(best_ask_price - best_bid_price)::DECIMAL(20, 8) AS max_spread,
            min(best_ask_price - best_bid_price)::DECIMAL(20, 8) AS min_spread
        FROM {source} GROUP BY ALL),
    spread_bars AS (
        SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, symbol,
            CAST((sign(total) * ((2 * abs(total) + quotes) // (2 * quotes)))::DECIMAL(20, 0) * 0.00000001
                AS DECIMAL(20, 8)) AS avg_spread,
            max_spread, min_spread, total > 3 * quotes * {to_scaled_integer("min_spread")} AS spread_warning,
            total / quotes / 1e8 AS mean_spread
        FROM spread_sums)"""


def typed_records_cte(source: str = "topic_log") -> str:
    """Build the ``records`` CTE of typed payload fields, plus the derived trade and quote CTEs."""
    return f"""
    texts AS (SELECT *, try(decode(payload)) AS payload_text FROM {source}),
    documents AS (
        SELECT *, CASE WHEN json_valid(payload_text) AND ltrim(payload_text) LIKE '{{%'
            THEN payload_text END AS doc
        FROM texts),
    records AS MATERIALIZED (
        SELECT *, {json_string("s")} AS symbol, coalesce({json_string("e")}, 'trade') AS event_type,
            {json_time("E")} AS exchange_time, {json_time("T")} AS trade_time,
            TRY_CAST(doc ->> '$.ingestion_timestamp' AS TIMESTAMPTZ) AS ingestion_timestamp,
            if(event_type = 'trade', {json_integer("t")}, {json_integer("a")}) AS trade_id,
            {json_amount("p")} AS price, {json_amount("q")} AS quantity,
            CASE WHEN json_type(doc, '$.m') = 'BOOLEAN' THEN (doc ->> '$.m') = 'true' END AS is_buyer_maker,
            {json_integer("f")} AS first_trade_id, {json_integer("l")} AS last_trade_id,
            {json_integer("u")} AS update_id,
            {json_amount("b")} AS best_bid_price, {json_amount("B")} AS best_bid_qty,
            {json_amount("a")} AS best_ask_price, {json_amount("A")} AS best_ask_qty
        FROM documents),
    trade_ticks AS (
        SELECT exchange_time AS event_time, symbol, price, quantity, ingestion_timestamp, logged_at
        FROM records WHERE topic = 'market.trades' AND symbol IS NOT NULL AND exchange_time IS NOT NULL),
    quote_ticks AS (
        FROM records WHERE topic = 'market.book_ticker' AND symbol IS NOT NULL
            AND ingestion_timestamp IS NOT NULL AND best_ask_price - best_bid_price IS NOT NULL),
    valid_trades AS (
        SELECT trade_time AS event_time, * FROM records
        WHERE topic = 'market.trades' AND trade_time IS NOT NULL AND ingestion_timestamp IS NOT NULL
            AND symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
            AND quantity IS NOT NULL AND is_buyer_maker IS NOT NULL),
    valid_quotes AS (
        FROM quote_ticks WHERE update_id IS NOT NULL AND best_bid_qty + best_ask_qty IS NOT NULL),
    first_trades AS (
        SELECT DISTINCT ON (event_time, symbol, trade_id) event_time, ingestion_timestamp, symbol,
            event_type, trade_id, price, quantity, is_buyer_maker, first_trade_id, last_trade_id
        FROM valid_trades ORDER BY logged_at, partition_no, log_offset),
    first_quotes AS (
        SELECT DISTINCT ON (ingestion_timestamp, symbol, update_id) ingestion_timestamp, symbol,
            update_id, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty
        FROM valid_quotes ORDER BY logged_at, partition_no, log_offset)"""


# ``risk_bars``: the union of trade and spread bars from the stored tables, labelled by alert rule.
RISK_BARS_CTE = f"""{trade_bars()}, {spread_bars()},
    risk_bars AS (
        SELECT 'volatility' AS kind, 'Volatility Alert' AS alert_name, symbol, window_start, window_end,
            price_stddev AS measure, 1::DOUBLE AS threshold_unit, volatility_alert AS flagged
        FROM trade_bars
        UNION ALL
        SELECT 'spread', 'Spread Warning', symbol, window_start, window_end,
            mean_spread, min_spread, spread_warning
        FROM spread_bars)"""

TRAILING_WINDOW = """(PARTITION BY symbol ORDER BY epoch(window_start)
    RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING)"""

# ``spike_bars``: ``trade_bars`` with a trailing volume baseline and a volume spike flag.
SPIKE_BARS_CTE = f"""
    spike_bars AS (
        SELECT * EXCLUDE (volume_spike), (count(*) OVER past)::INT AS baseline_bars,
            avg(total_volume) OVER past AS baseline_volume,
            coalesce({to_scaled_integer("total_volume")} * count(*) OVER past
                > 2 * {to_scaled_integer("sum(total_volume) OVER past")}, false) AS volume_spike
        FROM trade_bars WINDOW past AS {TRAILING_WINDOW})"""
