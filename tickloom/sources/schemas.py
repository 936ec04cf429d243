"""Explicit table schemas. This library never uses schema inference."""

# Input tables.

FEED_FRAMES = "frame_seq bigint, received_at timestamp, frame string"

# The topic column comes last because published logs are partitioned by it.
TOPIC_LOG = """
    partition_no bigint, log_offset bigint, logged_at timestamp, msg_key string, payload binary,
    topic string"""

TRADES = """
    event_time timestamp, ingestion_timestamp timestamp, symbol string, event_type string,
    trade_id bigint, price decimal(20,8), quantity decimal(20,8), is_buyer_maker boolean,
    first_trade_id bigint, last_trade_id bigint"""

BOOK_TICKER = """
    ingestion_timestamp timestamp, symbol string, update_id bigint,
    best_bid_price decimal(20,8), best_bid_qty decimal(20,8),
    best_ask_price decimal(20,8), best_ask_qty decimal(20,8)"""

SIGNALS = """
    signal_id string, seq bigint, symbol string, name string, ticker string, enabled boolean,
    threshold_vol double, threshold_spread double, color string"""

MEMBERS = "member_id string, seq bigint, name string, email string, tags array<string>"

MEMBER_GROUPS = """
    group_id string, seq bigint, name string, color string,
    signal_ids array<string>, member_ids array<string>"""

MEMBER_UPLOADS = (
    "upload_id bigint, uploaded_at timestamp, file_name string, csv_text string"
)

REGISTRY_CHANGES = """
    change_seq bigint, requested_at timestamp, entity string, verb string, target_id string,
    ref_id string, name string, email string, tags array<string>, symbol string, ticker string,
    enabled boolean, threshold_vol double, threshold_spread double, color string,
    signal_ids array<string>, member_ids array<string>"""

DISPATCH_REQUESTS = """
    request_id bigint, requested_at timestamp, signal_id string, member_ids array<string>,
    subject string, message string"""

DELIVERIES = """
    dispatch_id bigint, attempt_no bigint, attempted_at timestamp, signal_name string,
    subject string, message string, email string, error_text string"""

EVALUATION_FAILURES = "alert_name string, tick timestamp, error_text string"

INPUT_TABLES = {
    "feed_frames": FEED_FRAMES,
    "topic_log": TOPIC_LOG,
    "trades": TRADES,
    "book_ticker": BOOK_TICKER,
    "signals": SIGNALS,
    "members": MEMBERS,
    "member_groups": MEMBER_GROUPS,
    "member_uploads": MEMBER_UPLOADS,
    "registry_changes": REGISTRY_CHANGES,
    "dispatch_requests": DISPATCH_REQUESTS,
    "deliveries": DELIVERIES,
}

# Output tables maintained by the jobs.

TRADE_METRICS = """
    window_start timestamp, window_end timestamp, symbol string, window_seconds int,
    trade_count bigint, total_volume decimal(38,8), vwap double,
    price_high decimal(20,8), price_low decimal(20,8), price_stddev double,
    volume_spike boolean, volatility_alert boolean"""

SPREAD_METRICS = """
    window_start timestamp, window_end timestamp, symbol string, avg_spread decimal(20,8),
    max_spread decimal(20,8), min_spread decimal(20,8), spread_warning boolean"""

REJECTED_RECORDS = """
    topic string, partition_no bigint, log_offset bigint, reason string, bad_fields string,
    logged_at timestamp, msg_key string, payload binary"""

TAILED_RECORDS = """
    topic string, partition_no bigint, log_offset bigint, logged_at timestamp, msg_key string,
    payload_text string"""

UNUSABLE_FRAMES = f"{FEED_FRAMES}, reason string"

LANDING_INPUT_COUNTS = "table_name string, day date, symbol string, offered bigint"

CONSUMER_LAG = """
    topic string, partition_no bigint, processed_at timestamp, records bigint,
    unstamped_records bigint, next_offset bigint,
    min_lag_seconds double, avg_lag_seconds double, max_lag_seconds double"""

LIVE_SNAPSHOTS = """
    second_start timestamp, total_per_sec bigint, per_symbol map<string,bigint>,
    prices map<string,double>, last_seen timestamp, feed_live boolean"""

ALERT_STATES = "alert_name string, tick timestamp, previous_state string, state string"

RULE_EVALUATIONS = "alert_name string, tick timestamp, flagged_bars bigint, state string, notice string"

ALERT_OUTBOX = """
    alert_name string, sent_at timestamp, kind string, recipient string, subject string,
    body string"""

SUBSCRIBER_OUTBOX = """
    signal_id string, alert_name string, sent_at timestamp, member_id string, symbol string,
    kind string, recipient string, sender string, subject string, body string"""

DISPATCH_OUTBOX = """
    request_id bigint, member_id string, pick_no int, recipient string, subject string,
    signal_name string, greeting string, body string, sender string, requested_at timestamp"""

DISPATCH_HISTORY = """
    dispatch_id bigint, logged_at timestamp, signal_name string, subject string, message string,
    sent_to array<string>, errors array<struct<email:string,error_text:string>>,
    sent_count bigint"""

# Append-only tables written by the built-in Structured Streaming file sink.

STREAMED_TABLES = {
    "message_rates": "second_start timestamp, symbol string, messages bigint",
    "volume_spikes": """
        symbol string, window_start timestamp, total_volume decimal(38,8),
        baseline_volume double""",
    "signal_alerts": """
        signal_id string, symbol string, kind string, window_start timestamp, measure double,
        alert_limit double""",
    "stress_minutes": """
        symbol string, window_start timestamp, price_stddev double, spread_warnings bigint,
        max_spread decimal(20,8)""",
    "rule_states": ALERT_STATES,
    "symbol_states": f"{ALERT_STATES}, symbol string, decided_at timestamp",
    "symbol_notices": "alert_name string, symbol string, sent_at timestamp, kind string",
}
