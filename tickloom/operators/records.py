"""Parse and validate topic records.

Validation rules differ by consumer. Raw ingestion is strict because the raw tables have required
columns. The metric streams require only the fields their metrics use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, nullif, when

from tickloom.functions import json_fields as js
from tickloom.operators.frames import INGESTION_TIMESTAMP_FIELD
from tickloom.operators.sets import union_by_name
from tickloom.operators.skew import first_per_key
from tickloom.settings import Topics
from tickloom.sources.parquet import TableLayout
from tickloom.sources.store import RECORD_KEY

FILL = "trade"
AGGREGATE = "aggTrade"

# The order in which records reached the broker.
ARRIVAL_ORDER = ("logged_at", "partition_no", "log_offset")


def check_trades(
    records: DataFrame, topics: Topics = Topics(), **further: js.Field
) -> DataFrame:
    """Parse trade records into the trade table's columns and any ``further`` fields, adding a rejection reason."""
    parsed_df = _parse_topic_records(
        records,
        topics.trades,
        event_time=js.epoch_millis("T"),
        ingestion_timestamp=js.iso_timestamp(INGESTION_TIMESTAMP_FIELD),
        symbol=js.string("s"),
        event_type=js.string("e"),
        fill_id=js.integer("t"),
        aggregate_id=js.integer("a"),
        price=js.amount("p"),
        quantity=js.amount("q"),
        is_buyer_maker=js.boolean("m"),
        first_trade_id=js.integer("f"),
        last_trade_id=js.integer("l"),
        **further,
    ).fillna({"event_type": FILL})
    is_fill = col("event_type") == FILL
    trade_id = when(is_fill, col("fill_id")).otherwise(col("aggregate_id"))
    invalid_conditions = {
        "T": isnull("event_time"),
        INGESTION_TIMESTAMP_FIELD: isnull("ingestion_timestamp"),
        "s": isnull("symbol"),
        "t": is_fill & isnull("trade_id"),
        "a": ~is_fill & isnull("trade_id"),
        "p": isnull("price"),
        "q": isnull("quantity"),
        "m": isnull("is_buyer_maker"),
    }
    return _with_rejection_reason(
        parsed_df.withColumn("trade_id", trade_id), invalid_conditions
    ).drop("fill_id", "aggregate_id")


def check_quotes(records: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Parse quote records into the quote table's columns, adding a rejection reason."""
    fields = {
        "ingestion_timestamp": js.iso_timestamp(INGESTION_TIMESTAMP_FIELD),
        "symbol": js.string("s"),
        "update_id": js.integer("u"),
        "best_bid_price": js.amount("b"),
        "best_bid_qty": js.amount("B"),
        "best_ask_price": js.amount("a"),
        "best_ask_qty": js.amount("A"),
    }
    invalid_conditions = {
        field.name: isnull(column) for column, field in fields.items()
    }
    return _with_rejection_reason(
        _parse_topic_records(records, topics.quotes, **fields), invalid_conditions
    )


def check_strays(records: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Return the records from unknown topics, all marked as rejected."""
    unknown_topic_df = js.parse_json_object(
        records.filter(~col("topic").isin(*topics.market)), col("payload")
    )
    reason = when(col("is_object"), "unknown_topic").otherwise("undecodable")
    return unknown_topic_df.withColumns(
        {"reason": reason, "bad_fields": lit(None).cast("string")}
    )


def validate_records(records: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Validate each record against the rules for its topic."""
    return union_by_name(
        *(
            check(records, topics)
            for check in (check_trades, check_quotes, check_strays)
        )
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnull("reason"))


def deduplicate_by_arrival(
    validated_df: DataFrame,
    layout: TableLayout,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the first valid record for each key, projected to the table's columns."""
    return first_per_key(get_valid_records(validated_df), layout.key, order_by).select(
        *layout.columns
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their rejection reason and raw payload."""
    rejected_df = validated_df.filter(isnotnull("reason"))
    return rejected_df.select(
        *RECORD_KEY, "reason", "bad_fields", "logged_at", "msg_key", "payload"
    ).distinct()


def trade_ticks(records: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Return trade records that have a symbol and an exchange event time; price and quantity may be null.

    Stored trades use the trade time instead, which can fall in the previous minute.
    """
    ticks = _parse_topic_records(
        records,
        topics.trades,
        event_time=js.epoch_millis("E"),
        symbol=js.string("s"),
        price=js.amount("p"),
        quantity=js.amount("q"),
    )
    columns = ("event_time", "symbol", "price", "quantity", "logged_at")
    return ticks.dropna(subset=["event_time", "symbol"]).select(*columns)


def quote_ticks(
    records: DataFrame,
    topics: Topics = Topics(),
    timestamp_override: Column | None = None,
) -> DataFrame:
    """Return quote records that have a symbol, both prices and a timestamp.

    If given, ``timestamp_override`` replaces the ingestion timestamp.
    """
    fields = {
        "ingestion_timestamp": js.iso_timestamp(INGESTION_TIMESTAMP_FIELD),
        "symbol": js.string("s"),
        "best_bid_price": js.amount("b"),
        "best_ask_price": js.amount("a"),
    }
    ticks = _parse_topic_records(records, topics.quotes, **fields).select(
        *fields, "logged_at"
    )
    return (
        ticks
        if timestamp_override is None
        else ticks.withColumn("ingestion_timestamp", timestamp_override)
    ).dropna()


def extract_trade_timings(records: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Return the times at which each trade left the exchange, reached the collector and reached the broker."""
    fields = {
        "symbol": js.string("s"),
        "event_time": js.epoch_millis("E"),
        "ingestion_timestamp": js.iso_timestamp(INGESTION_TIMESTAMP_FIELD),
    }
    return (
        _parse_topic_records(records, topics.trades, **fields)
        .select(*fields, "logged_at")
        .dropna()
    )


def _parse_topic_records(
    records: DataFrame, topic: str, **fields: js.Field
) -> DataFrame:
    return js.parse_json_object(
        records.filter(col("topic") == topic), col("payload"), **fields
    )


def _with_rejection_reason(
    parsed_df: DataFrame, invalid_conditions: dict[str, Column]
) -> DataFrame:
    """Add ``reason`` and ``bad_fields``. The payload is retained only for invalid records."""
    bad_fields = concat_ws(
        ",",
        *(when(is_invalid, name) for name, is_invalid in invalid_conditions.items()),
    )
    reason = when(~col("is_object"), "undecodable").when(
        isnotnull("bad_fields"), "bad_fields"
    )
    return (
        parsed_df.withColumn(
            "bad_fields", when(col("is_object"), nullif(bad_fields, lit("")))
        )
        .withColumn("reason", reason)
        .withColumn("payload", when(isnotnull("reason"), col("payload")))
        .drop("is_object")
    )
