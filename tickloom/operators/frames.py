"""Convert the exchange's text frames to keyed, timestamped topic records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    substring_index,
    upper,
    when,
    xxhash64,
)

from tickloom.functions import json_fields as js
from tickloom.functions.times import format_iso
from tickloom.settings import Topics

INGESTION_TIMESTAMP_FIELD = "ingestion_timestamp"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``stream`` name, its ``event`` as JSON text and the event's ``symbol``.

    A missing stream name defaults to an empty string, and without ``data`` the whole frame is the event.
    A frame is ``usable`` if it is a JSON object whose stream name is a string and whose event is an object.
    """
    fields = js.parse_json_object(
        frames,
        col("frame"),
        name=js.string("stream"),
        has_name=js.is_present("stream"),
        data=js.raw_object("data"),
        has_data=js.is_present("data"),
    )
    stream = when(col("has_name"), col("name")).otherwise("")
    event = when(col("has_data"), col("data")).when(col("is_object"), col("frame"))
    frame_is_object = col("is_object").alias("frame_is_object")
    events = fields.select(
        *frames.columns, stream.alias("stream"), event.alias("event"), frame_is_object
    )
    events = js.parse_json_object(events, col("event"), symbol=js.string("s"))
    is_usable = col("is_object") & col("stream").isNotNull()
    return events.withColumn("usable", is_usable).drop("is_object")


def unusable_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that cannot be published, with the first ``reason`` that applies."""
    reason = (
        when(isnull("frame"), "null_frame")
        .when(~js.is_single_json_value(col("frame")), "broken_json")
        .when(~col("frame_is_object"), "not_object")
        .when(isnull("event"), "bad_payload")
        .otherwise("bad_stream_name")
    )
    return (
        parse_frames(frames)
        .filter(~col("usable"))
        .select(*frames.columns, reason.alias("reason"))
    )


def add_ingestion_timestamp(event: Column, received_at: Column) -> Column:
    """Set the ingestion timestamp in the event's JSON text to ``received_at``, replacing any existing value."""
    may_have_timestamp = event.contains(INGESTION_TIMESTAMP_FIELD) | event.contains(
        "\\u"
    )
    without_timestamp = when(
        may_have_timestamp, js.drop_field(event, INGESTION_TIMESTAMP_FIELD)
    ).otherwise(event)
    json_tail = regexp_replace(without_timestamp, r"\A\s*\{\s*", "")
    separator = when(json_tail.startswith("}"), '"').otherwise('",')
    return concat(
        lit(f'{{"{INGESTION_TIMESTAMP_FIELD}":"'),
        format_iso(received_at),
        separator,
        json_tail,
    )


def route_topic(stream: Column, topics: Topics) -> Column:
    """Return the quote topic if the stream name ends in ``@`` and a quote type, otherwise the trade topic."""
    stream_type = when(stream.contains("@"), substring_index(stream, "@", -1))
    is_quote = stream_type.isin(*topics.quote_stream_types)
    return when(is_quote, topics.quotes).otherwise(topics.trades)


def frames_to_records(frames: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Convert each frame to a topic record. Unusable frames are routed unchanged to a dead-letter topic.

    The frame's sequence number is the record's offset, so arrival order can always be restored.
    """
    is_usable = col("usable")
    key = coalesce("symbol", upper(substring_index("stream", "@", 1)))
    payload = when(is_usable, add_ingestion_timestamp(col("event"), col("received_at")))
    topic = when(is_usable, route_topic(col("stream"), topics))
    return parse_frames(frames).select(
        pmod(xxhash64(key), lit(topics.partitions)).alias("partition_no"),
        col("frame_seq").alias("log_offset"),
        col("received_at").alias("logged_at"),
        when(is_usable, key).alias("msg_key"),
        payload.otherwise(col("frame")).cast("binary").alias("payload"),
        topic.otherwise(topics.unusable).alias("topic"),
    )


def subscriptions(symbols: DataFrame, stream_types: Sequence[str]) -> DataFrame:
    """Return the distinct ``stream_name`` values for these symbols, e.g. ``velqusdt@trade``."""
    stream_names = [
        concat(lower("symbol"), lit(f"@{stream_type}")) for stream_type in stream_types
    ]
    return symbols.select(explode(array(*stream_names)).alias("stream_name")).distinct()


def filter_subscribed_frames(
    frames: DataFrame, subscribed_streams: DataFrame
) -> DataFrame:
    """Return the frames of subscribed streams, unchanged, with their ``stream_name``."""
    parsed = js.parse_json_object(frames, col("frame"), stream_name=js.string("stream"))
    return parsed.join(subscribed_streams, "stream_name", "left_semi").select(
        *frames.columns, "stream_name"
    )


def summarise_subscription_activity(
    subscribed_frames: DataFrame, subscribed_streams: DataFrame
) -> DataFrame:
    """Return each subscription's frame count (0 if it has no frames) and its first and last receipt times."""
    activity = subscribed_frames.groupBy("stream_name").agg(
        count("*").alias("frame_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return subscribed_streams.join(activity, "stream_name", "left").fillna(
        {"frame_count": 0}
    )
