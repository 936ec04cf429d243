"""Per-second metrics for the live page: message rates, latest prices and feed liveness."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    isnan,
    isnotnull,
    least,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_zip_with,
    max_by,
    nanvl,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    unix_seconds,
    upper,
    when,
)

from tickloom.functions import json_fields as js
from tickloom.functions import text, times
from tickloom.functions.numbers import NUMERIC_PATTERN
from tickloom.operators.bars import aggregate_by_window
from tickloom.operators.ordered import max_before, min_after, explode_time_grid
from tickloom.operators.sets import union_by_name
from tickloom.settings import Streams, Topics
from tickloom.sources.store import RECORD_KEY

UNKNOWN_SYMBOL = "UNKNOWN"

# While snapshots are built, a single row holds all prices for this many seconds.
_BLOCK_SECONDS = 60
_OPENING_STEP = -1
_SNAPSHOT_SCHEMA = "struct<per_symbol: map<string, bigint>, prices: map<string, double>, last_seen: timestamp>"


def parse_live_ticks(records: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Parse both market topics into a common schema with a symbol and a price (null unless positive).

    The price is the trade price, falling back to the bid and then the ``price`` field. Messages
    whose price is neither numeric nor NaN are dropped.
    """
    parsed = js.parse_json_object(
        records.filter(col("topic").isin(*topics.market)),
        col("payload"),
        short_symbol=js.string("s"),
        long_symbol=js.string("symbol"),
        trade_price=js.truthy_text("p"),
        bid=js.truthy_text("b"),
        plain_price=js.truthy_text("price"),
    )
    symbol = text.first_non_empty(
        col("short_symbol"), col("long_symbol"), lit(UNKNOWN_SYMBOL)
    )
    raw_price = coalesce("trade_price", "bid", "plain_price", lit("0"))
    price = raw_price.try_cast("double")
    return parsed.filter(
        col("is_object") & (raw_price.rlike(NUMERIC_PATTERN) | isnan(price))
    ).select(
        *RECORD_KEY,
        "logged_at",
        upper(symbol).alias("symbol"),
        when(nanvl(price, lit(0.0)) > 0, price).alias("price"),
        raw_price.alias("price_numeral"),
    )


def aggregate_activity_per_second(ticks: DataFrame) -> DataFrame:
    """Compute the message count, ``last_seen`` time and latest price per symbol and second.

    Stream heartbeats (rows with a null symbol) produce a row for their second but are not counted.
    """
    activity = aggregate_by_window(
        ticks,
        "logged_at",
        1,
        messages=count("symbol"),
        last_seen=F.max(when(isnotnull("symbol"), col("logged_at"))),
        price=max_by("price", when(isnotnull("price"), _arrival_order())),
    )
    second = col("window_start").alias("second_start")
    return activity.select(second, "symbol", "messages", "last_seen", "price")


def compute_message_rate(ticks: DataFrame) -> DataFrame:
    """Count messages per symbol and second, including those without a price."""
    rates = aggregate_by_window(ticks, "logged_at", 1, messages=count("symbol")).filter(
        col("messages") > 0
    )
    return rates.select(col("window_start").alias("second_start"), "symbol", "messages")


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest positive price, with the display labels for its tile."""
    latest_tick = max_by(
        struct("price", "logged_at", "price_numeral"), _arrival_order()
    ).alias("last")
    return (
        ticks.filter(isnotnull("price"))
        .groupBy("symbol")
        .agg(latest_tick)
        .select(
            "symbol",
            text.ticker("symbol").alias("ticker"),
            "last.price",
            col("last.logged_at").alias("priced_at"),
            text.price_label(col("last.price_numeral")).alias("price_label"),
        )
    )


def forward_fill_prices(activity: DataFrame) -> DataFrame:
    """Forward-fill each symbol's price for every second from its first price to the end of the feed."""
    second = col("second_start")
    changes = min_after(
        activity.filter(isnotnull("price")).select("symbol", "second_start", "price"),
        "next_change",
        second,
        keys=["symbol"],
        order=[second],
        slices=times.floor_time(second, times.HOUR_SECONDS),
    )
    valid_until = coalesce(times.add_seconds("next_change", -1), _last_second(activity))
    intervals = changes.select(
        "symbol", "price", second.alias("since"), valid_until.alias("until")
    )
    return explode_time_grid(
        intervals, "second_start", col("since"), col("until"), 1
    ).select(
        "second_start", "symbol", "price", (second > col("since")).alias("carried")
    )


def compute_throughput(activity: DataFrame) -> DataFrame:
    """Compute the total message count and a map of counts by symbol for every second, including empty ones."""
    bounds = activity.agg(
        F.min("second_start").alias("first"), F.max("second_start").alias("last")
    )
    time_grid = explode_time_grid(
        bounds, "second_start", col("first"), col("last"), 1
    ).select("second_start")
    count_entry = when(col("messages") > 0, struct("symbol", "messages"))
    return (
        activity.unionByName(time_grid, allowMissingColumns=True)
        .groupBy("second_start")
        .agg(
            coalesce(F.sum("messages"), lit(0)).alias("total_per_sec"),
            map_from_entries(sort_array(collect_list(count_entry))).alias("per_symbol"),
        )
    )


def compute_intraday_rate(activity: DataFrame) -> DataFrame:
    """Return the message count and active symbols for each second of the day, for the throughput chart."""
    return compute_throughput(activity).select(
        times.utc_day("second_start").alias("day"),
        times.second_of_day("second_start").alias("second_of_day"),
        times.clock_label("second_start").alias("clock_label"),
        col("total_per_sec").alias("messages"),
        map_keys("per_symbol").alias("symbols"),
    )


def build_snapshots(
    activity: DataFrame,
    start: datetime,
    end: datetime,
    stale_after: int = Streams.stale_after_seconds,
) -> DataFrame:
    """Build a snapshot of message counts, prices and feed status for each second from ``start`` to ``end``, inclusive.

    The feed is live if, at the end of the second, its latest message is under ``stale_after`` seconds old.
    Seconds are aggregated in short blocks that run in parallel, so a micro-batch needs a single shuffle.
    """
    num_seconds = (end - start) // timedelta(seconds=1) + 1
    offset = unix_seconds("second_start") - unix_seconds(lit(start))
    indexed = activity.withColumns(
        {"block": floor(offset / _BLOCK_SECONDS), "step": offset % _BLOCK_SECONDS}
    )
    if num_seconds > _BLOCK_SECONDS:
        indexed = union_by_name(
            indexed,
            _get_block_initial_state(
                indexed, last_block=(num_seconds - 1) // _BLOCK_SECONDS
            ),
        )

    def map_by_symbol(column: str) -> Column:
        entries = collect_list(when(col(column) > 0, struct("symbol", column)))
        return map_from_entries(sort_array(entries))

    updates = (
        struct(map_by_symbol("messages"), map_by_symbol("price"), F.max("last_seen"))
        .cast(_SNAPSHOT_SCHEMA)
        .alias("news")
    )
    blocks = (
        indexed.repartition("block")
        .groupBy("block", "step")
        .agg(updates)
        .groupBy("block")
    )
    blocks = blocks.agg(
        map_from_entries(collect_list(struct("step", "news"))).alias("news")
    )
    empty_state = expr(f"cast(struct(map(), map(), null) as {_SNAPSHOT_SCHEMA})")

    def append_next_state(acc: Column, step: Column) -> Column:
        previous = element_at(acc, -1)
        current = coalesce(col("news")[step], empty_state)
        prices = map_zip_with(
            previous["prices"],
            current["prices"],
            lambda _, old, new: coalesce(new, old),
        )
        last_seen = coalesce(current["last_seen"], previous["last_seen"])
        return array_append(
            acc, current.withField("prices", prices).withField("last_seen", last_seen)
        )

    block_start = col("block") * _BLOCK_SECONDS
    steps = sequence(lit(0), least(lit(_BLOCK_SECONDS), num_seconds - block_start) - 1)
    states = aggregate(
        steps,
        array(coalesce(col("news")[_OPENING_STEP], empty_state)),
        append_next_state,
    )
    second = times.add_seconds(lit(start), block_start + col("pos"))
    is_live = times.add_seconds("col.last_seen", stale_after) > times.add_seconds(
        second, 1
    )
    return blocks.select(
        "block", posexplode(F.slice(states, 2, _BLOCK_SECONDS))
    ).select(
        second.alias("second_start"),
        expr(
            "aggregate(map_values(col.per_symbol), 0L, (total, messages) -> total + messages) as total_per_sec"
        ),
        "col.*",
        coalesce(is_live, lit(False)).alias("feed_live"),
    )


def _get_block_initial_state(activity: DataFrame, last_block: int) -> DataFrame:
    """Return each block's initial state: the latest price per symbol, plus ``last_seen`` under the empty symbol."""
    block = col("block")
    prices = (
        activity.dropna(subset="price")
        .groupBy("symbol", block)
        .agg(max_by("price", "step").alias("price"))
    )
    feed_by_block = activity.filter(isnotnull("last_seen") | (block == 0)).groupBy(
        lit("").alias("symbol"), block
    )
    end_states = union_by_name(
        prices, feed_by_block.agg(F.max("last_seen").alias("last_seen"))
    )
    end_states = min_after(
        end_states,
        "next",
        block,
        keys=["symbol"],
        order=[block],
        slices=shiftright(block, 10),
    )
    next_blocks = sequence(block + 1, coalesce("next", lit(last_block)))
    initial_states = end_states.filter(block < last_block).withColumn(
        "block", explode(next_blocks)
    )
    return initial_states.drop("next").withColumn("step", lit(_OPENING_STEP))


def snapshot_maps_to_lists(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot's count and price maps to arrays sorted by symbol."""
    counts = sort_array(map_entries("per_symbol")).cast(
        "array<struct<symbol: string, messages: bigint>>"
    )
    prices = sort_array(map_entries("prices")).cast(
        "array<struct<symbol: string, price: double>>"
    )
    return snapshots.select(
        "second_start", counts.alias("per_symbol"), prices.alias("prices")
    )


def summarise_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace each snapshot's count and price maps with their sizes."""
    return snapshots.select(
        "second_start",
        "total_per_sec",
        size("per_symbol").cast("long").alias("active_symbols"),
        size("prices").cast("long").alias("priced_symbols"),
        "feed_live",
    )


def compact_activity(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Compact activity to one row per symbol at ``as_of``, the minimum state needed to build later snapshots."""
    latest = activity.groupBy("symbol").agg(
        lit(0).cast("long").alias("messages"),
        F.max("last_seen").alias("last_seen"),
        max_by("price", when(isnotnull("price"), col("second_start"))).alias("price"),
    )
    return latest.select(lit(as_of).alias("second_start"), "*")


def find_outages(
    ticks: DataFrame, stale_after: int = Streams.stale_after_seconds
) -> DataFrame:
    """Find the periods in which the whole feed was stale.

    A gap that long cannot fit inside a bucket of ``stale_after`` seconds, so the ticks are first
    reduced to each bucket's first and last timestamps.
    """
    buckets = ticks.groupBy(
        times.floor_time("logged_at", stale_after).alias("slot")
    ).agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
    with_previous = max_before(
        buckets,
        "previous",
        struct("last", "first"),
        order=["slot"],
        slices=times.floor_time("slot", times.HOUR_SECONDS),
    )
    stale_from = times.add_seconds("previous.last", stale_after)
    return with_previous.filter(col("first") > stale_from).select(
        col("previous.last").alias("last_seen"),
        stale_from.alias("stale_from"),
        col("first").alias("live_again"),
        times.micros_between(stale_from, "first").alias("stale_micros"),
    )


def _arrival_order() -> Column:
    return struct("logged_at", *RECORD_KEY)


def _last_second(activity: DataFrame) -> Column:
    return activity.agg(F.max("second_start")).scalar()
