"""Market microstructure metrics: OHLC candles, time-weighted spreads and the prevailing quote for each fill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions import numbers as num
from tickloom.functions.times import add_seconds, floor_time, micros_between, utc_day
from tickloom.operators.bars import (
    SPREAD_BAR_SECONDS,
    TRADE_BAR_SECONDS,
    spread,
    turnover,
    vwap,
)
from tickloom.operators.ordered import quantile_slices, max_before, min_after
from tickloom.operators.records import FILL
from tickloom.settings import Streams

INGESTION_TIMESTAMP_COLUMN = "ingestion_timestamp"


def mid_price_bars(
    quotes: DataFrame, window_seconds: int = TRADE_BAR_SECONDS
) -> DataFrame:
    """Compute OHLC bars of the exact midpoint between best bid and best ask."""
    ohlc = _ohlc_aggregates(
        col("best_bid_price") + col("best_ask_price"),
        INGESTION_TIMESTAMP_COLUMN,
        "update_id",
    )
    return quotes.groupBy(
        "symbol",
        floor_time(INGESTION_TIMESTAMP_COLUMN, window_seconds).alias("window_start"),
    ).agg(
        *(
            (value / 2).cast("decimal(21,9)").alias(f"mid_{field}")
            for field, value in ohlc.items()
        ),
        count("*").alias("quote_count"),
    )


def fill_candles(
    trades: DataFrame, window_seconds: int = TRADE_BAR_SECONDS
) -> DataFrame:
    """Compute OHLC candles from individual fills only, to avoid double-counting volume."""
    ohlc = _ohlc_aggregates(col("price"), "event_time", "trade_id")
    taker_buy_quantity = when(~col("is_buyer_maker"), col("quantity"))
    fills = trades.filter(col("event_type") == FILL)
    return fills.groupBy(
        "symbol", floor_time("event_time", window_seconds).alias("window_start")
    ).agg(
        *(value.alias(f"price_{field}") for field, value in ohlc.items()),
        count("*").alias("fill_count"),
        num.total("quantity").alias("total_volume"),
        num.sum_or_zero(taker_buy_quantity).alias("taker_buy_volume"),
        vwap(turnover(), F.sum("quantity")).alias("vwap"),
    )


def with_prevailing_quote(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each fill to the latest quote for its symbol ingested at or before it.

    Fills and quotes are unioned into one timeline and split into slices of similar size. Each slice is
    sorted independently and seeded with the latest quote from earlier slices, with no lookback limit.
    """
    quote = struct(
        INGESTION_TIMESTAMP_COLUMN, "update_id", "best_bid_price", "best_ask_price"
    ).alias("quote")
    fills = trades.filter(col("event_type") == FILL)
    timeline = quotes.select("symbol", INGESTION_TIMESTAMP_COLUMN, quote).unionByName(
        fills.select(
            "symbol", INGESTION_TIMESTAMP_COLUMN, "event_time", "trade_id", "price"
        ),
        allowMissingColumns=True,
    )
    is_fill = isnull("quote")
    matched = max_before(
        timeline,
        "prevailing",
        col("quote"),
        keys=["symbol"],
        order=[INGESTION_TIMESTAMP_COLUMN, is_fill],
        slices=quantile_slices(timeline, unix_micros(INGESTION_TIMESTAMP_COLUMN)),
    )
    bid = col("prevailing.best_bid_price")
    ask = col("prevailing.best_ask_price")
    return matched.filter(is_fill).select(
        "event_time",
        "symbol",
        "trade_id",
        "price",
        "prevailing.update_id",
        bid,
        ask,
        micros_between(
            f"prevailing.{INGESTION_TIMESTAMP_COLUMN}", INGESTION_TIMESTAMP_COLUMN
        ).alias("quote_age_us"),
        F.abs(col("price") * 2 - bid - ask)
        .cast("decimal(22,8)")
        .alias("effective_spread"),
    )


def compute_time_weighted_spread(
    quotes: DataFrame,
    window_seconds: int = SPREAD_BAR_SECONDS,
    stale_after: int = Streams.stale_after_seconds,
) -> DataFrame:
    """Compute the mean spread per window, weighted by how long each quote was in effect.

    A quote is in effect until the symbol's next quote or until it goes stale. Its weight in each
    window is the overlap between that interval and the window.
    """
    quotes = quotes.select(
        "symbol", INGESTION_TIMESTAMP_COLUMN, "update_id", spread().alias("spread")
    )
    slices = quantile_slices(quotes, unix_micros(INGESTION_TIMESTAMP_COLUMN))
    intervals = min_after(
        quotes,
        "until",
        col(INGESTION_TIMESTAMP_COLUMN),
        keys=["symbol"],
        order=[INGESTION_TIMESTAMP_COLUMN, "update_id"],
        slices=slices,
    )
    first_window, last_window = (
        unix_seconds(floor_time(column, window_seconds))
        for column in (INGESTION_TIMESTAMP_COLUMN, "until")
    )
    overlap_micros = micros_between(
        greatest(INGESTION_TIMESTAMP_COLUMN, "window_start"),
        least("until", add_seconds("window_start", window_seconds)),
    )
    duration = col("stood")
    weighted_sum = F.sum(col("spread") * duration.cast("decimal(11,0)"))
    return (
        intervals.withColumn(
            "until",
            least("until", add_seconds(INGESTION_TIMESTAMP_COLUMN, stale_after)),
        )
        .withColumn(
            "window_start",
            explode(sequence(first_window, last_window, lit(window_seconds))),
        )
        .withColumn("window_start", timestamp_seconds("window_start"))
        .withColumn("stood", overlap_micros)
        .filter(duration > 0)
        .groupBy("symbol", "window_start")
        .agg(
            F.sum(duration).alias("covered_us"),
            (weighted_sum.cast("double") / F.sum(duration)).alias("weighted_spread"),
        )
    )


def compute_spread_percentiles(quotes: DataFrame) -> DataFrame:
    """Compute spread percentiles per symbol and UTC day."""
    probabilities = {"p50_spread": 0.5, "p90_spread": 0.9, "p99_spread": 0.99}
    quantiles = num.percentiles(spread().try_cast(num.AMOUNT_TYPE), probabilities)
    daily_quotes = quotes.groupBy(
        "symbol", utc_day(INGESTION_TIMESTAMP_COLUMN).alias("day")
    )
    return daily_quotes.agg(count("*").alias("quote_count"), *quantiles)


def _ohlc_aggregates(value: Column, *order: str) -> dict[str, Column]:
    sort_key = struct(*order)
    return {
        "open": min_by(value, sort_key),
        "high": F.max(value),
        "low": F.min(value),
        "close": max_by(value, sort_key),
    }
