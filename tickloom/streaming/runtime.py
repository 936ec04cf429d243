"""Shared streaming utilities: run modes, heartbeats for idle feeds, sinks and query supervision."""

from collections.abc import Callable
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import DAY_SECONDS, MAX_EPOCH_MILLIS, utc_day
from tickloom.operators.sets import union_by_name
from tickloom.session import configured, is_local_mode
from tickloom.sources.parquet import DAY_COLUMN, cached
from tickloom.sources.store import Store

# One year after the maximum valid event time, so every window and timer ends before it.
_END_OF_INPUT_MILLIS = MAX_EPOCH_MILLIS + 365 * DAY_SECONDS * 1_000

_POLL_SECONDS = 0.1


class Pace(Enum):
    """How a job consumes its input. A job can restart in a different mode until it has run in FINAL mode.

    LIVE runs until stopped, with one micro-batch per trigger interval. CATCH_UP processes the available
    input and stops, leaving open windows in the checkpoint for the next run. FINAL treats the
    input as complete: it processes it, closes every window and stops. Any input that arrives
    afterwards is an error.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    FINAL = "final"


def start(
    writer: DataStreamWriter,
    store: Store,
    job_name: str,
    mode: Pace,
    trigger_seconds: int,
) -> StreamingQuery:
    """Start a query that checkpoints to the store and resumes from any existing checkpoint."""
    if mode is Pace.LIVE:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    # In local mode, use one state store per core instead of Spark's default 200, unless the session overrides it.
    local_conf = {
        "spark.sql.shuffle.partitions": str(store.spark.sparkContext.defaultParallelism)
    }
    with configured(store.spark, local_conf if is_local_mode(store.spark) else {}):
        return writer.option(
            "checkpointLocation", store.progress_path(job_name)
        ).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def run_stages(mode: Pace, *stages: Callable[[], list[StreamingQuery]]) -> None:
    """Run dependent stages concurrently in LIVE mode and sequentially otherwise."""
    running: list[StreamingQuery] = []
    try:
        for stage in stages:
            running += stage()
            if mode is not Pace.LIVE:
                await_queries(*running)
        await_queries(*running)
    finally:
        for query in running:
            query.stop()


def end_of_input_timestamp() -> Column:
    return timestamp_millis(lit(_END_OF_INPUT_MILLIS))


def stream_heartbeats(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per micro-batch."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def with_heartbeat_watermark(
    df: DataFrame, time_col: str, mode: Pace, lateness_seconds: int
) -> DataFrame:
    """Add a watermark that advances even when no rows arrive.

    Except in CATCH_UP mode, each micro-batch gets one heartbeat row with only ``time_col`` set: the current
    time in LIVE mode, or the end-of-input timestamp in FINAL mode. A heartbeat implies that all
    earlier data has been read, so the source must not limit its batch size.
    """
    timestamp = current_timestamp() if mode is Pace.LIVE else end_of_input_timestamp()
    heartbeats = (
        stream_heartbeats(df.sparkSession)
        .filter(lit(mode is not Pace.CATCH_UP))
        .select(timestamp.alias(time_col))
    )
    watermarked = union_by_name(df, heartbeats).withWatermark(
        time_col, f"{lateness_seconds} seconds"
    )
    # The optimizer pushes filters that don't reference the time column, even those inferred from joins, below the
    # watermark, where they would drop the heartbeats. Make every column depend on it to block predicate pushdown.
    guarded_cols = {
        name: when(isnotnull(time_col), col(name))
        for name in df.columns
        if name != time_col
    }
    return watermarked.withColumns(guarded_cols)


def foreach_nonempty_batch(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch and passes it to ``write_batch`` unless it is empty."""

    def write_if_nonempty(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() evaluates every partition, which a stateful query needs in order to commit its state.
            if batch_df.count():
                write_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(write_if_nonempty)


def append_by_day(df: DataFrame, time_col: str, path: str) -> DataStreamWriter:
    """Return an exactly-once Parquet writer partitioned by UTC day."""
    writer = df.withColumn(DAY_COLUMN, utc_day(time_col)).writeStream.format("parquet")
    return writer.partitionBy(DAY_COLUMN).option("path", path)
