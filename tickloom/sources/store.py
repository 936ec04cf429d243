"""Table layouts and read/write access for a deployment's output directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickloom.session import new_run_folder
from tickloom.sources import files, schemas
from tickloom.sources.parquet import (
    DAY_COLUMN,
    BatchLog,
    ClusteringStrategy,
    AppendOnlyTable,
    TableLayout,
    write_snapshot,
)
from tickloom.sources.raw import RawTable
from tickloom.sources.revisions import RevisedTable

RECORD_KEY = ("topic", "partition_no", "log_offset")

# Tables written every second or two roll over to a new directory after a few hundred files.
_LANDING_SLOT_MINUTES = 10

TRADES = TableLayout(
    schemas.TRADES,
    time="event_time",
    key=("event_time", "symbol", "trade_id"),
    clustering=ClusteringStrategy.BY_RANGE,
    sort_by=("symbol",),
    slot_minutes=_LANDING_SLOT_MINUTES,
)
BOOK_TICKER = TableLayout(
    schemas.BOOK_TICKER,
    time="ingestion_timestamp",
    key=("ingestion_timestamp", "symbol", "update_id"),
    clustering=ClusteringStrategy.BY_RANGE,
    sort_by=("symbol",),
    slot_minutes=_LANDING_SLOT_MINUTES,
)
TRADE_METRICS = TableLayout(
    schemas.TRADE_METRICS,
    time="window_start",
    key=("window_start", "symbol", "window_seconds"),
    clustering=ClusteringStrategy.BY_SLOT,
    sort_by=("symbol",),
    slot_minutes=60,
)
SPREAD_METRICS = TableLayout(
    schemas.SPREAD_METRICS,
    time="window_start",
    key=("window_start", "symbol"),
    clustering=ClusteringStrategy.BY_SLOT,
    sort_by=("symbol",),
    slot_minutes=60,
)

_LANDING_LAYOUT_OPTIONS = {
    "clustering": ClusteringStrategy.BY_SLOT,
    "slot_minutes": _LANDING_SLOT_MINUTES,
}

LAYOUTS = {
    "trades": TRADES,
    "book_ticker": BOOK_TICKER,
    "trade_metrics": TRADE_METRICS,
    "spread_metrics": SPREAD_METRICS,
    "trade_bars": TRADE_METRICS,
    "spread_bars": SPREAD_METRICS,
    "rejected_records": TableLayout(
        schemas.REJECTED_RECORDS, "logged_at", RECORD_KEY, **_LANDING_LAYOUT_OPTIONS
    ),
    "tailed_records": TableLayout(
        schemas.TAILED_RECORDS, "logged_at", RECORD_KEY, **_LANDING_LAYOUT_OPTIONS
    ),
    "unusable_frames": TableLayout(
        schemas.UNUSABLE_FRAMES,
        "received_at",
        ("frame_seq",),
        ClusteringStrategy.BY_SLOT,
    ),
    "live_snapshots": TableLayout(
        schemas.LIVE_SNAPSHOTS, "second_start", ("second_start",), slot_minutes=60
    ),
    "rule_evaluations": TableLayout(
        schemas.RULE_EVALUATIONS, "tick", ("alert_name", "tick"), slot_minutes=60
    ),
    "firing_changes": TableLayout(schemas.ALERT_STATES, "tick", ("alert_name", "tick")),
    "live_alert_outbox": TableLayout(
        schemas.ALERT_OUTBOX, "sent_at", ("alert_name", "sent_at")
    ),
    "alert_states": TableLayout(schemas.ALERT_STATES, "tick", ("alert_name", "tick")),
    "alert_outbox": TableLayout(
        schemas.ALERT_OUTBOX, "sent_at", ("alert_name", "sent_at")
    ),
    "subscriber_outbox": TableLayout(
        schemas.SUBSCRIBER_OUTBOX,
        time="sent_at",
        key=("signal_id", "alert_name", "sent_at", "member_id"),
        clustering=ClusteringStrategy.PLACED,
        compression="zstd",
    ),
    "dispatch_outbox": TableLayout(
        schemas.DISPATCH_OUTBOX, "requested_at", ("request_id", "member_id")
    ),
    "dispatch_history": TableLayout(
        schemas.DISPATCH_HISTORY,
        "logged_at",
        ("dispatch_id", "logged_at"),
        ClusteringStrategy.BY_SLOT,
    ),
}

# Tables whose rows can be updated after they are written.
_VERSIONED_TABLES = (
    "trade_metrics",
    "spread_metrics",
    "trade_bars",
    "spread_bars",
    "alert_states",
    "alert_outbox",
    "dispatch_history",
)
RAW_TABLES = ("trades", "book_ticker")
_TABLE_CLASSES = dict.fromkeys(_VERSIONED_TABLES, RevisedTable) | dict.fromkeys(
    RAW_TABLES, RawTable
)

BATCH_LOGS = {
    "landing_offers": schemas.LANDING_INPUT_COUNTS,
    "consumer_lag": schemas.CONSUMER_LAG,
}


@dataclass(frozen=True)
class Store:
    """An output directory with one subdirectory per table, plus the streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> "Store":
        """Return the store at ``out_dir``, or a new one in the cluster's shared directory."""
        return cls(
            spark, str(out_dir).rstrip("/") if out_dir else new_run_folder(spark)
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def progress_path(self, job_name: str) -> str:
        return self.path(f"progress/{job_name}")

    def table(self, name: str) -> AppendOnlyTable | RawTable | RevisedTable:
        return _TABLE_CLASSES.get(name, AppendOnlyTable)(
            self.spark, self.path(name), LAYOUTS[name]
        )

    def batch_log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.path(name), BATCH_LOGS[name])

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and read it back."""
        return write_snapshot(df, self.path(name))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a dataset and read the full dataset back."""
        df.write.parquet(self.path(name), "append")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the dataset has a ``_SUCCESS`` marker from a completed write."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def save_once(self, name: str, df: DataFrame) -> DataFrame:
        """Write a dataset unless an earlier run already did, then read it back."""
        if not self.has(name):
            return self.save(name, df)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def streamed(self, name: str) -> DataFrame:
        """Read the committed rows of a streaming output table as a batch DataFrame."""
        return self._open_streamed(self.spark.read, name)

    def follow(self, name: str) -> DataFrame:
        """Read a streaming output table as a stream, for use by a downstream query."""
        return self._open_streamed(self.spark.readStream, name)

    def _open_streamed(
        self, reader: DataFrameReader | DataStreamReader, name: str
    ) -> DataFrame:
        schema = f"{schemas.STREAMED_TABLES[name]}, {DAY_COLUMN} date"
        return reader.schema(schema).parquet(self.path(name)).drop(DAY_COLUMN)
