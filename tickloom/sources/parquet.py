"""Parquet sinks: time series partitioned by UTC day, per-batch logs and full snapshots.

Spark publishes files only on job commit, so executor failures leave no partial output. Appends can be
retried after any crash. Overwriting a day or a snapshot swaps its directory; if the application fails during
the swap, the write must be rerun from its source. Each table supports a single writer at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum, auto
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    format_string,
    lit,
    unix_micros,
)
from pyspark.sql.types import StructType

from tickloom.functions.times import from_micros, second_of_day, utc_day
from tickloom.sources import files

DAY_COLUMN = "day"
SLOT_COLUMN = "slot"

# Target rows per write task when the row count is known, so a micro-batch produces one file per slot.
_ROWS_PER_TASK = 1_000_000


class ClusteringStrategy(Enum):
    """How rows are distributed across tasks for a bulk write."""

    # Keep the existing partitioning.
    NONE = auto()
    # Write one file per slot, unless adaptive query execution splits an oversized partition.
    BY_SLOT = auto()
    # Range-partition on the sort order, so a high-volume symbol is split by time across many files.
    BY_RANGE = auto()
    # Write in input order, using the day and slot columns added by ``TimeSeriesTable.placed``. Spark adds
    # a sort only if the plan does not already order each task's rows by those columns.
    PLACED = auto()


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a time series table. A given key must always have the same timestamp.

    Each day is subpartitioned into slots, named by their starting minute, so a micro-batch touches only the
    last few minutes of files. Except for pre-partitioned (``PLACED``) input, each file is sorted by ``sort_by``
    and then by time, so row-group statistics enable data skipping.
    """

    schema: str
    time: str
    key: tuple[str, ...]
    clustering: ClusteringStrategy = ClusteringStrategy.NONE
    sort_by: tuple[str, ...] = ()
    slot_minutes: int = 24 * 60
    # Compression codec for appended files; None uses the session default.
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def slot(self) -> Column:
        return (
            floor(second_of_day(self.time) / (60 * self.slot_minutes))
            * self.slot_minutes
        )


class TimeExtent(NamedTuple):
    first: datetime
    last: datetime
    rows: int
    slots: list[str]


def compute_time_extent(
    rows: DataFrame, time_column: str, slot: Column | None = None
) -> TimeExtent | None:
    """Return the min and max timestamps, row count and distinct ``slot`` values, or None if ``rows`` is empty."""
    min_micros, max_micros, row_count, slots = rows.agg(
        unix_micros(F.min(time_column)),
        unix_micros(F.max(time_column)),
        count(time_column),
        collect_set(lit(slot)),
    ).first()
    return (
        TimeExtent(from_micros(min_micros), from_micros(max_micros), row_count, slots)
        if row_count
        else None
    )


def day_of(folder: str) -> str:
    """Extract the ISO date from a partition path such as ``day=2024-03-06/slot=1410``."""
    return folder.split("/")[0].removeprefix(f"{DAY_COLUMN}=")


def newest_time(rows: DataFrame, time_column: str) -> datetime | None:
    max_micros = rows.agg(unix_micros(F.max(time_column))).first()[0]
    return None if max_micros is None else from_micros(max_micros)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset with ``rows`` and return a DataFrame that reads the written files."""
    files.validate_overwrite_target(rows.sparkSession, path)
    rows.write.parquet(path, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


@dataclass(frozen=True)
class TimeSeriesTable:
    """A keyed time series table partitioned as ``day=D/slot=S``."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def days(self) -> list[str]:
        """List the day partitions as sorted ISO dates."""
        return sorted(
            map(
                day_of,
                files.list_matching_paths(self.spark, self.path, f"{DAY_COLUMN}=*"),
            )
        )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given day partitions, or all of them by default."""
        return self._read_slots(self._slots(self.days() if days is None else days))

    def newest_time(self) -> datetime | None:
        """Return the latest timestamp, read from the last non-empty slot."""
        slots = (
            slot
            for day in reversed(self.days())
            for slot in reversed(self._slots([day]))
        )
        return next(
            filter(
                None,
                (
                    newest_time(self._read_slots([slot]), self.layout.time)
                    for slot in slots
                ),
            ),
            None,
        )

    def scan(
        self, start: datetime, end: datetime, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read rows between ``start`` and ``end``, inclusive, pruning day and slot partitions outside the range."""
        start_partition, end_partition = (
            self._place_of(timestamp.astimezone(UTC)) for timestamp in (start, end)
        )
        slots = self._slots(
            day for day in self.days() if start_partition[0] <= day <= end_partition[0]
        )
        rows = self._read_slots(
            slot
            for slot in slots
            if start_partition <= _parse_partition_path(slot) <= end_partition
        )
        rows = rows.filter(col(self.layout.time).between(start, end))
        return (
            rows if symbols is None else rows.filter(col("symbol").isin(list(symbols)))
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the day and slot partition columns, derived from the time column."""
        return rows.withColumns(
            {DAY_COLUMN: utc_day(self.layout.time), SLOT_COLUMN: self.layout.slot}
        )

    def _slots(self, days: Iterable[str]) -> list[str]:
        return self._in_time_order(
            files.list_matching_paths(
                self.spark,
                self.path,
                f"{DAY_COLUMN}={{{','.join(days)}}}/{SLOT_COLUMN}=*",
            )
        )

    @staticmethod
    def _in_time_order(slots: Iterable[str]) -> list[str]:
        return sorted(slots, key=_parse_partition_path)

    def _read_slots(self, slots: Iterable[str]) -> DataFrame:
        return self._open(slots)

    def _open(
        self, relative_paths: Iterable[str], extra_columns: str = ""
    ) -> DataFrame:
        schema = self.layout.schema + extra_columns
        if paths := [
            f"{self.path}/{relative_path}" for relative_path in relative_paths
        ]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
                .drop(DAY_COLUMN, SLOT_COLUMN)
            )
        return empty(self.spark, schema)

    def _place_of(self, timestamp: datetime) -> tuple[str, int]:
        minute_of_day = 60 * timestamp.hour + timestamp.minute
        return (
            timestamp.date().isoformat(),
            minute_of_day - minute_of_day % self.layout.slot_minutes,
        )

    def _extent(self, rows: DataFrame) -> TimeExtent | None:
        day = utc_day(self.layout.time).cast("string")
        return compute_time_extent(
            rows,
            self.layout.time,
            format_string(f"{DAY_COLUMN}=%s/{SLOT_COLUMN}=%d", day, self.layout.slot),
        )

    def _arranged(self, rows: DataFrame, row_count: int | None) -> DataFrame:
        """Add the partition columns, then repartition and sort ``rows`` for writing."""
        layout = self.layout
        rows = self.placed(rows)
        sort_columns = (DAY_COLUMN, SLOT_COLUMN, *layout.sort_by, layout.time)
        if row_count is not None:
            rows = rows.repartitionByRange(
                ceil(row_count / _ROWS_PER_TASK), *sort_columns
            )
        elif layout.clustering is ClusteringStrategy.BY_SLOT:
            rows = rows.hint("rebalance", DAY_COLUMN, SLOT_COLUMN)
        elif layout.clustering is ClusteringStrategy.BY_RANGE:
            rows = rows.repartitionByRange(*sort_columns)
        return rows.sortWithinPartitions(*sort_columns)


def _parse_partition_path(folder: str) -> tuple[str, int]:
    return day_of(folder), int(folder.rpartition("=")[2])


@dataclass(frozen=True)
class AppendOnlyTable(TimeSeriesTable):
    """A time series table of immutable rows, stored as plain Parquet files."""

    def append(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Append rows that are known to be new. ``row_count``, if given, is an upper bound on their number."""
        if (
            self.layout.clustering is ClusteringStrategy.PLACED
            and SLOT_COLUMN in rows.columns
        ):
            rows = rows.select(*self.layout.columns, DAY_COLUMN, SLOT_COLUMN)
        else:
            rows = self._arranged(rows.select(*self.layout.columns), row_count)
        rows.write.parquet(
            self.path, "append", [DAY_COLUMN, SLOT_COLUMN], self.layout.compression
        )

    def append_new(self, rows: DataFrame) -> None:
        """Append rows whose key is not already in the table (first write wins). Input keys must be unique.

        Only the affected slots are checked for existing keys, so the cost does not grow with table size.
        """
        if not self.days():
            self.append(rows)
            return
        if self.layout.clustering is ClusteringStrategy.PLACED and (
            latest_timestamp := self.newest_time()
        ):
            # Rows after the latest stored timestamp are new, so skip the anti join, which would lose their ordering.
            is_newer = (col(self.layout.time) > latest_timestamp).eqNullSafe(True)
            self.append(rows.filter(is_newer))
            rows = rows.filter(~is_newer)
        with cached(rows):
            if extent := self._extent(rows):
                existing_rows = self._read_slots(
                    set(self._slots(set(map(day_of, extent.slots)))).intersection(
                        extent.slots
                    )
                )
                existing_rows = existing_rows.filter(
                    col(self.layout.time).between(extent.first, extent.last)
                )
                self.append(
                    rows.join(existing_rows, list(self.layout.key), "left_anti"),
                    extent.rows,
                )

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in ``rows``, leaving other days unchanged."""
        extent = self.days() and self._extent(rows)
        writer = self._arranged(rows.select(*self.layout.columns), None).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", [DAY_COLUMN, SLOT_COLUMN]
        )
        if extent:
            for slot in set(self._slots(set(map(day_of, extent.slots)))).difference(
                extent.slots
            ):
                write_snapshot(
                    empty(self.spark, self.layout.schema), f"{self.path}/{slot}"
                )


@dataclass(frozen=True)
class BatchLog:
    """A log partitioned by micro-batch ID, so a replayed batch overwrites its previous attempt."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_snapshot(rows, f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        if not files.exists(self.spark, self.path):
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)
