"""Merge-on-read time series tables: each write appends a revision, and the latest revision of each key wins."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tickloom.operators.skew import first_per_key
from tickloom.sources import files
from tickloom.sources.parquet import (
    DAY_COLUMN,
    SLOT_COLUMN,
    TimeSeriesTable,
    cached,
    day_of,
)

_REVISION_COLUMN = "revision"
_TOMBSTONE_COLUMN = "withdrawn"
# An empty ``_complete.N`` file marks revision N as a full snapshot of its slot.
_COMMIT_MARKER = "_complete"


class _RevisionEntry(NamedTuple):
    slot: str
    kind: str
    number: int


@dataclass(frozen=True)
class RevisedTable(TimeSeriesTable):
    """A keyed time series table partitioned as ``day=D/slot=S/revision=N``. Data files are immutable.

    Write cost is proportional to the number of changed rows. If a write fails partway, every key still has
    either its old or its new row, and readers need no lock.
    """

    def read_withdrawn(self) -> DataFrame:
        """Read the rows whose latest revision is a tombstone."""
        return (
            self._newest(self._slots(self.days()))
            .filter(_TOMBSTONE_COLUMN)
            .drop(_TOMBSTONE_COLUMN)
        )

    def upsert(self, rows: DataFrame, withdrawn: Column | bool = False) -> None:
        """Upsert full rows by key, writing tombstones where ``withdrawn`` is true. Input keys must be unique.

        A write that creates a new slot also compacts the revisions of recent slots that it does not touch.
        """
        rows = rows.withColumn(_TOMBSTONE_COLUMN, lit(withdrawn))
        if not (days := self.days()):
            self._write(rows, 0)
            return
        with cached(rows):
            if extent := self._extent(rows):
                entries = self._entries(extent.slots)
                self._write(rows, _get_next_revision(entries), extent.rows)
                if len({entry.slot for entry in entries}) < len(extent.slots):
                    self._merge(set(self._slots(days[-2:])).difference(extent.slots))

    def revise(self, existing_rows: DataFrame, rows: DataFrame) -> None:
        """Replace ``existing_rows`` with ``rows``, writing only the inserts, updates and deletes."""
        if not self.days():
            self.upsert(rows)
            return
        with cached(rows.select(*self.layout.columns)) as new_rows:
            deleted_rows = existing_rows.join(
                new_rows, list(self.layout.key), "left_anti"
            ).withColumn("gone", lit(True))
            self.upsert(
                deleted_rows.unionByName(
                    new_rows.subtract(existing_rows).withColumn("gone", lit(False))
                ),
                col("gone"),
            )

    def replace_days(self, rows: DataFrame) -> None:
        """Replace the day partitions present in ``rows``, leaving other days unchanged."""
        if not self.days():
            self.upsert(rows)
            return
        with cached(rows):
            if extent := self._extent(rows):
                self._supersede(
                    self._slots(set(map(day_of, extent.slots))),
                    rows.withColumn(_TOMBSTONE_COLUMN, lit(False)),
                )

    def _merge(self, slots: Iterable[str]) -> None:
        if slots_to_compact := [
            slot
            for slot, paths in self._live_revisions(slots).items()
            if len(paths) > 1
        ]:
            self._supersede(slots_to_compact, self._newest(slots_to_compact))

    def _supersede(self, slots: list[str], rows: DataFrame) -> None:
        revision = _get_next_revision(self._entries(slots))
        self._write(rows, revision)
        for slot in slots:
            files.touch(self.spark, f"{self.path}/{slot}/{_COMMIT_MARKER}.{revision}")

    def _write(
        self, rows: DataFrame, revision: int, row_count: int | None = None
    ) -> None:
        rows = self._arranged(
            rows.select(*self.layout.columns, _TOMBSTONE_COLUMN), row_count
        )
        rows.withColumn(_REVISION_COLUMN, lit(revision)).write.partitionBy(
            DAY_COLUMN, SLOT_COLUMN, _REVISION_COLUMN
        ).parquet(self.path, "append")

    def _read_slots(self, slots: Iterable[str]) -> DataFrame:
        return (
            self._newest(slots).filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        )

    def _newest(self, slots: Iterable[str]) -> DataFrame:
        """Return the latest row per key. Only slots with multiple active revisions need a shuffle to deduplicate."""
        single_revision_paths = []
        multi_revision_paths = []
        for paths in self._live_revisions(slots).values():
            (multi_revision_paths if len(paths) > 1 else single_revision_paths).extend(
                paths
            )
        columns = [*self.layout.columns, _TOMBSTONE_COLUMN]
        extra_columns = f", {_TOMBSTONE_COLUMN} boolean, {_REVISION_COLUMN} bigint"
        latest_rows = first_per_key(
            self._open(multi_revision_paths, extra_columns),
            self.layout.key,
            [desc(_REVISION_COLUMN)],
        )
        return (
            self._open(single_revision_paths, extra_columns)
            .select(*columns)
            .union(latest_rows.select(*columns))
        )

    def _live_revisions(self, slots: Iterable[str]) -> dict[str, list[str]]:
        """Map each slot to its active revision paths, starting from its latest full snapshot."""
        entries = self._entries(slots)
        paths_by_slot = defaultdict(list)
        snapshot_revisions = {
            entry.slot: entry.number
            for entry in entries
            if entry.kind == _COMMIT_MARKER
        }
        for slot, kind, revision in entries:
            if kind == _REVISION_COLUMN and revision >= snapshot_revisions.get(slot, 0):
                paths_by_slot[slot].append(f"{slot}/{_REVISION_COLUMN}={revision}")
        return paths_by_slot

    def _entries(self, slots: Iterable[str]) -> list[_RevisionEntry]:
        paths = files.list_matching_paths(
            self.spark,
            self.path,
            f"{{{','.join(slots)}}}/{{{_REVISION_COLUMN}=,{_COMMIT_MARKER}.}}*",
        )
        path_parts = (
            re.fullmatch(r"(.+)/(\w+)[=.](\d+)", path).groups() for path in paths
        )
        return sorted(
            _RevisionEntry(slot, kind, int(revision))
            for slot, kind, revision in path_parts
        )


def _get_next_revision(entries: list[_RevisionEntry]) -> int:
    return 1 + max((entry.number for entry in entries), default=-1)
