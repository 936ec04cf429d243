"""Raw trade and quote tables whose completed days can be compacted or expired while a landing job is running.

Compaction writes a compacted copy under ``_copies`` with a manifest of the landed files it replaces. The copy
is committed by an empty marker file, so readers always see each row exactly once, and a crash leaves at most
an orphaned copy. Late-arriving rows are unioned with the copy on read. This module does not delete files:
``obsolete_paths`` lists the unreferenced paths for the store owner to clean up.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.sources import files
from tickloom.sources.parquet import DAY_COLUMN, SLOT_COLUMN, AppendOnlyTable, day_of

# Landed days are read from their original files and expired days are skipped. Any other state is a compacted copy ID.
_LANDED, _EXPIRED = "landed", "expired"


class _DayStateMarker(NamedTuple):
    """A ``_states/DAY.NUMBER.SOURCE`` marker file. The highest-numbered marker is the day's current state."""

    day: str
    number: int
    source: str


@dataclass(frozen=True)
class RawTable(AppendOnlyTable):
    """A day-partitioned table that reads from compacted copies where available and excludes expired days."""

    def days(self) -> list[str]:
        return sorted(
            {*super().days(), *self._copies()}.difference(self.expired_days())
        )

    def expired_days(self) -> list[str]:
        return [
            day for day, state in self._states().items() if state.source == _EXPIRED
        ]

    def is_maintained(self) -> bool:
        """Return whether state markers exist, in which case the landed files alone may not match the table."""
        return bool(self._states())

    def uncompacted(self, days: Iterable[str]) -> list[str]:
        """Return the subset of ``days`` with landed files that have not been compacted."""
        compacted_tables = self._copies()
        return [
            day
            for day in days
            if day not in compacted_tables
            or self._late_files(day, compacted_tables[day])
        ]

    def compact(self, days: Iterable[str], rows: DataFrame | None = None) -> None:
        """Compact the small files of completed days into fewer files, sorted by symbol and time.

        ``rows`` may be the result of an earlier ``read(days)``; files landed since then are excluded from the copy.
        """
        if not (days := list(days)):
            return
        rows = self.read(days) if rows is None else rows
        copy_id = uuid.uuid4().hex
        previous_copies = self._copies()
        compacted_table = self._copy(copy_id)
        compacted_table.append(rows, rows.count() or None)
        input_files = {"/".join(file.split("/")[-3:]) for file in rows.inputFiles()}
        for day in days:
            manifest_entries = self._landed_files(day) & input_files | (
                _read_compaction_manifest(previous_copies[day], day)
                if day in previous_copies
                else set()
            )
            files.write_text(
                self.spark,
                _get_manifest_path(compacted_table, day),
                "\n".join(sorted(manifest_entries)),
            )
        self._mark(days, copy_id)

    def expire(self, days: Iterable[str]) -> None:
        """Soft-delete the given days, including any rows that arrive for them later."""
        self._mark(days, _EXPIRED)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in ``rows``, including compacted and expired days."""
        states = self._states()
        extent = states and self._extent(rows)
        AppendOnlyTable(self.spark, self.path, self.layout).replace_days(rows)
        if extent:
            self._mark(states.keys() & map(day_of, extent.slots), _LANDED)

    def obsolete_paths(self) -> Iterator[str]:
        """Yield the files and directories that the table no longer references and that can be deleted."""
        compacted_tables = self._copies()
        yield from (
            f"{self.path}/{DAY_COLUMN}={day}"
            for day in set(self.expired_days()).intersection(super().days())
        )
        for day, compacted_table in compacted_tables.items():
            yield from (
                f"{self.path}/{file}"
                for file in self._landed_files(day)
                & _read_compaction_manifest(compacted_table, day)
            )
        current_states = self._states()
        for state in self._history():
            partition_path = f"{self._copy(state.source).path}/{DAY_COLUMN}={state.day}"
            if state != current_states.get(state.day, state) and files.exists(
                self.spark, partition_path
            ):
                yield partition_path

    def _slots(self, days: Iterable[str]) -> list[str]:
        days = set(days)
        slots = set(super()._slots(days))
        for day, compacted_table in self._copies().items():
            if day in days:
                slots.update(compacted_table._slots([day]))
        return self._in_time_order(slots)

    def _read_slots(self, slots: Iterable[str]) -> DataFrame:
        compacted_tables = self._copies()
        landed_paths = []
        compacted_paths = []
        for day, day_slots in groupby(sorted(slots), day_of):
            if day in compacted_tables:
                requested_slots = set(day_slots)
                compacted_paths += (
                    f"{compacted_tables[day].path}/{slot}"
                    for slot in requested_slots.intersection(
                        compacted_tables[day]._slots([day])
                    )
                )
                landed_paths += (
                    file
                    for file in self._late_files(day, compacted_tables[day])
                    if file.rpartition("/")[0] in requested_slots
                )
            else:
                landed_paths += day_slots
        rows = self._open(landed_paths)
        return (
            rows.union(
                self.spark.read.schema(self.layout.schema).parquet(*compacted_paths)
            )
            if compacted_paths
            else rows
        )

    def _landed_files(self, day: str) -> set[str]:
        return set(
            files.list_matching_paths(
                self.spark, self.path, f"{DAY_COLUMN}={day}/{SLOT_COLUMN}=*/*.parquet"
            )
        )

    def _late_files(self, day: str, compacted_table: AppendOnlyTable) -> set[str]:
        landed_files = self._landed_files(day)
        return landed_files and landed_files - _read_compaction_manifest(
            compacted_table, day
        )

    def _copy(self, copy_id: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.path}/_copies/{copy_id}", self.layout
        )

    def _copies(self) -> dict[str, AppendOnlyTable]:
        states = self._states().values()
        return {
            state.day: self._copy(state.source)
            for state in states
            if state.source not in (_LANDED, _EXPIRED)
        }

    def _states(self) -> dict[str, _DayStateMarker]:
        return {state.day: state for state in self._history()}

    def _history(self) -> list[_DayStateMarker]:
        marker_parts = (
            name.split(".")
            for name in files.list_matching_paths(
                self.spark, f"{self.path}/_states", "*"
            )
        )
        return sorted(
            _DayStateMarker(day, int(version), source)
            for day, version, source in marker_parts
        )

    def _mark(self, days: Iterable[str], source: str) -> None:
        next_version = 1 + max((state.number for state in self._history()), default=0)
        for day in days:
            files.touch(
                self.spark, f"{self.path}/_states/{day}.{next_version}.{source}"
            )


def _get_manifest_path(compacted_table: AppendOnlyTable, day: str) -> str:
    return f"{compacted_table.path}/_covers.{day}"


def _read_compaction_manifest(compacted_table: AppendOnlyTable, day: str) -> set[str]:
    """Return the landed files for ``day`` whose rows are included in the compacted copy."""
    return set(
        files.read_text(
            compacted_table.spark, _get_manifest_path(compacted_table, day)
        ).splitlines()
    )
