"""Tests that raw partition compaction and expiry never lose or duplicate rows, despite interruptions or concurrent writes."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import quote, table, trade, collect_sorted_tuples
from tickloom.settings import DEFAULTS, Storage
from tickloom.sources.inputs import read_table
from tickloom.sources.store import Store

DAY_SECONDS = 86_400
TWO_DAY_RETENTION = replace(DEFAULTS, storage=Storage(retention_days=2))
OUTCOME_COLUMNS = (
    "table_name",
    "symbol",
    "action",
    "rows_before",
    "rows_after",
    "quantity_sum",
    "stored_bars",
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create a store with two daily trade partitions of two files each, and a quote that makes day three the current day."""
    store = Store.at(spark, tmp_path / "store")
    for price, symbol in ((1, "BBB"), (2, "AAA")):
        rows = [
            trade(price, price, symbol=symbol),
            trade(DAY_SECONDS + price, 10 * price, 5, symbol),
        ]
        store.table("trades").append(table(spark, "trades", rows), len(rows))
    store.table("book_ticker").append(
        table(spark, "book_ticker", [quote(2 * DAY_SECONDS, 1, 2)]), 1
    )
    return store


def get_file_mtimes(store: Store) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in Path(store.root).rglob("*.parquet")
    }


def prices(store: Store) -> list:
    return [
        price
        for (price,) in collect_sorted_tuples(
            read_table(store.spark, store.root, "trades"), "price"
        )
    ]


def test_late_rows_are_stored_once_and_obsolete_paths_are_safe_to_delete(
    spark, store, tmp_path
):
    trades = store.table("trades")
    days = ["2024-01-02"]
    snapshot_df = trades.read(days)
    trades.append(table(spark, "trades", [trade(DAY_SECONDS + 3, 30)]), 1)
    trades.compact(days, snapshot_df)
    trades.append_new(
        snapshot_df.unionByName(
            table(spark, "trades", [trade(DAY_SECONDS + 3_600, 40)])
        )
    )
    trades.expire(["2024-01-01"])
    assert prices(store) == [10, 20, 30, 40] and trades.uncompacted(days) == days

    trades.compact(days)
    obsolete_paths = set(trades.obsolete_paths())
    shutil.copytree(
        store.root,
        tmp_path / "tidy",
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in obsolete_paths
        ],
    )
    vacuumed_store = Store.at(spark, tmp_path / "tidy")
    assert (
        prices(vacuumed_store) == [10, 20, 30, 40]
        and len(list(tmp_path.glob("tidy/trades/**/*.parquet"))) == 2
    )

    trades.replace_days(table(spark, "trades", [trade(0, 7), trade(DAY_SECONDS, 8)]))
    assert prices(store) == [7, 8]


def test_rejects_zero_retention_days():
    with pytest.raises(ValueError, match="retention_days"):
        Storage(retention_days=0)
