"""Test helpers for building small synthetic inputs and comparing results."""

import json
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.schemas import INPUT_TABLES

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)
TRADE_TOPIC = "market.trades"
QUOTE_TOPIC = "market.book_ticker"

_id_counter = count(1)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def epoch_millis_at(seconds: float) -> int:
    return round(at(seconds).timestamp() * 1000)


def trade(seconds: float, price, quantity=1, symbol="AAA", **overrides) -> dict:
    return {
        "event_time": at(seconds),
        "ingestion_timestamp": at(seconds),
        "symbol": symbol,
        "event_type": "trade",
        "trade_id": next(_id_counter),
        "price": Decimal(str(price)),
        "quantity": Decimal(str(quantity)),
        "is_buyer_maker": False,
        **overrides,
    }


def quote(seconds: float, bid, ask, symbol="AAA", **overrides) -> dict:
    return {
        "ingestion_timestamp": at(seconds),
        "symbol": symbol,
        "update_id": next(_id_counter),
        "best_bid_price": Decimal(str(bid)),
        "best_bid_qty": Decimal(1),
        "best_ask_price": Decimal(str(ask)),
        "best_ask_qty": Decimal(1),
        **overrides,
    }


def topic_record(seconds: float, payload, topic=TRADE_TOPIC, **overrides) -> dict:
    """Build a topic record, encoding a dict payload as JSON."""
    return {
        "topic": topic,
        "partition_no": 0,
        "log_offset": next(_id_counter),
        "logged_at": at(seconds),
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        **overrides,
    }


def trade_event(seconds: float, price="100", quantity="1", **overrides) -> dict:
    return {
        "e": "trade",
        "E": epoch_millis_at(seconds),
        "T": epoch_millis_at(seconds),
        "s": "AAA",
        "t": next(_id_counter),
        "p": price,
        "q": quantity,
        "m": True,
        "ingestion_timestamp": at(seconds).isoformat(),
        **overrides,
    }


def quote_event(seconds: float, bid="100", ask="101", **overrides) -> dict:
    top_of_book = {"b": bid, "B": "5", "a": ask, "A": "7"}
    timestamp = at(seconds).isoformat()
    return {
        "u": next(_id_counter),
        "s": "AAA",
        **top_of_book,
        "ingestion_timestamp": timestamp,
        **overrides,
    }


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts using an input table's schema; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def append_table_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Append one Parquet file to an input table and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    staging_path = table_dir / f"_{next(_id_counter)}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"part{staging_path.name}")
    return str(data_dir)


def read_dicts(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as timezone-aware datetimes."""
    return _sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating rounding error only in doubles."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert that a result matches a DuckDB query over the same tables, and return its row count."""
    expected = _connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_python_rows(actual), _to_python_rows(expected))
    return actual.num_rows


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and return its rows."""
    return _connect_duckdb(data_dir).execute(sql).fetchall()


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def last_executed_plan(spark: SparkSession, pattern: str) -> str:
    """Return the session's latest executed physical plan matching ``pattern``; ``explain`` does not show writes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if re.search(pattern, plan, re.DOTALL))


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    )


def _to_python_rows(arrow_table: pa.Table) -> Iterable[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in arrow_table
    )
    return zip(*(column.to_pylist() for column in columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (
            (0,)
            if value is None
            else (1, str(value) if isinstance(value, list | dict) else value)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
