"""Readers for input tables, each stored as a ``NAME.parquet`` file or directory under a data directory.

A store populated by the landing jobs can also serve as a data directory. Its trades and quotes are
partitioned by day, so time range queries read only the relevant partitions.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.sources import files
from tickloom.sources.parquet import DAY_COLUMN, SLOT_COLUMN, newest_time
from tickloom.sources.raw import RawTable
from tickloom.sources.schemas import INPUT_TABLES
from tickloom.sources.store import LAYOUTS, RAW_TABLES


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``."""
    if (
        table_name in RAW_TABLES
        and (table := _open_raw_table(spark, data_dir, table_name)).is_maintained()
    ):
        rows = table.read()
    else:
        rows = (
            spark.read.schema(INPUT_TABLES[table_name])
            .parquet(resolve_table_path(spark, data_dir, table_name))
            .drop(DAY_COLUMN, SLOT_COLUMN)
        )
    return rows.select(*columns) if columns else rows


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_time_range(
    spark: SparkSession, data_dir: str, table_name: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the trades or quotes between ``start`` and ``end``, inclusive."""
    table = _open_raw_table(spark, data_dir, table_name)
    if table.days():
        return table.scan(start, end)
    return read_table(spark, data_dir, table_name).filter(
        col(table.layout.time).between(start, end)
    )


def read_recent_days(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    is_sufficient: Callable[[DataFrame], bool],
) -> DataFrame:
    """Read recent trades or quotes, doubling the lookback from one day until ``is_sufficient`` returns True.

    Falls back to the full table if no shorter lookback is sufficient.
    """
    table = _open_raw_table(spark, data_dir, table_name)
    days, lookback_days = table.days(), 1
    while lookback_days < len(days):
        if is_sufficient(rows := table.read(days[-lookback_days:])):
            return rows
        lookback_days *= 2
    return read_table(spark, data_dir, table_name)


def get_latest_timestamp(
    spark: SparkSession, data_dir: str, table_name: str
) -> datetime | None:
    """Return the timestamp of the latest trade or quote."""
    table = _open_raw_table(spark, data_dir, table_name)
    return table.newest_time() or newest_time(
        read_table(spark, data_dir, table_name), table.layout.time
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's existing files, then new files as they arrive. Compaction adds no files to the stream."""
    return stream_parquet(
        spark, resolve_table_path(spark, data_dir, table_name), INPUT_TABLES[table_name]
    ).drop(DAY_COLUMN, SLOT_COLUMN)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if files.get_file_size(spark, path) is not None:
        # The streaming file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).parquet(path)


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    base_path = f"{str(data_dir).rstrip('/')}/{table_name}"
    is_store_table = (
        table_name in LAYOUTS
        and not files.exists(spark, f"{base_path}.parquet")
        and files.exists(spark, base_path)
    )
    return base_path if is_store_table else f"{base_path}.parquet"


def _open_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> RawTable:
    return RawTable(
        spark, resolve_table_path(spark, data_dir, table_name), LAYOUTS[table_name]
    )
