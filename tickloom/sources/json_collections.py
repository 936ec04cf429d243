"""Read and write members, signals and groups as JSON collections, the interchange format for subscriber tools."""

import re
from collections.abc import Sequence
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, monotonically_increasing_id
from pyspark.sql.types import StructType

from tickloom.functions.text import strip
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize
from tickloom.settings import StarterSignal, Thresholds
from tickloom.sources import files, schemas
from tickloom.sources.parquet import empty


def save_collection(rows: DataFrame, path: str) -> None:
    """Overwrite the collection in JSON Lines format, preserving null fields."""
    files.validate_overwrite_target(rows.sparkSession, path)
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)


def load_collection(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load any mix of JSON array and JSON Lines files. Return an empty DataFrame if ``path`` is missing.

    In array files, ``id`` is accepted as an alias for the ID column, and a missing ``seq`` defaults to
    the record's position. A malformed record fails the load instead of producing a row of nulls.
    """
    records = empty(spark, schema)
    if not files.exists(spark, path):
        return records
    # Records are JSON objects, so only an array file has a line that starts with "[".
    lines_by_file = spark.read.text(path).groupBy("_metadata.file_path")
    file_formats = lines_by_file.agg(bool_or(strip("value").startswith("["))).collect()
    if jsonl_files := [
        _uri_to_escaped_glob(file) for file, is_array in file_formats if not is_array
    ]:
        records = records.union(spark.read.json(jsonl_files, schema, mode="FAILFAST"))
    if array_files := [
        _uri_to_escaped_glob(file) for file, is_array in file_formats if is_array
    ]:
        records = records.union(_read_json_arrays(spark, array_files, schema))
    return records


def _read_json_arrays(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    id_column, *other_columns = StructType.fromDDL(schema).fieldNames()
    records = spark.read.json(
        paths, f"{schema}, id string", mode="FAILFAST", multiLine=True
    )
    records = materialize(
        records.select(
            "*", "_metadata.file_path", monotonically_increasing_id().alias("row")
        )
    )
    file_offsets = records.groupBy("file_path").agg(F.min("row").alias("first_row"))
    position = col("row") - col("first_row") + 1
    return (
        lookup_join(records, file_offsets, ["file_path"], spread_by=["row"])
        .withColumns(
            {id_column: coalesce(id_column, "id"), "seq": coalesce("seq", position)}
        )
        .select(id_column, *other_columns)
    )


def _uri_to_escaped_glob(file_uri: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_uri))


def load_signals(
    spark: SparkSession,
    path: str,
    starter_signals: Sequence[StarterSignal],
    thresholds: Thresholds,
) -> DataFrame:
    """Load the signal collection, falling back to ``starter_signals`` if it does not exist."""
    if files.exists(spark, path):
        return load_collection(spark, path, schemas.SIGNALS)
    default_fields = {
        "enabled": True,
        "threshold_vol": float(thresholds.volatility),
        "threshold_spread": float(thresholds.spread_multiplier),
    }
    rows = [
        {**asdict(signal), **default_fields, "seq": seq}
        for seq, signal in enumerate(starter_signals, 1)
    ]
    return spark.createDataFrame(rows, schemas.SIGNALS)
