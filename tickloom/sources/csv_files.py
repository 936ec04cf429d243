"""Read member CSV files with Spark's CSV reader to avoid loading entire files into memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    regexp_count,
    transform,
    unix_seconds,
)

from tickloom.functions.text import strip
from tickloom.operators.ordered import sum_before
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize_as_table


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``upload_id``, ``row_no`` and ``cells`` for every CSV record under ``path``.

    Upload IDs are assigned by file modification time (oldest first), then by path. Row 0 of each file is its header.
    """
    num_columns = 2 + (
        spark.read.text(path).agg(F.max(regexp_count("value", lit(",")))).first()[0]
        or 0
    )
    records = _read_csv_cells(spark, path, num_columns)
    # A multiline record can have more fields than any single line.
    while not records.filter(element_at("cells", -1).isNotNull()).isEmpty():
        records = _read_csv_cells(spark, path, num_columns := 2 * num_columns)

    file_offsets = records.groupBy("file_path", "file_modification_time").agg(
        F.min("row").alias("first_row")
    )
    order_kwargs = {
        "order": ["file_modification_time", "file_path"],
        "slices": unix_seconds("file_modification_time"),
    }
    with_upload_id = lookup_join(
        records,
        sum_before(file_offsets, "upload_id", lit(1), **order_kwargs),
        ["file_path"],
        ["row"],
    )
    return with_upload_id.select(
        "upload_id", (col("row") - col("first_row")).alias("row_no"), "cells"
    )


def _read_csv_cells(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    schema = ", ".join(f"cell_{index} string" for index in range(num_columns))
    rows = spark.read.csv(path, schema, multiLine=True, escape='"')
    cells = transform(array(*rows.columns), lambda cell: strip(cell)).alias("cells")
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_modification_time",
        monotonically_increasing_id().alias("row"),
    )
    return materialize_as_table(rows.select(*metadata_columns, cells))
