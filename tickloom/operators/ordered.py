"""Order-dependent operators that avoid sorting all rows of a key in a single task.

Each key's rows are range-partitioned into slices along the sort order. Slices are scanned
independently, and only one summary row per slice is needed to seed the key's later slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.session import get_parallelism

_GRID_CHUNK_STEPS = 1_024
_QUANTILE_SAMPLE_FRACTION = 0.01


def sum_before(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
    slices: Column,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the key's preceding rows, or 0 for the first row.

    ``slices`` must be non-decreasing along ``order``, and ``keys`` must not be null.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _scan(rows, name, F.sum, null_safe_add, asc, value, keys, order, slices)


def max_before(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
    slices: Column,
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the key's preceding rows, or null if there is none.

    If ``value`` is a struct that starts with the ordering columns, this gives the previous row, like ``lag``.
    """
    return _scan(rows, name, F.max, greatest, asc, value, keys, order, slices)


def min_after(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
    slices: Column,
) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` over the key's following rows, or null if there is none."""
    return _scan(rows, name, F.min, least, desc, value, keys, order, slices)


def quantile_slices(rows: DataFrame, sort_key: Column) -> Column:
    """Bucket a numeric ``sort_key`` into slices with similar row counts, regardless of its distribution.

    The boundaries are quantiles of a sample; they balance the load and do not affect results.
    """
    depth = (4 * get_parallelism(rows.sparkSession) - 1).bit_length()
    num_slices = 2**depth
    probabilities = [i / num_slices for i in range(1, num_slices)]
    sample = rows.select(sort_key.alias("position")).sample(
        _QUANTILE_SAMPLE_FRACTION, seed=0
    )
    boundaries = lit(
        sample.approxQuantile("position", probabilities, 0.1 / num_slices)
        or [0.0] * len(probabilities)
    )
    return F.aggregate(
        lit([2**level for level in reversed(range(depth))]),
        lit(0),
        lambda index, step: index
        + when(boundaries[index + step - 1] <= sort_key, step).otherwise(0),
    )


def explode_time_grid(
    intervals: DataFrame, name: str, start: Column, end: Column, step_seconds: int
) -> DataFrame:
    """Explode each row into one row per time step from ``start`` to ``end``, inclusive, as column ``name``.

    Long intervals are split into chunks and repartitioned, so no single array or task holds a whole interval.
    """
    step = lit(step_seconds * MICROS_PER_SECOND).cast("long")
    chunk_size = step * _GRID_CHUNK_STEPS
    chunk_start = col("_start")
    grid_end = col("_end")
    chunks = (
        intervals.filter(start <= end)
        .withColumn("_end", unix_micros(end))
        .withColumn(
            "_start", explode(sequence(unix_micros(start), grid_end, chunk_size))
        )
        .repartition(get_parallelism(intervals.sparkSession), "_start")
    )
    return (
        chunks.withColumn(
            name,
            explode(
                sequence(
                    chunk_start, least(chunk_start + chunk_size - step, grid_end), step
                )
            ),
        )
        .withColumn(name, timestamp_micros(name))
        .drop("_start", "_end")
    )


def rank_top_n(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in column ``place``. Each task keeps only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order)).alias("place")
    return rows.orderBy(*order).limit(n).select(rank, "*")


def _scan(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    direction: Callable[[Column | str], Column],
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slices: Column,
) -> DataFrame:
    def preceding_window(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    sliced = rows.withColumn("_slice", slices)
    slice_key = [*keys, "_slice"]
    summaries = sliced.groupBy(*slice_key).agg(aggregate(value).alias("_summary"))
    seed = aggregate(col("_summary")).over(preceding_window(keys, ["_slice"]))
    return (
        sliced.withColumn(
            "_within", aggregate(value).over(preceding_window(slice_key, order))
        )
        .join(summaries.select(*slice_key, seed.alias("_seed")), slice_key, "left")
        .select(*rows.columns, combine(col("_seed"), col("_within")).alias(name))
    )
