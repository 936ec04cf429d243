"""Aggregate points over id ranges of any width, with an equi-join.

The points are pre-aggregated into a tree of aligned blocks with a fan-out of 32. A range is the
union of the largest blocks it contains, and at each level those are children of the parent blocks
of its two endpoints. A range therefore joins at most 64 blocks per level, regardless of how many
points it covers.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    least,
    length,
    lit,
    sequence,
    try_add,
    try_subtract,
    when,
)

from tickloom.operators.skew import lookup_join
from tickloom.session import materialize

_BITS_PER_LEVEL = 5
_SIGN_BIT = 63


def aggregate_ranges(
    ranges: DataFrame,
    points: DataFrame,
    *,
    keys: Sequence[str],
    first: str,
    last: str,
    position: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add ``measures`` to each range, aggregated over its key's points from ``first`` to ``last``.

    Each measure maps a column of ``points`` to an associative aggregate such as sum or min. It is
    null for a range that is empty, reversed or has a null bound. Rows of ``ranges`` must be
    distinct, and ``points`` must have one row per key and position.
    """
    low = col(first)
    high = col(last)
    level = col("_level")
    # Find the highest level whose blocks can fit inside the range. An overflowing width counts as 64 bits.
    width_bits = coalesce(
        length(F.bin(try_add(try_subtract(high, low), lit(1)))), lit(64)
    )
    range_top_level = when(
        low <= high, floor((width_bits - 1) / _BITS_PER_LEVEL).cast("int")
    )
    top_level = ranges.agg(F.max(range_top_level)).first()[0] or 0

    agg_exprs = [aggregate(name).alias(name) for name, aggregate in measures.items()]
    blocks = _build_block_tree(points, keys, position, agg_exprs, top_level)
    blocks = blocks.withColumn(
        "_parent", _ancestor_block_start(col("_start"), level + 1)
    )
    parents = array_distinct(
        array(
            _ancestor_block_start(low, level + 1),
            _ancestor_block_start(high, level + 1),
        )
    )
    probes = (
        ranges.withColumn("_top", range_top_level)
        .withColumn("_level", explode(sequence(lit(0), "_top")))
        .withColumn("_parent", explode(parents))
    )

    def is_within_range(block_level: Column) -> Column:
        start = _ancestor_block_start(col("_start"), block_level)
        return (start >= low) & (
            start.bitwiseOR(bitwise_not(_mask(block_level))) <= high
        )

    partial_aggregates = (
        lookup_join(
            probes, blocks, [*keys, "_level", "_parent"], spread_by=ranges.columns
        )
        .filter(
            is_within_range(level)
            & ((level == col("_top")) | ~is_within_range(level + 1))
        )
        .select(*ranges.columns, *measures)
    )
    return (
        partial_aggregates.unionByName(ranges, allowMissingColumns=True)
        .groupBy(*ranges.columns)
        .agg(*agg_exprs)
    )


def _build_block_tree(
    points: DataFrame,
    keys: Sequence[str],
    position: str,
    agg_exprs: list[Column],
    top_level: int,
) -> DataFrame:
    """Return the non-empty blocks of all levels, identified by ``_level`` and their lowest id, ``_start``."""

    def roll_up(children: DataFrame, levels: range) -> DataFrame:
        return (
            children.withColumn("_level", explode(lit(list(levels))))
            .withColumn("_start", _ancestor_block_start(col("_start"), col("_level")))
            .groupBy(*keys, "_level", "_start")
            .agg(*agg_exprs)
        )

    leaves = points.withColumn("_level", lit(0)).withColumnRenamed(position, "_start")
    if top_level == 0:
        return leaves
    leaves = materialize(leaves)
    level_one_blocks = materialize(roll_up(leaves, range(1, 2)))
    tree = leaves.select(*level_one_blocks.columns).union(level_one_blocks)
    return (
        tree
        if top_level == 1
        else tree.union(roll_up(level_one_blocks, range(2, top_level + 1)))
    )


def _mask(level: Column) -> Column:
    shift = least(level * _BITS_PER_LEVEL, lit(_SIGN_BIT))
    return call_function("shiftleft", lit(-1).cast("long"), shift)


def _ancestor_block_start(position: Column, level: Column) -> Column:
    """Return the lowest id of the block at ``level`` that contains ``position``."""
    return position.bitwiseAND(_mask(level))
