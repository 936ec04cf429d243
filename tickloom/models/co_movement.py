"""Cluster symbols by the correlation of their minute returns.

Symbols are hash-partitioned into blocks. For each pair of blocks (a tile) and each week, a few matrix
products give the sufficient statistics for all pairwise correlations. These are summed across weeks,
and each tile returns only node degrees and a spanning forest, so symbol pairs are never materialised
as rows. No task holds more than one week of returns for two blocks.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    unix_seconds,
)

from tickloom.functions.times import DAY_SECONDS
from tickloom.models.components import connected_components, union_find
from tickloom.operators.bars import TRADE_BAR_SECONDS
from tickloom.operators.baselines import with_trailing_aggregates
from tickloom.session import materialize

SYMBOLS_PER_BLOCK = 256

_TILE = ["left_block", "right_block", "size"]

_MINUTES_PER_WEEK = 7 * DAY_SECONDS // TRADE_BAR_SECONDS

# Returns are treated as constant below this standard deviation, or when their variance is within rounding error.
_MIN_STDDEV = 1e-12
_VARIANCE_TOLERANCE = 1e-13


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Compute VWAP log returns between consecutive minutes where both bars have positive volume and VWAP."""
    valid_bars = bars.where((col("total_volume") > 0) & (col("vwap") > 0))
    lagged_bars = with_trailing_aggregates(
        valid_bars, TRADE_BAR_SECONDS, previous_vwap=F.max("vwap")
    )
    return lagged_bars.dropna(subset="previous_vwap").select(
        "symbol",
        floor(unix_seconds("window_start") / TRADE_BAR_SECONDS).alias("minute"),
        log(col("vwap") / col("previous_vwap")).alias("log_return"),
    )


def cluster_correlated_symbols(
    bars: DataFrame,
    min_correlation: float = 0.6,
    min_minutes: int = 30,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's cluster (identified by its smallest symbol), the cluster size and its degree (``links``)."""
    bars = materialize(bars.select("symbol", "window_start", "total_volume", "vwap"))
    forests = materialize(
        _compute_tile_components(
            compute_minute_returns(bars),
            min_correlation,
            min_minutes,
            symbols_per_block,
        )
    )
    components = connected_components(
        forests.select("symbol", "tile_root")
    ).withColumnRenamed("node", "symbol")
    assignments = (
        forests.select("symbol", "links")
        .union(bars.select("symbol", lit(0)))
        .groupBy("symbol")
        .agg(F.sum("links").alias("links"))
        .join(components, "symbol", "left")
        .withColumn("cluster_symbol", coalesce("root", "symbol"))
    )
    cluster_sizes = assignments.groupBy("cluster_symbol").agg(
        F.count("*").alias("cluster_size")
    )
    return assignments.join(cluster_sizes, "cluster_symbol").select(
        "symbol", "cluster_symbol", "cluster_size", "links"
    )


def _compute_tile_components(
    returns: DataFrame, min_correlation: float, min_minutes: int, symbols_per_block: int
) -> DataFrame:
    """Return the degree (``links``) and component root (``tile_root``) of each connected ``symbol`` in each tile."""
    block = col("block")
    other_block = col("partner")
    weekly_returns = returns.groupBy(
        "symbol", floor(col("minute") / _MINUTES_PER_WEEK).alias("week")
    )
    weekly_returns = weekly_returns.agg(
        collect_list(struct("minute", "log_return")).alias("series")
    )
    weekly_returns = materialize(
        weekly_returns.select("symbol", "week", "series.minute", "series.log_return")
    )
    symbols = weekly_returns.groupBy("symbol").agg(
        F.sum(F.size("minute")).alias("minutes")
    )
    symbols = symbols.where(col("minutes") >= min_minutes).select("symbol")
    num_blocks = max(1, ceil(symbols.count() / symbols_per_block))
    symbol_index = symbols.withColumn("block", pmod(F.hash("symbol"), lit(num_blocks)))
    symbol_index = materialize(
        symbol_index.withColumn(
            "slot", row_number().over(Window.partitionBy(block).orderBy("symbol")) - 1
        )
    )

    def cluster_tile(weekly_sums: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = 0
        for batch in weekly_sums:
            sums = sums + sum(np.frombuffer(buffer) for buffer in batch["sums"])
        left_block, right_block, size = batch[_TILE].iloc[0]
        yield _label_tile_nodes(
            _correlation_mask(
                sums.reshape(-1, size, size), min_correlation, min_minutes
            ),
            left_block,
            right_block,
        )

    tile_columns = (
        least(block, other_block),
        greatest(block, other_block),
        symbol_index.agg(F.max("slot") + 1).scalar(),
    )
    return (
        weekly_returns.join(symbol_index, "symbol")
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(dict(zip(_TILE, tile_columns)))
        .groupBy("left_block", "right_block", "week")
        .applyInPandas(
            _compute_weekly_moments,
            "left_block int, right_block int, size int, sums binary",
        )
        .groupBy("left_block", "right_block")
        .applyInPandas(
            cluster_tile,
            "block int, slot int, root_block int, root_slot int, links bigint",
        )
        .join(symbol_index, ["block", "slot"])
        .join(
            symbol_index.toDF("tile_root", "root_block", "root_slot"),
            ["root_block", "root_slot"],
        )
        .select("symbol", "links", "tile_root")
    )


def _compute_weekly_moments(series: pd.DataFrame) -> pd.DataFrame:
    """Compute counts, sums, sums of squares and cross products over the shared minutes of each pair in a tile."""
    tile = series[_TILE].iloc[0].to_dict()
    lengths = series["minute"].map(len)
    blocks, slots = (
        series[name].to_numpy().repeat(lengths) for name in ("block", "slot")
    )
    minutes, columns = np.unique(
        np.concatenate(series["minute"].to_list()), return_inverse=True
    )
    returns = np.concatenate(series["log_return"].to_list())

    def build_matrices(block: int) -> tuple[np.ndarray, np.ndarray]:
        in_block = blocks == block
        values, present = np.zeros((2, tile["size"], len(minutes)))
        (
            values[slots[in_block], columns[in_block]],
            present[slots[in_block], columns[in_block]],
        ) = (returns[in_block], 1.0)
        return values, present

    (x, has_x), (y, has_y) = build_matrices(tile["left_block"]), build_matrices(
        tile["right_block"]
    )
    factors = [
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    ]
    sums = np.stack([left @ right.T for left, right in factors])
    return pd.DataFrame([{**tile, "sums": sums.tobytes()}])


def _label_tile_nodes(
    adjacency: np.ndarray, left_block: int, right_block: int
) -> pd.DataFrame:
    """Compute node degrees and component roots for one tile, numbering the left block's slots before the right's."""
    size = len(adjacency)
    blocks = np.array([left_block, right_block])
    left, right = np.nonzero(
        np.triu(adjacency, 1) if left_block == right_block else adjacency
    )
    right = right if left_block == right_block else right + size
    nodes, degrees = np.unique(np.concatenate([left, right]), return_counts=True)
    roots = union_find(2 * size, left, right)[nodes]
    positions = {"block": blocks[nodes // size], "slot": nodes % size}
    return pd.DataFrame(
        {
            **positions,
            "root_block": blocks[roots // size],
            "root_slot": roots % size,
            "links": degrees,
        }
    )


def _correlation_mask(
    sums: np.ndarray, min_correlation: float, min_minutes: int
) -> np.ndarray:
    count = sums[0]
    x, y, xx, yy, xy = sums[1:] / np.maximum(count, 1)
    x_variance, y_variance = xx - x * x, yy - y * y
    x_varies = x_variance >= np.maximum(_MIN_STDDEV**2, xx * _VARIANCE_TOLERANCE)
    y_varies = y_variance >= np.maximum(_MIN_STDDEV**2, yy * _VARIANCE_TOLERANCE)
    correlated = xy - x * y >= min_correlation * np.sqrt(
        np.abs(x_variance * y_variance)
    )
    return (count >= min_minutes) & x_varies & y_varies & correlated
