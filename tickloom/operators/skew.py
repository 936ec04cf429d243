"""Joins and deduplication that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tickloom.session import get_parallelism

HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_HITS = 500
# Keys beyond this limit each account for under 0.1% of the rows and are not treated as hot.
_MAX_HOT_KEYS = 1_000


def build_hot_key_predicate(
    df: DataFrame, key_cols: Sequence[str], hot_key_rows: int
) -> Column | None:
    """Return a predicate for keys estimated by sampling to have at least ``hot_key_rows`` rows, or None if none do."""
    key_hash = xxhash64(*key_cols)
    fraction = min(1.0, _SAMPLED_HITS / hot_key_rows)
    counts = (
        df.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") >= hot_key_rows * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner or left join ``df`` (many rows per key) to ``lookup_df`` (few rows per key), salting hot keys.

    Hot keys are detected by sampling. Their rows are salted by the ``spread_by`` columns, and only
    their lookup rows are replicated per salt. Sampling affects the plan, never the result. Adaptive
    query execution alone would not split these joins, as most are adjacent to an aggregation.
    """
    is_hot = build_hot_key_predicate(df, join_keys, hot_key_rows)
    if is_hot is None:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = when(is_hot, 4 * get_parallelism(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Spark keeps one row per key and task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
