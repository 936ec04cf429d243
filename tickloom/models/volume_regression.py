"""Measure how well trailing mean volume predicts per-minute volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
)

_MIN_BASELINE_STDDEV = 1e-6


def fit_volume_baselines(bars: DataFrame, min_examples: int = 10) -> DataFrame:
    """Fit a least-squares regression of log volume on log ``baseline_volume`` for each symbol.

    All symbols are fitted in a single aggregation using mergeable moments.
    """
    examples = bars.filter((col("total_volume") > 0) & (col("baseline_volume") > 0))
    x = log("baseline_volume")
    y = log("total_volume")
    slope = try_divide(covar_pop(x, y), var_pop(x))
    residual_variance = greatest(var_pop(y) - slope * covar_pop(x, y), lit(0.0))
    return (
        examples.groupBy("symbol")
        .agg(
            count("*").alias("examples"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            sqrt(residual_variance).alias("residual_stddev"),
            (stddev_pop(x) > _MIN_BASELINE_STDDEV).alias("baseline_varies"),
        )
        .filter((col("examples") >= min_examples) & col("baseline_varies"))
        .drop("baseline_varies")
    )
