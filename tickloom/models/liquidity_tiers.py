"""Cluster symbols into liquidity tiers by quote activity, spread and depth, using the best of several k-means runs."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
)

from tickloom.operators.bars import spread
from tickloom.session import materialize, run_concurrently

FEATURE_COLUMNS = ("quote_count", "mean_spread_bps", "mean_depth")

_SCALED_COLUMNS = tuple(f"{feature}_axis" for feature in FEATURE_COLUMNS)

_RESTARTS = 12
_SYMBOLS_PER_TASK = 100_000

# Round log values so that equal features stay equal regardless of floating-point summation order.
_LOG_DECIMAL_PLACES = 10
_MIN_STDDEV = 1e-12


def build_liquidity_profiles(quotes: DataFrame) -> DataFrame:
    """Compute the count, mean relative spread and mean depth of each symbol's valid quotes."""
    columns = ("best_bid_price", "best_ask_price", "best_bid_qty", "best_ask_qty")
    bid, ask, bid_qty, ask_qty = (col(name).cast("double") for name in columns)
    valid_quotes = quotes.filter(
        (spread() > 0) & (bid > 0) & (bid_qty > 0) & (ask_qty > 0)
    )
    return valid_quotes.groupBy("symbol").agg(
        count("*").alias("quote_count"),
        avg(10_000 * spread().cast("double") / ((bid + ask) / 2)).alias(
            "mean_spread_bps"
        ),
        avg(bid * bid_qty + ask * ask_qty).alias("mean_depth"),
    )


def assign_tiers(profiles: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Add each symbol's ``tier``, where tier 1 is the most actively quoted. Identical profiles share a tier."""
    profiles = materialize(profiles)
    if not (num_symbols := profiles.count()):
        return profiles.withColumn("tier", lit(None).cast("int"))
    # Deterministic partitioning and row order make the seeded runs reproducible.
    points = _standardise_features(profiles).repartition(
        1 + num_symbols // _SYMBOLS_PER_TASK, "symbol"
    )
    points = materialize(
        points.sortWithinPartitions("symbol").withColumn(
            "features", array_to_vector(array(*_SCALED_COLUMNS))
        )
    )

    estimators = (
        KMeans(k=num_tiers, initSteps=num_tiers, tol=0, maxIter=1_000, seed=seed)
        for seed in range(_RESTARTS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_symbols, 15)
    )
    assignments = best_model.transform(points)
    sort_keys = F.round(-avg(_SCALED_COLUMNS[0]), _LOG_DECIMAL_PLACES), F.min("symbol")
    ranking = sorted(
        assignments.groupBy("prediction").agg(*sort_keys).collect(),
        key=lambda cluster: cluster[1:],
    )
    tier = array_position(
        lit([cluster.prediction for cluster in ranking]), col("prediction")
    )
    return assignments.select(*profiles.columns, tier.cast("int").alias("tier"))


def _standardise_features(profiles: DataFrame) -> DataFrame:
    log_features = [
        F.round(log(feature), _LOG_DECIMAL_PLACES) for feature in FEATURE_COLUMNS
    ]
    moments = profiles.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return profiles.withColumns(
        {
            name: (
                (feature - mean) / stddev if (stddev or 0.0) > _MIN_STDDEV else lit(0.0)
            )
            for name, feature, (mean, stddev) in zip(
                _SCALED_COLUMNS, log_features, moments
            )
        }
    )
