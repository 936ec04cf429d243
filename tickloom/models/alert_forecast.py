"""Forecast the probability that a symbol raises a volatility alert in the next minute."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    sqrt,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.times import add_seconds, utc_day
from tickloom.operators.bars import TRADE_BAR_SECONDS
from tickloom.operators.baselines import with_trailing_aggregates
from tickloom.operators.ordered import sum_before

TRAINING_PERCENT = 70

BAR_COLUMNS = (
    "symbol",
    "window_start",
    "trade_count",
    "price_high",
    "price_stddev",
    "volatility_alert",
)

_LOOKBACK_MINUTES = (5, 60)

# The price level, plus three features for the current bar and for each lookback window.
_FEATURE_COUNT = 1 + 3 * (1 + len(_LOOKBACK_MINUTES))


def build_labelled_examples(bars: DataFrame) -> DataFrame:
    """Build one example per trade bar, with ``features`` as of the bar's close and the label ``alerts_next``."""
    # Log-transform features that span many orders of magnitude across symbols.
    base_features = {
        "alert": col("volatility_alert").cast("double"),
        "deviation": log1p("price_stddev"),
        "activity": log1p("trade_count"),
    }
    enriched_bars = bars.withColumns(base_features)
    features = [*base_features, log1p(F.abs("price_high"))]
    for minutes in _LOOKBACK_MINUTES:
        trailing_sums = {
            f"{name}_over_{minutes}": F.sum(name) for name in base_features
        }
        enriched_bars = with_trailing_aggregates(
            enriched_bars, minutes * TRADE_BAR_SECONDS, **trailing_sums
        )
        features += [sqrt(coalesce(name, lit(0.0)) / minutes) for name in trailing_sums]

    previous_minute = add_seconds("window_start", -TRADE_BAR_SECONDS).alias(
        "window_start"
    )
    labels = bars.select(
        "symbol", previous_minute, col("volatility_alert").alias("alerts_next")
    )
    return (
        enriched_bars.select(
            "symbol",
            "window_start",
            array_to_vector(array(*features)).alias("features"),
        )
        .join(labels, ["symbol", "window_start"], "left")
        .fillna({"alerts_next": False})
    )


def split_by_time(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the examples chronologically into training and test sets.

    The last minute is excluded from both, as its label is not known yet.
    """
    window_start = col("window_start")
    minutes = examples.select(window_start).distinct()
    ranked = sum_before(
        minutes, "rank", lit(1), order=[window_start], slices=utc_day(window_start)
    )
    num_training_minutes = minutes.agg(
        floor(count("*") * TRAINING_PERCENT / 100)
    ).scalar()
    test_minutes = ranked.filter(col("rank") >= num_training_minutes)
    bounds = test_minutes.agg(
        unix_micros(F.min(window_start)), unix_micros(F.max(window_start))
    ).first()
    test_start, test_end = (
        timestamp_micros(lit(micros).cast("long")) for micros in bounds
    )
    return examples.filter(window_start < test_start), examples.filter(
        (window_start >= test_start) & (window_start < test_end)
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression model. Light regularisation keeps it stable when alerts are rare."""
    labelled = examples.select(
        "features", col("alerts_next").cast("double").alias("label")
    )
    # One all-zero example per class acts as a weak prior, and lets the fit succeed when history is too short.
    zero_vector = array_to_vector(array_repeat(lit(0.0), _FEATURE_COUNT))
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, col("id").cast("double")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    estimator.fit(labelled.union(prior)).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's label and the alert ``probability`` predicted by the saved model.

    Rounding removes floating-point noise in the fit, which depends on task completion order.
    """
    probability = F.round(vector_to_array(col("probability"))[1], 6).alias(
        "probability"
    )
    scored = LogisticRegressionModel.load(model_path).transform(examples)
    return scored.select("symbol", "window_start", "alerts_next", probability)
