"""Alert rules over flagged bars: evaluations, state transitions, episodes and threshold tuning.

A rule is evaluated at epoch-aligned ticks. It is breached if a flagged bar started within the
lookback window. A breached rule is Pending until the breach has lasted for the hold time, then Firing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    window,
)

from tickloom.functions.numbers import exceeds_with_tolerance
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    micros_between,
    utc_day,
)
from tickloom.operators.bars import (
    SPREAD,
    SPREAD_BAR_SECONDS,
    TRADE_BAR_SECONDS,
    VOLATILITY,
    WINDOW_TIME,
)
from tickloom.operators.baselines import TIE_TOLERANCE, with_trailing_aggregates
from tickloom.operators.ordered import sum_before, explode_time_grid
from tickloom.session import materialize
from tickloom.settings import Alerting, Thresholds

NORMAL = "Normal"
PENDING = "Pending"
FIRING = "Firing"
ERROR = "Error"


def join_alert_rules(bars: DataFrame, alerting: Alerting) -> DataFrame:
    """Return one row per risk bar and rule that monitors its kind, adding the rule's ``alert_name``."""
    if SPREAD_BAR_SECONDS % alerting.tick_seconds:
        raise ValueError(
            f"Bars must start on ticks, so tick_seconds must divide {SPREAD_BAR_SECONDS}"
        )
    alert_names = (
        when(col("kind") == rule.watches, rule.name) for rule in alerting.rules
    )
    return bars.withColumn("alert_name", explode(array(*alert_names))).dropna(
        subset="alert_name"
    )


def evaluate_rules(bars: DataFrame, alerting: Alerting = Alerting()) -> DataFrame:
    """Count the flagged bars in each rule's lookback window at every tick, including ticks without data."""
    step = alerting.tick_seconds
    lookback = alerting.lookback_seconds
    flagged_counts = join_alert_rules(bars, alerting).groupBy(
        "alert_name", "window_start"
    )
    flagged_counts = materialize(
        flagged_counts.agg(count_if("flagged").alias("flagged_bars"))
    )
    time_ranges = flagged_counts.groupBy("alert_name").agg(
        F.min("window_start").alias("first"), F.max("window_start").alias("last")
    )
    ticks = explode_time_grid(
        time_ranges, "tick", col("first"), add_seconds("last", lookback), step
    )
    affected_ticks = array(
        *(add_seconds("window_start", age) for age in range(0, lookback, step))
    )
    return (
        flagged_counts.select(
            "alert_name", explode(affected_ticks).alias("tick"), "flagged_bars"
        )
        .union(ticks.select("alert_name", "tick", lit(0)))
        .groupBy("alert_name", "tick")
        .agg(F.sum("flagged_bars").alias("flagged_bars"))
        .withColumn("breached", col("flagged_bars") > 0)
    )


def compute_tick_states(
    bars: DataFrame, alerting: Alerting = Alerting(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute each rule's ``state`` and ``previous_state`` at the ticks that these bars can affect.

    A state depends only on the last few ticks, so no full history scan is needed: a sliding
    window collects the ages, in ticks, of the flagged bars' start times. This works in both batch
    and streaming, where ``decided_at`` is the event time at which a tick's bars are complete.
    """
    step = alerting.tick_seconds
    lookback = alerting.lookback_seconds // step
    hold = alerting.hold_seconds // step
    window_ticks = lookback + hold + 1
    event_time = col(WINDOW_TIME) if bars.isStreaming else add_seconds("window_end", -1)
    sliding_window = window(
        event_time, f"{window_ticks * step} seconds", f"{step} seconds"
    )
    group_keys = ["alert_name", *by, "window_seconds"]

    tick = add_seconds("window.end", -col("window_seconds"))
    age = (micros_between("window_start", tick) / (step * MICROS_PER_SECOND)).cast(
        "int"
    )
    windowed = (
        join_alert_rules(bars, alerting)
        .select(sliding_window, *group_keys, "window_start", "flagged")
        .groupBy("window", *group_keys)
        .agg(collect_set(when(col("flagged"), age)).alias("ages"))
        .withColumn(
            "breaches",
            flatten(
                transform("ages", lambda start: sequence(start - lookback + 1, start))
            ),
        )
    )

    def get_state(ticks_ago: int) -> Column:
        unbreached_ticks = array_except(
            sequence(lit(ticks_ago), lit(ticks_ago + hold)), "breaches"
        )
        is_breached = array_contains("breaches", ticks_ago)
        return (
            when(size(unbreached_ticks) == 0, FIRING)
            .when(is_breached, PENDING)
            .otherwise(NORMAL)
        )

    return windowed.select(
        "alert_name",
        *by,
        tick.alias("tick"),
        get_state(1).alias("previous_state"),
        get_state(0).alias("state"),
        col("window.end").alias("decided_at"),
    )


def get_state_transitions(
    bars: DataFrame, alerting: Alerting = Alerting(), by: Sequence[str] = ()
) -> DataFrame:
    """Return the state transitions per rule, or per rule and symbol with ``by=["symbol"]``."""
    states = compute_tick_states(bars.filter("flagged"), alerting, by)
    return states.filter(col("state") != col("previous_state")).drop("decided_at")


def add_alert_states(
    evaluations: DataFrame,
    alerting: Alerting = Alerting(),
    failures: DataFrame | None = None,
) -> DataFrame:
    """Add ``state`` and ``previous_state`` to evaluations that have one row per rule and tick.

    ``failures`` lists the ``alert_name``, ``tick`` and ``error_text`` of failed evaluations. A failed
    tick is in Error regardless of its count, and the hold timer resets after it.
    """
    is_failed = lit(False)
    if failures is not None:
        errors = failures.groupBy("alert_name", "tick").agg(
            struct(F.min("error_text").alias("text")).alias("error")
        )
        evaluations = evaluations.join(errors, ["alert_name", "tick"], "left")
        evaluations = evaluations.withColumn("error_text", col("error.text"))
        is_failed = isnotnull("error")
    is_breached = (col("flagged_bars") > 0) & ~is_failed
    window_args = {"key": "alert_name", "time": "tick"}
    hold_elapsed = col("held_ticks") == alerting.hold_seconds // alerting.tick_seconds
    state = (
        when(is_failed, ERROR)
        .when(~is_breached, NORMAL)
        .when(hold_elapsed, FIRING)
        .otherwise(PENDING)
    )
    states = with_trailing_aggregates(
        evaluations,
        alerting.hold_seconds,
        **window_args,
        held_ticks=count_if(is_breached),
    )
    states = states.withColumn("state", state).drop("held_ticks", "error")
    states = with_trailing_aggregates(
        states, alerting.tick_seconds, **window_args, previous_state=F.max("state")
    )
    return states.fillna({"previous_state": NORMAL})


def get_transitions_with_failures(
    evaluations: DataFrame, failures: DataFrame, alerting: Alerting = Alerting()
) -> DataFrame:
    """Return each rule's transitions between Normal, Pending, Firing and Error, with any error text."""
    transitions = add_alert_states(evaluations, alerting, failures).filter(
        col("state") != col("previous_state")
    )
    return transitions.select(
        "alert_name", "tick", "previous_state", "state", "error_text"
    )


def signal_alerts(
    bars: DataFrame, signals: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Select and flag the risk bars that exceed each enabled signal's threshold, which defaults to the global one."""
    volatility_threshold = coalesce("threshold_vol", lit(thresholds.volatility))
    spread_threshold = coalesce("threshold_spread", lit(thresholds.spread_multiplier))
    threshold = when(col("kind") == VOLATILITY, volatility_threshold).otherwise(
        spread_threshold
    )
    return (
        bars.join(signals.filter("enabled"), "symbol")
        .withColumn("alert_limit", threshold * col("threshold_unit"))
        .filter(
            exceeds_with_tolerance(col("measure"), col("alert_limit"), TIE_TOLERANCE)
        )
        .select("signal_id", *bars.columns, "alert_limit")
        .withColumn("flagged", lit(True))
    )


def stress_minutes(bars: DataFrame) -> DataFrame:
    """Return the minutes in which a symbol has both a volatility alert and a spread warning.

    Aggregating both kinds of bar together needs far less state than a stream-stream join.
    """
    time_col = WINDOW_TIME if bars.isStreaming else "window_start"
    return (
        bars.filter("flagged")
        .groupBy(window(time_col, f"{TRADE_BAR_SECONDS} seconds"), "symbol")
        .agg(
            F.max(when(col("kind") == VOLATILITY, col("measure"))).alias(
                "price_stddev"
            ),
            count_if(col("kind") == SPREAD).alias("spread_warnings"),
            F.max("max_spread").alias("max_spread"),
        )
        .filter(isnotnull("price_stddev") & (col("spread_warnings") > 0))
        .withColumn("window_start", col("window.start"))
        .select(
            "symbol", "window_start", "price_stddev", "spread_warnings", "max_spread"
        )
    )


def find_anomaly_episodes(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive flagged bars per kind and symbol, with their length and peak."""
    # Gaps and islands: the start minus one bar length per earlier flagged bar is constant within a run.
    window_args = {
        "keys": ["kind", "symbol"],
        "order": ["window_start"],
        "slices": utc_day("window_start"),
    }
    return (
        sum_before(
            materialize(bars.filter("flagged")), "earlier", lit(1), **window_args
        )
        .withColumn(
            "run", add_seconds("window_start", -col("earlier") * col("window_seconds"))
        )
        .groupBy("kind", "symbol", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            count("*").alias("bars"),
            F.max("measure").alias("peak"),
        )
        .drop("run")
    )


def backtest_thresholds(
    bars: DataFrame, candidates: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Count the bars that each candidate threshold would have flagged, per kind and symbol."""
    candidate_arrays = (
        when(col("kind") == kind, lit([float(value) for value in values]))
        for kind, values in candidates.items()
    )
    limit = col("threshold") * col("threshold_unit")
    is_flagged = exceeds_with_tolerance(col("measure"), limit, TIE_TOLERANCE)
    return (
        bars.withColumn("threshold", explode(coalesce(*candidate_arrays)))
        .groupBy("kind", "symbol", "threshold")
        .agg(count("*").alias("bars"), count_if(is_flagged).alias("flagged_bars"))
    )
