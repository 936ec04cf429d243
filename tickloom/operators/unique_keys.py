"""Detect the creates that violate a unique key constraint, across a whole change log at once.

A hold is an ownership interval: the range of the log during which a row would own a key (an email,
a symbol or a name). The hold started by a create is a claim, which is rejected if the key is in use
at that point. Other holds are not checked, but apply only if their owner's claim was accepted.

A claim on a key with no other holds is accepted immediately. Contested keys are resolved
independently: regular keys with one sorted scan, hot keys with pointer doubling. Renames create
dependencies between keys, because a rejected owner never holds the keys it is later renamed to.
These dependencies only run forward in time, so repeatedly resolving just those keys converges to
the result of a sequential replay.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from tickloom.operators.folds import fold_in_order
from tickloom.operators.ordered import quantile_slices, max_before, min_after
from tickloom.operators.sets import union_by_name
from tickloom.operators.skew import build_hot_key_predicate, lookup_join
from tickloom.session import materialize, materialize_as_table

BEFORE_LOG = -(2**63)
AFTER_LOG = 2**63 - 1

# A key is hot if it has more holds than one task can scan in a few seconds.
HOT_KEY_HOLDS = 300_000


def find_conflicting_claims(
    holds: DataFrame, hot_key_holds: int = HOT_KEY_HOLDS
) -> DataFrame:
    """Return the ``owner`` of every claim whose key is already in use.

    ``holds`` has ``owner``, ``key``, ``start``, ``until``, ``is_claim`` and, for claims,
    ``is_renamed``. Start values are distinct, except for holds that predate the log.
    """
    holds = materialize(_filter_contested_keys(holds))
    is_hot = build_hot_key_predicate(holds, ["key"], hot_key_holds)

    def resolve_claims(df: DataFrame) -> DataFrame:
        if is_hot is None:
            return materialize_as_table(_scan(df))
        return materialize_as_table(
            union_by_name(
                _scan(df.filter(~is_hot)), _resolve_claim_chains(df.filter(is_hot))
            )
        )

    # A hold is marked void if its owner's claim is currently rejected.
    outcomes = resolve_claims(holds.withColumn("void", lit(False)))
    conflicts = outcomes.filter("refused").select("key", "owner")
    while not (
        changed := outcomes.filter(col("is_renamed") & (col("refused") != col("void")))
    ).isEmpty():
        affected_keys = (
            holds.filter(~col("is_claim"))
            .join(changed, "owner", "left_semi")
            .select("key")
            .distinct()
        )
        affected_holds = holds.join(affected_keys, "key", "left_semi")
        rejected_owners = conflicts.select("owner", lit(True).alias("void"))
        outcomes = resolve_claims(
            affected_holds.join(rejected_owners, "owner", "left").fillna(
                {"void": False}
            )
        )
        unaffected_conflicts = conflicts.join(affected_keys, "key", "left_anti")
        conflicts = materialize_as_table(
            unaffected_conflicts.union(
                outcomes.filter("refused").select("key", "owner")
            )
        )
    return conflicts.select("owner")


def _filter_contested_keys(holds: DataFrame) -> DataFrame:
    """Return the holds of keys that have a claim and at least one other hold.

    Holds that predate the log are merged into one per key.
    """
    is_stored = col("start") == BEFORE_LOG
    keys = holds.groupBy("key").agg(
        F.max(when(is_stored, col("until"))).alias("until"),
        (bool_or("is_claim") & (count("*") > 1)).alias("contested"),
    )
    keys = materialize(keys.filter("contested"))
    stored = keys.dropna().select(
        "key", "until", lit(BEFORE_LOG).alias("start"), lit(False).alias("is_claim")
    )
    return union_by_name(
        holds.filter(~is_stored).join(keys, "key", "left_semi"), stored
    )


def _scan(holds: DataFrame) -> DataFrame:
    """Scan each key's holds in order and return the claims rejected in this or the previous iteration."""
    return fold_in_order(
        holds,
        _detect_key_conflicts,
        keys=["key"],
        values=["start", "until", "is_claim", "void", "owner", "is_renamed"],
        result="owner string, refused boolean, void boolean, is_renamed boolean",
    )


def _detect_key_conflicts(holds: Iterator[tuple]) -> Iterator[tuple]:
    held_until = BEFORE_LOG
    for start, until, is_claim, is_void, owner, is_renamed in holds:
        is_rejected = start < held_until if is_claim else is_void
        if not is_rejected:
            held_until = max(held_until, until)
        if is_claim and (is_rejected or is_void):
            yield owner, is_rejected, is_void, is_renamed


def _resolve_claim_chains(holds: DataFrame) -> DataFrame:
    """Return all claims with the same outcomes as ``_scan``, without scanning a whole key in one task.

    Among the claims that do not start inside an unchecked hold, the first is accepted, and each
    accepted claim points to the first one that starts after it ends. Every iteration doubles both
    the resolved part of that chain and the pointer distance, so the number of iterations is
    logarithmic in the chain length.
    """
    start = col("start")
    until = col("until")
    is_claim = col("is_claim")
    window_args = {
        "keys": ["key"],
        "order": [start],
        "slices": quantile_slices(holds, start),
    }
    coverage = max_before(
        holds, "held_until", when(~is_claim & ~col("void"), until), **window_args
    )
    candidates = coverage.filter(
        is_claim & (isnull("held_until") | (start > col("held_until")))
    )
    candidates = materialize(candidates.select("key", start, until))

    ends = candidates.filter(until < AFTER_LOG).select(
        "key", until.alias("start"), start.alias("ended")
    )
    timeline = min_after(
        union_by_name(candidates, ends),
        "next",
        when(isnull("ended"), start),
        **window_args,
    )
    pointers = timeline.select("key", col("ended").alias("start"), "next").dropna()
    accepted = candidates.groupBy("key").agg(F.min(start).alias("start"))
    while True:
        pointers = materialize_as_table(pointers)
        successors = accepted.join(pointers, ["key", "start"]).select("key", "next")
        if successors.isEmpty():
            break
        accepted = materialize_as_table(accepted.union(successors))
        two_hops = lookup_join(
            pointers,
            pointers.toDF("key", "next", "beyond"),
            ["key", "next"],
            spread_by=["start"],
        )
        pointers = two_hops.select("key", start, col("beyond").alias("next"))
    outcomes = holds.filter(is_claim).join(
        accepted.withColumn("refused", lit(False)), ["key", "start"], "left"
    )
    return outcomes.fillna({"refused": True})
