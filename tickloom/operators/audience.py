"""Views of group memberships and signal subscriptions.

Groups reference their members and signals by id. Deletes do not cascade and patches are not validated,
so the lists may contain null, duplicate and unknown ids, and a member may belong to several groups.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.text import initials
from tickloom.operators.bars import SPREAD, VOLATILITY
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize, materialize_as_table, get_parallelism

# Target number of (signal, member) pairs for each task to deduplicate.
_PAIRS_PER_TASK = 250_000


def memberships(groups: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode the groups' member lists into one row per non-null entry."""
    exploded = groups.select(
        "group_id", *columns, explode("member_ids").alias("member_id")
    )
    return exploded.dropna(subset="member_id")


def search_members(members: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return the members whose name or email contains each search term as a case-insensitive literal substring."""

    def match_term(term: str) -> Column:
        lower_term = lower(lit(term))
        return when(
            contains("lower_name", lower_term) | contains("lower_email", lower_term),
            term,
        )

    matches = explode(array(*map(match_term, dict.fromkeys(search_terms)))).alias(
        "search_text"
    )
    return (
        members.withColumns(
            {"lower_name": lower("name"), "lower_email": lower("email")}
        )
        .select(matches, "member_id", "name", "email")
        .dropna(subset="search_text")
    )


def build_member_cards(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each member's initials and the first group, by ``seq``, that they belong to."""
    first_group = F.min(
        struct("seq", "group_id", col("name").alias("group_name"))
    ).alias("first")
    group_by_member = (
        memberships(groups, "seq", "name").groupBy("member_id").agg(first_group)
    )
    return members.join(group_by_member, "member_id", "left").select(
        "member_id",
        "name",
        initials("name").alias("initials"),
        "first.group_id",
        "first.group_name",
    )


def unassigned_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    assigned = memberships(groups).select("member_id").distinct()
    return members.join(assigned, "member_id", "left_anti").select(
        "member_id", "name", "email"
    )


def group_roster(groups: DataFrame, members: DataFrame) -> DataFrame:
    """List each group's existing members in ``seq`` order. Roster size is bounded by the group's ``member_ids``."""
    group_members = memberships(
        groups.withColumn("member_ids", array_distinct("member_ids"))
    )
    rosters = (
        lookup_join(group_members, members, ["member_id"], spread_by=["group_id"])
        .groupBy("group_id")
        .agg(
            sort_array(collect_list(struct("seq", "member_id", "email"))).alias(
                "roster"
            )
        )
    )
    emails = coalesce("roster.email", array())
    return groups.join(rosters, "group_id", "left").select(
        "group_id",
        "name",
        size(emails).cast("long").alias("member_count"),
        emails.alias("emails"),
        size("signal_ids").cast("long").alias("signal_count"),
    )


def build_subscription_matrix(groups: DataFrame, signals: DataFrame) -> DataFrame:
    """Return every (group, signal) pair with a ``subscribed`` flag. The cross join is intentional."""
    is_subscribed = array_contains("signal_ids", col("signal_id")).eqNullSafe(True)
    is_paused = ~col("enabled").eqNullSafe(True)
    repartitioned = groups.select("group_id", "signal_ids").repartition(
        get_parallelism(groups.sparkSession), "group_id"
    )
    return repartitioned.crossJoin(signals).select(
        "group_id",
        "signal_id",
        "symbol",
        is_subscribed.alias("subscribed"),
        is_paused.alias("paused"),
    )


def registry_counts(
    signals: DataFrame, groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the summary counts for the subscriber pages as a single row."""
    is_active = col("active")
    subscriptions = col("subscriptions")
    return (
        signals.select(col("enabled").eqNullSafe(True).alias("active"))
        .unionByName(
            groups.select(size("signal_ids").alias("subscriptions")),
            allowMissingColumns=True,
        )
        .unionByName(
            members.select(lit(True).alias("is_member")), allowMissingColumns=True
        )
        .agg(
            count_if(is_active).alias("active_signals"),
            count_if(~is_active).alias("paused_signals"),
            count(subscriptions).alias("group_count"),
            count("is_member").alias("member_count"),
            coalesce(F.sum(subscriptions), lit(0)).alias("subscriptions"),
            count_if(subscriptions == 0).alias("groups_without_signals"),
        )
    )


def audit_group_references(
    groups: DataFrame, members: DataFrame, signals: DataFrame
) -> DataFrame:
    """Find ids in the groups' lists that are unknown, duplicated or, for members, shared between groups."""
    member_issues = _find_invalid_references(groups, "member", members, exclusive=True)
    return member_issues.union(
        _find_invalid_references(groups, "signal", signals, exclusive=False)
    )


def route_alerts(
    bars: DataFrame, signals: DataFrame, groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one digest row per member and flagged symbol that they subscribe to through any group.

    The bars are aggregated to one row per symbol first, so the fan-out does not grow with history.
    """
    flagged_bars = bars.filter("flagged")
    digests = flagged_bars.groupBy("symbol").agg(
        count_if(col("kind") == VOLATILITY).alias("volatility_alerts"),
        count_if(col("kind") == SPREAD).alias("spread_warnings"),
        F.max("window_start").alias("last_alert"),
    )
    by_signal = materialize_as_table(
        digests.join(signals.filter("enabled").select("signal_id", "symbol"), "symbol")
    )
    routed = lookup_join(
        get_subscribers(by_signal, groups, members),
        by_signal,
        ["signal_id"],
        spread_by=["member_id"],
    )
    return routed.select(
        "member_id", "symbol", "email", *digests.columns[1:]
    ).distinct()


def get_subscribers(
    signals: DataFrame, groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``signal_id``, ``member_id``, ``name`` and ``email`` for these signals' subscribers across all groups.

    Spark estimates an exploded array's size from its source file. Without hints, it broadcasts the arrays and builds
    all pairs in the one task holding the few signals. So force sort-merge joins and size partitions by pair count.
    """
    subscribed = groups.select(
        "group_id", explode(array_distinct("signal_ids")).alias("signal_id")
    ).hint("merge")
    subscribed = lookup_join(
        subscribed,
        signals.select("signal_id").distinct(),
        ["signal_id"],
        spread_by=["group_id"],
    )
    subscribers = lookup_join(
        memberships(groups).hint("merge"),
        subscribed,
        ["group_id"],
        spread_by=["member_id"],
    )
    (max_pairs,) = groups.agg(
        F.sum(array_size("member_ids").cast("long") * array_size("signal_ids"))
    ).first()
    num_partitions = max(
        get_parallelism(groups.sparkSession), ceil((max_pairs or 0) / _PAIRS_PER_TASK)
    )
    pairs = (
        subscribers.select("signal_id", "member_id")
        .repartition(num_partitions, "member_id")
        .distinct()
    )
    return materialize(
        pairs.join(
            members.select("member_id", "name", "email").hint("merge"), "member_id"
        )
    )


def _find_invalid_references(
    groups: DataFrame, entity: str, entity_df: DataFrame, exclusive: bool
) -> DataFrame:
    references = groups.select(
        "group_id", posexplode(f"{entity}_ids").alias("position", "ref_id")
    ).dropna()
    invalid_ids = (
        references.unionByName(
            entity_df.select(col(f"{entity}_id").alias("ref_id")),
            allowMissingColumns=True,
        )
        .groupBy("ref_id")
        .agg(
            bool_and(isnotnull("group_id")).alias("unknown"),
            (lit(exclusive) & (F.min("group_id") != F.max("group_id"))).alias("shared"),
        )
        .filter(col("unknown") | col("shared"))
    )
    checks = {
        "unknown": col("unknown"),
        "shared": col("shared"),
        "repeated": col("occurrences") > 1,
    }
    labels = array(
        *(
            when(condition, f"{problem}_{entity}")
            for problem, condition in checks.items()
        )
    )
    return (
        lookup_join(
            references,
            invalid_ids,
            ["ref_id"],
            spread_by=["group_id", "position"],
            how="left",
        )
        .groupBy("group_id", "ref_id", "unknown", "shared")
        .agg(count("*").alias("occurrences"))
        .select("group_id", explode(labels).alias("problem"), "ref_id", "occurrences")
        .dropna(subset="problem")
    )
