"""Apply membership and subscription edits to group lists, with the same result as a sequential replay.

Whether an entry is retained depends only on the latest changes that reference it, so the change log is
first reduced to those. The lists are exploded into entries, filtered with joins and aggregated again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.operators.registry import GROUP, applied, merge_rows
from tickloom.operators.skew import lookup_join
from tickloom.operators.unique_keys import BEFORE_LOG
from tickloom.session import materialize, run_concurrently

_ENTRY_KEY = ["group_id", "ref_id"]


def filter_list_edits(groups: DataFrame, changes: DataFrame, *verbs: str) -> DataFrame:
    """Return the changes that match ``verbs``, have a non-null ``ref_id`` and target one of the ``groups``."""
    edits = changes.filter((col("entity") == GROUP.name) & col("verb").isin(*verbs))
    edits = _to_edits(edits.dropna(subset="ref_id"))
    return lookup_join(
        edits, groups.select("group_id"), ["group_id"], spread_by=["change_seq"]
    )


def apply_membership_edits(
    groups: DataFrame, edits: DataFrame, snapshot_seq: Column | None = None
) -> DataFrame:
    """Apply all assigns and unassigns to the groups. An assign also removes the member's other entries.

    ``assigned_by`` is aligned with ``member_ids`` and holds the ``change_seq`` that added each entry.
    ``snapshot_seq`` is the log position that a group's input list reflects; it defaults to before all edits.
    """
    seq = col("change_seq")
    groups = groups.withColumn(
        "listed_at", coalesce(lit(snapshot_seq), lit(BEFORE_LOG))
    )
    assigns = edits.filter(col("verb") == "assign").groupBy("ref_id")
    latest_assigns = materialize(
        assigns.agg(
            F.max(seq).alias("added_by"), max_by("group_id", seq).alias("group_id")
        )
    )
    moves = latest_assigns.select("ref_id", col("added_by").alias("moved_at"))
    retained = lookup_join(
        _entries(groups, "member_ids"),
        moves,
        ["ref_id"],
        spread_by=["group_id", "position"],
        how="left",
    ).filter(_is_null_or_at_most("moved_at", col("listed_at")))
    appended = lookup_join(
        latest_assigns,
        groups.select("group_id", "listed_at"),
        ["group_id"],
        spread_by=["ref_id"],
    ).filter(col("added_by") > col("listed_at"))
    entries = (
        retained.unionByName(appended, allowMissingColumns=True)
        .join(_get_latest_removals(edits, "unassign"), _ENTRY_KEY, "left")
        .filter(_is_null_or_at_most("removed_at", coalesce("added_by", "listed_at")))
    )
    return _rebuild_lists(groups, entries, "member_ids").withColumnRenamed(
        "added_by", "assigned_by"
    )


def apply_subscription_edits(
    groups: DataFrame, edits: DataFrame, snapshot_seq: Column | None = None
) -> DataFrame:
    """Apply all subscribes and unsubscribes to the groups. An already subscribed signal keeps its position."""
    seq = col("change_seq")
    groups = groups.withColumn(
        "listed_at", coalesce(lit(snapshot_seq), lit(BEFORE_LOG))
    )
    removals = _get_latest_removals(edits, "unsubscribe")
    retained = _entries(groups, "signal_ids").join(removals, _ENTRY_KEY, "left")
    retained = retained.filter(_is_null_or_at_most("removed_at", col("listed_at")))
    subscribes = edits.filter(col("verb") == "subscribe")
    subscribes = lookup_join(
        subscribes,
        groups.select("group_id", "listed_at"),
        ["group_id"],
        spread_by=["change_seq"],
    )
    appended = (
        lookup_join(
            subscribes, removals, _ENTRY_KEY, spread_by=["change_seq"], how="left"
        )
        .filter(seq > greatest("listed_at", "removed_at"))
        .groupBy(*_ENTRY_KEY)
        .agg(F.min(seq).alias("added_by"))
        .join(retained, _ENTRY_KEY, "left_anti")
    )
    entries = retained.unionByName(appended, allowMissingColumns=True)
    return _rebuild_lists(groups, entries, "signal_ids").drop("added_by")


def merge_groups(groups: DataFrame, decisions: DataFrame) -> DataFrame:
    """Merge all applied changes into the group table. Patching a list overrides any earlier edits to it."""

    def latest_patch_seq(column: str) -> Column:
        return F.max(when(isnotnull(column), col("change_seq")))

    patches = applied(decisions, "patch").groupBy(col("target_id").alias("group_id"))
    latest_patches = patches.agg(
        latest_patch_seq("member_ids").alias("members_patched_at"),
        latest_patch_seq("signal_ids").alias("signals_patched_at"),
    )
    merged = materialize(
        merge_rows(groups, decisions, GROUP).join(latest_patches, "group_id", "left")
    )
    edits = _to_edits(applied(decisions, *GROUP.list_verbs))
    memberships, subscriptions = run_concurrently(
        groups.sparkSession,
        lambda: apply_membership_edits(merged, edits, col("members_patched_at")).select(
            "group_id", "member_ids"
        ),
        lambda: apply_subscription_edits(merged, edits, col("signals_patched_at")).drop(
            "member_ids"
        ),
    )
    return subscriptions.join(memberships, "group_id").select(*groups.columns)


def diff_subscriptions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each group's final ``signal_ids`` and the number of distinct ids ``added`` and ``removed``."""

    def count_only_in(left: str, right: str) -> Column:
        return size(array_compact(array_except(left, right))).cast("long")

    previous = before.select("group_id", col("signal_ids").alias("earlier_ids"))
    return after.join(previous, "group_id").select(
        "group_id",
        "signal_ids",
        count_only_in("signal_ids", "earlier_ids").alias("added"),
        count_only_in("earlier_ids", "signal_ids").alias("removed"),
    )


def _to_edits(changes: DataFrame) -> DataFrame:
    return changes.select(
        "change_seq", "verb", col("target_id").alias("group_id"), "ref_id"
    )


def _entries(groups: DataFrame, column: str) -> DataFrame:
    return groups.select(
        "group_id", "listed_at", posexplode(column).alias("position", "ref_id")
    )


def _get_latest_removals(edits: DataFrame, verb: str) -> DataFrame:
    return (
        edits.filter(col("verb") == verb)
        .groupBy(*_ENTRY_KEY)
        .agg(F.max("change_seq").alias("removed_at"))
    )


def _is_null_or_at_most(column: str, upper_bound: Column) -> Column:
    return isnull(column) | (col(column) <= upper_bound)


def _rebuild_lists(groups: DataFrame, entries: DataFrame, column: str) -> DataFrame:
    """Collect entries into one list per group: retained entries in their original order, then new ones in log order."""
    sorted_entries = sort_array(collect_list(struct("added_by", "position", "ref_id")))
    lists = entries.groupBy("group_id").agg(sorted_entries.alias("entries"))
    return (
        groups.join(lists, "group_id", "left")
        .withColumn(column, coalesce("entries.ref_id", array()))
        .withColumn("added_by", coalesce("entries.added_by", array()))
        .drop("entries", "listed_at")
    )
