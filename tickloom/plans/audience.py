"""Jobs for the subscriber pages: group memberships and signal subscriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audience
from tickloom.sources.inputs import read_tables

SAVED_SEARCHES = ("BEL", "desk.test", "_", "%", "ø", "")


def member_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Search members by case-insensitive substring match on name or email."""
    return audience.search_members(*read_tables(spark, data_dir, "members"), texts)


def member_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a card for each member with their initials and group."""
    return audience.build_member_cards(
        *read_tables(spark, data_dir, "members", "member_groups")
    )


def unassigned_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who belong to no group and therefore receive no group alerts."""
    return audience.unassigned_members(
        *read_tables(spark, data_dir, "members", "member_groups")
    )


def group_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's existing members and member count."""
    return audience.group_roster(
        *read_tables(spark, data_dir, "member_groups", "members")
    )


def group_signal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (group, signal) pair with a subscription flag."""
    return audience.build_subscription_matrix(
        *read_tables(spark, data_dir, "member_groups", "signals")
    )


def registry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and paused signals, groups, members and subscriptions."""
    return audience.registry_counts(
        *read_tables(spark, data_dir, "signals", "member_groups", "members")
    )


def group_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit groups for dangling IDs, duplicate IDs and shared members left by deletes and patches."""
    return audience.audit_group_references(
        *read_tables(spark, data_dir, "member_groups", "members", "signals")
    )
