"""Jobs that apply changes to members, signals and groups. Input tables are never modified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit, posexplode

from tickloom.operators import group_lists, registry
from tickloom.operators.registry import (
    ENTITIES,
    GROUP,
    MEMBER,
    OUTCOME_COLUMNS,
    SIGNAL,
    Entity,
)
from tickloom.operators.sets import union_by_name
from tickloom.session import run_concurrently
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources import schemas
from tickloom.sources.csv_files import read_csv_records
from tickloom.sources.inputs import read_table
from tickloom.sources.json_collections import (
    load_collection,
    load_signals,
    save_collection,
)
from tickloom.sources.store import Store


def member_registry_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts and deletes into the member table, enforcing case-insensitive email uniqueness."""
    store = Store.at(spark, out_dir)
    members, outcomes = _write_change_outcomes(store, data_dir, MEMBER)
    return store.save(
        MEMBER.table, registry.merge_rows(members, outcomes, MEMBER)
    ).drop("seq")


def signal_registry_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, partial updates and deletes into the signal table, enforcing one signal per symbol."""
    store = Store.at(spark, out_dir)
    signals, outcomes = _write_change_outcomes(store, data_dir, SIGNAL)
    return store.save(
        SIGNAL.table, registry.merge_rows(signals, outcomes, SIGNAL)
    ).drop("seq", "created_by")


def group_registry_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all group changes: inserts, partial updates, deletes, and membership and subscription edits."""
    store = Store.at(spark, out_dir)
    groups, outcomes = _write_change_outcomes(store, data_dir, GROUP)
    return store.save(GROUP.table, group_lists.merge_groups(groups, outcomes)).drop(
        "seq"
    )


def registry_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's outcome as if run sequentially: applied, conflict, not found or invalid."""
    changes = read_table(spark, data_dir, "registry_changes")
    outcome_actions = (
        partial(
            registry.decide_changes,
            read_table(spark, data_dir, entity.table),
            changes,
            entity,
        )
        for entity in ENTITIES
    )
    return union_by_name(
        *run_concurrently(spark, *outcome_actions),
        registry.reject_unknown_entities(changes),
    ).select(*OUTCOME_COLUMNS)


def group_member_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only membership edits, keeping membership exclusive, and return one row per group member."""
    groups, edits = _read_groups_and_edits(spark, data_dir, "assign", "unassign")
    updated_groups = Store.at(spark, out_dir).save(
        GROUP.table, group_lists.apply_membership_edits(groups, edits)
    )
    memberships = updated_groups.select(
        "group_id", posexplode(arrays_zip("member_ids", "assigned_by"))
    )
    member_id = col("col.member_ids").alias("member_id")
    return memberships.select(
        "group_id", (col("pos") + 1).alias("place"), member_id, "col.assigned_by"
    )


def group_subscription_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only subscription edits, and count the subscriptions added and removed per group."""
    groups, edits = _read_groups_and_edits(spark, data_dir, "subscribe", "unsubscribe")
    updated_groups = Store.at(spark, out_dir).save(
        GROUP.table, group_lists.apply_subscription_edits(groups, edits)
    )
    return group_lists.diff_subscriptions(groups, updated_groups)


def registry_json_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save members, signals and groups as JSON collections, then reload and return their records."""
    store = Store.at(spark, out_dir)
    paths = {
        entity.table: store.path(f"collections/{entity.table}") for entity in ENTITIES
    }
    save_actions = (
        partial(save_collection, read_table(spark, data_dir, name), paths[name])
        for name in paths
    )
    run_concurrently(spark, *save_actions)

    members = load_collection(spark, paths[MEMBER.table], schemas.MEMBERS)
    groups = load_collection(spark, paths[GROUP.table], schemas.MEMBER_GROUPS)
    starter_signals = settings.subscribers.starter_signals
    signals = load_signals(
        spark, paths[SIGNAL.table], starter_signals, settings.thresholds
    )

    def select_output_columns(
        df: DataFrame, entity: Entity, **column_mapping: str
    ) -> DataFrame:
        column_mapping = {
            "record_id": entity.id_column,
            "seq": "seq",
            "name": "name",
            **column_mapping,
        }
        aliased_columns = (
            col(source).alias(target) for target, source in column_mapping.items()
        )
        return df.select(lit(entity.name).alias("entity"), *aliased_columns)

    return union_by_name(
        select_output_columns(members, MEMBER, detail="email", entries="tags"),
        select_output_columns(groups, GROUP, detail="color", entries="member_ids"),
        select_output_columns(signals, SIGNAL, detail="symbol", enabled="enabled"),
    )


def _write_change_outcomes(
    store: Store, data_dir: str, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Save the entity's changes with their outcomes, and return its existing table and the saved changes."""
    existing_df = read_table(store.spark, data_dir, entity.table)
    outcomes = registry.decide_changes(
        existing_df, read_table(store.spark, data_dir, "registry_changes"), entity
    )
    return existing_df, store.save(f"{entity.name}_change_outcomes", outcomes)


def _read_groups_and_edits(
    spark: SparkSession, data_dir: str, *verbs: str
) -> tuple[DataFrame, DataFrame]:
    groups = read_table(spark, data_dir, GROUP.table)
    return groups, group_lists.filter_list_edits(
        groups, read_table(spark, data_dir, "registry_changes"), *verbs
    )
