"""Test that bulk merges of members, signals and groups match a sequential replay of the change log."""

import os
import random

import pytest

from tests.brute_force import LIST_OPERATIONS, Registry, import_uploads
from tests.support import (
    append_table_file,
    assert_same_rows,
    collect_dicts,
    read_dicts,
    table,
    collect_sorted_tuples,
)
from tickloom.operators import group_lists, registry, unique_keys
from tickloom.operators.registry import ENTITIES, GROUP, MEMBER, SIGNAL
from tickloom.plans import registry as jobs
from tickloom.session import materialize

MERGE_JOBS = [
    (MEMBER, jobs.member_registry_merge),
    (SIGNAL, jobs.signal_registry_merge),
    (GROUP, jobs.group_registry_merge),
]


def replay_changes(data_dir: str, entity, verbs=None) -> Registry:
    changes = [
        change
        for change in read_dicts(data_dir, "registry_changes")
        if not verbs or change["verb"] in verbs
    ]
    return Registry(entity.name, read_dicts(data_dir, entity.table), changes)


def generate_conflicting_changes(
    entity: str, seed: int, size: int = 400
) -> tuple[list[dict], list[dict]]:
    """Generate synthetic rows and changes that conflict on a small set of keys, IDs and list entries."""
    rng = random.Random(seed)
    keys = ["ø", "Ø", "b", "c ", "c", "d"]
    entries = ["x", "y", "z", None]

    def choose_or_none(*values):
        return rng.choice([None, *values])

    def generate_fields(choose) -> dict:
        array_columns = ("tags", "signal_ids", "member_ids")
        return {
            **{name: choose(*keys) for name in ("name", "email", "symbol", "ticker")},
            **{
                name: choose(rng.choices(entries, k=rng.randrange(4)))
                for name in array_columns
            },
            **{
                "enabled": choose_or_none(False, True),
                "threshold_vol": choose_or_none(0.0, 5.0),
                "color": choose_or_none("", "red"),
            },
        }

    existing_rows = [
        {
            f"{entity}_id": f"id{seq}",
            "seq": seq,
            **generate_fields(lambda *values: rng.choice(values)),
        }
        for seq in range(4)
    ]
    verbs = ["create"] * 5 + [
        "delete",
        "delete",
        "patch",
        "patch",
        "Patch",
        *LIST_OPERATIONS,
    ]
    changes = [
        {
            "change_seq": step * 3 - 50,
            "entity": entity,
            "verb": rng.choice(
                verbs if step < size * 0.8 else ["patch", *LIST_OPERATIONS * 3]
            ),
            "target_id": f"id{max(0, min(step, int(size * 0.8)) // 4 - int(rng.expovariate(0.15)))}",
            "ref_id": rng.choice(entries),
            **generate_fields(choose_or_none),
        }
        for step in range(size)
    ]
    return existing_rows, changes


def assert_merge_equals_replay(
    spark, entity, existing_rows: list[dict], changes: list[dict], hot_key_holds: int
) -> None:
    expected = Registry(entity.name, existing_rows, changes)
    existing_df = table(spark, entity.table, existing_rows)
    changes_df = table(spark, "registry_changes", changes)
    outcomes_df = materialize(
        registry.decide_changes(existing_df, changes_df, entity, hot_key_holds)
    )
    assert (
        dict(collect_sorted_tuples(outcomes_df, "change_seq", "outcome"))
        == expected.outcomes
    )
    merged_df = (
        group_lists.merge_groups(existing_df, outcomes_df)
        if entity is GROUP
        else registry.merge_rows(existing_df, outcomes_df, entity)
    )
    ordered_df = merged_df.orderBy("seq").drop("seq")
    assert [tuple(row.values()) for row in collect_dicts(ordered_df)] == expected.table(
        ordered_df.columns
    )


@pytest.mark.parametrize(
    ("entity", "merge"), MERGE_JOBS, ids=["member", "signal", "group"]
)
def test_merge_equals_replay(spark, data_dir, tmp_path, entity, merge):
    expected = replay_changes(data_dir, entity)
    merged_df = merge(spark, data_dir, tmp_path)
    assert_same_rows(
        collect_sorted_tuples(merged_df), expected.table(merged_df.columns)
    )
    outcomes_df = spark.read.parquet(str(tmp_path / f"{entity.name}_change_outcomes"))
    assert (
        dict(collect_sorted_tuples(outcomes_df, "change_seq", "outcome"))
        == expected.outcomes
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
@pytest.mark.parametrize(
    "hot_key_holds", [3, 15, 999], ids=["hot", "mixed", "ordinary"]
)
def test_merge_with_conflicting_changes_equals_replay(spark, entity, hot_key_holds):
    assert_merge_equals_replay(
        spark,
        entity,
        *generate_conflicting_changes(entity.name, seed=hot_key_holds),
        hot_key_holds,
    )


def test_renames_of_rejected_group_do_not_reserve_names(spark):
    changes = []
    for step in range(6):
        common_fields = {"entity": "group", "target_id": f"g{step}"}
        changes.append(
            {
                **common_fields,
                "change_seq": 2 * step,
                "verb": "create",
                "name": f"name {step}",
            }
        )
        changes.append(
            {
                **common_fields,
                "change_seq": 2 * step + 1,
                "verb": "patch",
                "name": f"NAME {step + 1}",
            }
        )
    assert (
        list(Registry("group", [], changes).outcomes.values())[::2]
        == ["applied", "conflict"] * 3
    )
    assert_merge_equals_replay(spark, GROUP, [], changes, hot_key_holds=999)


def test_chained_renames_do_not_rescan_unrelated_keys(spark, monkeypatch):
    intervals = [
        (f"alone{i}", f"key{i}", 1_000 + i, 10**6, True, False) for i in range(500)
    ]
    intervals += [
        (f"rival{i}", "wanted", 2_000 + i, 10**6, True, False) for i in range(100)
    ]
    for step in range(30):
        intervals.append(
            (f"g{step}", f"name{step}", 2 * step, 2 * step + 1, True, True)
        )
        intervals.append(
            (f"g{step}", f"name{step + 1}", 2 * step + 1, 10**6, False, None)
        )
    scan_row_counts = []
    original_scan = unique_keys._scan
    monkeypatch.setattr(
        unique_keys,
        "_scan",
        lambda df: scan_row_counts.append(df.count()) or original_scan(df),
    )
    schema = "owner string, key string, start long, until long, is_claim boolean, is_renamed boolean"
    rejected_owners = {
        owner
        for (owner,) in collect_sorted_tuples(
            unique_keys.find_conflicting_claims(
                spark.createDataFrame(intervals, schema)
            )
        )
    }
    assert rejected_owners == {
        *(f"g{step}" for step in range(1, 30, 2)),
        *(f"rival{i}" for i in range(1, 100)),
    }
    assert scan_row_counts[0] == 100 + 2 * 29 and max(scan_row_counts[1:]) < 2 * 29


def test_merge_handles_repeated_release_and_reuse_of_hot_key(spark):
    steps = [("create", "owner"), ("create", "rival"), ("delete", "owner")]
    changes = [
        {
            "change_seq": 3 * cycle + step,
            "entity": "member",
            "verb": verb,
            "target_id": f"{name}{cycle}",
        }
        | {"name": name, "email": "shared@example.com"}
        for cycle in range(300)
        for step, (verb, name) in enumerate(steps)
    ]
    assert_merge_equals_replay(spark, MEMBER, [], changes[:-1], hot_key_holds=100)


def test_change_outcomes_equal_replay(spark, data_dir):
    expected = {
        change["change_seq"]: "invalid"
        for change in read_dicts(data_dir, "registry_changes")
    }
    for entity in ENTITIES:
        expected.update(replay_changes(data_dir, entity).outcomes)
    outcomes_df = jobs.registry_change_outcomes(spark, data_dir)
    assert_same_rows(
        collect_sorted_tuples(outcomes_df, "change_seq", "outcome"), expected.items()
    )


def test_member_moves_equal_replay(spark, data_dir):
    replayed = replay_changes(data_dir, GROUP, verbs=("assign", "unassign"))
    expected = [
        (group_id, position, member_id, replayed.assigned_by.get(member_id))
        for group_id, member_ids in replayed.table(["group_id", "member_ids"])
        for position, member_id in enumerate(member_ids, 1)
    ]
    assert_same_rows(
        collect_sorted_tuples(jobs.group_member_moves(spark, data_dir)), expected
    )


def test_subscription_changes_equal_replay(spark, data_dir):
    before = {
        group["group_id"]: set(group["signal_ids"])
        for group in read_dicts(data_dir, "member_groups")
    }
    after = replay_changes(data_dir, GROUP, verbs=("subscribe", "unsubscribe")).table(
        ["group_id", "signal_ids"]
    )
    expected = [
        (key, ids, len(set(ids) - before[key]), len(before[key] - set(ids)))
        for key, ids in after
    ]
    assert_same_rows(
        collect_sorted_tuples(jobs.group_subscription_changes(spark, data_dir)),
        expected,
    )
