"""Merge a change log into members, signals or groups, as if the changes were applied sequentially.

An id is created at most once, so every row has a single lifetime: from its create, or from before
the log, to the first subsequent delete. Once the lifetimes are known, each change can be evaluated
independently, and the final table is computed with joins and last-value aggregates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    shiftright,
    struct,
    upper,
    when,
)

from tickloom.operators.ordered import min_after
from tickloom.operators.sets import union_by_name
from tickloom.operators.skew import first_per_key, lookup_join
from tickloom.operators.unique_keys import (
    AFTER_LOG,
    BEFORE_LOG,
    HOT_KEY_HOLDS,
    find_conflicting_claims,
)
from tickloom.session import materialize

APPLIED = "applied"
CONFLICT = "conflict"
NOT_FOUND = "not_found"
INVALID = "invalid"

OUTCOME_COLUMNS = ("change_seq", "entity", "verb", "outcome")

# Sequence numbers are distinct, so a slice of the log contains at most 2**20 changes.
_SLICE_BITS = 20


@dataclass(frozen=True)
class Entity:
    """Constraints and defaults for one registry table.

    A create must not duplicate the ``unique`` field of an existing row, compared after normalizing
    with ``fold``. A new row takes its ``required`` fields from the change, falls back to defaults
    for missing ``optional`` fields, and always uses the configured values for ``initial`` fields.
    """

    name: str
    table: str
    id_column: str
    unique: str
    fold: Callable[[Column | str], Column]
    required: tuple[str, ...]
    optional: Mapping[str, Any]
    initial: Mapping[str, Any] = field(default_factory=dict)
    stores_folded: bool = False
    patchable: tuple[str, ...] = ()
    list_verbs: tuple[str, ...] = ()

    @property
    def verbs(self) -> tuple[str, ...]:
        return (
            "create",
            "delete",
            *(["patch"] if self.patchable else []),
            *self.list_verbs,
        )


# The three registry tables, with the default thresholds and colours of new rows.
MEMBER = Entity(
    "member",
    table="members",
    id_column="member_id",
    unique="email",
    fold=lower,
    required=("name", "email"),
    optional={"tags": []},
)
SIGNAL = Entity(
    "signal",
    table="signals",
    id_column="signal_id",
    unique="symbol",
    fold=upper,
    required=("symbol", "name", "ticker"),
    optional={
        "enabled": True,
        "threshold_vol": 2.0,
        "threshold_spread": 3.0,
        "color": "#F97316",
    },
    stores_folded=True,
    patchable=("enabled", "threshold_vol", "threshold_spread", "color"),
)
GROUP = Entity(
    "group",
    table="member_groups",
    id_column="group_id",
    unique="name",
    fold=lower,
    required=("name",),
    optional={"color": "#ff6207"},
    initial={"signal_ids": [], "member_ids": []},
    patchable=("name", "color", "signal_ids", "member_ids"),
    list_verbs=("assign", "unassign", "subscribe", "unsubscribe"),
)
ENTITIES = (MEMBER, SIGNAL, GROUP)


def decide_changes(
    stored: DataFrame,
    changes: DataFrame,
    entity: Entity,
    hot_key_holds: int = HOT_KEY_HOLDS,
) -> DataFrame:
    """Return the entity's changes with an ``outcome`` column: applied, conflict, not_found or invalid."""
    changes = changes.filter(col("entity") == entity.name)
    lifetimes = materialize(_compute_lifetimes(stored, changes, entity))
    conflicts = find_conflicting_claims(
        _compute_ownership_intervals(lifetimes, changes, entity), hot_key_holds
    )
    conflicts = conflicts.select(
        col("owner").alias("target_id"), lit(True).alias("refused")
    )
    lifetimes = lifetimes.drop("key").join(conflicts, "target_id", "left")

    seq, verb = col("change_seq"), col("verb")
    target_exists = isnull("refused") & seq.between(col("born"), col("died"))
    outcome = (
        when(~verb.isin(*entity.verbs), INVALID)
        .when(verb.isin(list(entity.list_verbs)) & isnull("ref_id"), INVALID)
        .when((verb == "create") & ~seq.eqNullSafe(col("born")), INVALID)
        .when(target_exists, APPLIED)
        .when(verb == "create", CONFLICT)
        .otherwise(NOT_FOUND)
    )
    return _join_targets(changes, lifetimes, "left").select(
        *changes.columns, outcome.alias("outcome")
    )


def reject_unknown_entities(changes: DataFrame) -> DataFrame:
    """Return the changes whose entity is not a member, signal or group, marked as invalid."""
    unknown_changes = changes.filter(
        ~col("entity").isin([entity.name for entity in ENTITIES])
    )
    return unknown_changes.withColumn("outcome", lit(INVALID))


def applied(change_outcomes: DataFrame, *verbs: str) -> DataFrame:
    return change_outcomes.filter(
        (col("outcome") == APPLIED) & col("verb").isin(*verbs)
    )


def merge_rows(
    stored: DataFrame, change_outcomes: DataFrame, entity: Entity
) -> DataFrame:
    """Merge the applied creates, patches and deletes into the stored rows.

    New rows follow the stored ones in ``seq`` order, and ``created_by`` holds the sequence number
    of their create.
    """
    row_id = col("target_id").alias(entity.id_column)
    seq = col("change_seq")
    max_stored_seq = stored.agg(coalesce(F.max("seq"), lit(0))).scalar()
    min_change_seq = change_outcomes.agg(F.min(seq)).scalar()
    created = applied(change_outcomes, "create").select(
        row_id,
        (max_stored_seq + 1 + (seq - min_change_seq)).alias("seq"),
        *entity.required,
        *(
            coalesce(name, lit(value)).alias(name)
            for name, value in entity.optional.items()
        ),
        *(lit(value).alias(name) for name, value in entity.initial.items()),
        seq.alias("created_by"),
    )
    if entity.stores_folded:
        created = created.withColumn(entity.unique, entity.fold(entity.unique))
    deleted = applied(change_outcomes, "delete").select(row_id)
    merged_df = union_by_name(stored, created).join(
        deleted, entity.id_column, "left_anti"
    )
    if not entity.patchable:
        return merged_df

    latest_values = (
        max_by(name, when(isnotnull(name), seq)).alias(name)
        for name in entity.patchable
    )
    patches = (
        applied(change_outcomes, "patch")
        .groupBy(row_id)
        .agg(struct(*latest_values).alias("patch"))
    )
    return (
        merged_df.join(patches, entity.id_column, "left")
        .withColumns(
            {name: coalesce(f"patch.{name}", name) for name in entity.patchable}
        )
        .drop("patch")
    )


def _join_targets(
    changes: DataFrame, targets: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        changes, targets, ["target_id"], spread_by=["change_seq"], how=how
    )


def _compute_lifetimes(
    stored: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Return the lifetime (``born`` to ``died``) and initial ``key`` of each id that is stored or has a valid create."""
    seq = col("change_seq")
    key = entity.fold(entity.unique)
    deletes = changes.filter(col("verb") == "delete").select("target_id", seq)

    def with_lifetime_end(
        lifetime_starts: DataFrame, later_deletes: DataFrame
    ) -> DataFrame:
        first_deletes = later_deletes.groupBy("target_id").agg(F.min(seq).alias("died"))
        end_seq = coalesce("died", lit(AFTER_LOG))
        return lifetime_starts.join(first_deletes, "target_id", "left").withColumn(
            "died", end_seq
        )

    has_required_fields = forall(array(*entity.required), isnotnull)
    creates = changes.filter(col("verb") == "create").select(
        "target_id", seq, when(has_required_fields, key)
    )
    created = first_per_key(
        creates.toDF("target_id", "born", "key"), ["target_id"], ["born"]
    ).dropna()
    created = with_lifetime_end(
        created, _join_targets(deletes, created).filter(seq > col("born"))
    )
    existing = stored.select(entity.id_column, lit(BEFORE_LOG), key).toDF(
        "target_id", "born", "key"
    )
    return with_lifetime_end(existing, deletes).union(
        created.join(existing, "target_id", "left_anti")
    )


def _compute_ownership_intervals(
    lifetimes: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Return the intervals in which each row would own a key. Patching the key ends one and starts another."""
    start, seq = col("start"), col("change_seq")
    holds = lifetimes.withColumn("start", col("born"))
    if entity.unique in entity.patchable:
        renames = changes.filter((col("verb") == "patch") & isnotnull(entity.unique))
        renames = renames.select(
            "target_id", seq, entity.fold(entity.unique).alias("key")
        )
        renames = _join_targets(renames, lifetimes.drop("key")).filter(
            seq.between(col("born"), col("died"))
        )
        holds = holds.unionByName(renames.withColumnRenamed("change_seq", "start"))
        slices = shiftright(start, _SLICE_BITS)
        holds = materialize(
            min_after(
                holds,
                "next_start",
                start,
                keys=["target_id"],
                order=[start],
                slices=slices,
            )
        )
    else:
        holds = holds.withColumn("next_start", lit(None).cast("long"))
    return holds.select(
        col("target_id").alias("owner"),
        "key",
        "start",
        coalesce("next_start", "died").alias("until"),
        ((start == col("born")) & (start > BEFORE_LOG)).alias("is_claim"),
        isnotnull("next_start").alias("is_renamed"),
    )
