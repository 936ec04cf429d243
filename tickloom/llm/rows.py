"""Helpers for passing input columns through an operator and joining sparse results back to the input rows.

Text is by far the largest part of a corpus. Operators therefore work on narrow tables of hashes, and
only the rows that may match those tables are shuffled with their text.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from tickloom.operators.skew import lookup_join
from tickloom.session import configured, materialize_as_table

BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 64

_SIEVE_SLOTS = 2**18
_SIEVE_BIT_SHIFTS = (40, 46, 52)


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a table in the shared directory, releasing its shuffle files once it is written."""
    with configured(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_as_table(rows)


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return struct(
        col(id_column).alias(id_column), xxhash64(content_column).alias("content_hash")
    )


def stash_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add the working columns, and give the original columns internal names to avoid collisions."""
    return rows.select("*", *working_columns.values()).toDF(
        *stashed_column_names(rows), *working_columns
    )


def restore_columns(
    processed_df: DataFrame,
    original_df: DataFrame,
    *added_columns: str,
    **computed_columns: Column,
) -> DataFrame:
    """Restore the stashed columns and append the result columns, replacing any original of the same name."""
    results = {name: col(name) for name in added_columns} | computed_columns
    columns = [
        results.pop(name.lower(), col(stashed_name)).alias(name)
        for name, stashed_name in zip(
            original_df.columns, stashed_column_names(original_df)
        )
    ]
    return processed_df.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def stashed_column_names(rows: DataFrame) -> list[str]:
    return [f"_input_{position}" for position in range(len(rows.columns))]


class BloomFilter:
    """A blocked Bloom filter over the key columns of a table, stored as a DataFrame.

    It has at most 2**18 rows of two longs regardless of the number of keys, so it is always safe to broadcast.
    Beyond a few million keys, the false positive rate rises and more rows reach the downstream exact join.
    """

    def __init__(self, keys: DataFrame, *columns: str):
        key_hash = xxhash64(*columns)
        bits = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _SIEVE_BIT_SHIFTS
        )
        self._slot = key_hash.bitwiseAND(_SIEVE_SLOTS - 1)
        self._mask = reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", expr("1L"), bit) for bit in bits),
        )
        self._slots = keys.groupBy(self._slot.alias("_slot")).agg(
            bit_or(self._mask).alias("_bits")
        )

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return self.split(rows)[0]

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches and rows whose key is definitely not in the table."""
        probed = rows.join(broadcast(self._slots), self._slot == col("_slot"), "left")
        might_match = coalesce("_bits", lit(0)).bitwiseAND(self._mask) == self._mask
        return probed.filter(might_match).drop("_slot", "_bits"), probed.filter(
            ~might_match
        ).drop("_slot", "_bits")


def bloom_left_join(
    rows: DataFrame, table: DataFrame, key: str = "row_key"
) -> DataFrame:
    """Left join with a materialised table, using a Bloom filter to avoid shuffling rows that cannot match."""
    candidates, unmatched = BloomFilter(table, key).split(rows)
    return candidates.join(table, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def adaptive_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with ``table``: broadcast it if its estimated size is small, otherwise use a salted join."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), on, how)
    return (
        bloom_inner_join(rows, table, on, spread_by)
        if how == "inner"
        else lookup_join(rows, table, [on], spread_by, how)
    )


def bloom_inner_join(
    rows: DataFrame, table: DataFrame, on: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join with a materialised table of any size, prefiltering with a Bloom filter and salting hot keys."""
    return lookup_join(BloomFilter(table, on).suspects(rows), table, [on], spread_by)
