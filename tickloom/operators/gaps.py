"""Find missing ids in sequences that should be consecutive.

Ids are packed into 64-bit bitmaps before the shuffle, which shrinks it by that factor and removes
duplicates. A gap lies either inside a bitmap, or between its first id and the last id before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_or,
    call_function,
    col,
    inline,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    try_add,
    try_subtract,
)

from tickloom.operators.ordered import max_before

_WORD_BITS = 6

# Bitmaps are scanned in slices of 2**18, which bounds the rows that one task sorts.
_SLICE_BITS = 18


def find_id_gaps(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return each range of missing ids between two present ids, per key, as ``first_missing`` and ``last_missing``."""
    bitmaps = df.groupBy(*keys, shiftright(id_column, _WORD_BITS).alias("word")).agg(
        bit_or(_bit_mask(col(id_column))).alias("bits")
    )
    bits = col("bits")
    base_id = shiftleft("word", _WORD_BITS)
    max_id = base_id + (length(F.bin(bits)) - 1)
    slices = shiftright("word", _SLICE_BITS)
    bitmaps = max_before(
        bitmaps, "previous", max_id, keys=keys, order=["word"], slices=slices
    )

    present_ids = F.filter(
        sequence(base_id, max_id),
        lambda candidate: bits.bitwiseAND(_bit_mask(candidate)) != 0,
    )
    adjacent_ids = arrays_zip(
        array_prepend("ids", col("previous")).alias("below"), "ids"
    )
    first_missing = try_add("below", lit(1))
    last_missing = try_subtract("ids", lit(1))
    return (
        bitmaps.filter((bits != -1) | (col("previous") + 1 < base_id))
        .withColumn("ids", present_ids)
        .select(*keys, inline(adjacent_ids))
        .filter(first_missing <= last_missing)
        .select(
            *keys,
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing")
        )
    )


def _bit_mask(position: Column) -> Column:
    bit_index = position.bitwiseAND(2**_WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
