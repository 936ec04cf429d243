"""Ordered folds over sorted Arrow batches, for recurrences that built-in aggregates cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BATCH_ROWS = 10_000


def fold_in_order(
    df: DataFrame,
    fold: Callable[[Iterator[tuple]], Iterable[tuple]],
    *,
    keys: Sequence[str],
    values: Sequence[str],
    result: str,
) -> DataFrame:
    """Apply ``fold`` to each key's ``values``, sorted by the first value column.

    The yielded tuples become the ``result`` columns, after the keys. Spark handles sorting and
    spilling; Python holds one batch at a time rather than a whole group. Each key is still processed
    by a single task, so callers should pre-aggregate or split large groups.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result)])
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        output_rows = (
            key + result_row
            for key, group in groupby(input_rows, lambda row: row[:num_keys])
            for result_row in fold(row[num_keys:] for row in group)
        )
        while chunk := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    repartitioned = df.select(*keys, *values).repartition(*keys)
    return repartitioned.sortWithinPartitions(*keys, values[0]).mapInArrow(
        fold_partition, schema
    )
