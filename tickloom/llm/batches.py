"""Helpers for running Python functions over Arrow batches in small chunks to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 * 2**20
_OUTPUT_BATCH_ROWS = 512


def batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of up to 2 MiB, or on a single larger value.

    The UDF is marked non-deterministic only to prevent the optimizer from evaluating it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_batch(batch))

    return arrow_udf(apply, return_type).asNondeterministic()


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, for multi-row operations such as writing a file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_batch(batch))
        results = iter(
            func(row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        )
        while output_rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    apply.__name__ = getattr(func, "func", func).__name__
    return df.mapInArrow(apply, schema)


def to_list_array(values: pa.Array | np.ndarray, sizes: Iterable[int]) -> pa.ListArray:
    """Group a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _split_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
