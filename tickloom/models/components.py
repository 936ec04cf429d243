"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tickloom.operators.skew import lookup_join
from tickloom.session import materialize_as_table


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` in the two columns of ``edges`` to its ``root``, the smallest node in its component.

    Edges are repartitioned evenly, about ``edges_per_task`` per task, and each task runs union-find
    on its partition. If partitions assign different roots to a node, those roots are connected in a
    smaller graph, which is contracted in turn until no conflicts remain.
    """
    node_type = edges.dtypes[0][1]
    root_mappings = []
    while True:
        edges = materialize_as_table(edges.toDF("one", "other"))
        num_partitions = max(1, -(-edges.count() // edges_per_task))
        forests = edges.repartition(num_partitions).mapInArrow(
            _find_local_components, f"node {node_type}, local_root {node_type}"
        )
        forests = materialize_as_table(forests)
        if num_partitions == 1:
            break
        root_mappings.append(
            forests.groupBy("node").agg(F.min("local_root").alias("root"))
        )
        conflicts = forests.join(root_mappings[-1], "node").filter(
            col("local_root") != col("root")
        )
        edges = conflicts.select("local_root", "root").distinct()

    components = forests.toDF("node", "root")
    for mapping in reversed(root_mappings):
        relabelled = lookup_join(
            mapping, components.toDF("root", "final_root"), ["root"], ["node"], "left"
        )
        components = materialize_as_table(
            relabelled.select("node", coalesce("final_root", "root").alias("root"))
        )
    return components


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.Table.from_batches(batches).columns
        nodes = pc.unique(
            pa.chunked_array([chunk for column in endpoints for chunk in column.chunks])
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in endpoints)
        yield pa.record_batch(
            {"node": nodes, "local_root": nodes.take(union_find(len(nodes), src, dst))}
        )


def union_find(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, alternating vectorised unions with full path compression."""
    parents = np.arange(size)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents
