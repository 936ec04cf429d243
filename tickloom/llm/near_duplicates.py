"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

No step materialises all pairs in a bucket, so duplicate groups can be arbitrarily large:

1. Identical texts collapse into one node. Nodes whose signatures match in a band share a bucket.
2. Each node is compared with its bucket's leader, the most central node. This resolves nearly every bucket.
3. A node outside its leader's component (an outsider) may still match another member. Outsiders are compared
   with all nodes in buckets led from that component, in bounded-size tiles that return spanning forests.

Every edge is verified against the full shingle sets. Only texts with a candidate match are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.batches import (
    batch_udf,
    to_list_array,
    map_partitions,
    sizes_to_offsets,
)
from tickloom.llm.expressions import index_range, text_or_empty
from tickloom.llm.rows import (
    BloomFilter,
    restore_columns,
    stashed_column_names,
    stash_columns,
    materialise,
)
from tickloom.llm.superminhash import (
    band_keys,
    shingle_hashes,
    shingles,
    compute_signatures,
)
from tickloom.models.components import connected_components
from tickloom.operators.skew import first_per_key, lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH tuning parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity between two shingle sets, as a percentage.
    percent: int = 80
    band_rows: int = 5
    # Maximum probability that a pair exactly at the threshold shares no bucket. Determines the number of bands.
    miss_chance: float = 1e-6
    # Approximate shingle count on each side of a tile. Bounds task memory without affecting results.
    tile_shingles: int = 500_000

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def is_reached(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts sizes as numbers, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to its connected component in the similarity graph.

    Returns ``doc_id``, ``node`` (the text's fingerprint), ``n_shingles``, ``component_id`` (the group's
    smallest id), ``group_size`` (its row count) and ``representative`` (whether this is the group's first document).

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows get the same
    result. Null ids sort last, and rows with the same id but different texts are separate documents, ordered by
    fingerprint. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id",
        _fingerprint().alias("node"),
        text_or_empty().cast("binary").alias("text"),
    )
    signature_udf = batch_udf(
        partial(_compute_lsh_buckets, similarity),
        "n_shingles long, buckets array<long>",
    )
    signatures = texts.select(
        "doc_id", "node", signature_udf(col("text")).alias("signature")
    )
    signatures = materialise(signatures.select("doc_id", "node", "signature.*"))

    candidates = materialise(_leader_candidates(signatures))
    texts = BloomFilter(candidates, "node").suspects(texts).select("node", "text")
    texts = materialise(texts.distinct())
    components = connected_components(_verify_candidates(candidates, texts, similarity))
    cross_component_edges = _find_cross_component_edges(
        candidates, components, texts, similarity
    )
    components = connected_components(components.union(cross_component_edges))

    rows = lookup_join(
        signatures.drop("buckets"), components, ["node"], ["doc_id"], "left"
    )
    group_key = struct(
        coalesce("root", "node").alias("root"),
        when(col("n_shingles") == 0, col("doc_id")),
    )
    rows = materialise(rows.withColumn("group", group_key))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "node")
    groups = rows.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    return lookup_join(rows, groups, ["group"], ["doc_id", "node"]).select(
        "doc_id",
        "node",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (sort_key == col("first")).alias("representative"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group found by ``near_duplicate_groups``, preserving all columns."""
    key = struct("doc_id", "node").alias("key")
    duplicates = near_duplicate_groups(documents, similarity).filter("group_size > 1")
    duplicate_keys = materialise(duplicates.select(key, "representative").distinct())
    rows = stash_columns(
        documents,
        key=struct(col("doc_id").alias("doc_id"), _fingerprint().alias("node")),
    )
    candidates, unique_rows = BloomFilter(duplicate_keys, "key").split(rows)
    content = struct(*stashed_column_names(documents)).cast("string")
    candidates = first_per_key(
        candidates.withColumn("tie_break", xxhash64(content)), ["key"], ["tie_break"]
    )
    deduplicated = candidates.join(
        duplicate_keys.filter("not representative"), "key", "left_anti"
    ).drop("tie_break")
    return restore_columns(deduplicated.unionByName(unique_rows), documents)


def _fingerprint() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _compute_lsh_buckets(
    similarity: SimilarityConfig, texts: pa.Array
) -> pa.StructArray:
    shingle_sets = [
        shingle_hashes(text, similarity.shingle_words) for text in texts.to_pylist()
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    keys = band_keys(
        compute_signatures(shingle_sets, similarity.bands * similarity.band_rows),
        similarity.band_rows,
    )
    buckets = to_list_array(keys[sizes > 0].ravel(), (sizes > 0) * similarity.bands)
    return pa.StructArray.from_arrays([sizes, buckets], ["n_shingles", "buckets"])


def _leader_candidates(signatures: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every shared bucket, flagging pairs from buckets of three or more.

    The leader is the member whose shared buckets have the largest total size: the one closest to the original text.
    """
    members = signatures.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    # Compare min and max hashes to find buckets with multiple distinct texts; this allows partial aggregation.
    node_hash = xxhash64("node")
    sizes = members.groupBy("bucket").agg(
        count("*").alias("rows"), (F.min(node_hash) < F.max(node_hash)).alias("mixed")
    )
    sizes = materialise(sizes.filter("mixed").drop("mixed"))
    members = BloomFilter(sizes, "bucket").suspects(members).distinct()
    members = lookup_join(materialise(members), sizes, ["bucket"], ["node"])
    members = materialise(
        members.withColumn("company", F.sum("rows").over(Window.partitionBy("node")))
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("leader"),
        (count("*") > 2).alias("crowded"),
    )
    pairs = lookup_join(members, leaders, ["bucket"], ["node"])
    return pairs.groupBy("leader", "node", "n_shingles").agg(
        F.max("crowded").alias("crowded")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = candidates.filter("leader != node").select("leader", "node")
    pairs = lookup_join(
        pairs, texts.toDF("leader", "leader_text"), ["leader"], ["node"]
    ).join(texts, "node")

    def verify_batch(text_pairs: pa.StructArray) -> pa.Array:
        are_similar = _make_jaccard_verifier(similarity)
        return pa.array(
            map(are_similar, *(field.to_pylist() for field in text_pairs.flatten())),
            pa.bool_(),
        )

    pairs = pairs.withColumn(
        "similar", batch_udf(verify_batch, "boolean")(struct("leader_text", "text"))
    )
    return pairs.filter("similar").select("leader", "node")


def _make_jaccard_verifier(
    similarity: SimilarityConfig,
) -> Callable[[bytes, bytes], bool]:
    get_shingles = lru_cache(maxsize=4)(
        partial(shingles, size=similarity.shingle_words)
    )

    def are_similar(left_text: bytes, right_text: bytes) -> bool:
        left = get_shingles(left_text)
        right = get_shingles(right_text)
        return similarity.is_reached(len(left & right), len(left), len(right))

    return are_similar


def _find_cross_component_edges(
    candidates: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between components, in buckets whose members are not all connected to the leader.

    Buckets whose leaders share a component form an ``area``, so a text is sent once per area rather than per band.
    """
    members = lookup_join(
        candidates.filter("crowded"),
        components.toDF("leader", "area"),
        ["leader"],
        ["node"],
        "left",
    )
    members = members.join(components, "node", "left").select(
        coalesce("area", "leader").alias("area"),
        coalesce("root", "node").alias("root"),
        "node",
        "n_shingles",
    )
    members = _with_block_counts(members.distinct(), similarity)
    oversized = members.filter("blocks > 1")
    if not oversized.isEmpty():
        prunable = _find_prunable_members(oversized, texts, similarity)
        members = _with_block_counts(
            members.join(prunable, ["area", "node"], "left_anti"), similarity
        )

    def assign_tiles(
        rows: DataFrame, tile_row: Column, tile_column: Column, is_probe: bool
    ) -> DataFrame:
        tile_key = ("area", tile_row.alias("row"), tile_column.alias("column"))
        return rows.select(*tile_key, lit(is_probe).alias("probes"), "root", "text")

    members = members.join(texts, "node")
    node_hash = xxhash64("node")
    outsiders = members.filter("root != area")
    tiled = assign_tiles(
        outsiders,
        pmod(node_hash, "outsider_blocks"),
        explode(index_range(col("blocks"))),
        True,
    ).union(
        assign_tiles(
            members,
            explode(index_range(col("outsider_blocks"))),
            pmod(node_hash, "blocks"),
            False,
        )
    )
    tiled = tiled.repartition("area", "row", "column").sortWithinPartitions(
        "area", "row", "column"
    )
    return map_partitions(
        tiled, partial(_tile_spanning_forests, similarity), "node binary, root binary"
    )


def _with_block_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep members of areas that contain outsiders, and add the block count for each axis of the area's tile grid."""
    members = materialise(members.select("area", "root", "node", "n_shingles"))
    outsider_shingles = when(col("root") != col("area"), col("n_shingles"))
    area_stats = members.groupBy("area").agg(
        F.min("n_shingles").alias("least_shingles"),
        ceil(F.sum("n_shingles") / similarity.tile_shingles)
        .cast("int")
        .alias("blocks"),
        ceil(F.sum(outsider_shingles) / similarity.tile_shingles)
        .cast("int")
        .alias("outsider_blocks"),
    )
    return materialise(
        lookup_join(
            members, area_stats.filter("outsider_blocks > 0"), ["area"], ["node"]
        )
    )


def _find_prunable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find members with too many unique shingles to match any other member of their area.

    This prunes, in linear time, the many documents that collide in a bucket only because they share a passage.
    """

    def hash_shingles(batch: pa.Array) -> pa.ListArray:
        shingle_sets = [
            shingle_hashes(text, similarity.shingle_words) for text in batch.to_pylist()
        ]
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            [len(hashes) for hashes in shingle_sets],
        )

    members = members.withColumn("member", xxhash64("area", "node"))
    shingled = members.join(texts, "node").withColumn(
        "shingles", batch_udf(hash_shingles, "array<long>")(col("text"))
    )
    occurrences = shingled.select(
        "area", "member", explode("shingles").alias("shingle")
    )
    occurrences = occurrences.groupBy(xxhash64("area", "shingle"))
    occurrences = occurrences.agg(
        count("*").alias("n"), F.min("member").alias("member")
    )
    unique_counts = (
        occurrences.filter("n = 1").groupBy("member").agg(count("*").alias("own"))
    )
    max_overlap = col("n_shingles") - col("own")
    can_match = similarity.is_reached(
        max_overlap, col("n_shingles"), greatest(max_overlap, "least_shingles")
    )
    return (
        members.join(unique_counts, "member").filter(~can_match).select("area", "node")
    )


def _tile_spanning_forests(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple[bytes, bytes]]:
    """Compute each outsider's overlap with all members of its tile, and yield verified edges that merge components."""
    are_similar = _make_jaccard_verifier(similarity)
    for _, tile in groupby(rows, key=lambda row: row[:3]):
        probe_flags, roots, texts = zip(*(row[3:] for row in tile))
        shingle_sets = [
            shingle_hashes(text, similarity.shingle_words) for text in texts
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        offsets = sizes_to_offsets(sizes)
        dictionary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        component_ids = pa.array(roots).dictionary_encode().indices.to_numpy().copy()
        for probe in np.flatnonzero(probe_flags):
            in_probe = np.zeros(len(dictionary), np.int32)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
            may_match = similarity.is_reached(
                np.add.reduceat(in_probe.take(codes), offsets[:-1]), sizes, sizes[probe]
            )
            for candidate in np.flatnonzero(
                may_match & (component_ids != component_ids[probe])
            ):
                if component_ids[candidate] != component_ids[probe] and are_similar(
                    texts[probe], texts[candidate]
                ):
                    component_ids[component_ids == component_ids[candidate]] = (
                        component_ids[probe]
                    )
                    yield roots[probe], roots[candidate]
