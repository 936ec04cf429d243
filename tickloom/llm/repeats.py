"""Find and remove maximal repeats in a corpus using a sharded enhanced suffix array.

Suffixes that share a long prefix share an anchor, or minimizer (``suffix_array.split_by_anchor``), so the suffix
array can be partitioned by anchor. Counting the anchors shuffles only hashes and filters out those that occur
once. The rest are sharded by the first text that contains them, so a passage shared by two documents is
shuffled once, as a contiguous fragment. The shards are sorted and scanned in parallel.

For hot anchors, which have too many suffixes for one task, fragments are first deduplicated and counted.
If they differ, they are searched again with longer anchors. The longest anchor length equals the minimum
repeat length, at which point all fragments of an anchor are identical.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tickloom.llm.batches import batch_udf, to_list_array, map_partitions
from tickloom.llm.expressions import text_or_empty
from tickloom.llm.rows import (
    BloomFilter,
    bloom_left_join,
    restore_columns,
    row_key,
    stash_columns,
    bloom_inner_join,
    materialise,
)
from tickloom.llm.suffix_array import (
    LEFT_DIVERSE,
    Fragment,
    split_by_anchor,
    find_fragment_repeats,
)
from tickloom.operators.skew import lookup_join

_STRETCH_FIELDS = ("anchor", "start", "stop", "places", "checksum")
_FRAGMENT_FIELDS = "role int, start int, shard long, digest binary, text binary, n_suffixes int, before int"
_OCCURRENCES_TYPE = (
    "array<struct<offset: int, length: int, n_occurrences: long, group_id: string>>"
)
_SUFFIXES_PER_SCAN = 2**15


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and limits on the work per task.

    The limits never affect which bytes are reported as repeated. A repeat that crosses a limit is reported as
    several groups that overlap by ``min_length`` - 1 bytes.
    """

    min_length: int = 200
    # Number of suffixes per text chunk (``piece``).
    piece_suffixes: int = 2**15
    # Maximum number of fragments from different shards that a suffix comparison can span.
    reach: int = 4
    # Approximate maximum number of suffixes per shard.
    shard_suffixes: int = 2**19
    # An anchor with more positions than this is a hot key; comparisons stop at the boundaries of its stretches.
    shard_places: int = 4_096

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted({-(-self.min_length * tenths // 10) for tenths in (4, 9, 10)})


class _StretchRole(IntEnum):
    """How to process a stretch (a run of suffixes with the same anchor) whose anchor is repeated."""

    SHARDED = 0
    # Hot anchor with identical stretches, which are deduplicated before scanning.
    CROWDED = 1
    # Hot anchor with differing stretches, which are searched again with longer anchors.
    DEFERRED = 2


def find_maximal_repeats(
    documents: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    nested: bool = True,
) -> DataFrame:
    """Find all occurrences of maximal repeats in the UTF-8 bytes of ``documents`` (``doc_id``, ``text``).

    A maximal repeat has at least ``min_length`` bytes, occurs at least twice, and cannot be extended in either
    direction without losing an occurrence. Occurrences may overlap, but never span documents. Returns ``group_id``
    (a hash of the bytes), ``length``, ``n_occurrences``, ``row_key``, ``doc_id`` and the byte ``offset``.

    Periodic text produces quadratically many occurrences. With ``nested=False``, most occurrences contained in
    another are omitted; the output covers the same bytes and grows linearly with the corpus.
    Null text is treated as empty. Duplicate rows count as repeats. Other columns are ignored.
    """
    chunks = _split_into_chunks(documents, search)
    chunk_occurrences = _occurrences(chunks, search, search.anchor_lengths, nested)
    occurrences = (
        chunks.select("piece")
        .join(chunk_occurrences, "piece")
        .select("piece.*", inline("found"))
    )
    offset = (col("base") + col("offset")).alias("offset")
    return occurrences.select(
        "group_id", "length", "n_occurrences", "row_key", "row_key.doc_id", offset
    )


def remove_repeats(
    documents: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every occurrence, including the first, of the repeats reported by ``find_maximal_repeats``.

    Adds ``removed_spans`` (merged byte ranges, as ``start`` and exclusive ``end``), ``kept_bytes`` and
    ``kept_text``, where a partially removed character becomes U+FFFD. Nothing is removed from null or short text.
    Duplicate rows have their entire text removed if it has at least ``min_length`` bytes.
    """

    def to_span(occurrence: Column) -> Column:
        start = col("piece.base") + occurrence["offset"]
        return struct(start.alias("start"), (start + occurrence["length"]).alias("end"))

    chunk_occurrences = _occurrences(
        _split_into_chunks(documents, search),
        search,
        search.anchor_lengths,
        nested=False,
    )
    spans = chunk_occurrences.select(
        "piece.row_key", transform("found", to_span).alias("spans")
    )
    spans = spans.groupBy("row_key").agg(flatten(collect_list("spans")).alias("spans"))
    rows = stash_columns(
        documents, row_key=row_key(), text=text_or_empty().cast("binary")
    )
    rows = bloom_left_join(rows, materialise(spans))
    remove_spans_udf = batch_udf(
        _remove_spans, "removed array<struct<start: int, end: int>>, kept binary"
    )
    rows = rows.withColumn(
        "cut",
        remove_spans_udf(
            struct(when(isnotnull("spans"), col("text")).alias("text"), "spans")
        ),
    )
    kept_bytes = coalesce("cut.kept", "text")
    kept_text = make_valid_utf8(kept_bytes.cast("string"))
    return restore_columns(
        rows,
        documents,
        removed_spans=col("cut.removed"),
        kept_bytes=kept_bytes,
        kept_text=kept_text,
    )


def _split_into_chunks(documents: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Split texts into overlapping chunks, assigning each suffix of at least ``min_length`` bytes to exactly one."""
    texts = documents.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    last_start = length("text") - search.min_length
    chunk_offsets = when(
        last_start >= 0, sequence(lit(0), last_start, lit(search.piece_suffixes))
    )
    text = substring(
        "text", col("base") + 1, search.piece_suffixes + search.min_length - 1
    )
    chunks = texts.withColumn("base", explode(chunk_offsets))
    return chunks.select(
        struct("row_key", "base").alias("piece"),
        text.alias("text"),
        expr("1L as copies"),
    )


def _occurrences(
    pieces: DataFrame,
    search: RepeatSearchConfig,
    anchor_lengths: list[int],
    nested: bool,
) -> DataFrame:
    """Return the repeat occurrences (``found``) for each chunk (``piece``) that has any."""
    fragments = materialise(_build_fragments(pieces, search, anchor_lengths[0]))
    content_cols = ("shard", "digest", "text", "n_suffixes", "before")

    def deduplicate_fragments(role: _StretchRole) -> DataFrame:
        return (
            fragments.filter(col("role") == int(role))
            .groupBy(*content_cols)
            .agg(F.sum("copies").alias("copies"))
        )

    shards = fragments.filter(col("role") == int(_StretchRole.SHARDED)).select(
        *content_cols, "copies"
    )
    shards = (
        shards.union(deduplicate_fragments(_StretchRole.CROWDED))
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    scan_partition = partial(_scan_shards, search.min_length, nested)
    occurrences = map_partitions(
        shards, scan_partition, f"digest binary, found {_OCCURRENCES_TYPE}"
    )
    if not fragments.filter(col("role") == int(_StretchRole.DEFERRED)).isEmpty():
        deferred = materialise(
            deduplicate_fragments(_StretchRole.DEFERRED).selectExpr(
                "digest as piece", "text", "copies"
            )
        )
        occurrences = occurrences.union(
            _occurrences(deferred, search, anchor_lengths[1:], nested)
        )

    matched_fragments = lookup_join(
        fragments.select("digest", "piece", "start"),
        occurrences,
        ["digest"],
        ["piece", "start"],
    )
    shifted_occurrences = transform(
        "found", lambda x: x.withField("offset", x["offset"] + col("start"))
    )
    return matched_fragments.groupBy("piece").agg(
        flatten(collect_set(shifted_occurrences)).alias("found")
    )


def _build_fragments(
    pieces: DataFrame, search: RepeatSearchConfig, anchor_length: int
) -> DataFrame:
    """Extract the runs of suffixes in ``pieces`` whose anchors are repeated, each with its shard and text."""

    def compute_stretches(texts: pa.Array) -> pa.ListArray:
        stretch_arrays = [
            split_by_anchor(text, search.min_length, anchor_length)
            for text in texts.to_pylist()
        ]
        stretches = pa.StructArray.from_arrays(
            list(np.hstack(stretch_arrays)), _STRETCH_FIELDS
        )
        return to_list_array(stretches, [array.shape[1] for array in stretch_arrays])

    stretches_udf = batch_udf(
        compute_stretches,
        f"array<struct<{', '.join(f'{name} long' for name in _STRETCH_FIELDS)}>>",
    )
    stretches = pieces.select(
        "piece", "copies", stretches_udf(col("text")).alias("stretches")
    )
    stretches = materialise(stretches.select("piece", "copies", inline("stretches")))

    anchors = materialise(
        _find_repeated_anchors(
            stretches, search, may_defer=anchor_length < search.min_length
        )
    )
    repeated = bloom_inner_join(stretches, anchors, "anchor", ["piece", "start"])
    flat_stretches = flatten(
        sort_array(collect_set(F.array("start", "stop", "role", "shard")))
    )
    repeated = materialise(
        repeated.groupBy("piece").agg(flat_stretches.alias("stretches"))
    )

    fragments_udf = batch_udf(
        partial(_extract_fragments, search, anchor_length),
        f"array<struct<{_FRAGMENT_FIELDS}>>",
    )
    pieces = BloomFilter(repeated, "piece").suspects(pieces).join(repeated, "piece")
    fragments = pieces.select(
        "piece", "copies", fragments_udf(struct("text", "stretches")).alias("fragments")
    )
    return fragments.select("piece", "copies", inline("fragments"))


def _find_repeated_anchors(
    stretches: DataFrame, search: RepeatSearchConfig, may_defer: bool
) -> DataFrame:
    """Assign a ``role`` and ``shard`` to each anchor that occurs more than once."""
    n_positions = col("places")
    first_start = col("first").bitwiseAND(2**32 - 1)
    anchors = stretches.groupBy("anchor").agg(
        F.sum(n_positions).alias("places"),
        F.sum(n_positions * col("copies")).alias("occurrences"),
        (F.min("checksum") < F.max("checksum")).alias("varied"),
        F.min(shiftleft(xxhash64("piece"), 32) + col("start")).alias("first"),
    )
    fits_in_shard = n_positions <= search.shard_places
    role = when(fits_in_shard, int(_StretchRole.SHARDED)).when(
        col("varied") & lit(may_defer), int(_StretchRole.DEFERRED)
    )
    # Shard by offset range within the first chunk. More frequent anchors use narrower ranges to bound shard size.
    offset_bucket = floor(
        first_start
        * when(fits_in_shard, n_positions).otherwise(0)
        / search.shard_suffixes
    )
    shard = (col("first") - first_start + offset_bucket).alias("shard")
    return anchors.filter("occurrences > 1").select(
        "anchor", role.otherwise(int(_StretchRole.CROWDED)).alias("role"), shard
    )


def _extract_fragments(
    search: RepeatSearchConfig, anchor_length: int, pieces: pa.StructArray
) -> pa.ListArray:
    texts, stretch_lists = pieces.flatten()
    fragment_lists = []
    for text, stretches in zip(texts.to_pylist(), stretch_lists):
        fragments = []
        for group in _group_stretches(
            stretches.values.to_numpy().reshape(-1, 4).tolist(), search.reach
        ):
            for start, stop, role, shard in group:
                prev_byte = text[start - 1] if start > group[0][0] else LEFT_DIVERSE
                fragment_text = text[start : group[-1][1] + search.min_length - 1]
                digest = xxh3_128_digest(
                    b"%d %d %d " % (anchor_length, stop - start, prev_byte)
                    + fragment_text
                )
                fragments.append(
                    (role, start, shard, digest, fragment_text, stop - start, prev_byte)
                )
        fragment_lists.append(fragments)
    types = (
        pa.int32(),
        pa.int32(),
        pa.int64(),
        pa.binary(),
        pa.binary(),
        pa.int32(),
        pa.int32(),
    )
    names = (field.split()[0] for field in _FRAGMENT_FIELDS.split(","))
    return pa.array(fragment_lists, pa.list_(pa.struct(zip(names, types))))


def _group_stretches(
    stretches: list[list[int]], max_group_size: int
) -> Iterator[list[list[int]]]:
    """Merge adjacent stretches in the same shard, and group those whose suffixes are compared up to the same end."""
    group = stretches[:1]
    for start, stop, role, shard in stretches[1:]:
        _, last_stop, last_role, last_shard = group[-1]
        can_extend = start == last_stop and role == last_role != _StretchRole.DEFERRED
        if can_extend and shard == last_shard:
            group[-1][1] = stop
        elif (
            can_extend and role == _StretchRole.SHARDED and len(group) < max_group_size
        ):
            group.append([start, stop, role, shard])
        else:
            yield group
            group = [[start, stop, role, shard]]
    yield group


def _scan_shards(
    min_length: int, nested: bool, rows: Iterator[tuple]
) -> Iterator[tuple[bytes, list]]:
    """Scan complete shards, batching small ones together, and yield the occurrences in each distinct fragment."""

    def scan_batch(fragment_counts: Counter) -> Iterator[tuple[bytes, list]]:
        fragments = [
            Fragment(*fragment[1:], count)
            for fragment, count in fragment_counts.items()
        ]
        results = (
            find_fragment_repeats(fragments, min_length, nested) if fragments else []
        )
        return (
            (fragment[0], occurrences)
            for fragment, occurrences in zip(fragment_counts, results)
            if occurrences
        )

    fragment_counts, suffix_count = Counter(), 0
    for _, shard_rows in groupby(rows, key=lambda row: row[0]):
        for _, digest, text, n_suffixes, prev_byte, count in shard_rows:
            fragment_counts[digest, text, n_suffixes, prev_byte] += count
            suffix_count += n_suffixes
        if suffix_count >= _SUFFIXES_PER_SCAN:
            yield from scan_batch(fragment_counts)
            fragment_counts, suffix_count = Counter(), 0
    yield from scan_batch(fragment_counts)


def _remove_spans(rows: pa.StructArray) -> pa.StructArray:
    results = []
    for text, spans in zip(*(field.to_pylist() for field in rows.flatten())):
        bounds = [0]
        for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        kept_bytes = spans and b"".join(
            text[start:end] for start, end in zip(bounds[::2], [*bounds[1::2], None])
        )
        results.append((list(zip(bounds[1::2], bounds[2::2])), kept_bytes))
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(
        results, pa.struct([("removed", pa.list_(span_type)), ("kept", pa.binary())])
    )
