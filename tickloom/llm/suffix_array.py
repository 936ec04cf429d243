"""Per-task routines for repeat search: selecting anchors in a text and scanning one shard of the suffix array."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_hexdigest

from tickloom.llm.batches import sizes_to_offsets

# Sentinel for the preceding byte when a suffix has none, or when it differs among a group's suffixes.
LEFT_DIVERSE = -1

_PERIODIC_STRETCH = 128
_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Fragment(NamedTuple):
    """A run of ``n_suffixes`` consecutive suffixes that occurs ``copies`` times in the corpus."""

    text: bytes
    n_suffixes: int
    before: int
    copies: int


class Occurrence(NamedTuple):
    offset: int
    length: int
    n_occurrences: int
    group_id: str


class _SubstringHasher:
    """Computes the polynomial hash of any substring of a text in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse_powers = _get_power_tables(len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)


def _get_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    if bits not in _POWER_TABLES:
        powers, inverses = (
            np.cumprod(np.full(2**bits, pow(_HASH_BASE, sign, 2**64), np.uint64))
            for sign in (1, -1)
        )
        _POWER_TABLES[bits] = powers * np.uint64(_HASH_BASE), inverses
    return _POWER_TABLES[bits]


def split_by_anchor(text: bytes, min_length: int, anchor_length: int) -> np.ndarray:
    """Split the suffixes of at least ``min_length`` bytes into stretches: consecutive runs with the same anchor.

    A suffix's anchor is its minimizer: the smallest hash of any ``anchor_length``-byte n-gram in its first
    ``min_length`` bytes. Suffixes that share that prefix have the same anchor regardless of position. The five
    rows of the result hold each stretch's anchor, start, stop, number of anchor positions and content checksum.
    """
    hasher = _SubstringHasher(np.frombuffer(text, np.uint8))
    ngram_hashes = hasher.of(
        slice(0, len(text) - anchor_length + 1), slice(anchor_length, None)
    )
    anchors = ngram_hashes
    width = 1
    window_size = min_length - anchor_length + 1
    while step := min(width, window_size - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    # Only periodic text has long runs of one anchor. Splitting them at fixed intervals yields few distinct stretches.
    split_points = np.arange(window_size, len(anchors), _PERIODIC_STRETCH)
    is_boundary[
        split_points[anchors[split_points] == anchors[split_points - window_size]]
    ] = True
    bounds = np.flatnonzero(is_boundary)
    starts, stops = bounds[:-1], bounds[1:]
    recurrences = np.flatnonzero(
        (ngram_hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
    )
    n_positions = 1 + np.diff(recurrences.searchsorted(bounds))
    return np.array(
        [
            anchors[starts],
            starts,
            stops,
            n_positions,
            hasher.of(starts, stops + min_length - 1) >> 48,
        ]
    )


def find_fragment_repeats(
    fragments: Sequence[Fragment], min_length: int, nested: bool
) -> list[list[Occurrence]]:
    """Return, for each fragment, the occurrences of maximal repeats that start at one of its suffixes.

    ``fragments`` must include every fragment with the same anchors. Unless ``nested`` is true, occurrences
    contained in another occurrence in the same fragment are omitted.
    """
    matches_by_fragment: list[list[tuple[int, int, int]]] = [[] for _ in fragments]
    for bucket in _left_diverse_buckets(fragments, min_length):
        sorted_suffixes = sorted(
            (fragments[i].text[offset:], i, offset, prev_byte)
            for i, offset, prev_byte in bucket
        )
        suffixes, fragment_ids, offsets, prev_bytes = zip(*sorted_suffixes)
        lcp_array = [*map(_common_prefix_length, suffixes, suffixes[1:]), 0]
        leaves = zip(
            map(len, suffixes),
            lcp_array,
            prev_bytes,
            (fragments[i].copies for i in fragment_ids),
        )
        pending_ranks, next_rank = [], 0
        for length, first, last, count in left_diverse_intervals(leaves, min_length):
            pending_ranks += range(first if nested else next_rank, last + 1)
            next_rank = last + 1
            while pending_ranks and pending_ranks[-1] >= first:
                rank = pending_ranks.pop()
                matches_by_fragment[fragment_ids[rank]].append(
                    (offsets[rank], length, count)
                )
    return [
        _build_occurrences(fragment.text, sorted(matches), nested)
        for fragment, matches in zip(fragments, matches_by_fragment)
    ]


def left_diverse_intervals(
    leaves: Iterator[tuple], min_length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Traverse the LCP interval tree bottom-up with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004).

    Each leaf is a suffix in sorted order: its length, its longest common prefix (LCP) with the next, its
    preceding byte and its number of copies. An interval cannot be extended to the right; if its suffixes have
    different preceding bytes, it cannot be extended to the left either and is a maximal repeat. Yields each
    repeat's length, first and last rank and occurrence count, in post-order.
    """
    stack: list[tuple[int, int, int, int]] = []
    for last, (length, lcp, prev_byte, count) in enumerate(leaves):
        first = last
        while True:
            enclosing_lcp = stack[-1][0] if stack else -1
            if (
                prev_byte == LEFT_DIVERSE
                and count > 1
                and length >= min_length
                and length > max(enclosing_lcp, lcp)
            ):
                yield length, first, last, count
            if enclosing_lcp < lcp:
                break
            length, first, sibling_prev_byte, sibling_count = stack.pop()
            prev_byte = prev_byte if prev_byte == sibling_prev_byte else LEFT_DIVERSE
            count = count + sibling_count
        stack.append((lcp, first, prev_byte, count))


def _left_diverse_buckets(
    fragments: Sequence[Fragment], min_length: int
) -> Iterator[list[list[int]]]:
    """Bucket the suffixes by their first ``min_length`` bytes, skipping buckets with no maximal repeat."""
    truncated_texts = [
        fragment.text[: fragment.n_suffixes + min_length - 1] for fragment in fragments
    ]
    suffix_counts, first_prev_bytes, copies = np.array(
        [fragment[1:] for fragment in fragments]
    ).T
    data = np.frombuffer(b"".join(truncated_texts), np.uint8)
    fragment_ids = np.repeat(np.arange(len(fragments)), suffix_counts)
    fragment_starts = sizes_to_offsets(suffix_counts)[:-1]
    positions = np.arange(len(fragment_ids)) + fragment_ids * (min_length - 1)
    prev_bytes = data[positions - 1].astype(np.int16)
    prev_bytes[fragment_starts] = first_prev_bytes

    prefix_hashes = _SubstringHasher(data).of(positions, positions + min_length)
    order = np.argsort(prefix_hashes)
    prefix_hashes = prefix_hashes[order]
    fragment_ids = fragment_ids[order]
    prev_bytes = prev_bytes[order]
    bounds = np.flatnonzero(
        np.concatenate([[True], prefix_hashes[1:] != prefix_hashes[:-1], [True]])
    )
    min_prev = np.minimum.reduceat(prev_bytes, bounds[:-1])
    max_prev = np.maximum.reduceat(prev_bytes, bounds[:-1])
    has_maximal_repeat = (np.add.reduceat(copies[fragment_ids], bounds[:-1]) > 1) & (
        (min_prev < max_prev) | (min_prev == LEFT_DIVERSE)
    )
    for bucket in map(
        slice, bounds[:-1][has_maximal_repeat], bounds[1:][has_maximal_repeat]
    ):
        yield np.array(
            [
                fragment_ids[bucket],
                order[bucket] - fragment_starts[fragment_ids[bucket]],
                prev_bytes[bucket],
            ]
        ).T.tolist()


def _common_prefix_length(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _build_occurrences(
    text: bytes, matches: list[tuple[int, int, int]], nested: bool
) -> list[Occurrence]:
    occurrences, last_end = [], 0
    for offset, length, count in matches:
        if nested or offset + length > last_end:
            last_end = offset + length
            occurrences.append(
                Occurrence(
                    offset, length, count, xxh3_128_hexdigest(text[offset:last_end])
                )
            )
    return occurrences
