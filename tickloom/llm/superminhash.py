"""Word shingles and their SuperMinHash signatures (Ertl, 2017), vectorised over a batch of texts."""

import numpy as np
from xxhash import xxh3_64_intdigest

from tickloom.llm.batches import mix64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FRACTION_BITS = 40


def shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``size`` words, with ASCII letters lower-cased.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields an empty set.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the sorted, deduplicated 64-bit hashes of the text's shingles."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(size, len(word_hashes))):
        hashes = hashes[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def compute_signatures(hash_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element generates its own permutation of the slots, and its candidate value for the j-th slot is j plus
    a random fraction. A single element is therefore the minimum in few slots, which gives a lower variance than
    plain MinHash. Permutations are generated incrementally, and a set terminates early once all its slots are
    filled, because later steps only produce larger values. A large set needs only one step.
    """
    elements = np.concatenate(hash_sets)
    set_ids = np.repeat(
        np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets]
    )
    seeds = mix64(np.arange(1, num_slots + 1, dtype=np.uint64))
    empty_sentinel = num_slots << _FRACTION_BITS
    signatures = np.full((len(hash_sets), num_slots), empty_sentinel)

    def draw_candidates(step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's swap index and candidate value for one step of its Fisher-Yates shuffle."""
        random_bits = mix64(elements ^ seeds[step])
        swap_offsets = (random_bits >> _FRACTION_BITS) * (num_slots - step) >> (
            64 - _FRACTION_BITS
        )
        fractions = random_bits & (2**_FRACTION_BITS - 1)
        return step + swap_offsets.astype(np.int64), (
            step << _FRACTION_BITS
        ) + fractions.astype(np.int64)

    def update_signatures(slots: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Keep the minimum value per slot, and return a mask of the elements whose sets still have empty slots."""
        np.minimum.at(signatures.ravel(), set_ids * num_slots + slots, candidates)
        return (signatures.max(axis=1) == empty_sentinel)[set_ids]

    swap_indices, candidates = draw_candidates(0)
    active = update_signatures(swap_indices, candidates)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), (active.sum(), 1)
    )
    rows = np.cumsum(active) - 1
    for step in range(1, num_slots):
        elements, set_ids, rows, swap_indices = (
            array[active] for array in (elements, set_ids, rows, swap_indices)
        )
        if not len(elements):
            break
        permutations[rows, swap_indices] = permutations[rows, step - 1]
        swap_indices, candidates = draw_candidates(step)
        active = update_signatures(permutations[rows, swap_indices], candidates)
    return signatures


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key per band of ``band_rows`` slots, salted so that bands do not share buckets."""
    salted = mix64(
        signatures.astype(np.uint64)
        ^ mix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    )
    return salted.reshape(len(signatures), -1, band_rows).sum(axis=2).view(np.int64)
