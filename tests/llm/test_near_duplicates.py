import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs
from tickloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tickloom.llm.superminhash import compute_signatures


def brute_force_duplicate_groups(documents, size, threshold_percent):
    shingle_sets, inverted_index, groups = {}, defaultdict(list), {}
    for doc_id, text in sorted(documents):
        words = (text or "").encode().lower().split()
        shingles = shingle_sets[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        groups[doc_id] = {doc_id}
        for other_id, n_shared in Counter(
            candidate_id
            for shingle in shingles
            for candidate_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                merged_group = groups[doc_id] | groups[other_id]
                groups |= dict.fromkeys(merged_group, merged_group)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_report_matches_all_pairs_comparison(spark, corpus_dir, assert_scalable):
    expected = brute_force_duplicate_groups(
        read_parquet_rows(corpus_dir, "documents", "doc_id", "text"), 3, 85
    )
    report_df = jobs.near_duplicate_components(spark, corpus_dir)
    assert as_multiset(report_df) == as_multiset(expected)
    assert_scalable(report_df)


@pytest.mark.parametrize("tile_shingles", [10**6, 3_000])
def test_large_clusters_near_threshold_match_brute_force(spark, tile_shingles):
    original = random_text(0, 200)
    passage = random_text(1, 90)
    texts = [apply_random_edits(original, seed, seed % 9) for seed in range(150)]
    texts += [
        apply_random_edits(text, 1_000 + i, 2) for i, text in enumerate(texts[::4])
    ]
    texts += [
        f"{passage} {random_text(2_000 + i // 2, 25)} {random_text(3_000 + i, 8)}"
        for i in range(120)
    ]
    edit_chain = [random_text(2, 200)]
    for seed in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4_000 + seed, 3))
    documents = list(
        enumerate(random.Random(0).sample(texts + edit_chain, len(texts + edit_chain)))
    )
    groups_df = near_duplicate_groups(
        frame(spark, documents), SimilarityConfig(tile_shingles=tile_shingles)
    )
    actual = as_multiset(
        groups_df, "doc_id", "n_shingles", "component_id", "representative"
    )
    assert actual == as_multiset(brute_force_duplicate_groups(documents, 5, 80))


def test_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "Two Words",
        "two\twords",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 0, 5),
    ]
    texts += [
        random_text(2, 19),
        random_text(2, 22),
        random_text(3, 18),
        random_text(3, 21),
    ]
    documents = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        with_clashing_columns(frame(spark, documents)), SimilarityConfig(3, 85)
    )
    actual = as_multiset(
        groups_df, "doc_id", "n_shingles", "component_id", "representative"
    )
    assert actual == as_multiset(brute_force_duplicate_groups(documents, 3, 85))


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    documents = [
        (None, text),
        (7, text),
        *[(3, f"{text} more")] * 2,
        (7, "same id"),
        (8, None),
        (9, None),
    ]
    documents += [(None, other_text)] * 2 + [
        (doc_id, "a crowd of copies") for doc_id in range(100, 3_000)
    ]
    deduplicated_rows = drop_near_duplicates(
        with_clashing_columns(frame(spark, documents))
    ).collect()
    expected = [
        (3, f"{text} more"),
        (7, "same id"),
        (8, None),
        (9, None),
        (None, other_text),
        (100, "a crowd of copies"),
    ]
    assert as_multiset(deduplicated_rows, "doc_id", "text") == as_multiset(expected)
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_table(spark):
    assert drop_near_duplicates(frame(spark, [])).collect() == []


def test_early_termination_matches_minimum_of_element_signatures():
    elements = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    element_signatures = compute_signatures(
        [elements[i : i + 1] for i in range(len(elements))], 64
    )
    assert (np.sort(element_signatures >> 40) == np.arange(64)).all()
    for size, signature in zip(
        (2, 30, 900), compute_signatures([elements[:2], elements[:30], elements], 64)
    ):
        assert (signature == element_signatures[:size].min(axis=0)).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(2_000, 40), dtype=np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :30]), 128)
        == compute_signatures(list(unions[:, 10:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 128)
