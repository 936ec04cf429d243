import random
import re
from collections import Counter, defaultdict
from itertools import compress

import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    random_text,
    sha256,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs
from tickloom.llm.repeats import (
    RepeatSearchConfig,
    find_maximal_repeats,
    remove_repeats,
)


def brute_force_remove_repeats(documents, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    window_counts = Counter(
        hash(data[start : start + min_length])
        for _, data in encoded
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in encoded:
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - min_length + 1):
            if window_counts[hash(data[start : start + min_length])] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        yield doc_id, tuple(
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(data, keep_mask))


def removal_results(rows):
    return as_multiset(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def generate_repetitive_documents(seed, n_documents):
    """Generate documents from a few shared passages, periodic runs and random noise."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé ", k=90)) for _ in range(4)] + [
        "a" * 70,
        "abc" * 25,
    ]

    def generate_segment():
        noise = "".join(rng.choices("xyz", k=rng.randrange(4)))
        return (
            rng.choice(passages)[
                rng.choice([0, 0, 7, 30]) : rng.choice([45, 62, 90, 90])
            ]
            + noise
        )

    return [
        (doc_id, "".join(generate_segment() for _ in range(rng.randrange(4))))
        for doc_id in range(n_documents)
    ]


def test_report_matches_brute_force(spark, corpus_dir, assert_scalable):
    documents = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_repeats(documents, 200):
        n_removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed_bytes,
                n_removed_bytes,
                len(spans),
                sha256(kept_bytes),
            )
        )
    report_df = jobs.repeated_passages(spark, corpus_dir)
    assert as_multiset(report_df) == as_multiset(expected)
    assert_scalable(report_df)


def test_groups_all_occurrences_of_each_maximal_repeat(spark):
    documents = generate_repetitive_documents(1, 16)
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in documents:
        data = text.encode()
        for start in range(len(data)):
            for end in range(start + 20, len(data) + 1):
                occurrences_by_substring[data[start:end]].append(
                    (
                        doc_id,
                        start,
                        data[:start][-1:] or doc_id,
                        data[end:][:1] or doc_id,
                    )
                )
    expected = [
        (
            len(substring),
            len(occurrences),
            frozenset(occurrence[:2] for occurrence in occurrences),
        )
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
    ]

    groups = defaultdict(set)
    for row in find_maximal_repeats(
        frame(spark, documents), RepeatSearchConfig(min_length=20, reach=1_000)
    ).collect():
        groups[row.group_id, row.length, row.n_occurrences].add(
            (row.doc_id, row.offset)
        )
    assert as_multiset(
        (*key[1:], frozenset(occurrences)) for key, occurrences in groups.items()
    ) == as_multiset(expected)
    assert max(count for _, count, _ in expected) > 2


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(30, 64, 2, 200, shard_places=12),
        RepeatSearchConfig(20, shard_places=1),
    ],
)
def test_removal_is_independent_of_task_size_limits(spark, search):
    documents = generate_repetitive_documents(2, 120)
    rows = remove_repeats(frame(spark, documents), search).collect()
    assert removal_results(rows) == as_multiset(
        brute_force_remove_repeats(documents, search.min_length)
    )


def test_handles_many_near_duplicates_and_periodic_runs(spark):
    original = random_text(0, 60)
    documents = [
        (n, f"{original[:n]}#{original[n:]}" if n % 3 else original) for n in range(300)
    ]
    documents += [(300 + n, f"{n}{'-' * (190 + n)} {'so on ' * n}") for n in range(150)]
    rows = remove_repeats(
        frame(spark, documents), RepeatSearchConfig(shard_places=50)
    ).collect()
    assert removal_results(rows) == as_multiset(
        brute_force_remove_repeats(documents, 200)
    )


def test_handles_edge_case_rows(spark):
    passage = random_text(1, 40)[:200]
    below_min_length = random_text(2, 40)[:199]
    duplicate_text = random_text(3, 40)
    documents = [
        (1, None),
        (2, ""),
        *[(3, duplicate_text), (4, "short")] * 2,
        (5, f"1{below_min_length}2"),
        (5, f"3{below_min_length}4é{passage}"),
        (None, f"ĩ{passage}."),
        (6, passage[:100]),
        (7, passage[100:]),
        (
            8,
            f"{random_text(4, 60_000)} {random_text(5, 9_000)} {random_text(4, 9_000)}",
        ),
        (9, "word " * 100_000),
        (10, "z" * 201),
        (11, "y" * 200),
    ]
    rows = remove_repeats(with_clashing_columns(frame(spark, documents))).collect()
    assert removal_results(rows) == as_multiset(
        brute_force_remove_repeats(documents, 200)
    )
    assert [row.kept_text for row in rows if row.doc_id is None] == ["\ufffd."]
    assert_extra_columns_preserved(rows)


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).collect() == []
