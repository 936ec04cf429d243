import re

import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    lower_ascii,
    random_text,
    sha256,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs, rows
from tickloom.llm.decontamination import measure_contamination, drop_contaminated
from tickloom.llm.positional_index import PositionalIndex

BENCHMARK_SCHEMA = "item_id long, text string"
QUERIES_SCHEMA = "query_id long, words array<string>"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(documents, benchmark_items):
    ngram_index = {}
    for item_id, text in benchmark_items:
        item_words = words(text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in documents:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(doc_words) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(doc_words), len(hit_positions), tuple(
            sorted(matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)


def test_report_matches_brute_force_scan(spark, corpus_dir, assert_scalable):
    documents = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    reference_rows = brute_force_contamination(
        documents, read_parquet_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(sorted(map(str, row[3])))), row[4])
        for row in reference_rows
    ]
    report_df = jobs.benchmark_contamination(spark, corpus_dir)
    assert as_multiset(report_df) == as_multiset(expected)
    assert any(row[-1] for row in expected)
    assert_scalable(report_df, jvm_only=True)


@pytest.mark.parametrize("broadcast_bytes", [rows.BROADCAST_BYTES, 0])
def test_edge_case_rows_with_and_without_broadcast(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(rows, "BROADCAST_BYTES", broadcast_bytes)
    passage = random_text(1, 30)
    short_passage = random_text(2, 13)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (3, "Él NIÑO"),
        (4, "la " * 20),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, short_passage), (7, "solo")]
    documents = [
        (1, None),
        (2, ""),
        (3, passage.upper().replace(" ", ",\n")),
        (3, "Él niÑo, él niño, solo"),
        *[(4, "la " * 15)] * 2,
        (5, " ".join(passage.split()[:12])),
        (6, " ".join([*passage.split()[:6], "other", *passage.split()[7:14]])),
        (None, f"{short_passage} {random_text(3, 247)}"),
        (None, f"{short_passage} {random_text(3, 248)}"),
        (8, f"{random_text(4, 150_000)} {passage}"),
    ]
    report = measure_contamination(
        with_clashing_columns(frame(spark, documents)),
        frame(spark, items, BENCHMARK_SCHEMA),
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in report
    ]
    assert as_multiset(actual) == as_multiset(
        brute_force_contamination(documents, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    passage = random_text(1, 20)
    documents_df = frame(
        spark,
        [
            (1, passage),
            (1, "clean"),
            (2, None),
            (3, "twice"),
            (3, "twice"),
            (None, passage),
        ],
    )
    clean_rows = drop_contaminated(
        with_clashing_columns(documents_df),
        frame(spark, [(1, passage)], BENCHMARK_SCHEMA),
    ).collect()
    assert as_multiset(clean_rows, "doc_id", "text") == as_multiset(
        [(1, "clean"), (2, None), (3, "twice"), (3, "twice")]
    )
    assert_extra_columns_preserved(clean_rows)


def test_empty_tables(spark):
    assert (
        measure_contamination(
            frame(spark, []), frame(spark, [(1, "a b")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    report_df = measure_contamination(
        frame(spark, [(1, "a b")]), frame(spark, [], BENCHMARK_SCHEMA)
    )
    assert as_multiset(report_df, "n_words", "n_hit", "contaminated") == as_multiset(
        [(2, 0, False)]
    )


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    documents = [(i, random_text(i, 60, vocabulary=7)) for i in range(12)]
    queries = [(i, words(random_text(100 + i, i % 5, vocabulary=8))) for i in range(15)]
    PositionalIndex.build(frame(spark, documents), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))

    expected_phrases, expected_proximity = [], []
    for query_id, query in queries:
        for doc_id, text in documents:
            doc_words = words(text)
            for start in (
                position for position, word in enumerate(doc_words) if word in query
            ):
                if doc_words[start : start + len(query)] == query:
                    expected_phrases.append(
                        (query_id, doc_id, start, start + len(query))
                    )
                ends = [
                    end
                    for end in range(start + 1, start + 6)
                    if set(query) <= set(doc_words[start:end])
                ]
                expected_proximity += [
                    (query_id, doc_id, start, end) for end in ends[:1]
                ]
    columns = ("query_id", "doc_id", "start", "end")
    assert as_multiset(
        index.phrase_matches(frame(spark, queries, QUERIES_SCHEMA)), *columns
    ) == as_multiset(expected_phrases)
    assert as_multiset(
        index.proximity_matches(frame(spark, queries, QUERIES_SCHEMA), width=5),
        *columns,
    ) == as_multiset(expected_proximity)
