import re
from collections import Counter

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs
from tickloom.llm.quality_rules import STATISTICS, QualityRules, apply_quality_rules

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
BASE_COLUMNS = ("doc_id", *STATISTICS, "base_failed")


def expected_base_statistics(doc_id, text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_report_matches_reference_statistics(spark, corpus_dir, assert_scalable):
    report_df = jobs.quality_verdicts(spark, corpus_dir)
    rows = report_df.collect()
    documents = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    assert as_multiset(rows, *BASE_COLUMNS) == as_multiset(
        expected_base_statistics(*document) for document in documents
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in rows)
    assert any(row.n_removed_lines for row in rows)
    assert_scalable(report_df, jvm_only=True)


def test_handles_edge_case_rows(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a",
        "a a a",
        "a a a a",
        "x\r\nx\r\nx\n\n\n#é😀\xa0b\x0bc",
        "twice",
        "twice",
    ]
    texts += [
        random_text(3, 49),
        random_text(3, 50),
        half_repeated,
        half_repeated.replace(random_text(2, 1), ""),
    ]
    texts += [
        "ab c d a bc d",
        "word " * 200_000,
        random_text(4, 300_000, vocabulary=150),
    ]
    documents = [(None if i % 3 else 1, text, None) for i, text in enumerate(texts)]
    rows = apply_quality_rules(
        with_clashing_columns(frame(spark, documents, DOCUMENTS_SCHEMA))
    ).collect()
    assert as_multiset(rows, *BASE_COLUMNS) == as_multiset(
        expected_base_statistics(*row[:2]) for row in documents
    )
    assert all(
        row.clean_text == (row.text or "") and row.kept != row.base_failed
        for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(spark):
    boilerplate = random_text(0, 80)
    documents = [
        (n, f"Page {n}  of THE site\n\n{random_text(n, 60)}\n{boilerplate}", "a")
        for n in range(1, 4)
    ]
    documents += [
        (4, f" page 40\tof the site \n{boilerplate}\nfew words of its own", "a"),
        (5, f"Page 1 of the site\n{boilerplate}", "b"),
        *[(n, f"{random_text(99, 60)}\nseen in three", None) for n in range(6, 16)],
        *[
            (n, f"seen in three\n{random_text(n, 60)}\nseen in three", None)
            for n in (16, 17)
        ],
    ]
    result_df = apply_quality_rules(
        frame(spark, documents, DOCUMENTS_SCHEMA), QualityRules(max_line_documents=3)
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    assert [(rows[n].clean_text, rows[n].kept) for n in (1, 2, 3)] == [
        (f"\n{random_text(n, 60)}", True) for n in (1, 2, 3)
    ]
    assert (
        rows[4].n_removed_lines,
        rows[4].base_failed,
        rows[4].depleted,
        rows[4].kept,
    ) == (2, False, True, False)
    assert all(
        rows[n].kept and rows[n].clean_text == rows[n].text for n in range(5, 18)
    )

    lenient_rules = QualityRules(max_line_documents=3, max_line_share=1.0)
    assert (
        apply_quality_rules(frame(spark, documents, DOCUMENTS_SCHEMA), lenient_rules)
        .filter("n_removed_lines > 0")
        .count()
        == 0
    )


def test_empty_table(spark):
    assert apply_quality_rules(frame(spark, [], DOCUMENTS_SCHEMA)).collect() == []
