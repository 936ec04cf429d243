"""Tests for personal data redaction. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import defaultdict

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
from tickloom.llm.personal_data import TERM_KINDS, DisclosureLimits, sanitise


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_pattern_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_sorted_spans(row):
    return sorted((span.kind, span.start, span.end) for span in row.spans)


def test_report_matches_regex_reference(spark, corpus_dir, assert_scalable):
    report_df = jobs.personal_data_spans(spark, corpus_dir)
    rows = {row.doc_id: row for row in report_df.collect()}
    documents = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    for doc_id, text in documents:
        spans = expected_pattern_spans(text)
        serialised_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert rows[doc_id][:-1] == (
            doc_id,
            *counts,
            sha256(serialised_spans),
        ) and rows[doc_id].spans.startswith(serialised_spans)
    assert len(rows) == len(documents)
    assert_scalable(report_df, jvm_only=True)


def test_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        "😀é a.b@c-d.example, 1.2.3.255.": "😀é [EMAIL], [IP].",
        "\ufeffa@b.example\ufeff\ufffe\0c@d.example\ufeff": "\ufeff[EMAIL]\ufeff\ufffe\0[EMAIL]\ufeff",
        "a@b.c_d@e.f x@y": "[EMAIL][EMAIL] x@y",
        "1.2.3.256 999.1.2.3.4 0000000000001.2.3.4 99999999999999999999.1.1.1": None,
        "4111-1111 1111 1111; 4111111111111112; 1 4111111111111111": "[CARD]; 4111111111111112; 1 4111111111111111",
        "+1 (555) 010-0199. +1 555 010; +1 10.20.30.40!": "[PHONE]. +1 555 010; [PHONE]!",
        "mail x@10.0.0.1 or +12345678@a.example": "mail [EMAIL] or [EMAIL]",
    }
    documents = [(None if i % 2 else 1, text) for i, text in enumerate(cases)] * 2
    rows = sanitise(with_clashing_columns(frame(spark, documents))).collect()
    assert as_multiset(rows, "doc_id", "text") == as_multiset(documents)
    for row in rows:
        assert get_sorted_spans(row) == sorted(expected_pattern_spans(row.text))
        assert cases[row.text] in (None, row.sanitised_text)
    assert_extra_columns_preserved(rows)


def test_very_long_texts(spark):
    cases = {
        "7" * 300_000: "7" * 300_000,
        "1 " * 150_000: "1 " * 150_000,
        "a" * 300_000 + " x@y" + ".z" * 50_000: "a" * 300_000 + " [EMAIL]",
        "é 10.0.0.1, " * 30_000: "é [IP], " * 30_000,
    }
    assert all(
        row.sanitised_text == cases[row.text]
        for row in sanitise(frame(spark, enumerate(cases))).collect()
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    documents = [(n, f"ask the market about {random_text(n, 20)}") for n in range(200)]
    mention = "ask Marzipano or Qyx at Kim@mail.example"
    documents += [
        (n, f"{random_text(n, 5)} {mention} {random_text(n, 9)} faraway")
        for n in range(200, 210)
    ]
    documents += [
        (300, "İ saw marzipano in the market"),
        (301, "once Hapaxon wrote from 10.1.2.3"),
    ]
    documents += [(n, "copied Duplicon on +1 555 010 0199") for n in range(400, 405)]
    rows = {row.doc_id: row for row in sanitise(frame(spark, documents)).collect()}
    sanitised_mention = "ask mar* [REMOVED] [REMOVED] [REMOVED] [EMAIL]"
    assert (
        rows[200].sanitised_text
        == f"{random_text(200, 5)} {sanitised_mention} {random_text(200, 9)} [REMOVED]"
    )
    assert (rows[300].sanitised_text, get_sorted_spans(rows[300])) == (
        "İ saw mar* in the market",
        [("generalised", 6, 15)],
    )
    assert rows[301].sanitised_text == "once Hapaxon wrote from [IP]"
    assert rows[400].sanitised_text == "copied Duplicon on [PHONE]"
    assert all(
        rows[n].sanitised_text == rows[n].text and not rows[n].spans for n in range(200)
    )


def test_redacts_distant_name_but_keeps_common_words_in_near_duplicates(spark):
    clean_texts = [
        f"the market {random_text(n, 60, vocabulary=100)}" for n in range(100)
    ]
    body = random_text(100, 300, vocabulary=100)
    suffixes = ["", " the", " market"]
    cases = {
        f"Marzipano {body} +15550100199{suffix}": f"mar* {body} [PHONE]{suffix}"
        for suffix in suffixes
    }
    cases |= {text: text for text in clean_texts}
    assert {
        row.text: row.sanitised_text
        for row in sanitise(frame(spark, enumerate(cases))).collect()
    } == cases


def test_term_spans_match_brute_force_document_cooccurrence(spark):
    rng = random.Random(0)
    limits = DisclosureLimits(threshold=0.7)
    texts = [
        f"{random_text(n, 25, vocabulary=900)} 10.0.0.{rng.randrange(25)}"
        for n in range(150)
    ]
    texts += [
        f"{random_text(n, 25, vocabulary=900)} kim@a.example lou@b.example"
        for n in range(150, 170)
    ]
    texts += [
        f"Quxa Quxb Quxc Quxd {random_text(n, 25, vocabulary=900)} +15550100199"
        for n in range(170, 173)
    ]
    documents = [
        *enumerate(texts),
        *enumerate(texts[:20]),
        (None, "quxe quxf quxg quxh"),
    ]
    rows_by_entity = defaultdict(set)
    rows_by_term = defaultdict(set)
    for i, (_, text) in enumerate(documents):
        for _, start, end in expected_pattern_spans(text):
            rows_by_entity[text[start:end]].add(i)
        for word in re.findall(r"\w+", text.lower()):
            rows_by_term[word].add(i)
            rows_by_term[f"{word[:3]}*" if len(word) > 3 else word].add(i)

    def discloses_entity(term_rows, entity_rows):
        if len({documents[i][1] for i in term_rows & entity_rows}) < limits.min_texts:
            return False
        mutual_information = math.log(
            len(term_rows & entity_rows)
            * len(documents)
            / len(term_rows)
            / len(entity_rows)
        )
        return mutual_information >= limits.threshold * math.log(
            len(documents) / len(entity_rows)
        )

    disclosing_terms = {
        term
        for term, term_rows in rows_by_term.items()
        if any(
            discloses_entity(term_rows, entity_rows)
            for entity_rows in rows_by_entity.values()
        )
    }
    expected = [
        (
            doc_id,
            (
                "removed"
                if len(match[0]) <= 3 or f"{match[0][:3]}*" in disclosing_terms
                else "generalised"
            ),
            *match.span(),
        )
        for doc_id, text in documents
        for match in re.finditer(r"\w+", text.lower())
        if match[0] in disclosing_terms
    ]
    rows = sanitise(frame(spark, documents), limits).collect()
    assert as_multiset(
        (row.doc_id, *span)
        for row in rows
        for span in get_sorted_spans(row)
        if span[0] in TERM_KINDS
    ) == as_multiset(expected)
    assert {span[1] for span in expected} == set(TERM_KINDS)


def test_empty_table(spark):
    assert sanitise(frame(spark, [])).collect() == []
