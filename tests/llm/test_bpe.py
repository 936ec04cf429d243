import os
import random
import struct
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    random_text,
    sha256,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import bpe, jobs


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return bpe.load_vocabulary(tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_report_matches_tokenizers_library(spark, corpus_dir, library):
    doc_ids, texts = zip(*read_parquet_rows(corpus_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(library, texts))
    ]
    assert as_multiset(jobs.token_round_trip(spark, corpus_dir)) == as_multiset(
        expected
    )


def test_fuzzed_texts_match_reference_and_round_trip(vocabulary, library):
    fragments = [
        *" '\n\t\r\x00\x1c\x85\xa0sdtmaA1.!<|>é中²😀\u0301",
        "  ",
        "re",
        "ve",
        "ll",
    ]
    fragments += ["the", "aaa", "<|endoftext|>"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(library, texts)
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode, 29)]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}1  {chr(code_point)}"
        for code_point in code_points
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_splitting_at_unmergeable_byte_pair_preserves_tokens(vocabulary, library):
    letters = range(ord("a"), ord("z") + 1)
    splits = [
        (f"the{chr(a)}", f"{chr(b)}ing")
        for a in letters
        for b in letters
        if not vocabulary.joinable[a << 8 | b]
    ]
    assert splits
    for left, right in splits:
        combined_ids, left_ids, right_ids = reference_token_ids(
            library, [left + right, left, right]
        )
        assert combined_ids == left_ids + right_ids


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 200_001,
        random_text(1, 20_000).replace(" ", ""),
        random_text(2, 400_000),
    ]
    documents_df = frame(
        spark,
        [(None, text, "old") for text in texts],
        "doc_id long, text string, token_ids string",
    )
    documents_df = with_clashing_columns(documents_df)
    rows = bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary).collect()
    assert [row.token_ids for row in rows] == reference_token_ids(library, texts)
    assert [row.decoded_text for row in rows] == [text or "" for text in texts]
    assert_extra_columns_preserved(rows)
    assert bpe.encode(frame(spark, []), vocabulary).collect() == []


def test_decode_handles_invalid_ids_and_incomplete_utf8(spark, vocabulary, library):
    partial_char_ids = reference_token_ids(library, ["😀"])[0][:1]
    df = frame(
        spark,
        [(None,), ([],), ([64, None, -1, 10**6, 65],), (partial_char_ids,)],
        "token_ids array<int>",
    )
    assert [row.decoded_text for row in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
        )
