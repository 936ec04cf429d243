import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    random_text,
    sha256,
    with_clashing_columns,
)
from tickloom.session import materialize_as_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans string"


@pytest.fixture
def benchmark_dir(spark, tmp_path):
    frame(
        spark, [(1, random_text(100, 30))], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def documents(spark, texts):
    rows = [
        (doc_id, text, None, None, len(text or ""), "own", "own")
        for doc_id, text in texts
    ]
    return with_clashing_columns(frame(spark, rows, DOCUMENTS_SCHEMA))


def test_pipeline_applies_all_stages(spark, benchmark_dir, tokenizer_file):
    # The email address is synthetic.
    pii_text = f"{random_text(3, 60)} write to kim@mail.example"
    texts = [
        (doc_id, f"Welcome to our site\n{random_text(doc_id, 80)}")
        for doc_id in range(10, 20)
    ]
    texts += [
        (1, None),
        (2, "too short"),
        (3, pii_text),
        (4, f"{random_text(4, 60)} {random_text(100, 30)}"),
        (None, random_text(5, 60)),
    ]
    texts += [
        (6, random_text(6, 200)),
        (6, random_text(6, 200)),
        (7, random_text(6, 205)),
        (8, "again and " * 100),
    ]
    documents(spark, texts).write.parquet(str(benchmark_dir / "documents.parquet"))

    rows = corpus_pipeline.run(spark, str(benchmark_dir)).collect()
    expected = [(doc_id, random_text(doc_id, 80)) for doc_id in range(10, 20)]
    expected += [
        (3, f"{random_text(3, 60)} write to [EMAIL]"),
        (None, random_text(5, 60)),
        (6, random_text(6, 200)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert as_multiset(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in rows
    ) == as_multiset(expected)
    assert as_multiset(rows, "n_chars", "decoded_sha256") == as_multiset(
        (len(text), sha256(text)) for _, text in expected
    )
    assert all(
        (row.kept, row.spans, row.n_tokens) == ("own", "own", len(row.token_ids))
        for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_each_stage_handles_edge_case_rows_independently(spark, benchmark_dir):
    documents_df = materialize_as_table(
        documents(
            spark,
            [(1, None), (2, ""), (None, random_text(1, 100_000)), (3, "a"), (3, "a")],
        )
    )
    results = [
        stage(spark, documents_df, str(benchmark_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [len(result.collect()) for result in results] == [1, 4, 5, 5, 5]
    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])


def test_empty_table(spark, benchmark_dir):
    documents(spark, []).write.parquet(str(benchmark_dir / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(benchmark_dir)).collect() == []
