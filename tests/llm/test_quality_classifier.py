import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs
from tickloom.llm.quality_classifier import (
    FactorisationMachine,
    TrainingConfig,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_recall_exceeds_per_class_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = {row.doc_id: row for row in jobs.quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    labels = read_parquet_rows(data_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            rows[doc_id].predicted
            for doc_id, quality in labels
            if quality == label and rows[doc_id].held_out
        ]
        assert predictions.count(label) / len(predictions) > (0.7, 0.98)[label]


def test_scores_are_independent_of_language_source_and_held_out_labels(
    spark, corpus_dir, tmp_path
):
    documents_df, labels_df = (
        jobs.read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "labels")
    )
    flipped_quality = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - labels_df.quality
    ).otherwise(labels_df.quality)
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    modified_df = documents_df.withColumns(
        {"lang": lit("xx"), "source": lit("elsewhere")}
    ).repartition(3)
    modified_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert as_multiset(jobs.quality_scores(spark, str(tmp_path))) == as_multiset(
        jobs.quality_scores(spark, corpus_dir)
    )


def test_linear_time_score_matches_pairwise_sum():
    parameters = np.random.default_rng(0).normal(0, 0.4, (30, 5))
    vector = np.array(
        [(0, 1), (3, 0.5), (7, -2), (29, 0.25)], [("feature", "<i4"), ("value", "<f4")]
    )
    margin = sum(parameters[i, 0] * x for i, x in vector)
    margin += sum(
        parameters[i, 1:] @ parameters[j, 1:] * x * y
        for (i, x), (j, y) in combinations(vector, 2)
    )
    assert FactorisationMachine(parameters, ()).probabilities([vector])[
        0
    ] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_sharded_training_learns_nonlinear_interaction(spark):
    rows = [
        (n, ("apples", "grapes")[n % 2], ("forum", "wiki")[n // 2 % 2])
        for n in range(400)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(400)]
    documents_df = frame(spark, rows, "doc_id long, text string, kind string")
    train_labels_df = frame(spark, labels[:300], LABELS_SCHEMA)
    model = train_quality_model(
        documents_df, train_labels_df, ["kind"], TrainingConfig(shard_documents=100)
    )
    assert [
        round(row.score) for row in score_quality(documents_df, model).collect()
    ] == [label for _, label in labels]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "x", 0),
        *[(3, "twice", -5)] * 2,
        (4, random_text(1, 400_000), 9),
    ]
    documents_df = with_clashing_columns(
        frame(spark, rows, "doc_id long, text string, n_chars long")
    )
    labels_df = frame(
        spark,
        [(1, 0), (3, 1), (3, 0), (4, 1), (2, None), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    scored_rows = score_quality(
        documents_df, train_quality_model(documents_df, labels_df, ["n_chars"])
    ).collect()
    scores = [row.score for row in scored_rows]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1] < scores[3] == scores[4] < scores[5]
    )
    assert_extra_columns_preserved(scored_rows)


def test_empty_tables(spark):
    model = train_quality_model(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert score_quality(frame(spark, [(1, "any text")]), model).first().score == 0.5
    assert score_quality(frame(spark, []), model).collect() == []
