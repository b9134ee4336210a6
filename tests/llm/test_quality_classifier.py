"""Test the factorization machine against its definition and check its accuracy on held-out labels."""

import random
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.documents import select_texts
from starloom.llm.quality_classifier import (
    QualityModel,
    SparseRows,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from starloom.llm.queries import quality_scores
from starloom.llm.sampling import sample_training_data
from tests.llm.corpus import edge_case_rows, generate_text, save_corpus, make_text_df

SPARSE_ROW = SparseRows(
    np.array([0, 2, 3, 5]), np.array([0.5, 1.0, 0.2, 0.7]), np.array([0, 4])
)


def random_model():
    return QualityModel(0.3, np.random.default_rng(0).normal(size=(6, 4)))


def test_linear_time_score_matches_pairwise_sum():
    model = random_model()
    features = list(zip(SPARSE_ROW.features, SPARSE_ROW.values))
    margin = model.bias + sum(model.parameters[i, 0] * x for i, x in features)
    for (i, x), (j, y) in combinations(features, 2):
        margin += model.parameters[i, 1:] @ model.parameters[j, 1:] * x * y
    assert model.forward(SPARSE_ROW)[0] == pytest.approx([1 / (1 + np.exp(-margin))])


def test_gradient_matches_finite_differences():
    model = random_model()
    active_features, gradients = model.gradient(SPARSE_ROW, np.array([1]))
    for row, column in np.ndindex(gradients.shape):
        perturbed_model = random_model()
        perturbed_model.parameters[active_features[row], column] += 1e-6
        numerical_gradient = (
            np.log(
                model.forward(SPARSE_ROW)[0] / perturbed_model.forward(SPARSE_ROW)[0]
            )
            / 1e-6
        )
        assert numerical_gradient == pytest.approx([gradients[row, column]], abs=1e-4)


def test_learns_interaction_between_word_and_metadata(spark):
    rows = [
        (i, ["red", "tan"][i % 2], i // 2 % 2, (i + i // 2) % 2) for i in range(200)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, site int, label int"
    )
    model = train_quality_model(docs_df, docs_df, ["site"])
    assert {
        row.doc_id for row in filter_by_quality_score(docs_df, model).collect()
    } == {row[0] for row in rows if row[3]}


def test_predicts_held_out_labels(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    rows = (
        quality_scores(spark, sample_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert np.mean([row.predicted for row in rows if row.quality == 1]) >= 0.98
    assert np.mean([row.predicted for row in rows if row.quality == 0]) <= 0.1


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, 20)) for i in range(40)]
    baseline = quality_scores(
        spark, save_corpus(spark, tmp_path / "a", rows, [(i, i % 2) for i in range(40)])
    ).collect()
    flipped_labels = [(row.doc_id, (row.doc_id + row.held_out) % 2) for row in baseline]
    assert any(row.held_out for row in baseline)
    assert sorted(
        quality_scores(
            spark, save_corpus(spark, tmp_path / "b", rows, flipped_labels)
        ).collect()
    ) == sorted(baseline)


def test_scores_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_text_df(spark, edge_case_rows())
    labels_df = spark.createDataFrame(
        [(0, 0), (1, None), (5, 1), (5, 1), (11, 0), (None, 1)],
        "doc_id long, label int",
    )
    model = train_quality_model(docs_df, labels_df)
    scores = score_quality(docs_df, model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in edge_case_rows()]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score
    assert (
        filter_by_quality_score(docs_df, model, min_score=0).collect()
        == docs_df.collect()
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_text_df(spark, edge_case_rows())
    empty_labels_df = spark.createDataFrame([], "doc_id long, label int")
    assert {
        row.score
        for row in score_quality(
            docs_df, train_quality_model(docs_df, empty_labels_df)
        ).collect()
    } == {0.5}


def test_training_releases_sample_memory(spark, monkeypatch):
    docs_df = spark.range(100).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' word '), 2000) AS text", "id % 2 AS label"
    )
    baseline_bytes = pa.total_allocated_bytes()
    retained_bytes = []
    mock_pool = SimpleNamespace(
        release_unused=lambda: retained_bytes.append(
            pa.total_allocated_bytes() - baseline_bytes
        )
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    train_quality_model(docs_df, docs_df)
    assert retained_bytes and retained_bytes[-1] < 10_000


def test_sample_respects_row_and_byte_limits_and_is_independent_of_partitioning(spark):
    docs_df = select_texts(make_text_df(spark, [(i, "x" * 10) for i in range(100)]))
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    sample = sample_training_data(docs_df, labels_df, max_rows=30, max_bytes=1000)
    assert len(sample) == 30
    assert sample_training_data(
        docs_df.repartition(3), labels_df, max_rows=30, max_bytes=125
    ).equals(sample[:12])
