"""Tests for the factorisation machine: scoring, gradients, accuracy and data leakage."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from creditloom.llm.arrays import SparseRows
from creditloom.llm.documents import sanitized_text
from creditloom.llm.learning import collect_training_examples
from creditloom.llm.quality_model import (
    QualityTrainingConfig,
    fit_factorization_machine,
    fit_quality_model,
    loss_gradients,
    compute_margins,
)
from creditloom.llm.queries import quality_scores
from creditloom.llm.tokens import split_words
from tests.llm import corpus


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        (matrix != 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix != 0]
    )


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    shapes = {"bias": 1, "weights": 6, "vectors": (3, 6)}
    matrix = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.6)
    matrix[2] = 0
    return {name: rng.normal(size=shape) for name, shape in shapes.items()}, matrix


def test_linear_time_score_matches_pairwise_sum(machine):
    parameters, matrix = machine
    vectors = parameters["vectors"].T
    interactions = sum(
        vectors[i] @ vectors[j] * matrix[:, i] * matrix[:, j]
        for i, j in combinations(range(6), 2)
    )
    expected = parameters["bias"] + matrix @ parameters["weights"] + interactions
    assert compute_margins(parameters, to_sparse_rows(matrix))[0] == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences(machine):
    parameters, matrix = machine
    features = to_sparse_rows(matrix)
    targets = np.array([0, 1, 1, 0, 1])

    def loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * targets) * compute_margins(parameters, features)[0]
        ).mean()

    for name, gradient in loss_gradients(parameters, features, targets).items():
        for index, analytic in np.ndenumerate(gradient):
            numeric = corpus.numeric_gradient(loss, parameters[name], index)
            assert analytic == pytest.approx(numeric, abs=1e-7)


def test_interaction_terms_learn_xor():
    features = to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    xor_targets = np.array([0, 1, 1, 0])
    parameters = fit_factorization_machine(
        features, xor_targets, 4, QualityTrainingConfig()
    )
    assert (compute_margins(parameters, features)[0] * (2 * xor_targets - 1) > 2).all()


def test_held_out_documents_are_classified_accurately(spark, medium_corpus):
    labels = {
        row["doc_id"]: row["quality"]
        for row in corpus.read_rows(medium_corpus, "labels")
    }
    scored = quality_scores(spark, medium_corpus).collect()
    assert len(scored) == len(corpus.read_rows(medium_corpus))
    assert all(row.held_out == corpus.in_fold_zero(row.doc_id, 5) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )


def test_scores_ignore_held_out_labels_sources_and_row_order(
    spark, small_corpus, tmp_path
):
    rows = [
        (row["doc_id"], row["text"], "other") for row in corpus.read_rows(small_corpus)
    ]
    labels = [
        (row["doc_id"], row["quality"] ^ corpus.in_fold_zero(row["doc_id"], 5), 0)
        for row in corpus.read_rows(small_corpus, "labels")
    ]
    perturbed_df = quality_scores(
        spark, corpus.write_corpus(tmp_path, rows[::-1], labels)
    )
    assert sorted(perturbed_df.collect()) == sorted(
        quality_scores(spark, small_corpus).collect()
    )


def test_training_sample_size_is_capped(spark):
    docs = corpus.documents(
        spark, [(i % 300, corpus.generate_text(i, 5)) for i in range(900)]
    )
    labels = spark.range(300).select(col("id").alias("doc_id"), lit(1).alias("label"))
    features, targets = collect_training_examples(
        docs, labels, lambda texts: split_words(texts).bags(), [sanitized_text()], 40
    )
    assert len(features.sizes) == len(targets) == 40


def test_handles_edge_case_rows_and_labels(spark):
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.make_edge_case_rows()), "score", "label"
    )
    label_rows = [
        (1, 0),
        (2, 0),
        (7, 1),
        (8, 1),
        (8, 0),
        (10, 1),
        (4, None),
        (None, 1),
        (777, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = fit_quality_model(
        docs, labels, "quality", [col("lang")], QualityTrainingConfig(steps=40)
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(
        corpus.make_edge_case_rows()
    ) and corpus.colliding_columns_preserved(scored)
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.predicted for row in scored if row.doc_id in (1, 2)} == {0}
    assert len({row.score for row in scored if row.doc_id in (8, 9)}) == 1
    assert model.score(docs.limit(0)).collect() == []


def test_scores_are_one_half_without_training_examples(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_quality_model(empty_df, empty_df.withColumn("quality", lit(1)))
    scored = model.score(corpus.documents(spark, [(1, "some text"), (2, None)]))
    assert [row.score for row in scored.collect()] == [0.5, 0.5]
