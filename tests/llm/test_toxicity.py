"""Tests for the toxicity ordinal regression: gradients and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from creditloom.llm.arrays import SparseRows
from creditloom.llm.learning import sigmoid
from creditloom.llm.queries import toxicity_grades
from creditloom.llm.toxicity import (
    fit_severity_model,
    loss_gradients,
    ordered_thresholds,
)
from tests.llm import corpus

# Made-up placeholder words for insults, indexed by severity grade.
INSULTS = ["", "Blergh,", "blergh QUAXJOT!", "blergh quaxjot (zyxxor)"]


def test_gradients_match_the_cumulative_link_likelihood():
    rng = np.random.default_rng(0)
    matrix = rng.random((8, 3))
    grades = np.arange(8) % 4
    parameters = {"weights": rng.normal(size=3), "cuts": rng.normal(size=3)}

    def loss() -> float:
        scores = (matrix @ parameters["weights"])[:, None]
        cumulative_probs = sigmoid(ordered_thresholds(parameters["cuts"]) - scores)
        return -np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[np.arange(8), grades]
        ).sum()

    features = SparseRows(np.full(8, 3), np.tile(np.arange(3), 8), matrix.ravel())
    for name, gradient in loss_gradients(parameters, features, grades).items():
        numeric = [corpus.numeric_gradient(loss, parameters[name], i) for i in range(3)]
        assert gradient == pytest.approx(numeric, abs=1e-6)


def test_graded_model_predicts_expected_severity_of_unseen_texts(spark):
    docs = corpus.documents(
        spark, [(i, f"{corpus.generate_text(i)} {INSULTS[i % 4]}") for i in range(400)]
    )
    labels = docs.filter("doc_id < 300").withColumn("level", col("doc_id") % 4)
    model = fit_severity_model(docs, labels, "level", graded=True)
    assert (np.diff(model.thresholds) > 0).all()
    for row in model.score(docs.filter("doc_id >= 300")).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.severity == pytest.approx(np.dot(row.grade_probabilities, range(4)))
        assert row.severity == pytest.approx(row.doc_id % 4, abs=0.5)

    long_toxic_doc = corpus.documents(
        spark, [(1, f"{corpus.generate_text(0, 50_000)} {INSULTS[2]}")]
    )
    assert model.score(long_toxic_doc).first().toxic


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_corpus
):
    labels = {
        row["doc_id"]: row["toxic"] for row in corpus.read_rows(large_corpus, "labels")
    }
    scored = toxicity_grades(spark, large_corpus).collect()
    assert len(scored) == len(corpus.read_rows(large_corpus))
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.toxic for row in held_out_rows if labels[row.doc_id]]) >= 0.9
    assert (
        np.mean([row.toxic for row in held_out_rows if not labels[row.doc_id]]) <= 0.01
    )


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (7, 0), (8, 0), (8, None), (None, 1), (777, 1)]]
)
def test_edge_case_rows_are_not_flagged_without_toxic_training_examples(spark, marks):
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.make_edge_case_rows()), "toxic", "Severity"
    )
    model = fit_severity_model(
        docs, spark.createDataFrame(marks, "doc_id long, toxic int")
    )
    scored = model.score(docs).collect()
    assert [row.toxic for row in scored] == [False] * len(corpus.make_edge_case_rows())
    assert corpus.colliding_columns_preserved(scored)
    assert model.score(docs.limit(0)).collect() == []
