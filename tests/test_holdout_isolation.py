"""Data leakage tests: changing the features of holdout rows must not affect any fitted model."""

from functools import partial

import pytest
from pyspark.sql.functions import coalesce, col, expr, when

from creditloom.jobs.training import train
from creditloom.models import vectors
from creditloom.models.estimators import WEIGHT_COL, random_forest
from creditloom.operators.indicators import code_column
from creditloom.operators.splitting import TEST, stratified_split
from tests.support import collect_column

small_forest = partial(random_forest, trees=3, max_depth=4)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(400).selectExpr(
        "id AS loan_id",
        "bigint(id % 4 = 0) AS default",
        "default + pmod(hash(id), 100) / 40 AS signal",
        "double(pmod(hash(id, 1), 100)) AS noise",
    )


def flip_labels(rows, loan_ids):
    """Invert `signal` for the given loans so they resemble the other class; labels are unchanged."""
    inverted_signal = when(col("loan_id").isin(loan_ids), 3 - col("signal"))
    return rows.withColumn("signal", coalesce(inverted_signal, "signal"))


@pytest.fixture(scope="module")
def both_books(rows):
    return rows, flip_labels(
        rows, collect_column(stratified_split(rows).part(TEST), "loan_id")
    )


def describe_trees(model) -> str:
    return model.classifier.toDebugString.partition("\n")[2]


def test_forest_depends_only_on_training_rows(rows, both_books):
    datasets = [*both_books, flip_labels(rows, list(range(80)))]
    baseline, holdout_perturbed, train_perturbed = (
        describe_trees(train(df, None, small_forest()).model) for df in datasets
    )
    assert baseline == holdout_perturbed != train_perturbed


@pytest.mark.parametrize(
    ("bound", "goods", "defaults"), [(None, 240, 80), (100, 75, 25)]
)
def test_forest_uses_balanced_class_weights(rows, monkeypatch, bound, goods, defaults):
    forest, fit_inputs = small_forest(), []
    original_fit = forest.fit
    monkeypatch.setattr(
        forest, "fit", lambda df: fit_inputs.append(df) or original_fit(df)
    )
    run = train(rows, None, forest, max_fit_rows=bound)
    assert (
        run.model.classifier.getWeightCol() == WEIGHT_COL and run.split.size(TEST) == 80
    )
    weights = sorted(fit_inputs[0].groupBy("default", WEIGHT_COL).count().collect())
    assert weights == [(0, pytest.approx(2 / 3), goods), (1, 2.0, defaults)]


def test_sparse_and_dense_vectors_give_the_same_forest(rows, monkeypatch):
    category_code = expr("pmod(hash(loan_id, 2), 7) + 2 * default")
    coded_df = rows.select(
        "*", code_column(category_code, "kind", [f"kind_{n}" for n in range(1, 9)])
    )

    def train_and_score() -> list:
        model = train(coded_df, None, small_forest()).model
        return collect_column(model.score_features(coded_df), "probability")

    dense_scores = train_and_score()
    monkeypatch.setattr(vectors, "DENSE_FEATURES", 0)
    assert train_and_score() == dense_scores
