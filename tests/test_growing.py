"""Test the histogram-based forest for large datasets against MLlib and reference counts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from creditloom.functions.split_counts import (
    Frontier,
    binned,
    bootstrap_counts,
    build_histograms,
)
from creditloom.models import growing, risk_model
from creditloom.models.estimators import random_forest
from creditloom.models.forest import Forest
from creditloom.models.risk_model import RiskModel, fit_model


def make_loan_book(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id AS loan_id",
        "double(pmod(hash(id, 1), 30)) AS rate",
        "double(pmod(hash(id, 2), 7)) AS grade",
        "double(pmod(hash(id, 3), 2)) AS flag",
        "1.0D AS constant",
        "bigint(pmod(hash(id, 4), 100) < rate + 4 * grade + 9 * flag) AS default",
    )


def probabilities(model: RiskModel, df) -> list[float]:
    return (
        model.score_features(df).orderBy("loan_id").toArrow()["probability"].to_pylist()
    )


@pytest.mark.parametrize(
    ("leaf_rows", "balanced"), [(1, True), (300, True), (40, False)]
)
def test_trees_match_mllib_without_random_sampling(
    spark, monkeypatch, leaf_rows, balanced
):
    df = make_loan_book(spark, 5_000)
    forest = (
        random_forest(2, 4, leaf_rows)
        .setBootstrap(False)
        .setFeatureSubsetStrategy("all")
    )
    expected = fit_model(forest, df, balanced=balanced)
    monkeypatch.setattr(risk_model, "MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(Forest, "fit", None)
    actual = fit_model(forest, df, balanced=balanced)
    assert probabilities(actual, df) == pytest.approx(
        probabilities(expected, df), abs=1e-9
    )
    assert actual.classifier.totalNumNodes == expected.classifier.totalNumNodes
    np.testing.assert_allclose(
        *(model.classifier.featureImportances.toArray() for model in (actual, expected))
    )


def test_large_fit_bounds_task_size_and_is_partition_independent(
    spark, monkeypatch, tmp_path
):
    num_rows = risk_model.MLLIB_FOREST_ROWS + 1
    task_sizes = []
    original_level = growing._level
    df = make_loan_book(spark, num_rows)
    forest = random_forest(3, 2)
    monkeypatch.setattr(Forest, "fit", None)
    model = fit_model(forest, df)

    def record_task_sizes(blocks, *args):
        block_sizes = blocks.selectExpr(
            "spark_partition_id() AS task", "length(labels) AS loans"
        )
        task_sizes.append(
            [count for _, count in block_sizes.groupBy("task").sum("loans").collect()]
        )
        return original_level(blocks, *args)

    monkeypatch.setattr(growing, "_level", record_task_sizes)
    monkeypatch.setattr(growing, "TASK_BYTES", 50_000)
    fit_model(forest, df.repartition(3)).save(spark, str(tmp_path))
    assert [sum(sizes) for sizes in task_sizes] == [num_rows, num_rows] and max(
        map(max, task_sizes)
    ) < num_rows / 12
    saved_forest = RandomForestClassificationModel.load(str(tmp_path / "classifier"))
    assert (
        saved_forest.getNumTrees,
        saved_forest.getMaxDepth(),
        saved_forest.getSeed(),
    ) == (3, 2, 42)
    trees = (
        classifier.toDebugString.partition("\n")[2]
        for classifier in (saved_forest, model.classifier)
    )
    assert len(set(trees)) == 1


@pytest.mark.parametrize("last_seed", [42, 7])
def test_batched_fit_matches_individual_fits(spark, monkeypatch, last_seed):
    monkeypatch.setattr(risk_model, "MLLIB_FOREST_ROWS", 0)
    df = make_loan_book(spark, 2_000)
    forests = [
        random_forest(4, 1),
        random_forest(3, 3),
        random_forest(4, 3, 300, last_seed),
    ]
    batched_fits, individual_fits = (
        [model.classifier.toDebugString.partition("\n")[2] for model in models]
        for models in (
            risk_model.fit_models(forests, df),
            [fit_model(f, df) for f in forests],
        )
    )
    assert batched_fits == individual_fits and len(set(batched_fits)) == 3


def test_bootstrap_counts_are_independent_poisson_samples():
    rng = np.random.default_rng(0)
    row_hashes = rng.integers(2**64, size=200_000, dtype=np.uint64)
    first_counts, second_counts = (
        bootstrap_counts(row_hashes, 2 * int(rng.integers(2**63)) + 1) for _ in range(2)
    )
    frequencies = np.bincount(first_counts)[:4] / len(row_hashes)
    assert frequencies == pytest.approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.005)
    assert abs(np.corrcoef(first_counts, second_counts)[0, 1]) < 0.01


@pytest.mark.parametrize("size", [1, 16_000, 100_000])
def test_histograms_count_all_sampled_rows(size):
    rng = np.random.default_rng(0)
    num_bins = np.array([32, 2, 5, 1, 32])
    values = rng.integers(num_bins, size=(size, 5))
    labels = rng.integers(2, size=size, dtype="i1")
    row_hashes = rng.integers(-(2**63), 2**63, size=size)
    batch = pa.record_batch(
        {"lot": row_hashes, "label": labels, "numbers": (1.0 * values).tolist()}
    )
    blocks = binned([np.arange(n - 1) + 0.5 for n in num_bins], [batch])
    candidate_features = np.array([[1, 3, 2, 0], [4, 1, 2, 0]])
    frontier = Frontier(0, 3**39, [np.array([[0, 3, 1, 1]])], candidate_features)
    weights = bootstrap_counts(row_hashes.view(np.uint64), frontier.salt)
    left_mask = values[:, 0] <= 3
    expected = np.concatenate(
        [
            np.bincount(
                2 * values[:, feature] + labels,
                weights * node_mask,
                2 * num_bins[feature],
            )
            for node_mask, features in zip((left_mask, ~left_mask), frontier.tried)
            for feature in features
        ]
    )
    (histogram_batch,) = build_histograms([frontier], num_bins, blocks)
    packed = histogram_batch["counts"][0].as_py()
    assert np.array_equal(
        np.frombuffer(packed, f"u{len(packed) // len(expected)}"), expected
    )


def test_skewed_feature_splits_remaining_values_evenly_across_bins(spark):
    df = spark.range(1_000).selectExpr(
        "id AS lot", "array(double(greatest(id, 689))) AS numbers"
    )
    (thresholds,) = growing._find_split_thresholds(df, 1_000, 1, 32)
    assert thresholds.tolist() == [689.5 + 10 * step for step in range(31)]
