"""Test that a freshly fitted model can score in a Spark session that has used `Observation`."""

from functools import partial

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from creditloom.jobs.retraining import retrain_if_needed
from creditloom.models.estimators import (
    boosted_trees,
    logistic_regression,
    random_forest,
)
from creditloom.models.importance import permutation_importance
from creditloom.models.registry import ModelRegistry
from creditloom.models.risk_model import fit_model
from creditloom.sources.tables import read_tables

small_forest = partial(random_forest, trees=3, max_depth=3)


@pytest.fixture(scope="module", autouse=True)
def observed(spark):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(200).selectExpr(
        "id AS loan_id", "bigint(id % 4 = 0) AS default", "double(default) AS signal"
    )


@pytest.mark.parametrize(
    "new", [small_forest, logistic_regression, partial(boosted_trees, 2)]
)
def test_permutation_importance_works_on_unsaved_model(rows, new):
    (report,) = permutation_importance(fit_model(new(), rows), rows).collect()
    assert report.baseline_auc == 1 and report.auc_drop > 0.3


def test_retraining_compares_challenger_with_champion(spark, small_book, tmp_path):
    tables = read_tables(
        spark, small_book, "loans", "loan_updates", "loan_applications"
    )
    registry = ModelRegistry(spark, str(tmp_path))
    history = retrain_if_needed(*tables, registry, estimator=small_forest())
    champion, challenger = history.orderBy("version").collect()
    assert None not in (
        champion.holdout_auc,
        challenger.holdout_auc,
        challenger.champion_auc,
    )
