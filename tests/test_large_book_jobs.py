"""Test every job that fits a forest by forcing the large-dataset code path on a small dataset."""

from functools import partial

import pytest

from creditloom.jobs.features import build_feature_file
from creditloom.jobs.full_run import PipelineRun
from creditloom.jobs.ingest import Exports
from creditloom.jobs.retraining import retrain_if_needed
from creditloom.jobs.training import train_on_feature_file, train_on_loans
from creditloom.models import importance, risk_model
from creditloom.models.estimators import random_forest
from creditloom.models.explain import score_contributions
from creditloom.models.forest import Forest
from creditloom.models.registry import ModelRegistry
from creditloom.operators.selection import open_loans
from creditloom.plans import scoring, streams
from creditloom.sources.schemas import LOAN_RECORD
from creditloom.sources.tables import read_loans, read_table, read_tables, table_path
from tests.support import assert_same_rows, pairwise_auc

small_forest = partial(random_forest, trees=3, max_depth=2)


@pytest.fixture(scope="module", autouse=True)
def every_book_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(risk_model, "MLLIB_FOREST_ROWS", 0)
        patch.setattr(Forest, "fit", None)
        yield


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(200).selectExpr(
        "id AS loan_id", "bigint(id % 4 = 0) AS default", "double(default) AS signal"
    )


def test_retraining_fits_and_compares_champion_and_challenger(
    spark, small_book, tmp_path
):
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


@pytest.fixture(scope="module")
def run(spark, small_book, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    return train_on_loans(read_loans(spark, small_book), output_dir, small_forest())


def test_training_on_feature_file_matches_training_on_loans(
    spark, small_book, run, tmp_path
):
    features_dir = str(tmp_path / "features")
    output_dir = str(tmp_path / "model")
    build_feature_file(read_loans(spark, small_book), features_dir)
    feature_file_run = train_on_feature_file(
        spark, features_dir, output_dir, small_forest()
    )
    trees = {
        result.model.classifier.toDebugString.partition("\n")[2]
        for result in (run, feature_file_run)
    }
    assert len(trees) == 1


def test_impurity_importances_sum_to_one(spark, run):
    importances = [
        row[1] for row in importance.impurity_importance(spark, run.model).collect()
    ]
    assert min(importances) >= 0 and sum(importances) == pytest.approx(1)


def test_permutation_importance_baseline_matches_holdout_auc(run):
    report = importance.permutation_importance(run.model, run.holdout).collect()
    baseline = pairwise_auc(run.model.score_features(run.holdout).toPandas())
    assert [row.baseline_auc for row in report] == pytest.approx([baseline] * 29)


@pytest.fixture(scope="module")
def model_dir(run, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    run.save(output_dir)
    return output_dir


def test_contributions_sum_to_predicted_probability(spark, small_book, model_dir):
    explanations = score_contributions(
        open_loans(read_loans(spark, small_book)), model_dir
    ).collect()
    assert explanations
    for loan in explanations:
        total = loan.base_probability + sum(
            entry.contribution for entry in loan.contributions
        )
        assert total == pytest.approx(loan.probability, abs=1e-12)


def test_expected_loss_is_bounded_by_max_loss(spark, small_book, model_dir):
    totals = scoring.model_expected_loss(
        spark, small_book, model_dir=model_dir
    ).collect()
    assert all(0 <= row.expected_loss <= row.max_loss for row in totals)
    assert (
        0
        < sum(row.expected_loss for row in totals)
        < sum(row.max_loss for row in totals)
    )


def test_monthly_monitoring_report_includes_holdout_auc(
    spark, small_book, run, model_dir
):
    report = scoring.monitor_deployed_model(
        spark, small_book, model_dir=model_dir
    ).collect()
    expected = pairwise_auc(run.model.score_features(run.holdout).toPandas())
    assert [row.holdout_auc for row in report] == pytest.approx([expected] * 15)


def test_streamed_scores_equal_batch_scores(spark, small_book, run, model_dir):
    streamed_df = streams.stream_score_applications(
        spark, small_book, model_dir=model_dir
    )
    applications = read_table(spark, small_book, "loan_applications").distinct()
    assert_same_rows(
        streamed_df, run.model.score(applications, ["application_id", "received_at"])
    )


def test_pipeline_row_counts_reconcile(spark, small_book, tmp_path):
    def read_parquet_exports(session, path):
        return Exports(session.read.parquet(path), LOAN_RECORD)

    source = table_path(small_book, "loan_csv_lines")
    (summary,) = (
        PipelineRun(spark, source, str(tmp_path), read_parquet_exports, small_forest())
        .run()
        .collect()
    )
    assert (
        summary.resolved == summary.incomplete + summary.train_rows + summary.test_rows
    )
    assert 0 <= summary.test_auc <= 1
