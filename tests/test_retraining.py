"""Tests for monitoring and retraining on a loan book with concept drift after the cutoff."""

from functools import partial
from pathlib import Path

from creditloom.jobs import retraining
from creditloom.jobs.retraining import (
    RetrainingPolicy,
    compute_retraining_signals,
    retrain_if_needed,
)
from creditloom.models.estimators import random_forest
from creditloom.models.registry import ModelRegistry, resolve_model_dir
from creditloom.models.risk_model import RiskModel
from creditloom.operators.selection import labelled_cohort
from creditloom.plans.monitoring import monthly_stability_index
from creditloom.sources.tables import read_tables
from tests.support import BASE_LOAN, make_loans, table, utc


def make_borrower(index):
    return {"term": 60 if index % 2 else 36, "delinq_2y": index // 2 % 2}


def make_status(defaulted):
    return {"loan_status": "Charged Off" if defaulted else "Fully Paid"}


def test_retrains_on_change_and_promotes_only_better_model(spark, tmp_path):
    resolved = [
        make_borrower(key) | make_status(make_borrower(key)["term"] == 60)
        for key in range(1, 101)
    ]
    active = [
        make_borrower(key) | {"loan_status": "Current"} for key in range(101, 601)
    ]
    loans = make_loans(spark, *resolved, *active)
    outcomes = [
        {"update_id": key, "loan_id": key, "effective_at": utc("2024-06-01")}
        | make_status(make_borrower(key)["delinq_2y"] == 1)
        for key in range(101, 601)
    ]
    months = ["2024-03-01"] * 4000 + ["2024-04-01"] * 40 + ["2030-01-01"]
    submitted = [
        BASE_LOAN
        | make_borrower(key)
        | {"application_id": key, "submitted_at": utc(month)}
        for key, month in enumerate(months)
    ]
    # Only April drifts, and it has too few rows for the drift to show in the overall distribution.
    baseline = submitted[:4000]
    drifted = baseline + [
        application | {"loan_purpose": "boat"} for application in submitted[4000:]
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    forest = random_forest(trees=3, max_depth=2).setFeatureSubsetStrategy("all")
    retrain = partial(retrain_if_needed, loans, registry=registry, estimator=forest)

    def run_and_get_history(updates, applications):
        updates_df = table(spark, "loan_updates", updates)
        applications_df = table(spark, "loan_applications", applications)
        return retrain(updates_df, applications_df).orderBy("version").collect()

    (first,) = run_and_get_history([], baseline)
    assert (first.trigger, first.promoted, first.deployed) == ("initial", True, True)

    first, second = run_and_get_history(outcomes, baseline)
    assert (second.trigger, second.changed_outcomes) == ("outcomes", 500)
    assert second.holdout_auc > second.champion_auc + 0.1
    assert second.deployed and not first.deployed
    assert registry.alerts() == []

    assert run_and_get_history(outcomes, drifted) == [first, second]
    (alert,) = registry.alerts()
    assert (alert.month, alert.version, alert.drifted_columns) == (
        "2024-04",
        2,
        ["loan_purpose"],
    )

    _, second, third = run_and_get_history(outcomes[:-1], drifted)
    assert (third.trigger, third.changed_outcomes) == ("drift", 1)
    assert second.deployed and not third.promoted
    assert RiskModel.load(
        spark, registry.model_dir(registry.deployed_version())
    ).encoder
    assert resolve_model_dir(spark, str(tmp_path)) == registry.model_dir(2)
    assert resolve_model_dir(spark, registry.model_dir(3)) == registry.model_dir(3)

    assert run_and_get_history(outcomes[:-1], drifted)[-1] == third


def test_drift_signals_match_monthly_psi_report(spark, large_book):
    loans, applications = read_tables(spark, large_book, "loans", "loan_applications")
    cohort = labelled_cohort(loans)
    signals = compute_retraining_signals(
        cohort, cohort, applications, RetrainingPolicy()
    )
    report = monthly_stability_index(spark, large_book).filter(
        "month = '2024-12-01' AND psi > 0.1"
    )
    assert signals.drift_month == "2024-12" and len(signals.drifted_columns) == 5
    assert signals.drifted_columns == sorted(
        row.column_name for row in report.collect()
    )


def test_version_with_truncated_decision_file_is_not_deployed(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    Path(registry.model_dir(1)).mkdir()
    Path(registry.model_dir(1), "decision.json").write_text('{"version": 1, "prom')
    assert registry.deployed_version() is None and registry.history().isEmpty()


def test_outcomes_are_counted_once_when_champion_is_latest_version(
    spark, tmp_path, monkeypatch
):
    counts = []
    original_count_outcomes = retraining._count_outcomes

    def count_outcomes_spy(*cohorts):
        counts.append(original_count_outcomes(*cohorts))
        return counts[-1]

    monkeypatch.setattr(retraining, "_count_outcomes", count_outcomes_spy)
    loans = make_loans(
        spark, *(make_borrower(key) | make_status(key % 2) for key in range(1, 41))
    )
    update = {
        "update_id": 1,
        "loan_id": 2,
        "effective_at": utc("2024-06-01"),
    } | make_status(True)
    updates = table(spark, "loan_updates", [update])
    applications = table(spark, "loan_applications", [])
    registry = ModelRegistry(spark, str(tmp_path))
    history = retrain_if_needed(
        loans, updates, applications, registry, estimator=random_forest(2, 1)
    )
    assert history.count() == 2 and counts == [(40, 1)]
