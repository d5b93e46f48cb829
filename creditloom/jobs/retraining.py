"""Detect drift and new outcomes, train a challenger, and promote it only if it beats the champion.

All versions exclude the same stable holdout set, so the champion and challenger are compared on
loans that neither was trained on, using current labels.
"""

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from creditloom.concurrency import run_concurrently
from creditloom.functions.instants import utc_month
from creditloom.jobs.training import prepare_training_features
from creditloom.models.estimators import random_forest
from creditloom.models.registry import DriftAlert, PromotionDecision, ModelRegistry
from creditloom.models.risk_model import RiskModel, fit_model
from creditloom.models.selection import holdout_auc
from creditloom.operators.drift import stability_index
from creditloom.operators.features import drop_leakage, drop_nonpredictive
from creditloom.operators.selection import distinct_applications, labelled_cohort
from creditloom.operators.servicing import with_current_status
from creditloom.operators.splitting import class_sizes, in_stable_holdout
from creditloom.operators.validation import split_by_completeness
from creditloom.policy import (
    APPLICATION_KEY,
    APPLICATION_TIMES,
    LABEL,
    LOAN_KEY,
    STATUS,
)
from creditloom.sources.files import join_path
from creditloom.sources.tables import write_table

log = logging.getLogger(__name__)

_COHORT_TABLE = "cohort"


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds for retraining and promotion.

    ``psi_limit``: an input has drifted when its latest population stability index exceeds this.
    ``min_applications``: minimum monthly sample size for a drift check; fewer are too noisy.
    ``outcome_share``: retrain when changed outcomes exceed this fraction of the champion's cohort.
    ``min_auc_gain``: the challenger must beat the champion's ROC AUC by more than this.
    """

    psi_limit: float = 0.1
    min_applications: int = 30
    outcome_share: float = 0.02
    min_auc_gain: float = 0.0


@dataclass(frozen=True)
class RetrainingSignals:
    """Changes since the champion was trained; ``trigger`` is empty if no threshold was exceeded."""

    trigger: str
    changed_outcomes: int | None = None
    max_psi: float | None = None
    drifted_columns: list[str] = field(default_factory=list)
    drift_month: str | None = None


def _build_cohort(loans: DataFrame) -> DataFrame:
    return drop_nonpredictive(drop_leakage(labelled_cohort(loans)))


def _count_outcomes(trained_on: DataFrame, cohort: DataFrame) -> tuple[int, int]:
    """Count the labels in the training cohort, and the labels added, changed or removed since."""
    previous_labels = trained_on.select(LOAN_KEY, col(LABEL).alias("earlier"))
    joined = previous_labels.join(cohort.select(LOAN_KEY, LABEL), LOAN_KEY, "full")
    label_changed = ~col("earlier").eqNullSafe(col(LABEL))
    return joined.agg(count("earlier"), count_if(label_changed)).first()


def _compute_latest_drift(
    trained_on: DataFrame, applications: DataFrame, policy: RetrainingPolicy
) -> tuple[str | None, dict[str, float]]:
    """Return the latest month with enough applications, and each input's PSI for that month."""
    with_month = applications.withColumn("month", utc_month("submitted_at"))
    counts = with_month.groupBy("month").agg(
        count_distinct(APPLICATION_KEY).alias("applications")
    )
    eligible_months = counts.filter(col("applications") >= policy.min_applications)
    month = eligible_months.agg(F.max("month")).first()[0]
    if month is None:
        return None, {}
    inputs = drop_nonpredictive(with_month.filter(col("month") == month)).drop(
        *APPLICATION_TIMES
    )
    psi_df = stability_index(trained_on, distinct_applications(inputs))
    return f"{month:%Y-%m}", dict(psi_df.select("column_name", "psi").collect())


def compute_retraining_signals(
    trained_on: DataFrame,
    cohort: DataFrame,
    applications: DataFrame,
    policy: RetrainingPolicy,
) -> RetrainingSignals:
    """Compare the champion's cohort with current outcomes and the latest month's applications."""
    tasks = (
        partial(_count_outcomes, trained_on, cohort),
        partial(_compute_latest_drift, trained_on, applications, policy),
    )
    (baseline_count, changed_count), (month, psi) = run_concurrently(
        cohort.sparkSession, tasks
    )
    drifted = sorted(name for name, value in psi.items() if value > policy.psi_limit)
    reasons = {
        "drift": drifted,
        "outcomes": changed_count > policy.outcome_share * baseline_count,
    }
    trigger = "+".join(reason for reason, triggered in reasons.items() if triggered)
    return RetrainingSignals(
        trigger, changed_count, max(psi.values(), default=None), drifted, month
    )


def _train_and_register_version(
    registry: ModelRegistry,
    cohort: DataFrame,
    signals: RetrainingSignals,
    policy: RetrainingPolicy,
    estimator: Estimator,
) -> None:
    """Train and save the next version, compare it with the deployed one, and record the result."""
    spark = registry.spark
    version = len(registry.decisions()) + 1
    champion_version = registry.deployed_version()
    model_dir = registry.model_dir(version)
    cohort = write_table(cohort, model_dir, _COHORT_TABLE)
    features, encoder = prepare_training_features(
        cohort.filter(~in_stable_holdout()), model_dir
    )
    class_counts = class_sizes(features)
    challenger = fit_model(estimator, features, encoder, class_counts)

    def encode_holdout(model: RiskModel) -> DataFrame:
        holdout_loans = cohort.filter(in_stable_holdout()).drop(STATUS)
        return split_by_completeness(model.encode(holdout_loans))[0]

    def evaluate_champion() -> float | None:
        if champion_version is None:
            return None
        champion = RiskModel.load(spark, registry.model_dir(champion_version))
        return holdout_auc(champion, encode_holdout(champion))

    holdout = encode_holdout(challenger)
    save = partial(challenger.save, spark, model_dir)
    auc, champion_auc, holdout_rows, _ = run_concurrently(
        spark,
        [
            partial(holdout_auc, challenger, holdout),
            evaluate_champion,
            holdout.count,
            save,
        ],
    )
    comparable = auc is not None and champion_auc is not None
    promoted = champion_version is None or (
        comparable and auc - champion_auc > policy.min_auc_gain
    )
    log.info(
        "Version %d: AUC %s against %s; promoted: %s",
        version,
        auc,
        champion_auc,
        promoted,
    )
    registry.record(
        PromotionDecision(
            version=version,
            **vars(signals),
            train_rows=sum(class_counts.values()),
            holdout_rows=holdout_rows,
            holdout_auc=auc,
            champion_version=champion_version,
            champion_auc=champion_auc,
            promoted=promoted,
        )
    )


def _load_cohort(registry: ModelRegistry, version: int) -> DataFrame:
    return registry.spark.read.parquet(
        join_path(registry.model_dir(version), _COHORT_TABLE)
    )


def retrain_if_needed(
    loans: DataFrame,
    updates: DataFrame,
    applications: DataFrame,
    registry: ModelRegistry,
    policy: RetrainingPolicy = RetrainingPolicy(),
    estimator: Estimator | None = None,
) -> DataFrame:
    """Run one monitoring and retraining cycle, and return the registry's history.

    An empty registry is initialized with a model trained on the loan book snapshot, before any
    updates. Drift is recorded as an alert. Retraining is skipped if the latest version was trained
    on the same cohort, since it would produce the same model, so the job is safe to schedule.
    """
    estimator = estimator or random_forest()
    if registry.deployed_version() is None:
        _train_and_register_version(
            registry,
            _build_cohort(loans),
            RetrainingSignals("initial"),
            policy,
            estimator,
        )

    champion_version = registry.deployed_version()
    latest_version = len(registry.decisions())
    cohort = _build_cohort(with_current_status(loans, updates))
    signals = compute_retraining_signals(
        _load_cohort(registry, champion_version), cohort, applications, policy
    )
    if drifted := signals.drifted_columns:
        log.warning("Inputs drifted in %s: %s", signals.drift_month, ", ".join(drifted))
        registry.raise_alert(
            DriftAlert(signals.drift_month, champion_version, signals.max_psi, drifted)
        )
    changed_count = signals.changed_outcomes
    if signals.trigger and latest_version != champion_version:
        _, changed_count = _count_outcomes(
            _load_cohort(registry, latest_version), cohort
        )
    if signals.trigger and changed_count:
        _train_and_register_version(registry, cohort, signals, policy, estimator)
    else:
        log.info("There is nothing new to learn from: %s", signals)
    return registry.history()
