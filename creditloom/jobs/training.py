"""Train, save and evaluate models."""

import logging
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from creditloom.concurrency import run_concurrently
from creditloom.jobs.features import drop_text_columns
from creditloom.models.estimators import logistic_regression, random_forest
from creditloom.models.risk_model import PROBABILITY, RiskModel, fit_model
from creditloom.models.vectors import model_features
from creditloom.operators.encoder import FeatureEncoder
from creditloom.operators.features import prepare, prepare_cohort
from creditloom.operators.indicators import to_coded_layout
from creditloom.operators.joins import repartition_if_needed
from creditloom.operators.metrics import evaluate_scores
from creditloom.operators.selection import is_complete, open_loans, select_columns
from creditloom.operators.servicing import Period, with_period_outcome
from creditloom.operators.splitting import TEST, TRAIN, Holdout, stratified_split
from creditloom.operators.validation import (
    require_trainable,
    require_trainable_schema,
    split_by_completeness,
)
from creditloom.policy import LABEL, LOAN_KEY, STATUS
from creditloom.sources.feature_file import read_feature_file
from creditloom.sources.files import join_path
from creditloom.sources.tables import write_table

log = logging.getLogger(__name__)

_FEATURE_TABLE = "feature_rows"
_HOLDOUT_TABLE = "holdout"


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its train/test split, and the number of incomplete rows excluded."""

    model: RiskModel
    split: Holdout
    set_aside: int = 0

    @property
    def holdout(self) -> DataFrame:
        """The test rows, which were excluded from training."""
        return self.split.part(TEST)

    def save(self, model_dir: str) -> None:
        """Save the model together with its holdout set for later evaluation."""
        spark = self.split.rows.sparkSession
        save_tasks = (
            partial(self.model.save, spark, model_dir),
            partial(write_table, self.holdout, model_dir, _HOLDOUT_TABLE),
        )
        run_concurrently(spark, save_tasks)
        log.info("Saved the model in %s", model_dir)


def train(
    features: DataFrame,
    encoder: FeatureEncoder | None = None,
    estimator: Estimator | None = None,
    balanced: bool = True,
    max_fit_rows: int | None = None,
    known_complete: bool = False,
) -> TrainingRun:
    """Validate a feature table, make a stratified 80/20 split and fit on the training set.

    The estimator defaults to a random forest. With ``balanced``, both classes get equal weight.
    ``max_fit_rows`` saves time by fitting on a stratified sample of the training set; by default
    the full set is used.
    Set ``known_complete`` if incomplete rows were already removed, to skip a pass over the data.
    """
    validate = require_trainable_schema if known_complete else require_trainable
    # If both tasks fail, the validation error takes precedence.
    tasks = (partial(validate, features), partial(stratified_split, features))
    _, split = run_concurrently(features.sparkSession, tasks)
    feature_count = len(model_features(features))
    for split_name in (TRAIN, TEST):
        row_count = split.size(split_name)
        rate = split.quotas[split_name][1] / row_count
        log.info(
            "%s: %d rows x %d features, default rate %.3f",
            split_name,
            row_count,
            feature_count,
            rate,
        )
    fit_split = split
    if max_fit_rows and max_fit_rows < split.size(TRAIN) - 1:
        fit_split = stratified_split(
            split.part(TRAIN), 1 - Fraction(max_fit_rows, split.size(TRAIN))
        )
        log.info("Fitting on a sample of %d training rows", fit_split.size(TRAIN))
    model = fit_model(
        estimator or random_forest(),
        fit_split.part(TRAIN),
        encoder,
        fit_split.quotas[TRAIN],
        balanced,
    )
    return TrainingRun(model, split)


def prepare_training_features(
    loans: DataFrame, output: str
) -> tuple[DataFrame, FeatureEncoder]:
    """Write complete, encoded resolved loans to ``feature_rows``; return them with the encoder.

    Materializing the rows avoids re-encoding the book on each splitting, fitting and scoring pass.
    """
    cohort = prepare_cohort(loans)
    encoder = FeatureEncoder.fit(cohort)
    complete, _ = split_by_completeness(drop_text_columns(encoder.encode_coded(cohort)))
    return (
        write_table(repartition_if_needed(complete, LOAN_KEY), output, _FEATURE_TABLE),
        encoder,
    )


def train_on_loans(
    loans: DataFrame, output: str, estimator: Estimator | None = None
) -> TrainingRun:
    """Train directly on raw loans, producing the same model as training on their feature file."""
    return train(
        *prepare_training_features(loans, output), estimator, known_complete=True
    )


def train_and_save_forest(loans: DataFrame, output: str) -> str:
    """Train a random forest on raw loans, save it to ``<output>/model`` and return that path."""
    model_dir = join_path(output, "model")
    train_on_loans(loans, model_dir).save(model_dir)
    return model_dir


def train_on_feature_file(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    estimator: Estimator | None = None,
    quarantine_incomplete: bool = True,
    max_fit_rows: int | None = None,
) -> TrainingRun:
    """Train on a feature file, and save the model with its encoder and holdout set.

    Rows containing nulls are written to ``incomplete_rows``. If ``quarantine_incomplete`` is false,
    any such row fails the run instead.
    """
    # The CSV is parsed once; subsequent passes read only the columns they need.
    parsed = to_coded_layout(read_feature_file(spark, features_path))
    observation = Observation()
    observed = parsed.observe(
        observation, count_if(~is_complete(parsed)).alias("incomplete")
    )
    features = write_table(observed, model_dir, _FEATURE_TABLE)
    incomplete_count = observation.get["incomplete"]
    if quarantine_incomplete:
        features, incomplete = split_by_completeness(features)
        write_table(
            incomplete if incomplete_count else incomplete.limit(0),
            model_dir,
            "incomplete_rows",
        )
        log.info("Set aside %d rows that hold a null", incomplete_count)
    elif incomplete_count:
        require_trainable(features)
    has_encoder = FeatureEncoder.is_saved(spark, features_path)
    encoder = FeatureEncoder.load(spark, features_path) if has_encoder else None
    run = train(
        features, encoder, estimator, max_fit_rows=max_fit_rows, known_complete=True
    )
    run.save(model_dir)
    return replace(run, set_aside=incomplete_count)


def load_holdout(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the holdout set saved with a model."""
    return spark.read.parquet(join_path(model_dir, _HOLDOUT_TABLE))


def evaluate_saved_model(spark: SparkSession, model_dir: str, output: str) -> DataFrame:
    """Score a saved model's holdout into ``holdout_scores``, then write and return ``metrics``."""
    model = RiskModel.load(spark, model_dir)
    scored = model.score_features(load_holdout(spark, model_dir))
    scores = write_table(
        scored.select(LOAN_KEY, LABEL, PROBABILITY, "predicted"),
        output,
        "holdout_scores",
    )
    metrics = evaluate_scores(scores, PROBABILITY).withColumnsRenamed(
        {"loans": "test_rows", "defaults": "test_defaults"}
    )
    return write_table(metrics, output, "metrics")


def train_horizon_model(
    loans: DataFrame, updates: DataFrame, horizon: Period, model_dir: str
) -> TrainingRun:
    """Train and save a model of the probability that an open loan defaults within ``horizon``.

    Unweighted logistic regression is calibrated by construction: its mean probability on the
    training rows equals their default rate, as the expected-loss formula requires.
    """
    encoder = FeatureEncoder.fit(prepare_cohort(loans))
    encoded = encoder.encode_coded(prepare(open_loans(loans).drop(STATUS)))
    scorable, _ = split_by_completeness(drop_text_columns(encoded))
    labelled = with_period_outcome(scorable, updates, horizon)
    features = select_columns(labelled, [*scorable.columns, LABEL])
    features = write_table(features, model_dir, _FEATURE_TABLE)
    run = train(
        features, encoder, logistic_regression(), balanced=False, known_complete=True
    )
    run.save(model_dir)
    return run
