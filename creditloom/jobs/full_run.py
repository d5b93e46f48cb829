"""Resumable end-to-end pipeline from raw CSV lines to a saved, evaluated model.

Each stage reads only the persisted output of earlier stages. ``progress.json`` lists the completed
stages and their metrics. It is written after a stage's output is complete, so a restart resumes
from the first incomplete stage and never reads partially written output.
"""

import logging
from collections.abc import Callable
from json import JSONDecodeError

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.features import build_feature_file
from creditloom.jobs.ingest import (
    LOAN_TABLE,
    Exports,
    to_loan_book,
    ingest_lines,
    read_exports,
)
from creditloom.jobs.training import evaluate_saved_model, train_on_feature_file
from creditloom.models.estimators import random_forest, get_estimator_params
from creditloom.operators.features import require_feature_inputs
from creditloom.operators.profiling import null_profile
from creditloom.operators.selection import resolved_loans
from creditloom.operators.splitting import TEST, TRAIN
from creditloom.policy import LOAN_KEY
from creditloom.sources.files import (
    join_path,
    exists,
    fingerprint,
    read_json,
    write_json,
)
from creditloom.sources.tables import create_small_dataframe, write_table

log = logging.getLogger(__name__)

Figures = dict[str, int | float | None]
ExportReader = Callable[[SparkSession, str], Exports]

_MODEL_STAGES = ("train", "evaluate")
_COUNTS = (
    "lines",
    "skipped",
    "rejected",
    "accepted",
    "resolved",
    "incomplete",
    "feature_count",
    "train_rows",
    "train_defaults",
    "test_rows",
    "test_defaults",
)


class PipelineRun:
    """Pipeline that builds the model in ``<output>/model`` from the CSV files at ``source``.

    ``read`` loads the source; pass a custom reader for lines stored in a table. If the source files
    change, the next run restarts from the first stage. If only the estimator's parameters change,
    it restarts from the training stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        read: ExportReader = read_exports,
        estimator: Estimator | None = None,
    ):
        self.spark = spark
        self.source = source
        self.output = output
        self.read = read
        self.estimator = estimator or random_forest()
        self.features_dir = join_path(output, "feature_file")
        self.model_dir = join_path(output, "model")
        self._progress_path = join_path(output, "progress.json")

    def run(self) -> DataFrame:
        """Run the pending stages and return a one-row summary accounting for every input line."""
        source_fingerprint = fingerprint(self.spark, self.source)
        finished = self._finished_stages(source_fingerprint)
        for stage in (
            self.ingest,
            self.validate,
            self.build_features,
            self.train,
            self.evaluate,
        ):
            if stage.__name__ in finished:
                log.info("Stage %s is already finished", stage.__name__)
                continue
            self._record(source_fingerprint, finished)
            finished[stage.__name__] = stage()
            log.info("Finished stage %s: %s", stage.__name__, finished[stage.__name__])
        self._record(source_fingerprint, finished)

        metrics = {
            name: value for stage in finished.values() for name, value in stage.items()
        }
        schema = ", ".join(f"{name} bigint" for name in _COUNTS) + ", test_auc double"
        return create_small_dataframe(
            self.spark, [[metrics[name] for name in (*_COUNTS, "test_auc")]], schema
        )

    def _finished_stages(self, source: str) -> dict[str, Figures]:
        if not exists(self.spark, self._progress_path):
            return {}
        try:
            progress = read_json(self.spark, self._progress_path)
        except JSONDecodeError:
            log.warning(
                "%s was cut short; starting from the first stage", self._progress_path
            )
            return {}
        if progress["source"] != source:
            return {}
        stale = (
            ()
            if progress["estimator"] == get_estimator_params(self.estimator)
            else _MODEL_STAGES
        )
        return {
            name: stage
            for name, stage in progress["finished"].items()
            if name not in stale
        }

    def _record(self, source: str, finished: dict[str, Figures]) -> None:
        lineage = {"source": source, "estimator": get_estimator_params(self.estimator)}
        write_json(self.spark, self._progress_path, {**lineage, "finished": finished})

    def _loans(self) -> DataFrame:
        return to_loan_book(self.spark.read.parquet(join_path(self.output, LOAN_TABLE)))

    def ingest(self) -> Figures:
        """Write the typed loan table and quarantine malformed lines."""
        exports = self.read(self.spark, self.source)
        ingested = ingest_lines(exports.lines, self.output, exports.record)
        return {
            "lines": ingested.lines,
            "skipped": ingested.skipped,
            "rejected": ingested.rejected.count(),
            "accepted": ingested.records.count(),
        }

    def validate(self) -> Figures:
        """Validate the input columns and write the null profile of the resolved loans."""
        loans = self._loans()
        require_feature_inputs(loans)
        write_table(
            null_profile(resolved_loans(loans).drop(LOAN_KEY)),
            self.output,
            "null_profile",
        )
        return {}

    def build_features(self) -> Figures:
        """Write the feature file with its imputation medians and category levels."""
        return {
            "resolved": build_feature_file(self._loans(), self.features_dir).count()
        }

    def train(self) -> Figures:
        """Quarantine incomplete rows, then fit and save the model."""
        run = train_on_feature_file(
            self.spark, self.features_dir, self.model_dir, self.estimator
        )
        metrics = {
            "incomplete": run.set_aside,
            "feature_count": len(run.model.features),
        }
        for split_name in (TRAIN, TEST):
            metrics[f"{split_name}_rows"] = run.split.size(split_name)
            metrics[f"{split_name}_defaults"] = run.split.quotas[split_name][1]
        return metrics

    def evaluate(self) -> Figures:
        """Evaluate the saved model on its holdout set."""
        metrics = evaluate_saved_model(self.spark, self.model_dir, self.output)
        return {"test_auc": metrics.first()["roc_auc"]}
