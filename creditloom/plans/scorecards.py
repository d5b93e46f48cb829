"""Evaluation of external scorecards, using their latest valid estimate for each resolved loan."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import metrics, scorecards
from creditloom.operators.isotonic import apply_calibration, fit_calibration
from creditloom.operators.scorecards import SCORECARD
from creditloom.sources.tables import read_table, write_table
from creditloom.sources.workspace import materialize, resolve_output_folder


def _load_rated_outcomes(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    estimates = read_table(spark, data_dir, "pd_estimates")
    return scorecards.rated_outcomes(
        estimates, read_table(spark, data_dir, "loans"), keep
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F-measure per scorecard at threshold 0.5."""
    return metrics.confusion_metrics(
        _load_rated_outcomes(spark, data_dir), "pd", [SCORECARD]
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's exact ROC AUC, class separation and average precision."""
    return metrics.ranking_metrics(
        _load_rated_outcomes(spark, data_dir), "pd", [SCORECARD]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's full ROC and precision-recall curves and flag its best threshold."""
    return metrics.roc_curve(_load_rated_outcomes(spark, data_dir), "pd", [SCORECARD])


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of defaults by risk decile for each scorecard."""
    return metrics.score_deciles(
        _load_rated_outcomes(spark, data_dir), "pd", [SCORECARD]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed default rates by scorecard and score band."""
    return metrics.calibration_table(
        _load_rated_outcomes(spark, data_dir), "pd", [SCORECARD]
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and apply an isotonic calibration from score to default rate for each scorecard."""
    counts = (
        _load_rated_outcomes(spark, data_dir)
        .groupBy(SCORECARD, "pd")
        .agg(*metrics.outcome_counts())
    )
    counts = materialize(counts)
    calibration_map = fit_calibration(counts, "pd", [SCORECARD])
    saved_map = write_table(
        calibration_map, resolve_output_folder(spark, output), "calibration_map"
    )
    return apply_calibration(counts, saved_map, "pd", [SCORECARD])


def auc_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROC AUC and predicted versus observed default rate by scorecard and state."""
    outcomes_with_state = _load_rated_outcomes(spark, data_dir, "state").dropna(
        subset="state"
    )
    return metrics.segment_performance(outcomes_with_state, "pd", [SCORECARD, "state"])


def compare_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of scorecards on the loans that both scored."""
    return scorecards.compare_scorecards(_load_rated_outcomes(spark, data_dir))


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's ROC AUC with its 95% confidence interval."""
    return metrics.auc_interval(
        _load_rated_outcomes(spark, data_dir), "pd", [SCORECARD]
    )
