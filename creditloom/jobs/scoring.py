"""Score open loans with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from creditloom.jobs.training import evaluate_saved_model, load_holdout
from creditloom.models.risk_model import PROBABILITY, RiskModel
from creditloom.operators.joins import repartition_if_needed
from creditloom.operators.losses import (
    exposures,
    losses_by_sub_grade,
    realized_loss_share,
    with_expected_loss,
)
from creditloom.operators.month_ends import live_accuracy
from creditloom.operators.selection import open_loans
from creditloom.operators.servicing import Period
from creditloom.policy import LOAN_KEY
from creditloom.sources.files import join_path, write_json
from creditloom.sources.tables import write_table

UNCALIBRATED_NOTICE = (
    "The probability is the score of a class-weighted model fitted on resolved loans. It is "
    "uncalibrated and has no time horizon, so these losses rank risk and are not a forecast."
)
TWELVE_MONTH_NOTICE = (
    "The probability is that of being reported late or charged off within 12 months, as learned "
    "from the year after the cut. Loss rates are scaled to what the training loans' defaults "
    "really lost, which allows for recoveries and for principal repaid before a default."
)


def score_loans(
    loans: DataFrame, model_dir: str, output: str, key: str = LOAN_KEY
) -> DataFrame:
    """Write each raw loan's default probability and class to ``scores``. No label is required."""
    model = RiskModel.load(loans.sparkSession, model_dir)
    return write_table(
        model.score(repartition_if_needed(loans, key), keep=[key]), output, "scores"
    )


def price_open_book(
    loans: DataFrame,
    lgd_rates: DataFrame,
    model_dir: str,
    output: str,
    notice: str = UNCALIBRATED_NOTICE,
) -> DataFrame:
    """Write expected losses for open loans using a saved model, per loan and by sub-grade.

    ``notice`` explains how to interpret the model's probability. It is written to ``notice.json``
    and set as the ``expected_loss`` column comment on the totals.
    """
    spark = loans.sparkSession
    model = RiskModel.load(spark, model_dir)
    loan_exposures = exposures(
        repartition_if_needed(open_loans(loans), LOAN_KEY), lgd_rates, "inner"
    )
    scored = model.score(loan_exposures, keep=[LOAN_KEY, "sub_grade", "lgd", "ead"])
    losses = write_table(
        with_expected_loss(scored, pd=PROBABILITY), output, "loan_losses"
    )
    totals = losses_by_sub_grade(losses).withMetadata(
        "expected_loss", {"comment": notice}
    )
    write_json(spark, join_path(output, "notice.json"), {"notice": notice})
    return write_table(totals, output, "sub_grade_losses")


def estimate_net_loss_rates(
    loans: DataFrame,
    updates: DataFrame,
    lgd_rates: DataFrame,
    horizon: Period,
    model_dir: str,
) -> DataFrame:
    """Scale LGD rates to realized losses for a horizon model, excluding the model's holdout set."""
    training_loans = loans.join(
        load_holdout(loans.sparkSession, model_dir), LOAN_KEY, "left_anti"
    )
    loss_ratio = realized_loss_share(training_loans, updates, lgd_rates, horizon)
    return lgd_rates.withColumn("lgd", col("lgd") * loss_ratio)


def monitor_scores(
    scores: DataFrame, updates: DataFrame, period: Period, model_dir: str, output: str
) -> DataFrame:
    """Write the stored scores' live performance and the holdout ROC AUC to ``monthly_accuracy``."""
    spark = scores.sparkSession
    holdout_auc = evaluate_saved_model(spark, model_dir, output).first()["roc_auc"]
    report = live_accuracy(
        spark, scores.filter("scorable"), PROBABILITY, updates, period
    )
    report = report.withColumn("holdout_auc", lit(holdout_auc).cast("double"))
    return write_table(report, output, "monthly_accuracy")
