"""Batch scoring of open loans with saved models.

Each query takes the ``model_dir`` of a saved model. If omitted, a model is trained and saved first.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.scoring import (
    TWELVE_MONTH_NOTICE,
    monitor_scores,
    price_open_book,
    estimate_net_loss_rates,
    score_loans,
)
from creditloom.jobs.training import train_and_save_forest, train_horizon_model
from creditloom.models.explain import score_contributions, top_reasons
from creditloom.operators.joins import repartition_if_needed
from creditloom.operators.selection import open_loans
from creditloom.operators.servicing import REPORTED_MONTHS, YEAR_AFTER_CUT, current_book
from creditloom.policy import LOAN_KEY
from creditloom.sources.files import join_path
from creditloom.sources.tables import read_loans, read_table, read_tables, write_table
from creditloom.sources.workspace import resolve_output_folder


def score_open_loans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the default probability and class of each open loan."""
    loans = read_loans(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    return score_loans(
        open_loans(loans),
        model_dir or train_and_save_forest(loans, output_dir),
        output_dir,
    )


def monitor_deployed_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the deployed random forest on the outcomes known as of each month end."""
    output_dir = resolve_output_folder(spark, output)
    model_dir = model_dir or train_and_save_forest(
        read_loans(spark, data_dir), output_dir
    )
    scores = score_open_loans(spark, data_dir, output_dir, model_dir)
    updates = read_table(spark, data_dir, "loan_updates")
    return monitor_scores(scores, updates, REPORTED_MONTHS, model_dir, output_dir)


def model_expected_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute open-loan expected loss by sub-grade from uncalibrated scores with no horizon."""
    loans = read_loans(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    lgd_rates = read_table(spark, data_dir, "lgd_rates")
    return price_open_book(
        loans,
        lgd_rates,
        model_dir or train_and_save_forest(loans, output_dir),
        output_dir,
    )


def twelve_month_expected_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the 12-month expected loss of currently open loans by sub-grade.

    Uses the servicer's latest statuses and balances and calibrated default probabilities.
    ``lgd`` is adjusted for defaults that cure.
    """
    loans = read_loans(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    updates, lgd_rates = read_tables(spark, data_dir, "loan_updates", "lgd_rates")
    if not model_dir:
        model_dir = join_path(output_dir, "model")
        train_horizon_model(loans, updates, YEAR_AFTER_CUT, model_dir)
    lgd_rates = estimate_net_loss_rates(
        loans, updates, lgd_rates, YEAR_AFTER_CUT, model_dir
    )
    current_open_loans = write_table(
        open_loans(current_book(loans, updates)), output_dir, "open_loans"
    )
    return price_open_book(
        current_open_loans, lgd_rates, model_dir, output_dir, TWELVE_MONTH_NOTICE
    )


def explain_loan_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return up to four features that most increased each open loan's default probability."""
    loans = read_loans(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    contributions = score_contributions(
        repartition_if_needed(open_loans(loans), LOAN_KEY),
        model_dir or train_and_save_forest(loans, output_dir),
    )
    return write_table(top_reasons(contributions), output_dir, "reasons")
