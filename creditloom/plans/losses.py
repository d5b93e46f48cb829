"""Expected loss reports based on external scorecard estimates, and backtests of their inputs."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import losses, month_ends
from creditloom.operators.servicing import REPORTED_MONTHS, YEAR_AFTER_CUT
from creditloom.policy import LOAN_KEY
from creditloom.sources.tables import read_tables, write_table
from creditloom.sources.workspace import resolve_output_folder


def _load_expected_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.loans_with_expected_loss(
        *read_tables(spark, data_dir, "loans", "pd_estimates", "lgd_rates")
    )


def expected_loss_per_loan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the expected loss of each loan with a balance; null if its PD or LGD is missing."""
    columns = (LOAN_KEY, "estimate_id", "pd", "lgd", "ead", "expected_loss")
    loan_losses = _load_expected_losses(spark, data_dir).select(*columns)
    return write_table(loan_losses, resolve_output_folder(spark, output), "loan_losses")


def expected_loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exposure and expected loss by state and grade, with subtotals and a grand total."""
    return losses.loss_rollup(_load_expected_losses(spark, data_dir))


def top_expected_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a watch list of the ten largest expected losses in each state."""
    return losses.largest_losses(_load_expected_losses(spark, data_dir))


def monthly_loss_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end expected loss by sub-grade, with the change broken down by driver."""
    tables = read_tables(
        spark, data_dir, "loans", "loan_updates", "pd_estimates", "lgd_rates"
    )
    return month_ends.loss_movement(*tables, REPORTED_MONTHS)


def expected_loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorecard's expected defaults and losses at cutoff with 12-month actuals."""
    tables = read_tables(
        spark, data_dir, "loans", "pd_estimates", "lgd_rates", "loan_updates"
    )
    return losses.loss_backtest(*tables, YEAR_AFTER_CUT)


def lgd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assumed and realized loss given default (LGD) for each sub-grade."""
    return losses.lgd_backtest(
        *read_tables(spark, data_dir, "loans", "loan_updates", "lgd_rates")
    )
