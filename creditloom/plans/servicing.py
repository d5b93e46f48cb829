"""Queries over the servicer's loan updates after the cutoff date."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.refresh import merge_updates, refresh_features
from creditloom.operators import servicing, survival, transitions
from creditloom.operators.servicing import REPORTED_MONTHS, YEAR_AFTER_CUT
from creditloom.policy import LOAN_KEY
from creditloom.sources.schemas import SERVICED_COLUMNS
from creditloom.sources.tables import read_loans, read_table, read_tables
from creditloom.sources.workspace import resolve_output_folder


def merge_loan_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving, duplicate and corrected updates into a stored copy of the loan book."""
    loans = read_loans(spark, data_dir)
    updates = read_table(spark, data_dir, "loan_updates")
    merged = merge_updates(loans, updates, resolve_output_folder(spark, output))
    return merged.select(LOAN_KEY, *SERVICED_COLUMNS, "update_id", "effective_at")


def upsert_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored feature table and list the loans whose label changed since the cutoff."""
    loans = read_loans(spark, data_dir)
    updates = read_table(spark, data_dir, "loan_updates")
    feature_table = refresh_features(
        loans, updates, resolve_output_folder(spark, output)
    )
    return servicing.label_changes(loans, feature_table)


def twelve_month_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-month default rate by grade for loans open at the cutoff date."""
    loans, updates = read_tables(spark, data_dir, "loans", "loan_updates")
    return servicing.default_rate_by_grade(loans, updates, YEAR_AFTER_CUT)


def realized_default_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure at default and loss given default for each loan reported in default."""
    return servicing.realized_default_losses(
        *read_tables(spark, data_dir, "loans", "loan_updates")
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly transitions between each pair of loan statuses."""
    loans, updates = read_tables(spark, data_dir, "loans", "loan_updates")
    return transitions.roll_rates(loans, updates, REPORTED_MONTHS)


def charge_off_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 12-month and lifetime charge-off probabilities of active loans."""
    loans, updates = read_tables(spark, data_dir, "loans", "loan_updates")
    return transitions.charge_off_outlook(loans, updates, REPORTED_MONTHS)


def default_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate default probability by grade and loan age, treating open loans as right-censored."""
    loans, updates = read_tables(spark, data_dir, "loans", "loan_updates")
    return survival.term_structure(loans, updates, REPORTED_MONTHS)
