"""Monitoring of application drift from the training cohort and scorecard drift over time."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.columns import numeric_columns
from creditloom.functions.instants import utc_month
from creditloom.operators import drift, scorecards
from creditloom.operators.selection import (
    distinct_applications,
    presence_only,
    resolved_loans,
    select_columns,
)
from creditloom.policy import APPLICATION_TIMES, FREE_TEXT_COLUMNS
from creditloom.sources.tables import read_table, read_tables, write_table
from creditloom.sources.workspace import resolve_output_folder


def _cohort_and_applications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    loans, applications = read_tables(spark, data_dir, "loans", "loan_applications")
    return resolved_loans(loans), applications


def profile_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare null rates, means and category shares between the cohort and the applications."""
    cohort, applications = _cohort_and_applications(spark, data_dir)
    inputs = presence_only(applications.drop(*APPLICATION_TIMES), FREE_TEXT_COLUMNS)
    report = drift.profile_drift(
        cohort, distinct_applications(inputs), FREE_TEXT_COLUMNS
    )
    return write_table(report, resolve_output_folder(spark, output), "drift_report")


def monthly_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each input by application month."""
    cohort, applications = _cohort_and_applications(spark, data_dir)
    monthly_inputs = (
        applications.dropna(subset="submitted_at")
        .withColumn("month", utc_month("submitted_at"))
        .drop(*APPLICATION_TIMES, *FREE_TEXT_COLUMNS)
    )
    psi = drift.stability_index(
        cohort, distinct_applications(monthly_inputs), ["month"]
    )
    return psi.withColumnRenamed("rows", "applications")


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Kolmogorov-Smirnov distance from the cohort and its location per numeric input."""
    cohort, applications = _cohort_and_applications(spark, data_dir)
    numeric_inputs = select_columns(applications, numeric_columns(applications))
    return drift.distribution_shift(cohort, distinct_applications(numeric_inputs))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume, invalid scores, score level, upper tail and change per scorecard."""
    return scorecards.score_drift(read_table(spark, data_dir, "pd_estimates"))
