"""Structured Streaming jobs that read from a data directory.

Each job processes all available files and returns its output table. When rerun with the same
``output``, it resumes from its checkpoint and processes only new files. If ``every`` is set to a
trigger interval, such as ``"5 minutes"``, the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.training import train_and_save_forest
from creditloom.operators.selection import resolved_loans
from creditloom.sources.files import join_path
from creditloom.sources.tables import read_table, read_tables, stream_table
from creditloom.sources.workspace import resolve_output_folder
from creditloom.streaming import applications, estimates, ingest, labels
from creditloom.streaming.runner import has_started


def stream_ingest_loan_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming CSV lines exactly once and return the file ledger."""
    output_dir = resolve_output_folder(spark, output)
    line_stream = stream_table(spark, data_dir, "loan_csv_lines")
    ingest.start_ingestion(line_stream, output_dir, every).awaitTermination()
    return ingest.read_file_ledger(spark, output_dir)


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each application once, using a saved random forest or one trained on the first run."""
    output_dir = resolve_output_folder(spark, output)
    if not model_dir and not has_started(spark, output_dir):
        train_and_save_forest(read_table(spark, data_dir, "loans"), output_dir)
    application_stream = stream_table(spark, data_dir, "loan_applications")
    model_dir = model_dir or join_path(output_dir, "model")
    applications.start_scoring(
        application_stream, model_dir, output_dir, every
    ).awaitTermination()
    return applications.read_scores(spark, output_dir)


def stream_application_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily volume, lateness, amounts, means and missing values of incoming applications."""
    output_dir = resolve_output_folder(spark, output)
    application_stream = stream_table(spark, data_dir, "loan_applications")
    applications.start_daily_monitor(
        application_stream, output_dir, every
    ).awaitTermination()
    return applications.read_daily_metrics(spark, output_dir)


def stream_unseen_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each category level seen in applications but not in the training cohort."""
    output_dir = resolve_output_folder(spark, output)
    application_stream = stream_table(spark, data_dir, "loan_applications")
    cohort = resolved_loans(read_table(spark, data_dir, "loans"))
    applications.start_level_alerts(
        application_stream, cohort, output_dir, every
    ).awaitTermination()
    return applications.read_level_alerts(spark, output_dir)


def stream_loan_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the current status, label and first default of each loan in the update stream."""
    output_dir = resolve_output_folder(spark, output)
    update_stream = stream_table(spark, data_dir, "loan_updates")
    labels.start_labelling(update_stream, output_dir, every).awaitTermination()
    return labels.read_labels(spark, output_dir)


def stream_expected_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each state's expected loss as newer estimates replace older ones."""
    output_dir = resolve_output_folder(spark, output)
    estimate_stream = stream_table(spark, data_dir, "pd_estimates")
    loans, lgd_rates = read_tables(spark, data_dir, "loans", "lgd_rates")
    estimates.start_expected_loss(
        estimate_stream, loans, lgd_rates, output_dir, every
    ).awaitTermination()
    return estimates.read_state_losses(spark, output_dir)


def stream_estimate_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each estimate to the defaults reported within one year after it."""
    output_dir = resolve_output_folder(spark, output)
    streams = (
        stream_table(spark, data_dir, name) for name in ("pd_estimates", "loan_updates")
    )
    estimates.start_outcome_matching(*streams, output_dir, every).awaitTermination()
    return estimates.read_outcomes(spark, output_dir)
