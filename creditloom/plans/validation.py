"""Data quality checks for raw loans, the feature build and the training data."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.features import build_feature_file
from creditloom.jobs.validate import quarantine_loans
from creditloom.operators import audit, profiling
from creditloom.operators.encoder import build_features
from creditloom.operators.validation import (
    gate_report,
    require_trainable,
    rule_violations,
    split_by_completeness,
)
from creditloom.policy import LOAN_KEY, STATUS
from creditloom.sources.tables import read_loans, write_table
from creditloom.sources.workspace import resolve_output_folder


def validate_raw_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the loans that violate each validation rule the feature build relies on."""
    report = rule_violations(read_loans(spark, data_dir))
    return write_table(
        report, resolve_output_folder(spark, output), "validation_report"
    )


def quarantine_invalid_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid loans separately, and return each invalid loan's rule violations."""
    _, quarantined = quarantine_loans(
        read_loans(spark, data_dir), resolve_output_folder(spark, output)
    )
    return quarantined.select(LOAN_KEY, STATUS, "broken_rules")


def feature_build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table shape, nulls, leakage columns and flag counts after each feature build step."""
    return audit.feature_build_audit(read_loans(spark, data_dir))


def readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loan book and its feature table, reporting whether each is ready for training."""
    loans = read_loans(spark, data_dir)
    features, _ = build_features(loans)
    return audit.readiness_report(loans, features)


def remaining_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that still contain nulls after the feature build."""
    features, _ = build_features(read_loans(spark, data_dir))
    return profiling.remaining_nulls(features)


def total_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null values remaining after the feature build."""
    features, _ = build_features(read_loans(spark, data_dir))
    return profiling.total_nulls(features)


def training_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature file, read it back, and report the nulls that would block training."""
    features = build_feature_file(
        read_loans(spark, data_dir), resolve_output_folder(spark, output)
    )
    return gate_report(features)


def scan_validated_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the complete rows of the feature file after validating them for training."""
    features = build_feature_file(
        read_loans(spark, data_dir), resolve_output_folder(spark, output)
    )
    complete_rows, _ = split_by_completeness(features)
    require_trainable(complete_rows)
    return complete_rows
