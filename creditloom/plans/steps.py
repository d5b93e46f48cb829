"""Individual profiling and feature build steps, for inspecting the rows behind a report."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from creditloom.functions.columns import column, columns_with_suffix, text_columns
from creditloom.operators import cohort, features, selection
from creditloom.operators.encoder import FeatureEncoder, fit_medians, impute
from creditloom.policy import (
    JOINT_COLUMNS,
    JOINT_SUFFIX,
    LABEL,
    LOAN_KEY,
    NO_EVENT_SENTINEL,
    RECENCY_COLUMNS,
    STATUS,
    ZERO_FILLED_COLUMNS,
)
from creditloom.sources.tables import read_loans


def income_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each loan's income, income verification, amount and status columns."""
    columns = [LOAN_KEY, *cohort.INCOME_COLUMNS]
    return selection.select_columns(read_loans(spark, data_dir), columns)


def joint_borrower_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the loan key and the columns with the ``_joint`` suffix."""
    loans = read_loans(spark, data_dir)
    return selection.select_columns(
        loans, [LOAN_KEY, *columns_with_suffix(loans, JOINT_SUFFIX)]
    )


def text_valued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each loan's string columns, which the feature build must encode or drop."""
    loans = read_loans(spark, data_dir)
    return selection.select_columns(loans, [LOAN_KEY, *text_columns(loans)])


def cohort_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved loans, unchanged."""
    return selection.resolved_loans(read_loans(spark, data_dir))


def loans_with_joint_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved loans that have a joint income."""
    loans = selection.resolved_loans(read_loans(spark, data_dir))
    return loans.filter(selection.is_complete(loans, ["annual_income_joint"]))


def inconsistent_joint_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans where any joint-borrower column is inconsistent with the application type."""
    loans = selection.nan_to_null(read_loans(spark, data_dir))
    joint_cols = map(column, columns_with_suffix(loans, JOINT_SUFFIX))
    violations = (
        cohort.missing_when_joint(c) | cohort.present_when_individual(c)
        for c in joint_cols
    )
    return loans.filter(reduce(or_, violations, lit(False)))


def distinct_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status with its label, sorted by label."""
    status_labels = selection.with_label(
        read_loans(spark, data_dir).select(STATUS).distinct()
    )
    return status_labels.orderBy(LABEL, asc_nulls_last(STATUS))


def without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans without the leakage columns, which are only known after origination."""
    return features.drop_leakage(read_loans(spark, data_dir))


def without_nonpredictive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans without the string columns that are excluded from encoding."""
    return features.drop_nonpredictive(read_loans(spark, data_dir))


def labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with the ``default`` label added."""
    return selection.with_label(read_loans(spark, data_dir))


def labelled_resolved_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved loans with the status column replaced by the label."""
    return features.keep_resolved(labelled_loans(spark, data_dir))


def joint_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with the ``is_joint_app`` flag added."""
    return features.flag_joint_application(read_loans(spark, data_dir))


def zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with nulls filled with 0 in the columns where missing means none."""
    fill_values = dict.fromkeys([*JOINT_COLUMNS, *ZERO_FILLED_COLUMNS], 0)
    return features.fill_missing(read_loans(spark, data_dir), fill_values)


def joint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with the joint flag added and nulls in joint-borrower columns filled."""
    return features.joint_features(read_loans(spark, data_dir))


def events_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with the ``ever_delinquent`` and ``ever_90d_late`` flags added."""
    return features.flag_past_events(read_loans(spark, data_dir))


def sentinel_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with nulls in recency columns filled with the no-event sentinel (999)."""
    return features.fill_missing(
        read_loans(spark, data_dir), dict.fromkeys(RECENCY_COLUMNS, NO_EVENT_SENTINEL)
    )


def delinquency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with the event flags added and nulls in recency columns filled."""
    return features.delinquency_features(read_loans(spark, data_dir))


def grades_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans with grades A to G ordinal-encoded as 1 to 7."""
    return features.encode_ordinal(read_loans(spark, data_dir))


def _prepared_cohort(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureEncoder]:
    prepared = features.prepare_cohort(read_loans(spark, data_dir))
    return prepared, FeatureEncoder.fit(prepared)


def categories_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared cohort with its categorical columns one-hot encoded."""
    prepared, encoder = _prepared_cohort(spark, data_dir)
    return encoder.one_hot(prepared)


def medians_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared cohort after median imputation."""
    prepared = features.prepare_cohort(read_loans(spark, data_dir))
    return impute(prepared, fit_medians(prepared))


def encoded_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all loans, including open ones, using the cohort's medians and category levels."""
    _, encoder = _prepared_cohort(spark, data_dir)
    return encoder.transform(read_loans(spark, data_dir))
