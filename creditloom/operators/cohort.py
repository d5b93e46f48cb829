"""Reports on loan statuses, joint applications and the resolved cohort."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    sqrt,
    when,
)

from creditloom.functions.columns import columns_with_suffix
from creditloom.functions.numbers import safe_divide, round_half_even, sample_variance
from creditloom.functions.status import is_default, is_open, is_resolved
from creditloom.operators.metrics import (
    auc_from_thresholds,
    threshold_table_from_counts,
    outcome_counts,
)
from creditloom.operators.ordering import with_position
from creditloom.operators.reshape import (
    COLUMN_NAME,
    EXACT_NUMBER_COLUMNS,
    for_every_column,
    summarize_columns,
    count_column_values,
    count_numeric_values,
)
from creditloom.operators.selection import (
    is_complete,
    labelled_cohort,
    nan_to_null,
    resolved_loans,
    with_label,
)
from creditloom.policy import (
    INDIVIDUAL,
    JOINT,
    JOINT_SUFFIX,
    LABEL,
    LEAKAGE_COLUMNS,
    LOAN_KEY,
    STATUS,
)

INCOME_COLUMNS = (
    "application_type",
    "annual_income",
    "annual_income_joint",
    "verified_income",
    "verification_income_joint",
    "loan_amount",
    STATUS,
)


def status_label_map(loans: DataFrame) -> DataFrame:
    """Return each status with its label, resolved flag, loan count and share of all loans."""
    status_counts_df = loans.groupBy(STATUS).count()
    total_loans = status_counts_df.agg(F.sum("count")).scalar()
    return with_label(status_counts_df).select(
        STATUS,
        LABEL,
        is_resolved().eqNullSafe(True).alias("resolved"),
        col("count").alias("loans"),
        safe_divide("count", total_loans).alias("share"),
    )


def missing_when_joint(value: Column) -> Column:
    """Return whether a joint-borrower value is null on a joint application."""
    return value.isNull() & (col("application_type") == JOINT)


def present_when_individual(value: Column) -> Column:
    """Return whether a joint-borrower value is non-null on an individual application."""
    return value.isNotNull() & (col("application_type") == INDIVIDUAL)


def joint_null_audit(loans: DataFrame) -> DataFrame:
    """Count the loans where each joint-borrower column conflicts with the application type."""
    return summarize_columns(
        loans,
        columns_with_suffix(loans, JOINT_SUFFIX),
        lambda value: {
            "missing_when_joint": count_if(missing_when_joint(value)),
            "present_when_individual": count_if(present_when_individual(value)),
        },
    )


def cohort_signals(loans: DataFrame) -> DataFrame:
    """Summarize joint applications and delinquency by resolved status, before imputation."""

    def rounded_mean(name: str) -> Column:
        return round_half_even(avg(name), 3)

    pct_ever_delinquent = count("months_since_last_delinq") / count("*") * 100
    return (
        nan_to_null(resolved_loans(loans))
        .groupBy(STATUS)
        .agg(
            count("*").alias("record_count"),
            count_if(col("application_type") == JOINT).alias("joint_app_count"),
            rounded_mean("num_accounts_30d_past_due").alias("avg_30d_past_due"),
            rounded_mean("num_accounts_120d_past_due").alias("avg_120d_past_due"),
            rounded_mean("months_since_last_delinq").alias("avg_months_deliq"),
            round_half_even(pct_ever_delinquent, 2).alias("pct_ever_deliq"),
        )
    )


def joint_income_listing(loans: DataFrame) -> DataFrame:
    """Return resolved loans that have a joint income, ranked by that income in descending order."""
    joint_df = resolved_loans(loans).filter(is_complete(loans, ["annual_income_joint"]))
    order_by = [desc("annual_income_joint"), desc_nulls_last("annual_income"), LOAN_KEY]
    ranked_df = with_position(
        nan_to_null(joint_df.select(LOAN_KEY, *INCOME_COLUMNS)), [], order_by
    )
    return ranked_df.select(LOAN_KEY, "position", *INCOME_COLUMNS)


def missingness_by_outcome(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report whether missingness predicts the outcome, as presence flags and sentinels assume."""
    defaulted = col("_defaulted")
    counts_df = summarize_columns(
        resolved_loans(loans).withColumn("_defaulted", is_default()),
        columns,
        lambda value: {
            "present": count(value),
            "present_defaults": count(when(defaulted, value)),
        },
        {"loans": count("*"), "defaults": count_if(defaulted)},
    )
    missing_count = col("loans") - col("present")
    missing_defaults = col("defaults") - col("present_defaults")
    paid_count = col("loans") - col("defaults")
    return counts_df.select(
        COLUMN_NAME,
        missing_count.alias("missing_count"),
        (safe_divide(missing_count - missing_defaults, paid_count) * 100).alias(
            "pct_missing_paid"
        ),
        (safe_divide(missing_defaults, "defaults") * 100).alias("pct_missing_default"),
        safe_divide(missing_defaults, missing_count).alias("default_rate_missing"),
        safe_divide("present_defaults", "present").alias("default_rate_present"),
    )


def default_rate_by_segment(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the default rate for each level of ``columns`` and its lift over the cohort rate."""
    cohort_df = labelled_cohort(loans)
    overall_rate = cohort_df.agg(avg(LABEL)).scalar()
    return (
        count_column_values(cohort_df, columns, "string", outcome_counts())
        .withColumnRenamed("value", "level")
        .withColumn("default_rate", safe_divide("defaults", "loans"))
        .withColumn("lift", safe_divide("default_rate", overall_rate))
    )


def leakage_screen(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's univariate AUC; a ``strength`` near 1 suggests leakage."""
    counts_df = count_numeric_values(labelled_cohort(loans), columns, outcome_counts())
    auc_df = (
        threshold_table_from_counts(counts_df, [COLUMN_NAME], EXACT_NUMBER_COLUMNS)
        .groupBy(COLUMN_NAME)
        .agg(F.sum("loans").alias("value_count"), auc_from_thresholds().alias("auc"))
    )
    return for_every_column(auc_df, columns, ["value_count"]).withColumns(
        {
            "strength": greatest("auc", 1 - col("auc")),
            "declared_leakage": col(COLUMN_NAME).isin(*LEAKAGE_COLUMNS),
        }
    )


def cohort_selection_bias(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's standardized mean difference for open vs. resolved loans."""

    def compute_moments(value: Column) -> dict[str, Column]:
        number = value.cast("double")
        return {
            "n": count(number),
            "mean": avg(number),
            "variance": sample_variance(number),
        }

    def get_group_stat(name: str, for_open: bool) -> Column:
        return F.max(when(col("_open") == for_open, col(name)))

    flagged_df = loans.filter(is_resolved() | is_open()).withColumn("_open", is_open())
    open_stat, resolved_stat = (
        partial(get_group_stat, for_open=flag) for flag in (True, False)
    )
    mean_diff = open_stat("mean") - resolved_stat("mean")
    pooled_stddev = sqrt((open_stat("variance") + resolved_stat("variance")) / 2)
    report_df = (
        summarize_columns(flagged_df, columns, compute_moments, by=["_open"])
        .groupBy(COLUMN_NAME)
        .agg(
            resolved_stat("n").alias("resolved_count"),
            open_stat("n").alias("open_count"),
            resolved_stat("mean").alias("resolved_mean"),
            open_stat("mean").alias("open_mean"),
            safe_divide(mean_diff, pooled_stddev).alias("standardized_difference"),
        )
    )
    return for_every_column(report_df, columns, ["resolved_count", "open_count"])
