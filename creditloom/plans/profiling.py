"""Data profiling queries for the loan book. The cohort is the set of loans with a known outcome."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate, trim

from creditloom.functions.columns import numeric_columns, text_columns
from creditloom.jobs.ingest import to_loan_book, ingest_lines
from creditloom.jobs.profile import profile_book, summarize_profile
from creditloom.operators import cohort, correlation, profiling
from creditloom.operators.selection import labelled_cohort, resolved_loans
from creditloom.policy import FREE_TEXT_COLUMNS, LEAKAGE_COLUMNS, LOAN_KEY, STATUS
from creditloom.sources.tables import read_loans, read_table
from creditloom.sources.workspace import resolve_output_folder

# Minimum support for a frequent job title, as a share of loans with a non-blank title.
COMMON_TITLE_SHARE = 0.005


def _read_loans_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book without its primary key, which is not meaningful to profile."""
    return read_loans(spark, data_dir).drop(LOAN_KEY)


def profile_loan_book(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw exports, write six profiling reports, and return their metrics in long format."""
    output_dir = resolve_output_folder(spark, output)
    ingested = ingest_lines(read_table(spark, data_dir, "loan_csv_lines"), output_dir)
    return summarize_profile(profile_book(to_loan_book(ingested.records), output_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan book's row count, column count and column names."""
    return profiling.table_shape(_read_loans_without_key(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort column's null count, null percentage and type, most nulls first."""
    return profiling.null_profile(
        resolved_loans(_read_loans_without_key(spark, data_dir))
    )


def joint_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that joint-borrower columns are null if and only if the application is individual."""
    return cohort.joint_null_audit(_read_loans_without_key(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric cohort column."""
    return profiling.describe_numeric(
        resolved_loans(_read_loans_without_key(spark, data_dir))
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and rank of each value in every string column."""
    loans = _read_loans_without_key(spark, data_dir)
    return profiling.value_counts(loans, text_columns(loans))


def status_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label for each status and how much of the loan book the cohort excludes."""
    return cohort.status_label_map(_read_loans_without_key(spark, data_dir))


def cohort_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize joint applications and delinquency signals by resolved status."""
    return cohort.cohort_signals(_read_loans_without_key(spark, data_dir))


def joint_income_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List resolved loans with a joint income, ranked by that income in descending order."""
    return cohort.joint_income_listing(read_loans(spark, data_dir))


def missingness_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between missingness and loan outcome for each column."""
    loans = _read_loans_without_key(spark, data_dir)
    return cohort.missingness_by_outcome(loans, loans.drop(STATUS).columns)


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate and lift per category level, including columns the model drops."""
    loans = _read_loans_without_key(spark, data_dir)
    return cohort.default_rate_by_segment(
        loans, text_columns(loans, [*FREE_TEXT_COLUMNS, STATUS])
    )


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and the label to detect redundancy."""
    labelled = labelled_cohort(_read_loans_without_key(spark, data_dir))
    return correlation.column_correlations(labelled, numeric_columns(labelled))


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's univariate ROC AUC to validate the list of leakage columns."""
    loans = _read_loans_without_key(spark, data_dir)
    return cohort.leakage_screen(loans, numeric_columns(loans))


def cohort_selection_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open loans with the resolved loans used for training."""
    loans = _read_loans_without_key(spark, data_dir)
    return cohort.cohort_selection_bias(loans, numeric_columns(loans, LEAKAGE_COLUMNS))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tails per numeric cohort column in one pass (0.1% max rank error)."""
    return profiling.approx_quantiles(
        resolved_loans(_read_loans_without_key(spark, data_dir))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish categorical columns from free text."""
    return profiling.approx_distinct_counts(_read_loans_without_key(spark, data_dir))


def frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job titles (trimmed, ASCII-lowercased) on at least 0.5% of loans that have a title."""
    loans_with_title = _read_loans_without_key(spark, data_dir).filter(
        trim("emp_title") != ""
    )
    normalized_title = translate(trim("emp_title"), ascii_uppercase, ascii_lowercase)
    counts = profiling.frequent_values(
        loans_with_title, normalized_title, COMMON_TITLE_SHARE
    )
    return counts.select("value", "total", "count").toDF(
        "title", "titled_loans", "loans_estimate"
    )
