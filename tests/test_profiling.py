"""Tests for sketches, rounding and numerical stability in the profiling reports."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from creditloom.functions.columns import MissingColumnsError
from creditloom.functions.numbers import round_half_even
from creditloom.jobs.profile import profile_book
from creditloom.jobs.validate import quarantine_loans
from creditloom.models.logistic import standardize
from creditloom.operators import profiling
from creditloom.operators.cohort import cohort_selection_bias
from creditloom.operators.correlation import column_correlations
from creditloom.operators.validation import rule_violations
from creditloom.plans.profiling import approx_distinct_counts, approx_quantiles
from creditloom.plans.sql import render_statement
from creditloom.sources.tables import read_loans, create_small_dataframe
from tests.support import assert_same_rows, collect_column, run_sql


@pytest.fixture
def many_values(spark):
    return spark.range(200_000, numPartitions=8).selectExpr(
        "id AS unique",
        "IF(id % 3 = 0, 0, sqrt(abs(hash(id)))) AS skewed",
        "string(id % 5000) AS text",
    )


def assert_within_rank_error(report, table):
    for row in report.collect():
        values = table[row.column_name].drop_null().to_numpy().astype(float)
        assert row.value_count == len(values)
        if not len(values):
            assert row.estimate is None
            continue
        probability = row.percentile / 100
        assert row.estimate in values
        assert (values < row.estimate).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (probability - 0.001) * len(values) - 1


def assert_distinct_counts_are_close(report, table):
    for row in report.collect():
        values = table[row.column_name].drop_null().to_pylist()
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)


def test_sketch_accuracy_on_large_input(many_values):
    table = many_values.toArrow()
    assert_within_rank_error(profiling.approx_quantiles(many_values), table)
    assert_distinct_counts_are_close(
        profiling.approx_distinct_counts(many_values), table
    )


@pytest.mark.parametrize("book", ["awkward_book", "empty_book"])
def test_sketch_accuracy_on_edge_cases(spark, book, request):
    data_dir = request.getfixturevalue(book)
    quantiles = approx_quantiles(spark, data_dir)
    distinct = approx_distinct_counts(spark, data_dir)
    assert (quantiles.count(), distinct.count()) == (23 * 5, 36)
    assert_within_rank_error(quantiles, run_sql(data_dir, render_statement("cohort")))
    assert_distinct_counts_are_close(
        distinct, run_sql(data_dir, render_statement("clean_loans"))
    )


def test_rounding_matches_numpy_on_ties(spark):
    values = [0.125, 0.135, 1.015, 2.675, -0.125]
    rounded = create_small_dataframe(spark, zip(values), "x double").select(
        round_half_even(col("x"), 2)
    )
    assert [row[0] for row in rounded.collect()] == list(np.round(values, 2))


def test_frequent_values_threshold_is_inclusive(spark):
    df = spark.range(1_000)
    value = expr("CASE WHEN id < 5 THEN -1 WHEN id < 9 THEN -2 ELSE id END")
    assert profiling.frequent_values(df, value, 0.005).collect() == [(-1, 5, 1_000)]


def test_correlation_is_stable_with_large_offset(spark, like_a_cluster):
    df = spark.range(1_000, numPartitions=5).selectExpr(
        "1e9 + id % 10 AS a", "1e9 + id % 10 + id % 3 AS b", "0.1D AS constant"
    )
    ids = np.arange(1_000)
    expected = np.corrcoef(ids % 10, ids % 10 + ids % 3)[0, 1]
    actual = collect_column(
        column_correlations(df, df.columns), "correlation", "column_b"
    )
    assert actual == [pytest.approx(expected), None, None]


def test_correlation_is_stable_when_non_null_pairs_are_outliers(spark):
    df = spark.range(1_000, numPartitions=2).selectExpr(
        "IF(id % 10 = 0, 1e9 + id % 7, id % 3) AS clustered",
        "IF(id % 10 = 0, 1234.1D, id % 3) AS constant",
        "IF(id % 10 = 0, id % 7 + id % 3, NULL) AS sparse",
    )
    ids = np.arange(0, 1_000, 10)
    expected = np.corrcoef(ids % 7, ids % 7 + ids % 3)[0, 1]
    sparse_pairs = column_correlations(df, df.columns).filter("column_b = 'sparse'")
    assert collect_column(sparse_pairs, "correlation", "column_a") == [
        pytest.approx(expected),
        None,
    ]


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(588, numPartitions=6).selectExpr(
        "IF(id % 2 = 0, 'Current', 'Fully Paid') AS loan_status",
        "1D AS one",
        "0.9D AS share",
    )
    report = cohort_selection_bias(df, ["one", "share"])
    assert collect_column(report, "standardized_difference", "column_name") == [
        None,
        None,
    ]
    standardized = standardize(df.filter("loan_status = 'Current'").drop("loan_status"))
    assert standardized.distinct().collect() == [(0, 0)]


def test_numeric_reports_are_empty_without_numeric_columns(spark):
    df = create_small_dataframe(spark, [("a",)], "word string")
    assert profiling.describe_numeric(df).isEmpty()
    assert profiling.approx_quantiles(df).isEmpty()


def test_profile_book_writes_six_reports_and_column_names(spark, small_book, tmp_path):
    loans = read_loans(spark, small_book)
    reports = profile_book(loans, str(tmp_path))
    assert len(reports) == 6 and all(
        (tmp_path / name / "_SUCCESS").exists() for name in reports
    )
    assert json.loads((tmp_path / "columns.json").read_text()) == loans.columns[1:]


def test_every_loan_is_either_valid_or_quarantined(spark, awkward_book, tmp_path):
    loans = read_loans(spark, awkward_book)
    valid, quarantined = quarantine_loans(loans, str(tmp_path))
    assert_same_rows(valid.union(quarantined.drop("broken_rules")), loans)
    assert all(collect_column(rule_violations(valid), "passed", "rule"))


def test_validation_error_names_missing_column(spark, small_book):
    with pytest.raises(MissingColumnsError, match="loan_purpose"):
        rule_violations(read_loans(spark, small_book).drop("loan_purpose"))
