"""Tests for steps with data-dependent schemas against the SQL for the full feature build."""

from pyspark.sql.functions import array, array_compact, sort_array, when

from creditloom.functions.columns import column
from creditloom.operators.indicators import describe_features
from creditloom.plans import features, steps, validation
from creditloom.plans.sql import render_statement
from tests.support import assert_same_rows, run_sql


def collapse_indicators(wide_df):
    """Replace the indicator columns with a sorted array of each row's active indicator names."""
    features = describe_features(wide_df)
    active_names = array(
        *(when(column(f.column), f.name) for f in features if f.is_indicator)
    )
    other_cols = (
        column(feature.column) for feature in features if not feature.is_indicator
    )
    return wide_df.select(
        *other_cols, sort_array(array_compact(active_names)).alias("indicators")
    )


def select(data_dir, select_body):
    base_ctes = f"book AS ({render_statement('clean_loans')}), cohort AS ({render_statement('cohort')})"
    features_cte = f"built AS ({render_statement('build_feature_table')})"
    return run_sql(data_dir, f"WITH {base_ctes}, {features_cte} SELECT {select_body}")


def test_wide_feature_table_matches_sql(spark, awkward_book):
    actual = features.feature_table(spark, awkward_book)
    assert_same_rows(collapse_indicators(actual), select(awkward_book, "* FROM built"))


def test_categorical_encoding_matches_sql(spark, awkward_book):
    actual = collapse_indicators(steps.categories_encoded(spark, awkward_book))
    select_body = (
        "loan_id, cohort.grade, indicators FROM built JOIN cohort USING (loan_id)"
    )
    expected = select(awkward_book, select_body)
    assert_same_rows(actual.select(expected.column_names), expected)


def test_median_imputation_matches_sql(spark, awkward_book):
    expected = select(awkward_book, "loan_id, emp_length, debt_to_income FROM built")
    actual = steps.medians_filled(spark, awkward_book)
    assert_same_rows(actual.select(expected.column_names), expected)


def test_full_loan_book_uses_cohort_encoding(spark, awkward_book):
    raw_sql = 'SELECT loan_id AS id, *, 0 AS "default" FROM book'
    encoded_sql = (
        f"(WITH raw AS ({raw_sql}) SELECT * FROM ({render_statement('encoded')}))"
    )
    expected = select(
        awkward_book, f'id AS loan_id, * EXCLUDE (id, "default") FROM {encoded_sql}'
    )
    actual = collapse_indicators(steps.encoded_book(spark, awkward_book))
    assert_same_rows(actual.drop("loan_status"), expected)


def test_validated_features_exclude_rows_with_nulls(spark, awkward_book):
    actual = validation.scan_validated_features(spark, awkward_book)
    expected = select(awkward_book, "* FROM built WHERE COLUMNS(*) IS NOT NULL")
    assert_same_rows(collapse_indicators(actual), expected)


def test_label_map_is_sorted_with_null_status_last(spark, awkward_book):
    expected = run_sql(awkward_book, render_statement("distinct_label_map")).to_pylist()
    assert (
        steps.distinct_label_map(spark, awkward_book).toArrow().to_pylist() == expected
    )
