"""Tests for upserts and the incremental refresh jobs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from creditloom.jobs.refresh import (
    merge_updates,
    refresh_features,
    get_unmatched_updates_table,
)
from creditloom.operators.encoder import build_features
from creditloom.operators.features import prepare_cohort
from creditloom.operators.servicing import with_current_status
from creditloom.plans.sql import render_statement
from creditloom.sources.keyed_table import DELETED, KeyedTable
from creditloom.sources.schemas import SERVICED_COLUMNS
from creditloom.sources.tables import read_tables, create_small_dataframe
from tests.support import assert_same_rows, collect_column, make_loans, run_sql, utc
from tests.support import table as lender_table


def make_changes(spark, **values):
    rows = [(key, value, value is None) for key, value in values.items()]
    return create_small_dataframe(
        spark, rows, f"key string, value bigint, {DELETED} boolean"
    )


def read_as_dict(table):
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_upserts_match_dict_semantics_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    for batch in (
        {"a": 1, "b": 2, "x": None},
        {"a": None, "c": 3},
        {"a": 4, "c": None},
        {"b": 5},
        {"d": 6},
    ):
        table.upsert(make_changes(spark, **batch))
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert read_as_dict(table) == expected
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_upsert_ignores_replayed_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version, value in [(0, 1), (0, 99), (1, 2), (1, 99)]:
        table.upsert(make_changes(spark, a=value), version)
    assert read_as_dict(table) == {"a": 2}


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert not table.exists() and table.read("key string, value bigint").isEmpty()
    table.upsert(make_changes(spark, a=1))
    failing_expr = expr("bigint(raise_error('stopped'))")
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            make_changes(spark, a=2).repartition(2).withColumn("value", failing_expr)
        )
    assert read_as_dict(table) == {"a": 1}

    table.upsert(make_changes(spark, a=3, b=3))
    next(tmp_path.glob("*-changes/_SUCCESS")).unlink()
    assert read_as_dict(table) == {"a": 1}
    table.upsert(make_changes(spark, a=4))
    assert read_as_dict(table) == {"a": 4}


def test_merge_result_is_independent_of_batching(spark, awkward_book, tmp_path):
    loans, updates = read_tables(spark, awkward_book, "loans", "loan_updates")
    for predicate in (
        "update_id >= 600",
        "update_id < 300",
        "update_id BETWEEN 200 AND 700",
    ):
        merged = merge_updates(loans, updates.filter(predicate), str(tmp_path))

    expected = run_sql(awkward_book, render_statement("merge_loan_updates"))
    assert_same_rows(merged.select(expected.column_names), expected)
    static_attributes = loans.drop(*SERVICED_COLUMNS)
    assert_same_rows(merged.select(static_attributes.columns), static_attributes)
    unmatched_sql = (
        "SELECT DISTINCT * FROM loan_updates ANTI JOIN loans USING (loan_id)"
    )
    unmatched = get_unmatched_updates_table(spark, str(tmp_path)).read()
    assert_same_rows(
        unmatched.select(updates.columns), run_sql(awkward_book, unmatched_sql)
    )


def test_refresh_encodes_current_cohort_with_original_encoder(
    spark, awkward_book, tmp_path
):
    loans, updates = read_tables(spark, awkward_book, "loans", "loan_updates")
    _, encoder = build_features(loans)
    expected = encoder.encode(
        prepare_cohort(with_current_status(loans, updates))
    ).toArrow()

    refresh_features(loans, updates.filter("update_id < 400"), str(tmp_path))
    for _ in range(2):
        assert_same_rows(refresh_features(loans, updates, str(tmp_path)), expected)
    last_write = max((tmp_path / "feature_table").iterdir())
    assert spark.read.parquet(str(last_write)).isEmpty()


def test_late_arriving_loans_and_updates_match_single_run(spark, tmp_path):
    statuses = ["Fully Paid", "Current", "Current", "Charged Off"]
    loans = make_loans(spark, *({"loan_status": status} for status in statuses))

    def make_updates(*rows):
        columns = ("update_id", "loan_id", "effective_at", "loan_status")
        return lender_table(
            spark, "loan_updates", [dict(zip(columns, row)) for row in rows]
        )

    june = utc("2024-06-01")
    february = utc("2024-02-01")
    runs = [
        (
            loans.filter("loan_id < 3"),
            make_updates(*((k, k, june, "Charged Off") for k in (2, 3, 9))),
        ),
        (loans, make_updates((10, 2, february, "Current"))),
    ]
    for loan_book, updates in runs:
        merged = merge_updates(loan_book, updates, str(tmp_path))
        features = refresh_features(loan_book, updates, str(tmp_path))
    assert collect_column(merged, "loan_status") == ["Fully Paid", *["Charged Off"] * 3]
    assert collect_column(merged, "update_id") == [None, 2, 3, None]
    assert collect_column(
        get_unmatched_updates_table(spark, str(tmp_path)).read(), "loan_id"
    ) == [9]
    assert collect_column(features, "loan_id") == [1, 2, 3, 4]
    assert collect_column(features, "default") == [0, 1, 1, 1]


def test_small_changes_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {f"k{i}": i for i in range(5_000)}
    table.upsert(make_changes(spark, **expected))
    for version in range(1, 8):
        batch = {f"k{version}": None, "k0": version, f"k{version - 2}": -version}
        table.upsert(make_changes(spark, **batch), version)
        table.upsert(make_changes(spark, k0=99), version)
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert read_as_dict(table) == expected
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
