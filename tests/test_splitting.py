"""Tests for exact stratified splits, folds and class weights."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, countDistinct, desc, lit

from creditloom.operators.splitting import (
    StratifiedSplitter,
    SplitError,
    balanced_weights,
    fold_quotas,
    holdout_quotas,
    in_stable_holdout,
    stratified_split,
)
from creditloom.plans import features
from tests.support import assert_same_rows

no_example_database = settings(database=None)
class_sizes = st.fixed_dictionaries(
    {0: st.integers(3, 10**13), 1: st.integers(3, 10**13)}
)


def make_labelled_loans(spark, num_rows, num_partitions=3):
    ids = spark.range(num_rows, numPartitions=num_partitions)
    return ids.selectExpr("id AS loan_id", "CAST(id % 7 = 0 AS BIGINT) AS default")


def class_counts(df, split_col):
    counts = df.groupBy(split_col, "default").count().collect()
    return Counter({(name, label): count for name, label, count in counts})


def flatten_quotas(quotas):
    return Counter(
        {(split, label): quotas[split][label] for split in quotas for label in (0, 1)}
    )


@no_example_database
@given(class_sizes)
def test_train_quotas_use_largest_remainder_method(sizes):
    total = sum(sizes.values())
    train_size = total - (total + 4) // 5
    expected = {label: train_size * size // total for label, size in sizes.items()}
    if sum(expected.values()) < train_size:
        expected[max((0, 1), key=lambda label: train_size * sizes[label] % total)] += 1
    assert holdout_quotas(sizes)["train"] == expected


def test_remainder_tie_break_prefers_paid_class():
    assert holdout_quotas({0: 6, 1: 6}) == {"train": {0: 5, 1: 4}, "test": {0: 1, 1: 2}}


@no_example_database
@given(class_sizes, st.integers(2, 10))
def test_folds_are_balanced_within_each_class(sizes, num_folds):
    for label, size in sizes.items():
        fold_sizes = [quota[label] for quota in fold_quotas(sizes, num_folds).values()]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


@no_example_database
@given(class_sizes)
def test_classes_have_equal_total_weight(sizes):
    for label, weight in balanced_weights(sizes).items():
        assert math.isclose(weight * sizes[label], sum(sizes.values()) / 2)


@pytest.mark.parametrize(
    "sizes", [{0: 50, 1: 1}, {0: 50, 1: 0}, {0: 3, 1: 2}, {0: 0, 1: 0}]
)
def test_rejects_class_or_split_with_fewer_than_two_rows(sizes):
    with pytest.raises(SplitError):
        holdout_quotas(sizes)


@pytest.mark.parametrize("rows", [9, 1_000, 2_000_000])
def test_split_sizes_match_quotas_exactly(spark, rows):
    split = stratified_split(make_labelled_loans(spark, rows))
    assert split.size("test") == math.ceil(rows / 5)
    assert class_counts(split.rows, "split") == flatten_quotas(split.quotas)


def test_fold_sizes_match_quotas_exactly(spark):
    loans = make_labelled_loans(spark, 50_000)
    splitter = StratifiedSplitter(loans)
    quotas = fold_quotas(splitter.sizes, 5)
    assert class_counts(loans, splitter.deal(quotas)) == flatten_quotas(quotas)


def test_split_assignment_depends_on_seed_but_not_order_or_partitioning(spark):
    def get_test_ids(df, **options):
        return {
            row.loan_id
            for row in stratified_split(df, **options).part("test").collect()
        }

    test_ids = get_test_ids(make_labelled_loans(spark, 5_000, 1))
    assert test_ids == get_test_ids(
        make_labelled_loans(spark, 5_000, 7).orderBy(desc("loan_id"))
    )
    assert test_ids != get_test_ids(make_labelled_loans(spark, 5_000, 1), seed=1)
    assert 0.45 < sum(loan_id < 2_500 for loan_id in test_ids) / len(test_ids) < 0.55


def test_rejects_duplicate_keys_and_non_binary_labels(spark):
    with pytest.raises(SplitError, match="unique"):
        stratified_split(make_labelled_loans(spark, 100).withColumn("loan_id", lit(1)))
    with pytest.raises(SplitError, match="other than 0 or 1"):
        stratified_split(
            make_labelled_loans(spark, 100).withColumn("default", col("loan_id"))
        )


def test_stable_holdout_selects_about_20_percent(spark):
    holdout = make_labelled_loans(spark, 100_000).filter(in_stable_holdout())
    assert holdout.count() == pytest.approx(20_000, rel=0.03)


def test_train_and_test_splits_are_written_and_match_report(
    spark, awkward_book, tmp_path
):
    split = features.stratified_split(spark, awkward_book, str(tmp_path))
    report = features.split_class_weights(spark, awkward_book)
    counts = split.groupBy("split", "default").agg(
        countDistinct("loan_id").alias("loans")
    )
    assert_same_rows(counts, report.select(counts.columns))
    train, test = (
        spark.read.parquet(str(tmp_path / name)) for name in ("train", "test")
    )
    assert train.join(test, "loan_id").isEmpty() and "annual_income" in test.columns

    weighted = (
        features.balanced_weights(spark, awkward_book)
        .groupBy("default", "weight")
        .count()
    )
    expected = report.filter("split = 'train'").selectExpr(
        "default", "weight", "loans AS count"
    )
    assert_same_rows(weighted, expected)
