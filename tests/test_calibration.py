"""Test isotonic calibration against the max-min formula for isotonic regression."""

import numpy as np
import pytest

from creditloom.operators.isotonic import apply_calibration, fit_calibration
from creditloom.plans.scorecards import calibrate_scores
from creditloom.plans.sql import render_statement
from creditloom.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_column, run_sql


def reference_isotonic_rates(loans, defaults):
    """Compute each point's max (over range starts) of the min (over range ends) default rate."""
    loans, defaults = np.r_[0, np.cumsum(loans)], np.r_[0, np.cumsum(defaults)]
    return [
        ((defaults[i:] - defaults[:i, None]) / (loans[i:] - loans[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(loans))
    ]


@pytest.mark.parametrize("book", ["awkward_book", "small_book", "empty_book"])
def test_calibration_matches_reference_isotonic_regression(
    spark, like_a_cluster, book, request
):
    data_dir = request.getfixturevalue(book)
    result = calibrate_scores(spark, data_dir).toArrow()
    select_list = "scorecard, pd, count(*) AS loans, sum(label)::BIGINT AS defaults"
    expected = run_sql(
        data_dir,
        f"SELECT {select_list} FROM ({render_statement('rated')}) GROUP BY ALL",
    )
    assert_same_rows(result.drop_columns("calibrated_pd"), expected)
    for _, points in result.to_pandas().sort_values("pd").groupby("scorecard"):
        expected_rates = reference_isotonic_rates(points["loans"], points["defaults"])
        assert list(points["calibrated_pd"]) == pytest.approx(expected_rates)


def test_calibration_applies_to_new_scores(spark):
    points = [
        ("a", 0.2, 10, 1),
        ("a", 0.4, 10, 6),
        ("a", 0.6, 10, 2),
        ("a", 0.8, 10, 9),
    ]
    counts_df = create_small_dataframe(
        spark, points, "card string, pd double, loans bigint, defaults bigint"
    )
    calibration_df = fit_calibration(counts_df, "pd", ["card"])
    scores = [
        ("a", 0.0),
        ("a", 0.39),
        ("a", 0.4),
        ("a", 0.7),
        ("a", 1.0),
        ("a", None),
        ("b", 0.5),
    ]
    indexed_scores = [(row_id, *row) for row_id, row in enumerate(scores)]
    new_scores_df = create_small_dataframe(
        spark, indexed_scores, "id bigint, card string, pd double"
    )
    calibrated_df = apply_calibration(new_scores_df, calibration_df, "pd", ["card"])
    assert collect_column(calibrated_df, "calibrated_pd", "id") == [
        0.1,
        0.1,
        0.4,
        0.4,
        0.9,
        None,
        None,
    ]
