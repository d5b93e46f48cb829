"""Tests for challenger models and alternative validation methods for the random forest."""

import numpy as np
import pytest

from creditloom.jobs.scoring import price_open_book, estimate_net_loss_rates
from creditloom.jobs.training import load_holdout, train_horizon_model
from creditloom.operators.servicing import YEAR_AFTER_CUT
from creditloom.operators.splitting import stratified_split
from creditloom.plans.sql import render_statement
from creditloom.sources.tables import read_tables
from tests.support import run_sql


def newton_odds_ratios(vectors, labels):
    has_variance = vectors.min(axis=0) < vectors.max(axis=0)
    scale = np.where(has_variance, vectors.std(axis=0, ddof=1), np.inf)
    design_matrix = np.c_[
        np.ones(len(labels)), (vectors - vectors.mean(axis=0)) / scale
    ]
    weights = 1 / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [0.01] * vectors.shape[1])
    coefficients = np.zeros(len(penalty))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (weights * (probs - labels)) + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * weights * probs * (1 - probs)
        ) @ design_matrix + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return np.exp(coefficients)


def test_twelve_month_expected_loss_approximates_actual_holdout_loss(
    spark, large_book, tmp_path
):
    loans, updates, rates = read_tables(
        spark, large_book, "loans", "loan_updates", "lgd_rates"
    )
    model_dir = str(tmp_path / "model")
    train_horizon_model(loans, updates, YEAR_AFTER_CUT, model_dir)
    holdout_df = loans.join(load_holdout(spark, model_dir), "loan_id", "left_semi")
    rates = estimate_net_loss_rates(loans, updates, rates, YEAR_AFTER_CUT, model_dir)
    predicted_losses = price_open_book(
        holdout_df, rates, model_dir, str(tmp_path)
    ).toPandas()

    actual_losses = run_sql(
        large_book,
        f"""SELECT loan_amount - today.paid_principal AS loss
            FROM ({render_statement("merge_loan_updates")}) today JOIN loans USING (loan_id)
            JOIN ({render_statement("outcomes_of_2024")}) USING (loan_id)
            SEMI JOIN '{tmp_path}/loan_losses/*.parquet' USING (loan_id)
            WHERE today.loan_status = 'Charged Off' AND worst = 1""",
    ).to_pandas()
    assert (
        0.85
        < predicted_losses["expected_loss"].sum() / actual_losses["loss"].sum()
        < 1.15
    )
