"""Logistic regression on standardized features, for interpretable and comparable coefficients."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from creditloom.functions.columns import quoted
from creditloom.functions.numbers import sample_variance
from creditloom.models.estimators import logistic_regression
from creditloom.models.risk_model import fit_model
from creditloom.models.vectors import model_features
from creditloom.operators.indicators import to_wide_layout
from creditloom.operators.reshape import COLUMN_NAME, cells
from creditloom.sources.tables import create_small_dataframe

INTERCEPT = "(intercept)"

# The optimiser stops only when the loss no longer changes in double precision.
_CONVERGENCE_TOLERANCE = 1e-15


def standardize(df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit sample standard deviation; constants become 0.

    MLlib's built-in standardization would use the class weights and give different coefficients.
    """
    feature_cols = [feature.column for feature in model_features(df)]
    stats_df = (
        cells(df, feature_cols, "double")
        .groupBy(COLUMN_NAME)
        .agg(avg("value"), sqrt(sample_variance(col("value"))))
    )
    scaled_exprs = dict.fromkeys(feature_cols, "0D")
    for name, mean, stddev in stats_df.collect():
        if stddev:
            scaled_exprs[name] = f"(double({quoted(name)}) - {mean!r}D) / {stddev!r}D"
    return df.withColumns({name: F.expr(expr) for name, expr in scaled_exprs.items()})


def odds_ratios(df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a class-balanced ridge logistic regression and return each feature's odds ratio.

    Each ratio is the factor by which a one standard deviation increase in the feature multiplies
    the odds of default. The intercept is reported in its own row and is not penalised.
    """
    estimator = logistic_regression(
        penalty, standardize=False, tolerance=_CONVERGENCE_TOLERANCE
    )
    classifier = fit_model(estimator, standardize(to_wide_layout(df))).classifier
    names = [INTERCEPT, *(feature.name for feature in model_features(df))]
    ratios = map(math.exp, [classifier.intercept, *classifier.coefficients.toArray()])
    return create_small_dataframe(
        df.sparkSession, zip(names, ratios), "feature string, odds_ratio double"
    )
