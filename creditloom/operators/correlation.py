"""Pairwise Pearson correlation of columns, using pairwise-complete observations."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, sqrt, when

from creditloom.functions.columns import quoted
from creditloom.functions.kernels import pair_moments
from creditloom.functions.numbers import safe_divide
from creditloom.sources.tables import create_small_dataframe

_PAIR_KEYS = ["column_a", "column_b"]
_MOMENTS_SCHEMA = (
    "column_a string, column_b string, size bigint, mean_a double, mean_b double, "
    "scatter_aa double, scatter_bb double, scatter_ab double"
)


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for each pair of the given numeric columns.

    The correlation is null if a pair has fewer than two complete rows or either column is constant
    over them. Each partition is pre-aggregated to one row of moments per pair before the shuffle.
    MLlib's correlation matrix does not support pairwise deletion of missing values, and hundreds of
    ``corr`` aggregates in one query are too wide for code generation.
    """
    columns = sorted(columns)
    numeric_df = df.selectExpr(
        *(f"CAST({quoted(c)} AS DOUBLE) AS {quoted(c)}" for c in columns)
    )
    empty_moments = [
        (*pair, 0, None, None, None, None, None) for pair in combinations(columns, 2)
    ]
    moments_df = numeric_df.mapInPandas(
        partial(pair_moments, columns), _MOMENTS_SCHEMA
    ).unionByName(
        create_small_dataframe(df.sparkSession, empty_moments, _MOMENTS_SCHEMA)
    )

    size = col("size")
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    # Shift by the minimum mean for numerical stability: equal means become exactly zero.
    shifts = {s: col(f"mean_{s}") - F.min(f"mean_{s}").over(pair_window) for s in "ab"}

    def scatter(x: str, y: str) -> Column:
        shift_x, shift_y = col(x), col(y)
        correction = safe_divide(
            F.sum(size * shift_x) * F.sum(size * shift_y), F.sum(size)
        )
        return F.sum(f"scatter_{x}{y}") + (F.sum(size * shift_x * shift_y) - correction)

    pearson = safe_divide(
        scatter("a", "b"), sqrt(scatter("a", "a")) * sqrt(scatter("b", "b"))
    )
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return (
        moments_df.withColumns(shifts)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum(size).alias("pair_count"), clamped.alias("correlation"))
    )
