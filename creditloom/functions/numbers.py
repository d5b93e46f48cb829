"""Numeric helpers shared by reports: safe division, sums and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    rint,
    try_divide,
    var_samp,
    when,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sample_variance(value: Column) -> Column:
    """Return a group's sample variance: exactly 0 if constant, null for fewer than two values.

    Spark's ``var_samp`` can be slightly above 0 due to rounding when partial means are merged.
    """
    return when(F.min(value) < F.max(value), var_samp(value)).when(
        count(value) > 1, 0.0
    )


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("bigint")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale in binary, round half to even, scale back.

    Spark's ``round`` and ``bround`` work on decimal digits and differ on values such as 1.015.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def is_positive(col_name: str) -> Column:
    """Check whether a column is positive, excluding NaN, which Spark orders above all numbers."""
    return (col(col_name) > 0) & ~isnan(col_name)


def is_probability(col_name: str) -> Column:
    """Check whether a column is in [0, 1]. NaN evaluates to false."""
    return col(col_name).between(0, 1)
