"""Exact quantiles computed without collecting a column's values into a single task.

Spark's ``percentile`` holds every distinct value of a group in one buffer. Here values are first
counted, then ranked by a distributed running total, and each quantile is computed from the one or
two rows that cover its rank.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from creditloom.operators.ordering import running_totals
from creditloom.operators.reshape import COLUMN_NAME, count_column_values


def ranked_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct ``value`` per column with its ``count``, cumulative count and total."""
    return running_totals(
        count_column_values(df, columns, "double"), [COLUMN_NAME], ["value"], ["count"]
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate :func:`ranked_values` output into the value at a zero-based rank in the group."""
    return F.min(when(col("count_through") > rank, col("value")))


def quantile(share: float) -> Column:
    """Aggregate :func:`ranked_values` output into a quantile, using linear interpolation.

    For example, the quartiles of 1, 2, 3, 4 are 1.75, 2.5 and 3.25.
    """
    rank = (col("count_total") - 1) * share
    lower = value_at_rank(floor(rank))
    upper = value_at_rank(ceil(rank))
    weight = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


@dataclass(frozen=True)
class Median:
    """The exact median of a column and the number of values it was computed from."""

    value: float | None = None
    count: int = 0


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute each column's exact median, averaging the two middle values for an even count."""
    medians_df = (
        ranked_values(df, columns)
        .groupBy(COLUMN_NAME)
        .agg(quantile(0.5), F.sum("count"))
    )
    medians = {
        name: Median(median, count) for name, median, count in medians_df.collect()
    }
    return dict.fromkeys(columns, Median()) | medians
