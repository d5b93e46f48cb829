"""Isotonic calibration: the best-fitting non-decreasing mapping from score to default rate.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. It
therefore runs in three stages: on each Arrow batch of sorted scores, on the resulting steps in each
range partition, and on the remaining steps in one task per group. Step rates are distinct
fractions, so a partition of n loans yields about n ** (1/3) steps, and never many more than
n ** (2/3). MLlib's isotonic regression would fit one group at a time and run its final pass on
the driver.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnan,
    spark_partition_id,
    when,
)

from creditloom.functions.kernels import pool_adjacent_violators
from creditloom.functions.numbers import safe_divide
from creditloom.operators.ordering import running_totals

CALIBRATED = "calibrated_pd"


def fit_calibration(
    counts_df: DataFrame, score_col: str, group_keys: Sequence[str]
) -> DataFrame:
    """Fit the calibration from loan and default counts, given as one row per group and score.

    Returns one row per step: ``from_score``, ``to_score``, ``loans``, ``defaults`` and
    ``calibrated_pd``.
    """
    keys = list(group_keys)
    points_df = (
        counts_df.select(
            *keys,
            col(score_col).alias("from_score"),
            col(score_col).alias("to_score"),
            "loans",
            "defaults",
        )
        .orderBy(*keys, "from_score")
        .withColumn("_slice", spark_partition_id())
    )

    def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group_pdf in batch.groupby(keys, sort=False, dropna=False):
                yield pool_adjacent_violators(group_pdf)

    steps_df = points_df.mapInPandas(pool_batches, points_df.schema)
    for stage_keys in ([*keys, "_slice"], keys):
        steps_df = steps_df.groupBy(*stage_keys).applyInPandas(
            pool_adjacent_violators, points_df.schema
        )
    return steps_df.drop("_slice").withColumn(
        CALIBRATED, safe_divide("defaults", "loans")
    )


def apply_calibration(
    df: DataFrame, steps_df: DataFrame, score_col: str, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_pd``: the rate of the last step that starts at or below a row's score.

    A score below the first step gets that step's rate. The result is null for missing scores and
    groups with no calibration. Since rates are non-decreasing, the lookup is a running maximum over
    the sorted union of steps and rows, which avoids both a range join and a broadcast.
    """
    step_starts_df = steps_df.select(
        *group_keys,
        col("from_score").alias(score_col),
        col(CALIBRATED).alias("_rate"),
        (-col(CALIBRATED)).alias("_negated"),
    )
    combined_df = df.unionByName(step_starts_df, allowMissingColumns=True)
    sort_keys = [score_col, asc_nulls_last("_rate")]
    rate = coalesce("_rate_through", -col("_negated_total"))
    return (
        running_totals(combined_df, group_keys, sort_keys, ["_rate", "_negated"], F.max)
        .filter(col("_rate").isNull())
        .withColumn(
            CALIBRATED, when(col(score_col).isNotNull() & ~isnan(score_col), rate)
        )
        .select(*df.columns, CALIBRATED)
    )
