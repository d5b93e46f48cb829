"""Distributed running totals and row numbers over groups of any size.

A standard window sends a whole group to one task. Here the rows are range partitioned by sort
order and each partition is processed independently. A partition needs only one summary row from
each of the other partitions in its group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, first, lit, spark_partition_id

from creditloom.sources.workspace import materialize

_RANGE_PARTITION_COL = "_slice"
_TABLE_COL = "_table"
_OFFSET_COL = "_opening"

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """For each measure ``m``, add ``m_through`` (inclusive running total) and ``m_total`` (per group).

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``. For sums, ``order_by`` must be unique within
    each group; aggregate ties into one row first.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order_by)
    # Spark derives the range bounds from a sample that differs between evaluations. Materializing
    # ensures that both branches below, and every retry, see the same partitions.
    materialized = materialize(
        repartitioned.withColumns(
            {_TABLE_COL: lit(True), _RANGE_PARTITION_COL: spark_partition_id()}
        )
    )
    keys = [_TABLE_COL, *group_cols]

    group_window = Window.partitionBy(*keys).orderBy(_RANGE_PARTITION_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Seed each partition with an offset row per group that aggregates all preceding partitions.
    offsets = (
        materialized.groupBy(*keys, _RANGE_PARTITION_COL)
        .agg(*(agg_func(name).alias(name) for name in measures))
        .select(
            *keys,
            _RANGE_PARTITION_COL,
            lit(True).alias(_OFFSET_COL),
            *(agg_func(name).over(preceding_window).alias(name) for name in measures),
            *(
                agg_func(name).over(full_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy(*keys, _RANGE_PARTITION_COL)
        .orderBy(desc_nulls_last(_OFFSET_COL), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        f"{name}_through": agg_func(name).over(running_window) for name in measures
    }
    total_exprs = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in measures
    }
    with_offsets = materialized.unionByName(offsets, allowMissingColumns=True)
    if (num_partitions := materialized.rdd.getNumPartitions()) > 1:
        # The window's own hash partitioning would give some tasks several ranges and others none.
        with_offsets = with_offsets.repartitionById(
            num_partitions, _RANGE_PARTITION_COL
        )
    return (
        with_offsets.withColumns(running_exprs | total_exprs)
        .filter(col(_OFFSET_COL).isNull())
        .drop(_TABLE_COL, _RANGE_PARTITION_COL, _OFFSET_COL)
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``position`` (1-based row number within the group) and ``positions`` (group size)."""
    numbered = running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_by, ["_row"]
    )
    rename_map = {"_row_through": "position", "_row_total": "positions"}
    return numbered.withColumnsRenamed(rename_map).drop("_row")
