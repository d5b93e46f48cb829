"""Data profiling reports for any flat table. NaN always counts as missing."""

from collections.abc import Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from creditloom.concurrency import run_concurrently
from creditloom.functions.columns import constant_array, numeric_columns, quoted
from creditloom.functions.numbers import safe_divide
from creditloom.operators.ordering import running_totals, with_position
from creditloom.operators.quantiles import quantile
from creditloom.operators.reshape import (
    COLUMN_NAME,
    for_every_column,
    summarize_columns,
    count_column_values,
)
from creditloom.sources.tables import create_small_dataframe

_MERGE_GROUPS = 1024
_HASH_BUCKETS = 1 << 14
_QUANTILE_REPORT_SCHEMA = (
    "column_name string, percentile bigint, value_count bigint, estimate double"
)


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``column_count`` and the ordered ``column_names``."""
    return rows.agg(
        F.count("*").alias("row_count"),
        lit(len(rows.columns)).cast("bigint").alias("column_count"),
        lit(rows.columns).alias("column_names"),
    )


def null_profile(rows: DataFrame) -> DataFrame:
    """Return each column's missing count, missing percentage and type, most missing first.

    Ranking sorts a single array with one element per column, which avoids a second shuffle.
    """
    counts = summarize_columns(
        rows,
        rows.columns,
        lambda value: {"present": F.count(value)},
        {"rows": F.count("*")},
    )
    ranked = counts.agg(
        sort_array(collect_list(struct("present", COLUMN_NAME, "rows")))
    )
    missing_count = col("rows") - col("present")
    dtypes = map_from_arrays(*map(constant_array, zip(*rows.dtypes)))
    return (
        ranked.toDF("ranked")
        .select(posexplode("ranked"))
        .select("pos", "col.*")
        .select(
            COLUMN_NAME,
            missing_count.alias("missing_count"),
            (safe_divide(missing_count, "rows") * 100).alias("percent_missing"),
            dtypes[col(COLUMN_NAME)].alias("dtype"),
            (col("pos") + 1).cast("bigint").alias("position"),
        )
    )


def remaining_nulls(rows: DataFrame) -> DataFrame:
    """Return the columns that contain missing values, each with its ``missing_count``."""
    profile = null_profile(rows)
    return profile.filter(col("missing_count") > 0).select(COLUMN_NAME, "missing_count")


def total_nulls(rows: DataFrame) -> DataFrame:
    """Return a single row with the total number of missing values in the table."""
    return null_profile(rows).agg(F.sum("missing_count").alias("null_cells"))


def describe_numeric(rows: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per numeric column.

    The table is read once, since all statistics are derived from value counts.
    """
    numeric_cols = numeric_columns(rows)
    value, count = col("value"), col("count")
    frequencies = count_column_values(rows, numeric_cols, "double").withColumn(
        "amount", value * count
    )
    ranked = running_totals(frequencies, [COLUMN_NAME], ["value"], ["count", "amount"])
    mean = col("amount_total") / col("count_total")
    # A constant column must have zero variance, even if its mean has floating-point error.
    deviation = when(count < col("count_total"), value - mean).otherwise(0.0)
    report = ranked.groupBy(COLUMN_NAME).agg(
        F.sum(count).alias("value_count"),
        F.max(mean).alias("mean"),
        sqrt(safe_divide(F.sum(count * deviation * deviation), F.sum(count) - 1)).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        quantile(0.25).alias("p25"),
        quantile(0.5).alias("p50"),
        quantile(0.75).alias("p75"),
        F.max(value).alias("max_value"),
    )
    return for_every_column(report, numeric_cols, ["value_count"])


def value_counts(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count ``loans`` per non-null value of the given columns, ranked by descending frequency."""
    counts = count_column_values(rows, names, "string").withColumnRenamed(
        "count", "loans"
    )
    return with_position(counts, [COLUMN_NAME], [desc("loans"), "value"]).drop(
        "positions"
    )


def approx_quantiles(
    rows: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of every numeric column by tree-aggregating per-task sketches.

    Each ``estimate`` is a value from the column with a relative rank error of at most ``rank_error``.
    """
    spark = rows.sparkSession
    numeric_cols = numeric_columns(rows)
    probabilities = [percentile / 100 for percentile in percentiles]
    compute_quantiles = partial(
        rows.approxQuantile,
        list(map(quoted, numeric_cols)),
        probabilities,
        rank_error / 2,
    )
    collect_counts = summarize_columns(
        rows, numeric_cols, lambda value: {"values": F.count(value)}
    ).collect
    estimates, counts = run_concurrently(spark, [compute_quantiles, collect_counts])
    report_rows = [
        (name, percentile, value_count, estimate)
        for (name, value_count), column_estimates in zip(counts, estimates)
        for percentile, estimate in zip_longest(percentiles, column_estimates)
    ]
    return create_small_dataframe(spark, report_rows, _QUANTILE_REPORT_SCHEMA)


def approx_distinct_counts(rows: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    The default precision has a standard error of 0.8%. Per-task sketches are merged in two
    stages, since a very large scan produces too many for a single task.
    """

    def build_sketch_aggs(value: Column) -> dict[str, Column]:
        # Hash first, because the sketch cannot count doubles or empty strings directly.
        hashed = when(value.isNotNull(), xxhash64(value))
        return {
            "values": F.count(value),
            "sketch": hll_sketch_agg(hashed, precision_bits),
        }

    with_merge_group = rows.withColumn("_lane", spark_partition_id() % _MERGE_GROUPS)
    return (
        summarize_columns(
            with_merge_group, rows.columns, build_sketch_aggs, by=["_lane"]
        )
        .groupBy(COLUMN_NAME)
        .agg(
            F.sum("values").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .transform(for_every_column, rows.columns, ["value_count", "distinct_estimate"])
    )


def frequent_values(rows: DataFrame, value: Column, min_support: float) -> DataFrame:
    """Return exact counts for each ``value`` with a relative frequency of at least ``min_support``.

    The first pass counts rows in a fixed number of hash buckets. A frequent value can only be in a
    frequent bucket, and there are at most ``1 / min_support`` of those, so the second pass prunes
    the long tail of rare values before the shuffle. Returns ``value``, ``count`` and ``total``.
    """
    bucket = xxhash64("value").bitwiseAND(_HASH_BUCKETS - 1)
    bucketed = rows.select(value.alias("value")).withColumn("bucket", bucket)
    is_frequent = col("count") / col("total") >= min_support
    frequent_buckets = (
        bucketed.groupBy("bucket")
        .count()
        .agg(
            collect_list(struct("bucket", "count")).alias("tallies"),
            F.sum("count").alias("total"),
        )
        .select(inline("tallies"), "total")
        .filter(is_frequent)
        .drop("count")
    )
    return (
        bucketed.join(broadcast(frequent_buckets), "bucket")
        .groupBy("value", "total")
        .count()
        .filter(is_frequent)
        .select("value", "count", "total")
    )
