"""Measure data drift between a current table and a model's training baseline.

Both sides are aggregated to counts and sums before comparison. NaN is treated as missing.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    struct,
    when,
)

from creditloom.concurrency import run_concurrently
from creditloom.functions.columns import (
    constant_array,
    numeric_columns,
    quoted,
    text_columns,
)
from creditloom.functions.numbers import safe_divide, sum_or_zero
from creditloom.operators.ordering import running_totals
from creditloom.operators.reshape import (
    COLUMN_NAME,
    EXACT_NUMBER_COLUMNS,
    COLUMN_INDEX,
    array_of,
    for_every_column,
    count_column_values,
    count_numeric_values,
)
from creditloom.operators.selection import nan_to_null, presence_only, select_columns
from creditloom.sources.workspace import materialize

_SIDES = ("baseline", "current")
_SIDE_COL = "_side"

# Lower bound on a bin's share, so the population stability index stays finite for empty bins.
_MIN_SHARE = 0.0001


def shared_columns(baseline_df: DataFrame, current_df: DataFrame) -> list[str]:
    """Return the columns common to both DataFrames, in baseline order."""
    return [name for name in baseline_df.columns if name in current_df.columns]


def _union_sides(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    names = shared_columns(baseline_df, current_df)
    tagged_dfs = [
        select_columns(df, names).withColumn(_SIDE_COL, lit(side))
        for side, df in zip(_SIDES, (baseline_df, current_df))
    ]
    return nan_to_null(tagged_dfs[0].unionByName(tagged_dfs[1]))


def _count_side_rows(side: str) -> Column:
    return count_if(col(_SIDE_COL) == side).alias(side)


def _column_name_in(names: Sequence[str]) -> Column:
    return array_contains(constant_array(names), col(COLUMN_NAME))


def _level_counts(
    rows: DataFrame, names: Sequence[str], categorical_names: Sequence[str]
) -> DataFrame:
    """Count each side's rows per column and level, including null, with means for numeric columns.

    All non-null values of a non-categorical column are grouped into one level.
    """
    numeric_names = numeric_columns(rows)
    numeric_values = array_of(
        (quoted(name) if name in numeric_names else "NULL" for name in names), "double"
    )
    means = (
        avg(when(col(_SIDE_COL) == side, get("_amounts", COLUMN_INDEX))).alias(
            f"{side}_mean"
        )
        for side in _SIDES
    )
    levels_df = presence_only(
        rows.withColumn("_amounts", numeric_values), set(names) - set(categorical_names)
    )
    return count_column_values(
        levels_df,
        names,
        "string",
        [*map(_count_side_rows, _SIDES), *means],
        keep_missing=True,
    )


def profile_drift(
    baseline_df: DataFrame, current_df: DataFrame, free_text_columns: Sequence[str] = ()
) -> DataFrame:
    """Compare each shared column's null rate, and its mean or the share of each of its levels.

    ``free_text_columns`` get only a null rate. Each side is scanned once, and only the totals, one
    row per column, are broadcast.
    """
    combined_df = _union_sides(baseline_df, current_df)
    names = shared_columns(baseline_df, current_df)
    categorical_names = text_columns(combined_df, [_SIDE_COL, *free_text_columns])
    counts_df = materialize(_level_counts(combined_df, names, categorical_names))

    level, aggregates = col("value"), {}
    for side in _SIDES:
        aggregates[f"{side}_rows"] = F.sum(side)
        aggregates[f"{side}_nulls"] = sum_or_zero(when(level.isNull(), col(side)))
        aggregates[f"{side}_mean"] = F.max(f"{side}_mean")
    totals_df = counts_df.groupBy(COLUMN_NAME).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    column_stats_df = for_every_column(totals_df, names).withColumn("value", lit(""))
    levels_df = counts_df.filter(level.isNotNull() & _column_name_in(categorical_names))

    def compare(
        stats_df: DataFrame, measure: str, measure_fn: Callable[[str], Column]
    ) -> DataFrame:
        values = (measure_fn(side).alias(f"{side}_value") for side in _SIDES)
        key_columns = (COLUMN_NAME, lit(measure).alias("measure"), level.alias("level"))
        return stats_df.select(*key_columns, *values)

    null_rates_df = compare(
        column_stats_df,
        "null_rate",
        lambda side: safe_divide(f"{side}_nulls", f"{side}_rows"),
    )
    means_df = compare(
        column_stats_df.filter(_column_name_in(numeric_columns(combined_df))),
        "mean",
        lambda side: col(f"{side}_mean"),
    )
    shares_df = compare(
        levels_df.join(broadcast(totals_df), COLUMN_NAME),
        "share",
        lambda side: safe_divide(side, f"{side}_rows"),
    )
    difference = col("current_value") - col("baseline_value")
    return (
        null_rates_df.union(means_df)
        .union(shares_df)
        .withColumn("difference", difference)
    )


def distribution_shift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic for each shared numeric column.

    ``at_value`` is the smallest value at which the gap between the empirical CDFs is largest.
    """
    combined_df = _union_sides(baseline_df, current_df)
    names = numeric_columns(combined_df)
    counts_df = count_numeric_values(
        combined_df, names, [_count_side_rows(side) for side in _SIDES]
    )

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(18, 0)") * col(right).cast("decimal(18, 0)")

    # Scale the CDF gaps to integers using a common denominator, so ties compare exactly.
    scaled_gap = F.abs(
        multiply_exact("baseline_through", "current_total")
        - multiply_exact("current_through", "baseline_total")
    )
    count_columns = [f"{side}_count" for side in _SIDES]
    max_gap_df = (
        running_totals(counts_df, [COLUMN_NAME], EXACT_NUMBER_COLUMNS, _SIDES)
        .groupBy(COLUMN_NAME)
        .agg(
            *(F.sum(side).alias(name) for side, name in zip(_SIDES, count_columns)),
            F.min(struct((-scaled_gap).alias("negated_gap"), "value")).alias("widest"),
        )
    )
    denominator = multiply_exact(*count_columns).cast("double")
    report_df = max_gap_df.select(
        COLUMN_NAME,
        *count_columns,
        safe_divide((-col("widest.negated_gap")).cast("double"), denominator).alias(
            "ks"
        ),
        when(denominator > 0, col("widest.value")).alias("at_value"),
    )
    return for_every_column(report_df, names, count_columns)


def _bin_edges(baseline_df: DataFrame, num_bins: int) -> dict[str, list[int | float]]:
    """Return each numeric column's distinct edges for ``num_bins`` equal-frequency bins."""
    names = numeric_columns(baseline_df)
    types = dict(baseline_df.dtypes)
    counts_df = count_numeric_values(baseline_df, names, [count("*").alias("count")])
    cumulative_df = running_totals(
        counts_df, [COLUMN_NAME], EXACT_NUMBER_COLUMNS, ["count"]
    )
    conditions = (
        F.expr(f"count_through * {num_bins} >= count_total * {i}")
        for i in range(1, num_bins)
    )
    quantiles = array(
        *(
            F.min(when(condition, struct(*EXACT_NUMBER_COLUMNS)))
            for condition in conditions
        )
    )
    edges = {name: [] for name in names}
    for name, cut_points in cumulative_df.groupBy(COLUMN_NAME).agg(quantiles).collect():
        value_field = "whole_value" if types[name] == "bigint" else "value"
        edges[name] = sorted({cut_point[value_field] for cut_point in cut_points})
    return edges


def _bin_label(name: str, edges: Sequence[int | float]) -> Column:
    """Return the bin index (number of edges below the value) as a string. Integers compare exactly."""
    value = quoted(name)
    bounds = (
        f"{edge}L" if isinstance(edge, int) else f"double('{edge}')" for edge in edges
    )
    cases = " ".join(
        f"WHEN {value} <= {bound} THEN '{i}'" for i, bound in enumerate(bounds)
    )
    return F.expr(f"CASE {cases} WHEN {value} IS NOT NULL THEN '{len(edges)}' END")


def _bin_counts(
    rows: DataFrame, edges: Mapping[str, Sequence[float]], period: Sequence[str]
) -> DataFrame:
    """Count rows per period, column and bin. ``bin`` is a struct to make it a null-safe join key."""
    binned_df = nan_to_null(rows).withColumns(
        {name: _bin_label(name, edges[name]) for name in edges}
    )
    names = text_columns(binned_df, exclude=period)
    counts_df = count_column_values(
        binned_df, names, "string", by=period, keep_missing=True
    )
    return materialize(counts_df.withColumn("bin", struct("value")).drop("value"))


def _psi_term(baseline_share: Column, current_share: Column) -> Column:
    expected = greatest(baseline_share, lit(_MIN_SHARE))
    actual = greatest(current_share, lit(_MIN_SHARE))
    return (actual - expected) * log(actual / expected)


def stability_index(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period: Sequence[str] = (),
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index per shared column and ``period`` of ``current_df``.

    Numeric columns are binned at the baseline's exact quantiles and string columns by value; nulls
    get their own bin. Returns the period, ``column_name``, the period's ``rows`` and ``psi``.
    """
    names = shared_columns(baseline_df, current_df)
    baseline_df = select_columns(baseline_df, names)
    current_df = select_columns(current_df, [*period, *names])
    edges = _bin_edges(baseline_df, num_bins)
    count_tasks = (
        baseline_df.count,
        partial(_bin_counts, baseline_df, edges, []),
        partial(_bin_counts, current_df, edges, period),
    )
    baseline_count, expected_df, observed_df = run_concurrently(
        baseline_df.sparkSession, count_tasks
    )

    expected_df = expected_df.withColumn(
        "expected", safe_divide("count", lit(baseline_count))
    ).drop("count")
    empty_bin_term = _psi_term(col("expected"), lit(0.0))
    baseline_totals_df = expected_df.groupBy(COLUMN_NAME).agg(
        count("*").alias("bins"), F.sum(empty_bin_term).alias("if_all_absent")
    )

    group_keys = [*period, COLUMN_NAME]
    group_sizes_df = observed_df.groupBy(*group_keys).agg(F.sum("count").alias("rows"))
    observed_psi_df = (
        observed_df.join(group_sizes_df, group_keys)
        .join(expected_df, [COLUMN_NAME, "bin"], "left")
        .groupBy(*group_keys, "rows")
        .agg(
            F.sum(_psi_term(col("expected"), safe_divide("count", "rows"))).alias(
                "of_seen"
            ),
            count("expected").alias("seen_bins"),
            F.sum(empty_bin_term).alias("if_seen_absent"),
        )
    )
    # Derive the contribution of baseline bins missing from a period by subtraction, which avoids
    # a cross join of periods and bins.
    missing_bins_psi = when(col("seen_bins") == col("bins"), 0.0).otherwise(
        col("if_all_absent") - col("if_seen_absent")
    )
    return observed_psi_df.join(
        broadcast(baseline_totals_df), COLUMN_NAME, "left"
    ).select(*group_keys, "rows", (col("of_seen") + missing_bins_psi).alias("psi"))
