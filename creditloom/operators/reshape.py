"""Helpers that unpivot wide tables so that all columns can be summarized in one pass."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from creditloom.functions.columns import column, constant_array, quoted
from creditloom.operators.selection import nan_to_null
from creditloom.sources.tables import create_small_dataframe

COLUMN_NAME = "column_name"

# Temporary column holding the index in ``names`` of an unpivoted value's source column.
COLUMN_INDEX = "_place"

# The composite key that identifies and sorts a number in the output of count_numeric_values.
EXACT_NUMBER_COLUMNS = ("value", "whole_value")

_CELL_COL = "_cell"


def array_of(expressions: Iterable[str], dtype: str) -> Column:
    """Build an array from SQL expressions, casting each to ``dtype``."""
    elements = ", ".join(f"CAST({expression} AS {dtype})" for expression in expressions)
    return F.expr(f"CAST(array({elements}) AS ARRAY<{dtype}>)")


def _explode_columns(df: DataFrame, names: Sequence[str], dtype: str) -> DataFrame:
    return df.select(
        "*",
        posexplode(array_of(map(quoted, names), dtype)).alias(COLUMN_INDEX, _CELL_COL),
    )


def _with_column_names(exploded: DataFrame, names: Sequence[str]) -> DataFrame:
    with_names = exploded.withColumn(
        COLUMN_INDEX, get(constant_array(names), COLUMN_INDEX)
    )
    return with_names.withColumnsRenamed(
        {COLUMN_INDEX: COLUMN_NAME, _CELL_COL: "value"}
    )


def cells(
    df: DataFrame, names: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and ``value``, retaining the ``keep`` columns.

    ``dtype`` is the SQL type of ``value``. Missing values are preserved.
    """
    return _with_column_names(
        _explode_columns(df, names, dtype).select(*keep, COLUMN_INDEX, _CELL_COL), names
    )


def count_column_values(
    df: DataFrame,
    names: Sequence[str],
    dtype: str,
    agg_exprs: Sequence[Column] = (),
    by: Sequence[Column | str] = (),
    keep_missing: bool = False,
) -> DataFrame:
    """Return the row ``count`` for each distinct ``value`` of each given column.

    ``agg_exprs`` replaces the count with other aggregates, and ``by`` adds grouping columns.
    Nulls and NaN are dropped unless ``keep_missing`` is set. Values are grouped by column index,
    which costs a third less than grouping by column name.
    """
    exploded = _explode_columns(df, names, dtype)
    filtered = exploded if keep_missing else exploded.dropna(subset=_CELL_COL)
    agg_exprs = agg_exprs or [count("*").alias("count")]
    return _with_column_names(
        filtered.groupBy(*by, COLUMN_INDEX, _CELL_COL).agg(*agg_exprs), names
    )


def count_numeric_values(
    df: DataFrame, names: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Apply :func:`count_column_values` to numeric columns, for statistics that depend on ties.

    Doubles lose integer precision beyond 2**53, so ``whole_value`` holds the exact value of bigint
    columns. Sort the result by ``EXACT_NUMBER_COLUMNS``.
    """
    dtypes = dict(df.dtypes)
    bigint_values = array_of(
        (quoted(name) if dtypes[name] == "bigint" else "0" for name in names), "bigint"
    )
    bigint_value = get("_wholes", COLUMN_INDEX).alias("whole_value")
    return count_column_values(
        df.withColumn("_wholes", bigint_values),
        names,
        "double",
        agg_exprs,
        [bigint_value],
    )


def summarize_columns(
    df: DataFrame,
    names: Sequence[str],
    column_aggs: Callable[[Column], Mapping[str, Column]],
    table_aggs: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per given column, with its ``column_aggs`` and the shared ``table_aggs``.

    A single wide aggregation computes everything, so the input is read once and never exploded.
    NaN is treated as null. With ``by``, there is one row per group and column.
    """

    def build_summary(name: str, value: Column) -> Column:
        column_exprs = (expr.alias(alias) for alias, expr in column_aggs(value).items())
        return struct(lit(name).alias(COLUMN_NAME), *column_exprs)

    if names:
        summaries = array(*(build_summary(name, column(name)) for name in names))
    else:
        summaries = array_repeat(build_summary("", lit(None).cast("double")), 0)
    table_aggs = table_aggs or {}
    table_exprs = (expr.alias(alias) for alias, expr in table_aggs.items())
    aggregated = (
        nan_to_null(df).groupBy(*by).agg(summaries.alias("summaries"), *table_exprs)
    )
    return aggregated.select(*by, inline("summaries"), *table_aggs)


def for_every_column(
    report: DataFrame, names: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each column missing from a report, with 0 in ``counts`` and null elsewhere.

    The report is broadcast, so it must have at most one row per column.
    """
    all_columns = create_small_dataframe(
        report.sparkSession, [(name,) for name in names], f"{COLUMN_NAME} string"
    )
    return all_columns.join(broadcast(report), COLUMN_NAME, "left").fillna(
        0, list(counts)
    )
