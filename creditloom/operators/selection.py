"""Row filters and column selection for loan tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from creditloom.functions.columns import quoted, require_columns
from creditloom.functions.numbers import to_indicator
from creditloom.functions.status import is_default, is_open, is_resolved
from creditloom.policy import APPLICATION_KEY, LABEL

FLOATING_TYPES = ("double", "float")


def select_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order."""
    return rows.selectExpr(*map(quoted, columns))


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    if not any(dtype in FLOATING_TYPES for _, dtype in rows.dtypes):
        return rows
    return rows.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, CAST(NULL AS {dtype})) AS {quoted(name)}"
                if dtype in FLOATING_TYPES
                else quoted(name)
            )
            for name, dtype in rows.dtypes
        )
    )


def presence_only(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace non-null values in the given columns with empty strings, preserving nulls."""
    masked = {name: expr(f"IF({quoted(name)} IS NULL, NULL, '')") for name in columns}
    return rows.withColumns(masked)


def is_complete(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Test that no given column (default: all) is null or NaN. Zero and empty strings pass."""
    dtypes = dict(rows.dtypes)
    columns = rows.columns if columns is None else columns
    not_null = (f"{quoted(name)} IS NOT NULL" for name in columns)
    not_nan = (
        f"NOT isnan({quoted(name)})"
        for name in columns
        if dtypes[name] in FLOATING_TYPES
    )
    return expr(" AND ".join([*not_null, *not_nan]))


def null_cells(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in columns)
    return expr(f"array_size(array_remove(array({null_checks}), false))")


def resolved_loans(loans: DataFrame) -> DataFrame:
    """Return loans with a known outcome, excluding open, unknown and null statuses."""
    return loans.filter(is_resolved())


def open_loans(loans: DataFrame) -> DataFrame:
    """Return loans that are still open."""
    return loans.filter(is_open())


def with_label(loans: DataFrame) -> DataFrame:
    """Add ``default``: 1 for a late or charged-off loan, and 0 for any other or null status."""
    return loans.withColumn(LABEL, to_indicator(is_default()))


def labelled_cohort(loans: DataFrame) -> DataFrame:
    """Return the resolved loans with their ``default`` label."""
    return with_label(resolved_loans(loans))


def distinct_applications(applications: DataFrame) -> DataFrame:
    """Deduplicate applications. All columns are shuffled, so drop unneeded ones first.

    A redelivery is an exact duplicate, so whole rows can be compared. This uses a hash aggregate,
    whereas deduplicating by key would sort the table twice.
    """
    require_columns(applications, [APPLICATION_KEY], "Dropping redeliveries")
    return applications.distinct()


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``order_cols`` and ``value_cols`` from each key's last row, sorted by ``order_cols``.

    Uses an aggregate instead of a window: partial aggregation reduces each task's input to one
    row per key before the shuffle, so hot keys do not cause skew.
    """
    latest = F.max(struct(*order_cols, *value_cols)).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")
