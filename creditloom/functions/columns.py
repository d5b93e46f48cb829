"""Helpers for quoting and deduplicating column names, and selecting columns by name or type."""

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, get, lit, transform
from pyspark.sql.types import DataType, NumericType, StringType


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def _fold_case(name: str) -> str:
    return "".join(char.upper()[0].lower()[0] for char in name)


def deduplicate_column_names(
    requested: Iterable[str], existing: Iterable[str]
) -> list[str]:
    """Return the requested names, suffixing any that collide with an existing or earlier name.

    Spark and most SQL tools are case-insensitive, so ``rent`` after ``RENT`` becomes ``rent__2``.
    """
    seen = set(map(_fold_case, existing))
    names = []
    for base_name in requested:
        candidate, suffix = base_name, 1
        while _fold_case(candidate) in seen:
            suffix += 1
            candidate = f"{base_name}__{suffix}"
        seen.add(_fold_case(candidate))
        names.append(candidate)
    return names


def constant_array(values: Iterable[str | int], kind: str = "string") -> Column:
    """Build an array literal, avoiding the per-element JVM calls that ``F.lit`` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{kind}>")


def codegen_barrier(name: str) -> Column:
    """Wrap a column in a no-op that excludes its projection from whole-stage code generation.

    When fused with adjacent operators, a very wide projection becomes a single method too large
    for the JVM to compile, and runs at half the speed of Spark's per-expression code or less.
    """
    return get(transform(array(column(name)), lambda x: x), 0).alias(name)


def columns_of_type(
    df: DataFrame, kind: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns of the given data type, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, kind) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of numeric columns."""
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of string columns."""
    return columns_of_type(df, StringType, exclude)


def columns_with_suffix(df: DataFrame, suffix: str) -> list[str]:
    """Return the column names that end with ``suffix``."""
    return [name for name in df.columns if name.endswith(suffix)]


def require_columns(df: DataFrame, names: Iterable[str], context: str) -> None:
    """Raise :class:`MissingColumnsError` listing any of ``names`` that are missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{context} needs columns that are absent: {', '.join(missing)}"
        )
