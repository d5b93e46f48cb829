"""Strict CSV parsing with built-in string functions.

Spark's CSV reader repairs malformed quoting, and its casts trim and coerce values. These
expressions do neither, so malformed lines and numbers can be reported instead of silently altered.
The patterns use possessive quantifiers, which keeps matching linear in the length of the line.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

# Missing-value markers written by spreadsheets, R and pandas.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INFINITY = r"\A[+-]?(?i:inf|infinity)\z"

# Match only values that are too short to overflow their type.
_FAST_PATH_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?[0-9]{1,2}+)?+",
    "boolean": "(?i:true|false)",
}


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is null or a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_missing(sql_expr: str) -> Column:
    """Replace missing-value markers in the result of a SQL expression with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"IF({sql_expr} IN ({markers}), NULL, {sql_expr})")


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into fields without outer quotes; null if quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    return when(~line.contains('"'), split(line, ",")).when(line.rlike(_RECORD), fields)


def is_single_record(text: Column) -> Column:
    """Check that ``text`` has valid quoting and no line breaks outside quoted fields."""
    field_pattern = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
    return text.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def split_well_formed_record(line: Column, num_fields: int) -> Column:
    """Split a record that is known to be well formed and to have ``num_fields`` fields.

    Faster than :func:`split_record`: if no field contains a comma or quote, it just strips quotes.
    """
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    is_simple = (comma_count == num_fields - 1) & ~line.contains('""')
    unquoted = replace(line, lit('"'))
    return when(is_simple, split(unquoted, ",")).otherwise(split_record(line))


def passes_fast_validation(line: Column, types: Sequence[str]) -> Column:
    """Check with a single regex that a line is well formed and each field matches its type.

    Never accepts an invalid line, but may reject a valid one with an unusual number such as ``+7``.
    """
    missing_pattern = "|".join(map(re.escape, MISSING_MARKERS))

    def build_field_pattern(data_type: str) -> str:
        if data_type == "string":
            return _FIELD
        value_pattern = f"{_FAST_PATH_PATTERNS[data_type]}|{missing_pattern}"
        return f'(?:{value_pattern}|"(?:{value_pattern})")'

    return line.rlike(rf"\A{','.join(map(build_field_pattern, types))}\z")


def matches_type(text: Column, data_type: str) -> Column:
    """Check whether ``text`` is a valid literal of ``data_type``.

    A ``bigint`` is optionally signed ASCII digits within 64 bits, a ``double`` is a finite decimal
    number with an optional exponent, and a ``boolean`` is true or false (case-insensitive).
    """
    if data_type == "bigint":
        return text.rlike(_INTEGER) & text.try_cast(data_type).isNotNull()
    if data_type == "double":
        return text.rlike(_DECIMAL) & (F.abs(text.try_cast(data_type)) < float("inf"))
    if data_type == "boolean":
        return lower(text).isin("true", "false")
    if data_type == "string":
        return text.isNotNull()
    raise ValueError(f"CSV fields cannot be read as {data_type}")


def infer_narrowest_type(text: Column, lenient: bool = False) -> Column:
    """Return the first matching type of bigint, double, boolean and string; null if missing.

    If ``lenient``, numbers may have surrounding spaces and infinity is accepted as a double.
    """
    numeric_text = trim(text) if lenient else text
    is_infinity = lit(lenient) & numeric_text.rlike(_INFINITY)
    return (
        when(is_missing(text), None)
        .when(matches_type(numeric_text, "bigint"), "bigint")
        .when(matches_type(numeric_text, "double") | is_infinity, "double")
        .when(matches_type(text, "boolean"), "boolean")
        .otherwise("string")
    )


def parse_field(sql_expr: str, dtype: str) -> Column:
    """Parse a split field, given as SQL. The value must be missing or valid for ``dtype``."""
    text = null_if_missing(sql_expr)
    return (
        replace(text, lit('""'), lit('"'))
        if dtype == "string"
        else text.try_cast(dtype)
    )
