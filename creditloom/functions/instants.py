"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_extract,
    substring,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 24 * 60 * 60
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_MONTH_AND_YEAR = rf"\A(?:{'|'.join(_MONTHS)})-([0-9]{{4}})\z"


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_day_start(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal that supports Parquet predicate pushdown."""
    return lit(datetime.combine(day, time.min, UTC))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed microseconds from ``start_col`` to ``end_col``."""
    return unix_micros(end_col) - unix_micros(start_col)


def parse_year(col_name: str) -> Column:
    """Extract the year from a string formatted exactly like ``Mar-2023``; null otherwise."""
    return regexp_extract(col_name, _MONTH_AND_YEAR, 1).try_cast("bigint")


def to_month_index(date_col: Column) -> Column:
    """Convert a date to a month index, where consecutive months differ by one."""
    return 12 * year(date_col) + month(date_col)


def parse_month_index(col_name: str) -> Column:
    """Return the :func:`to_month_index` of text formatted exactly like ``Mar-2023``, else null."""
    return 12 * parse_year(col_name) + array_position(
        lit(_MONTHS), substring(col_name, 1, 3)
    )
