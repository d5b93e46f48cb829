"""Loan outcome expressions derived from ``loan_status``, using exact string matching."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from creditloom.functions.numbers import to_indicator
from creditloom.policy import DEFAULT_STATUSES, OPEN_STATUSES, RESOLVED_STATUSES, STATUS


def is_default() -> Column:
    """Check whether the loan is late or charged off."""
    return col(STATUS).isin(*DEFAULT_STATUSES)


def is_resolved() -> Column:
    """Check whether the loan's outcome is treated as known: paid off or in default."""
    return col(STATUS).isin(*RESOLVED_STATUSES)


def is_open() -> Column:
    """Check whether the loan is still active, with no outcome yet."""
    return col(STATUS).isin(*OPEN_STATUSES)


def known_label() -> Column:
    """Return 1 for a default, 0 for a paid-off loan, and null if the outcome is unknown."""
    return when(is_resolved(), to_indicator(is_default()))
