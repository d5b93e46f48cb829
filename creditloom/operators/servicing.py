"""Apply and summarize the servicer's loan updates after the loan book's cutoff date.

Updates can be late, duplicated or corrected, and may be heavily skewed towards one account. Every
operator here aggregates them to one row per loan before joining them to the loan book.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from creditloom.functions.instants import to_month_index, utc_day_start, utc_day
from creditloom.functions.numbers import to_indicator, safe_divide
from creditloom.functions.status import is_default, known_label
from creditloom.operators.selection import (
    latest_per_key,
    nan_to_null,
    open_loans,
    select_columns,
)
from creditloom.policy import (
    BOOK_CUTOFF_DATE,
    CHARGED_OFF,
    FULLY_PAID,
    LABEL,
    LOAN_KEY,
    STATUS,
)
from creditloom.sources.schemas import SERVICED_COLUMNS

# Sort order that determines a loan's latest update, regardless of arrival order.
REPORT_ORDER = ("effective_at", "update_id")

_CHANGED_COL = "_changed"


@dataclass(frozen=True)
class Period:
    """A range of whole UTC months, starting with the month of ``first_month``."""

    first_month: date
    months: int

    def month(self, offset: int) -> date:
        """Return the first day of the month ``offset`` months into the period."""
        years, month = divmod(self.first_month.month - 1 + offset, 12)
        return date(self.first_month.year + years, month + 1, 1)

    def offset_of(self, timestamp: Column) -> Column:
        """Return a timestamp's month offset from the start of the period; negative if earlier."""
        return to_month_index(utc_day(timestamp)) - to_month_index(
            lit(self.first_month)
        )

    def contains(self, timestamp_col: str) -> Column:
        """Test whether a timestamp column falls within the period."""
        ts = col(timestamp_col)
        return (ts >= utc_day_start(self.month(0))) & (
            ts < utc_day_start(self.month(self.months))
        )


# Prediction horizon for the probability of default.
YEAR_AFTER_CUT = Period(BOOK_CUTOFF_DATE, 12)

# Months with complete servicing data.
REPORTED_MONTHS = Period(BOOK_CUTOFF_DATE, 15)


def _serviced_columns(updates: DataFrame) -> list[str]:
    return [name for name in SERVICED_COLUMNS if name in updates.columns]


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each loan, with its values unchanged."""
    return latest_per_key(updates, [LOAN_KEY], REPORT_ORDER, _serviced_columns(updates))


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep one update per loan and ``effective_at``; a correction replaces the original."""
    return latest_per_key(
        updates, [LOAN_KEY, "effective_at"], ["update_id"], _serviced_columns(updates)
    )


def apply_updates(loans: DataFrame, latest: DataFrame) -> DataFrame:
    """Overwrite each loan's values with its row from :func:`latest_updates`, including nulls.

    Also stores the update's ``effective_at`` and ``update_id``. If the loan already has them, only
    a newer update is applied, so the merge is idempotent and independent of batching and order.
    """
    dtypes = dict(latest.drop(LOAN_KEY).dtypes)
    missing = {
        name: lit(None).cast(dtypes[name])
        for name in dtypes
        if name not in loans.columns
    }
    updates = latest.select(LOAN_KEY, struct(*dtypes).alias("_report"))
    update = col("_report")
    update_order = struct(*(update[name].alias(name) for name in REPORT_ORDER))
    is_newer = col("update_id").isNull() | (update_order > struct(*REPORT_ORDER))
    merged = {
        name: when(col(_CHANGED_COL), update[name]).otherwise(col(name))
        for name in dtypes
    }
    return (
        loans.join(updates, LOAN_KEY, "left")
        .withColumns(missing)
        .withColumn(_CHANGED_COL, update.isNotNull() & is_newer)
        .withColumns(merged)
        .drop("_report", _CHANGED_COL)
    )


def current_book(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest updates to the loan book, keeping only its original columns."""
    return select_columns(apply_updates(loans, latest_updates(updates)), loans.columns)


def with_current_status(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Set each updated loan's status to its latest value, even if that is null or unknown."""
    return current_book(loans, updates.select(LOAN_KEY, *REPORT_ORDER, STATUS))


def label_changes(loans: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return loans whose label in ``labelled`` differs from the label implied by their status."""
    old = col("old_default")
    new = col("new_default")
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        loans.select(LOAN_KEY, known_label().alias("old_default"))
        .join(
            labelled.select(LOAN_KEY, col(LABEL).alias("new_default")), LOAN_KEY, "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(LOAN_KEY, action.alias("action"), old, new)
    )


def loan_labels(updates: DataFrame) -> DataFrame:
    """Return each updated loan's update count, current status and label, and first default time."""
    return (
        deduplicate_updates(updates.select(LOAN_KEY, *REPORT_ORDER, STATUS))
        .groupBy(LOAN_KEY)
        .agg(
            count("*").alias("updates"),
            max_by(STATUS, "effective_at").alias(STATUS),
            F.max("effective_at").alias("effective_at"),
            F.min(when(is_default(), col("effective_at"))).alias("first_default_at"),
        )
        .withColumn(LABEL, known_label())
        .select(LOAN_KEY, "updates", STATUS, "effective_at", LABEL, "first_default_at")
    )


def with_period_outcome(
    loans: DataFrame, updates: DataFrame, period: Period
) -> DataFrame:
    """Add each loan's outcome within a period.

    ``default`` is 1 if the loan was ever reported in default, even if it later cured. ``paid_off``
    is 1 if it was repaid without defaulting. ``recovered_principal`` is from its first charge-off.
    """
    history = updates.select(LOAN_KEY, *REPORT_ORDER, STATUS, "paid_principal")
    charged_off_at = when(col(STATUS) == CHARGED_OFF, col("effective_at"))
    outcomes = (
        deduplicate_updates(
            nan_to_null(history.filter(period.contains("effective_at")))
        )
        .groupBy(LOAN_KEY)
        .agg(
            bool_or(is_default()).alias("_defaulted"),
            bool_or(col(STATUS) == FULLY_PAID).alias("_repaid"),
            min_by("paid_principal", charged_off_at).alias("recovered_principal"),
        )
    )
    defaulted = col("_defaulted")
    return (
        loans.join(outcomes, LOAN_KEY, "left")
        .withColumns(
            {
                LABEL: to_indicator(defaulted),
                "paid_off": to_indicator(col("_repaid") & ~defaulted),
            }
        )
        .drop("_defaulted", "_repaid")
    )


def default_rate_by_grade(
    loans: DataFrame, updates: DataFrame, period: Period
) -> DataFrame:
    """Compute the share of each grade's open loans that defaulted within the period."""
    graded = open_loans(loans).filter(col("grade").isNotNull())
    return (
        with_period_outcome(graded, updates, period)
        .groupBy("grade")
        .agg(
            count("*").alias("loans"),
            F.sum(LABEL).alias("defaults"),
            F.sum("paid_off").alias("paid_off"),
            avg(LABEL).alias("default_rate"),
        )
    )


def realized_default_losses(
    loans: DataFrame, updates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each loan's exposure at its first reported default (EAD) and its realized loss.

    The loss is 0 if the loan was eventually repaid, the unpaid principal if it was written off,
    and null while the outcome is pending. ``keep`` lists additional loan columns to return.
    """
    history = updates.select(
        LOAN_KEY, *REPORT_ORDER, STATUS, "balance", "paid_principal"
    )
    in_default_at = when(is_default() & (col("balance") > 0), col("effective_at"))
    defaulted = (
        deduplicate_updates(nan_to_null(history))
        .groupBy(LOAN_KEY)
        .agg(
            F.min(in_default_at).alias("defaulted_at"),
            min_by("balance", in_default_at).alias("ead"),
            max_by(struct(STATUS, "paid_principal"), "effective_at").alias("last"),
        )
        .filter(col("defaulted_at").isNotNull())
    )
    latest = col("last")
    repaid = latest[STATUS] == FULLY_PAID
    written_off = latest[STATUS] == CHARGED_OFF
    outcome = (
        when(repaid, "repaid").when(written_off, "written_off").otherwise("pending")
    )
    loss = when(repaid, 0.0).when(
        written_off, col("loan_amount") - latest["paid_principal"]
    )
    return defaulted.join(
        loans.select(LOAN_KEY, "loan_amount", *keep), LOAN_KEY
    ).select(
        LOAN_KEY,
        *keep,
        "defaulted_at",
        "ead",
        outcome.alias("outcome"),
        loss.alias("loss"),
        safe_divide(loss, "ead").alias("lgd"),
    )
