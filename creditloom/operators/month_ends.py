"""Month-end snapshots of the portfolio's expected loss and score performance.

Updates are first deduplicated to one per loan and month, which bounds the rows collected per loan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from creditloom.functions.numbers import is_probability
from creditloom.functions.status import known_label
from creditloom.operators.joins import lookup_join
from creditloom.operators.metrics import evaluate_scores
from creditloom.operators.selection import nan_to_null
from creditloom.operators.servicing import REPORT_ORDER, Period
from creditloom.policy import LABEL, LOAN_KEY

_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def latest_at_month_starts(
    df: DataFrame,
    known_at: Column,
    order_by: Sequence[str],
    value_col: str,
    period: Period,
) -> DataFrame:
    """Return each loan's latest record, by ``order_by``, known before the start of each month.

    The ``<value_col>s`` array has one element per month of the period and one for the month after.
    Each element is a struct containing ``value_col``, or null if no record is known yet.
    """

    def get_latest_as_of(offset: Column) -> Column:
        return array_max(
            F.filter("known", lambda entry: entry["since"] <= offset)["latest"]
        )

    month_offsets = sequence(lit(0), lit(period.months))
    return (
        df.withColumn("since", greatest(period.offset_of(known_at) + 1, lit(0)))
        .filter(col("since") <= period.months)
        .groupBy(LOAN_KEY, "since")
        .agg(F.max(struct(*order_by, value_col)).alias("latest"))
        .groupBy(LOAN_KEY)
        .agg(collect_list(struct("since", "latest")).alias("known"))
        .select(
            LOAN_KEY, transform(month_offsets, get_latest_as_of).alias(f"{value_col}s")
        )
    )


def _explode_month_offsets(period: Period) -> Column:
    return explode(sequence(lit(0), lit(period.months - 1))).alias("offset")


def _month_from_offset(period: Period) -> Column:
    return add_months(lit(period.month(0)), "offset").alias("month")


def loss_movement(
    loans: DataFrame,
    updates: DataFrame,
    estimates: DataFrame,
    lgd_rates: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute the monthly roll-forward of expected loss for each sub-grade.

    A loan is included while it has a valid estimate and a positive balance. Totals reconcile as
    closing = opening + entered - released + balance effect + PD effect.
    """
    balance_snapshots = latest_at_month_starts(
        nan_to_null(updates), col("effective_at"), REPORT_ORDER, "balance", period
    )
    valid_estimates = estimates.filter(is_probability("pd"))
    order_by = ["estimated_at", "estimate_id"]
    pd_snapshots = latest_at_month_starts(
        valid_estimates, col("estimated_at"), order_by, "pd", period
    )
    portfolio = lookup_join(nan_to_null(loans), lgd_rates, ["sub_grade"])
    loan_snapshots = portfolio.join(pd_snapshots, LOAN_KEY).join(
        balance_snapshots, LOAN_KEY, "left"
    )
    loan_months = loan_snapshots.select("*", _explode_month_offsets(period))

    def get_pd_and_balance(offset: Column) -> tuple[Column, Column]:
        update = get("balances", offset)
        pd = get("pds", offset)["pd"]
        balance = when(update.isNull(), col("balance")).otherwise(update["balance"])
        return when(balance > 0, pd), when((balance > 0) & pd.isNotNull(), balance)

    lgd = col("lgd")
    (old_pd, old_balance), (new_pd, new_balance) = (
        get_pd_and_balance(col("offset") + i) for i in (0, 1)
    )
    opening_loss = old_pd * lgd * old_balance
    closing_loss = new_pd * lgd * new_balance
    components = {
        "opening_loss": opening_loss,
        "entered": when(opening_loss.isNull(), closing_loss),
        "released": when(closing_loss.isNull(), opening_loss),
        "balance_effect": old_pd * lgd * (new_balance - old_balance),
        "pd_effect": (new_pd - old_pd) * lgd * new_balance,
        "closing_loss": closing_loss,
    }
    keys = ["sub_grade", "offset"]
    sums = loan_months.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in components.items())
    )
    sub_grade_months = lgd_rates.select(
        "sub_grade", _explode_month_offsets(period)
    ).join(sums, keys, "left")
    totals = (coalesce(name, lit(0.0)).alias(name) for name in components)
    return sub_grade_months.select("sub_grade", _month_from_offset(period), *totals)


def live_accuracy(
    spark: SparkSession,
    scores: DataFrame,
    score_col: str,
    updates: DataFrame,
    period: Period,
) -> DataFrame:
    """Evaluate loan scores against the outcomes known as of each month end.

    An update is known once it is both effective and received, so late-arriving data never changes
    a past month. A loan whose latest known update leaves its outcome unresolved is ``pending``.
    """
    known_at = greatest("effective_at", "received_at")
    labelled_updates = updates.withColumn(LABEL, known_label())
    label_snapshots = latest_at_month_starts(
        labelled_updates, known_at, REPORT_ORDER, LABEL, period
    )
    month_end_labels = F.slice(col(f"{LABEL}s")[LABEL], 2, period.months)
    outcomes = scores.join(label_snapshots, LOAN_KEY).select(
        score_col, posexplode(month_end_labels).alias("offset", LABEL)
    )
    metrics = evaluate_scores(outcomes.dropna(subset=LABEL), score_col, ["offset"])
    return (
        spark.range(1)
        .select(_explode_month_offsets(period))
        .join(metrics, "offset", "left")
        .fillna(0, ["loans", "defaults", *_CONFUSION_COLUMNS])
        .select(
            _month_from_offset(period),
            (scores.count() - col("loans")).alias("pending"),
            col("loans").alias("labelled"),
            "defaults",
            *_CONFUSION_COLUMNS,
            "roc_auc",
        )
    )
