"""Expected loss: probability of default (PD) x loss given default (LGD) x exposure at default (EAD)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    when,
)

from creditloom.functions.instants import utc_day_start
from creditloom.functions.numbers import is_positive, safe_divide, sum_or_zero
from creditloom.functions.status import is_default
from creditloom.operators.joins import lookup_join
from creditloom.operators.scorecards import SCORECARD, latest_estimates
from creditloom.operators.selection import nan_to_null, open_loans
from creditloom.operators.servicing import (
    REPORT_ORDER,
    Period,
    realized_default_losses,
    latest_updates,
    with_period_outcome,
)
from creditloom.policy import CHARGED_OFF, LABEL, LOAN_KEY, STATUS
from creditloom.sources.workspace import materialize

# Indexed by Spark's grouping id for a cube over state and grade.
_ROLLUP_LEVELS = ["state_grade", "state", "grade", "total"]


def with_expected_loss(
    df: DataFrame, pd: str = "pd", lgd: str = "lgd", ead: str = "ead"
) -> DataFrame:
    """Add ``expected_loss`` as PD x LGD x EAD. It is null, not 0, if any input is null."""
    return df.withColumn("expected_loss", col(pd) * col(lgd) * col(ead))


def exposures(loans: DataFrame, lgd_rates: DataFrame, how: str = "left") -> DataFrame:
    """Return loans with a positive balance, adding ``ead`` (the balance) and the sub-grade ``lgd``.

    With ``how="inner"``, loans whose sub-grade has no LGD rate are dropped.
    """
    outstanding_loans = loans.filter(is_positive("balance")).withColumn(
        "ead", col("balance")
    )
    return lookup_join(outstanding_loans, lgd_rates, ["sub_grade"], how)


def loans_with_expected_loss(
    loans: DataFrame, estimates: DataFrame, lgd_rates: DataFrame
) -> DataFrame:
    """Return outstanding loans with their latest valid estimate (any scorecard) and expected loss."""
    with_estimates = exposures(loans, lgd_rates).join(
        latest_estimates(estimates), LOAN_KEY, "left"
    )
    return with_expected_loss(with_estimates)


def loss_rollup(loan_losses: DataFrame) -> DataFrame:
    """Aggregate exposure and expected loss by state and grade, with subtotals and a grand total.

    Subtotals are derived from the state-and-grade totals, so the loans are aggregated only once.
    """
    has_expected_loss = col("expected_loss").isNotNull()
    measures = {
        "loans": count("*"),
        "ead": F.sum("ead"),
        "priced_loans": count_if(has_expected_loss),
        "priced_ead": sum_or_zero(when(has_expected_loss, col("ead"))),
        "expected_loss": sum_or_zero("expected_loss"),
    }
    level = get(lit(_ROLLUP_LEVELS), grouping_id().cast("int"))
    return (
        loan_losses.groupBy("state", "grade")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube("state", "grade")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select("level", "state", "grade", *measures)
        .withColumn("loss_rate", safe_divide("expected_loss", "priced_ead"))
    )


def largest_losses(loan_losses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's top N loans by expected loss, with their share of the state total."""
    losses = materialize(
        loan_losses.select("state", LOAN_KEY, "expected_loss").dropna()
    )
    order_by = [desc("expected_loss"), LOAN_KEY]
    # Spark pushes the row_number limit below the shuffle, so each task sends only its local
    # top N and no single task receives all the rows of a large state.
    top_losses = losses.withColumn(
        "position", row_number().over(Window.partitionBy("state").orderBy(*order_by))
    ).filter(col("position") <= top_n)
    state_totals = losses.groupBy("state").agg(
        F.sum("expected_loss").alias("state_loss")
    )
    return top_losses.join(state_totals, "state").select(
        "state",
        col("position").cast("bigint"),
        LOAN_KEY,
        "expected_loss",
        safe_divide("expected_loss", "state_loss").alias("state_share"),
    )


def losses_by_sub_grade(loan_losses: DataFrame) -> DataFrame:
    """Aggregate per-loan losses by sub-grade. Loans without a PD are counted but not summed."""
    is_scored = col("expected_loss").isNotNull()
    max_loss = col("lgd") * col("ead")
    return (
        loan_losses.groupBy("sub_grade", "lgd")
        .agg(
            count("*").alias("loans"),
            count_if(is_scored).alias("scored_loans"),
            sum_or_zero(when(is_scored, col("ead"))).alias("ead"),
            sum_or_zero("expected_loss").alias("expected_loss"),
        )
        .withColumn("max_loss", max_loss)
        .select(
            "sub_grade",
            "loans",
            "scored_loans",
            "lgd",
            "ead",
            "max_loss",
            "expected_loss",
        )
    )


def loss_backtest(
    loans: DataFrame,
    estimates: DataFrame,
    lgd_rates: DataFrame,
    updates: DataFrame,
    period: Period,
) -> DataFrame:
    """Compare each scorecard's pre-period forecast for open loans with actual defaults and losses."""
    at_risk = with_period_outcome(
        exposures(open_loans(loans), lgd_rates, "inner"), updates, period
    )
    prior_estimates = estimates.filter(
        col("estimated_at") < utc_day_start(period.month(0))
    )
    scored = at_risk.join(
        latest_estimates(prior_estimates, [LOAN_KEY, SCORECARD]), LOAN_KEY
    )
    return (
        with_expected_loss(scored)
        .groupBy(SCORECARD)
        .agg(
            count("*").alias("loans"),
            F.sum("pd").alias("expected_defaults"),
            F.sum("expected_loss").alias("expected_loss"),
            F.sum(LABEL).alias("observed_defaults"),
            sum_or_zero(col("loan_amount") - col("recovered_principal")).alias(
                "realized_loss"
            ),
        )
    )


def realized_loss_share(
    loans: DataFrame, updates: DataFrame, lgd_rates: DataFrame, period: Period
) -> float:
    """Return realized loss over assumed loss (LGD x EAD) for open loans that defaulted in a period.

    The ratio is below 1 because delinquent loans cure and principal is repaid before a default.
    Loans that are still delinquent are excluded. Returns 1 if no defaults remain.
    """
    at_risk = exposures(open_loans(loans), lgd_rates, "inner")
    defaulted = with_period_outcome(at_risk, updates, period).filter(col(LABEL) == 1)
    status_updates = nan_to_null(
        updates.select(LOAN_KEY, *REPORT_ORDER, STATUS, "paid_principal")
    )
    unpaid_principal = col("loan_amount") - col("paid_principal")
    realized_loss = when(col(STATUS) == CHARGED_OFF, unpaid_principal).when(
        ~is_default(), 0.0
    )
    loss_ratio = safe_divide(F.sum(realized_loss), F.sum(col("lgd") * col("ead")))
    return (
        defaulted.select(LOAN_KEY, "loan_amount", "lgd", "ead")
        .join(latest_updates(status_updates), LOAN_KEY)
        .filter(realized_loss.isNotNull())
        .agg(coalesce(loss_ratio, lit(1.0)))
        .first()[0]
    )


def lgd_backtest(
    loans: DataFrame, updates: DataFrame, lgd_rates: DataFrame
) -> DataFrame:
    """Compare assumed and realized LGD for each sub-grade with a reported default.

    ``realized_lgd`` is loss divided by exposure for all settled defaults, including repaid ones.
    ``written_off_lgd`` covers written-off defaults only. Pending defaults are only counted.
    """
    is_settled = col("loss").isNotNull()
    is_written_off = is_settled & (col("outcome") == "written_off")

    def compute_lgd(condition: Column) -> Column:
        return safe_divide(F.sum("loss"), F.sum(when(condition, col("ead"))))

    return (
        realized_default_losses(loans, updates, keep=["sub_grade"])
        .groupBy("sub_grade")
        .agg(
            count("*").alias("defaults"),
            count_if(is_settled).alias("settled"),
            count_if(is_written_off).alias("written_off"),
            sum_or_zero("loss").alias("loss"),
            compute_lgd(is_settled).alias("realized_lgd"),
            compute_lgd(is_written_off).alias("written_off_lgd"),
        )
        .join(lgd_rates.withColumnRenamed("lgd", "assumed_lgd"), "sub_grade", "left")
    )
