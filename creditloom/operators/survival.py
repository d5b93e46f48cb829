"""Probability of default by loan age, with payoff as a competing risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    min_by,
    product,
    sequence,
    when,
)

from creditloom.functions.instants import to_month_index, parse_month_index
from creditloom.functions.numbers import sum_or_zero
from creditloom.functions.status import is_resolved, known_label
from creditloom.operators.selection import open_loans
from creditloom.operators.servicing import REPORT_ORDER, Period, deduplicate_updates
from creditloom.policy import GRADES, LABEL, LOAN_KEY, STATUS


def term_structure(loans: DataFrame, updates: DataFrame, period: Period) -> DataFrame:
    """Build a life table by grade and age in months for loans open at the start of the period.

    A loan is at risk at each age it had in the period, through the month of its first default or
    payoff. ``survival`` is the probability of neither event by that age, and ``cumulative_pd`` is
    the cumulative incidence of default (the Aalen-Johansen estimate).
    """
    status_updates = updates.select(LOAN_KEY, *REPORT_ORDER, STATUS)
    exits = (
        deduplicate_updates(status_updates.filter(period.contains("effective_at")))
        .filter(is_resolved())
        .groupBy(LOAN_KEY)
        .agg(
            period.offset_of(F.min("effective_at")).alias("exit"),
            min_by(known_label(), "effective_at").alias(LABEL),
        )
    )
    first_age = to_month_index(lit(period.month(0))) - parse_month_index("issue_month")
    last_age = first_age + coalesce("exit", lit(period.months - 1))
    cohort_counts = (
        open_loans(loans)
        .filter(col("grade").isin(*GRADES) & (first_age > 0))
        .join(exits, LOAN_KEY, "left")
        .groupBy(
            "grade", first_age.alias("first_age"), last_age.alias("last_age"), LABEL
        )
        .count()
    )
    exit_count = when(col("age") == col("last_age"), col("count"))
    by_age = (
        cohort_counts.withColumn("age", explode(sequence("first_age", "last_age")))
        .groupBy("grade", "age")
        .agg(
            F.sum("count").alias("at_risk"),
            sum_or_zero(exit_count * col(LABEL)).alias("defaults"),
            sum_or_zero(exit_count * (1 - col(LABEL))).alias("payoffs"),
        )
    )
    age_window = Window.partitionBy("grade").orderBy("age")
    conditional_survival = 1 - (col("defaults") + col("payoffs")) / col("at_risk")
    marginal_pd = (
        col("defaults") / col("at_risk") * lag("survival", 1, 1.0).over(age_window)
    )
    life_table = by_age.withColumn(
        "survival", product(conditional_survival).over(age_window)
    )
    return life_table.withColumn("cumulative_pd", F.sum(marginal_pd).over(age_window))
