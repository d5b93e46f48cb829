"""Validate loans and quarantine those that violate a rule."""

from functools import partial

from pyspark.sql import DataFrame

from creditloom.concurrency import run_concurrently
from creditloom.operators.validation import broken_rules
from creditloom.policy import LOAN_KEY
from creditloom.sources.tables import write_table


def quarantine_loans(loans: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write each loan to ``valid_loans`` or, with its rule violations, to ``quarantined_loans``.

    The violations are materialized first so Spark knows their size and can broadcast them when
    they are small enough, which avoids shuffling the wide loan rows.
    """
    violations = write_table(broken_rules(loans), output, "broken_rules")
    write_tasks = (
        partial(
            write_table,
            loans.join(violations, LOAN_KEY, "left_anti"),
            output,
            "valid_loans",
        ),
        partial(
            write_table, loans.join(violations, LOAN_KEY), output, "quarantined_loans"
        ),
    )
    valid, quarantined = run_concurrently(loans.sparkSession, write_tasks)
    return valid, quarantined
