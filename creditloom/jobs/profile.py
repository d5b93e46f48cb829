"""Data profiling reports to review before building features on a new loan book."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from creditloom.concurrency import run_concurrently
from creditloom.functions.columns import numeric_columns
from creditloom.operators import cohort, profiling
from creditloom.operators.reshape import COLUMN_NAME, cells
from creditloom.operators.selection import resolved_loans
from creditloom.policy import LOAN_KEY, STATUS
from creditloom.sources.files import join_path, write_json
from creditloom.sources.tables import write_table

# Maps each report included in the summary to the column that identifies its rows.
_SUMMARY_ITEMS = {
    "null_profile": COLUMN_NAME,
    "joint_null_audit": COLUMN_NAME,
    "describe_numeric": COLUMN_NAME,
    "value_counts": "value",
    "cohort_signals": STATUS,
}


def profile_book(loans: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write six reports and ``columns.json``, the column names in order. Returns the reports."""
    spark = loans.sparkSession
    book = loans.drop(LOAN_KEY)
    reports = {
        "describe_numeric": partial(profiling.describe_numeric, resolved_loans(book)),
        "joint_income_listing": partial(cohort.joint_income_listing, loans),
        "value_counts": partial(profiling.value_counts, book, [STATUS]),
        "null_profile": partial(profiling.null_profile, resolved_loans(book)),
        "joint_null_audit": partial(cohort.joint_null_audit, book),
        "cohort_signals": partial(cohort.cohort_signals, book),
    }

    def write(name: str) -> DataFrame:
        return write_table(reports[name](), output, name)

    write_json(spark, join_path(output, "columns.json"), book.columns)
    return dict(
        zip(
            reports, run_concurrently(spark, (partial(write, name) for name in reports))
        )
    )


def summarize_profile(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return profiling metrics in long format: ``report``, ``item``, ``measure``, ``value``."""

    def unpivot_report(name: str, item_column: str) -> DataFrame:
        report = reports[name].withColumnRenamed(item_column, "item")
        return cells(report, numeric_columns(report), "double", keep=["item"]).select(
            lit(name).alias("report"),
            "item",
            col(COLUMN_NAME).alias("measure"),
            "value",
        )

    unpivoted = (
        unpivot_report(name, item_column)
        for name, item_column in _SUMMARY_ITEMS.items()
    )
    return reduce(lambda left, right: left.union(right), unpivoted)
