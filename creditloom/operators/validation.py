"""Data quality rules for raw loans and validation of training input."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    create_map,
    explode,
    greatest,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import LongType

from creditloom.functions.columns import (
    columns_of_type,
    quoted,
    require_columns,
    text_columns,
)
from creditloom.functions.numbers import safe_divide, sum_or_zero
from creditloom.operators.cohort import missing_when_joint, present_when_individual
from creditloom.operators.features import require_feature_inputs
from creditloom.operators.indicators import reported_name
from creditloom.operators.selection import is_complete, nan_to_null
from creditloom.policy import (
    GRADES,
    INDIVIDUAL,
    JOINT,
    JOINT_COLUMNS,
    KNOWN_STATUSES,
    LABEL,
    LOAN_KEY,
    NO_EVENT_SENTINEL,
    RECENCY_COLUMNS,
    STATUS,
)
from creditloom.sources.tables import create_small_dataframe

REPEATED_LOAN = "repeated_loan"

# Floating-point columns that the feature build passes through without imputation.
_NON_IMPUTED_FLOAT_COLUMNS = ("annual_income", "interest_rate", "installment")

_GATE_REPORT_SCHEMA = (
    "column_name string, position bigint, dtype string, null_count bigint, total_nulls bigint, "
    "accepted boolean"
)


class TrainingInputError(ValueError):
    """Raised when a feature table is not valid training input."""


def _row_rules(loans: DataFrame) -> dict[str, Column]:
    """Build the row-level rules as conditions that are true on a violation."""

    def is_unknown(name: str, allowed_values: tuple[str, ...]) -> Column:
        return col(name).isNull() | ~col(name).isin(*allowed_values)

    joint_cols = [col(name) for name in JOINT_COLUMNS]
    non_imputed = [name for name in _NON_IMPUTED_FLOAT_COLUMNS if name in loans.columns]
    return {
        "unknown_status": is_unknown(STATUS, KNOWN_STATUSES),
        "unknown_application_type": is_unknown("application_type", (JOINT, INDIVIDUAL)),
        "unknown_grade": is_unknown("grade", GRADES),
        "joint_missing": reduce(or_, map(missing_when_joint, joint_cols)),
        "joint_stray": reduce(or_, map(present_when_individual, joint_cols)),
        "unfilled_null": ~is_complete(
            loans, [*non_imputed, *columns_of_type(loans, LongType)]
        ),
        "sentinel_clash": greatest(*RECENCY_COLUMNS) >= NO_EVENT_SENTINEL,
    }


def _apply_row_rules(loans: DataFrame) -> tuple[DataFrame, list[str]]:
    """Reduce each loan to its key, a flag per row rule, and a ``digest`` of its non-key columns.

    Comparing SHA-256 digests detects duplicates while shuffling 32 bytes instead of the full row.
    """
    require_feature_inputs(loans)
    rules = _row_rules(loans)
    # Adding zero normalizes -0.0 to 0.0, so equal numbers serialize identically.
    digest_fields = ", ".join(
        f"{quoted(name)} + 0D" if dtype == "double" else quoted(name)
        for name, dtype in loans.dtypes
        if name != LOAN_KEY
    )
    rule_flags = nan_to_null(loans).select(
        LOAN_KEY,
        unhex(sha2(to_json(F.expr(f"struct({digest_fields})")), 256)).alias("digest"),
        *(
            is_violated.eqNullSafe(True).alias(rule)
            for rule, is_violated in rules.items()
        ),
    )
    return rule_flags, list(rules)


def rule_violations(loans: DataFrame) -> DataFrame:
    """Return one row per rule with the count and share of violating loans and a pass flag."""
    rule_flags, rules = _apply_row_rules(loans)
    row_count = col("count")
    violations = {rule: sum_or_zero(when(col(rule), row_count)) for rule in rules}
    violations[REPEATED_LOAN] = sum_or_zero(row_count - 1)
    by_rule = create_map(
        *(expr for rule, n in violations.items() for expr in (lit(rule), n))
    )
    return (
        rule_flags.groupBy("digest", *rules)
        .count()
        .agg(by_rule.alias("by_rule"), F.sum(row_count).alias("loans"))
        .select(explode("by_rule").alias("rule", "violations"), "loans")
        .select(
            "rule",
            "violations",
            safe_divide("violations", "loans").alias("share"),
            (col("violations") == 0).alias("passed"),
        )
    )


def broken_rules(loans: DataFrame) -> DataFrame:
    """Return ``loan_id`` and the sorted ``broken_rules`` for each loan with a violation.

    Among identical loans, all but the lowest ``loan_id`` are duplicates. The originals are found by
    aggregation and joined back on the unique key, so large groups of duplicates do not cause skew.
    """
    rule_flags, rules = _apply_row_rules(loans)
    originals = (
        rule_flags.groupBy("digest")
        .agg(F.min(LOAN_KEY).alias(LOAN_KEY))
        .select(LOAN_KEY, lit(False).alias(REPEATED_LOAN))
    )
    violations = array(
        *(when(col(rule), rule) for rule in sorted([*rules, REPEATED_LOAN]))
    )
    return (
        rule_flags.join(originals, LOAN_KEY, "left")
        .fillna({REPEATED_LOAN: True})
        .select(LOAN_KEY, array_compact(violations).alias("broken_rules"))
        .filter(array_size("broken_rules") > 0)
    )


def _null_counts(features: DataFrame) -> dict[str, int]:
    """Count missing values in each non-key column, failing fast if the label column is absent."""
    require_columns(features, [LABEL], "Training")
    fields = features.drop(LOAN_KEY).schema
    null_count_exprs = (f"count(*) - count({quoted(field.name)})" for field in fields)
    counts = nan_to_null(features).selectExpr(*null_count_exprs).first()
    return dict(zip(map(reported_name, fields), counts))


def gate_report(features: DataFrame) -> DataFrame:
    """Report each column's type and null count, and whether the table is valid for training."""
    null_counts = _null_counts(features)
    total_nulls = sum(null_counts.values())
    accepted = total_nulls == 0 and not text_columns(features)
    dtypes = [dtype for name, dtype in features.dtypes if name != LOAN_KEY]
    report = [
        (name, position, dtype, count, total_nulls, accepted)
        for position, ((name, count), dtype) in enumerate(
            zip(null_counts.items(), dtypes), 1
        )
    ]
    return create_small_dataframe(features.sparkSession, report, _GATE_REPORT_SCHEMA)


def require_trainable(features: DataFrame) -> None:
    """Raise on a missing label column, nulls or string columns, naming the offending columns."""
    with_nulls = [
        f"{name} ({count})" for name, count in _null_counts(features).items() if count
    ]
    if with_nulls:
        raise TrainingInputError(
            f"Training input holds nulls in: {', '.join(with_nulls)}"
        )
    require_trainable_schema(features)


def require_trainable_schema(features: DataFrame) -> None:
    """Run the schema-only checks of :func:`require_trainable`: a label and no string columns."""
    require_columns(features, [LABEL], "Training")
    if string_cols := text_columns(features):
        raise TrainingInputError(
            f"Training input holds text in: {', '.join(string_cols)}"
        )


def split_by_completeness(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the table into complete rows and rows with missing values."""
    complete = is_complete(features)
    return features.filter(complete), features.filter(~complete)
