"""Data quality checks for the feature pipeline: per-step metrics and training readiness."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from creditloom.functions.columns import text_columns
from creditloom.functions.numbers import sum_or_zero
from creditloom.operators.encoder import FeatureEncoder
from creditloom.operators.features import (
    delinquency_features,
    drop_leakage,
    joint_features,
    keep_resolved,
    prepare_cohort,
)
from creditloom.operators.selection import nan_to_null, null_cells, with_label
from creditloom.policy import JOINT_FLAG, LABEL, LEAKAGE_COLUMNS, LOAN_KEY, STATUS

# Maps each audit metric to the 0/1 column it sums.
_COUNTED_FLAGS = {
    "defaults": LABEL,
    "joint_apps": JOINT_FLAG,
    "delinquents": "ever_delinquent",
    "late_90d": "ever_90d_late",
}

Step = Callable[[DataFrame], DataFrame]


def find_leakage_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that would leak the target, including the loan status."""
    return [name for name in (*LEAKAGE_COLUMNS, STATUS) if name in df.columns]


def _bigint_literal(value: int | None) -> Column:
    return lit(value).cast("bigint")


def _audit_steps(df: DataFrame, steps: Sequence[Step], start_index: int) -> DataFrame:
    """Compute audit metrics after each step in one pass. Only the first step may drop rows.

    The per-row null count after each step is stored in a helper column, which later steps
    pass through unchanged.
    """
    null_count_cols: list[str] = []
    step_summaries = []
    for step_index, step in enumerate(steps, start_index):
        df = step(df)
        step_df = df.drop(LOAN_KEY, *null_count_cols)
        null_count_cols.append(f"_nulls_after_{step_index}")
        df = df.withColumn(null_count_cols[-1], null_cells(step_df.columns))
        leakage_cols = find_leakage_columns(step_df)
        metrics = {
            "step": _bigint_literal(step_index),
            "row_count": count("*"),
            "column_count": _bigint_literal(len(step_df.columns)),
            "null_cells": sum_or_zero(null_count_cols[-1]),
            "text_columns": _bigint_literal(len(text_columns(step_df))),
            "leakage_columns": _bigint_literal(len(set(leakage_cols) - {STATUS})),
            "has_status": lit(STATUS in leakage_cols),
        }
        for alias, name in _COUNTED_FLAGS.items():
            metrics[alias] = (
                sum_or_zero(name) if name in step_df.columns else _bigint_literal(None)
            )
        step_summaries.append(
            struct(*(value.alias(alias) for alias, value in metrics.items()))
        )
    return df.agg(array(*step_summaries).alias("steps")).select(inline("steps"))


def feature_build_audit(loans: DataFrame) -> DataFrame:
    """Report shape, nulls, text and leakage columns, and flag counts after each pipeline step.

    Steps: 0 raw, 1 leakage dropped, 2 labelled, 3 filtered to resolved loans, 4 joint columns
    imputed, 5 recency columns imputed, 6 encoded.
    """
    encoder = FeatureEncoder.fit(prepare_cohort(loans))
    all_loan_steps = [nan_to_null, drop_leakage, with_label]
    cohort_steps = [keep_resolved, joint_features, delinquency_features, encoder.encode]
    labelled_df = with_label(drop_leakage(nan_to_null(loans)))
    return _audit_steps(loans, all_loan_steps, 0).unionByName(
        _audit_steps(labelled_df, cohort_steps, len(all_loan_steps))
    )


def readiness_report(loans: DataFrame, features_df: DataFrame) -> DataFrame:
    """Compare the raw and feature tables; ``ready`` means labelled, numeric and complete."""
    raw_audit_df = _audit_steps(loans, [nan_to_null], 0).withColumn("step", lit("raw"))
    feature_audit_df = _audit_steps(features_df, [nan_to_null], 0).withColumn(
        "step", lit("features")
    )
    issue_count = col("null_cells") + col("text_columns") + col("leakage_columns")
    return raw_audit_df.unionByName(feature_audit_df).select(
        col("step").alias("table_name"),
        "row_count",
        "column_count",
        "null_cells",
        "text_columns",
        "leakage_columns",
        "has_status",
        "defaults",
        (col("row_count") - col("defaults")).alias("non_defaults"),
        ((issue_count == 0) & col("defaults").isNotNull()).alias("ready"),
    )
