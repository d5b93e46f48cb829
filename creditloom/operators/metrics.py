"""Exact metrics for how well scores predict ``default``, overall or per group.

Ranking metrics use a threshold table: one row per distinct score, with cumulative counts in
descending score order. Ties are aggregated before the shuffle and the running totals are
distributed, so scores are not binned and no group is collected into a single task.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from creditloom.functions.numbers import safe_divide, sum_or_zero
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import running_totals, with_position
from creditloom.policy import DECISION_THRESHOLD, LABEL, LOAN_KEY
from creditloom.sources.workspace import materialize

# Keeps log loss finite when the observed outcome has a predicted probability of 0.
_MIN_LIKELIHOOD = 1e-15


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count ``loans`` and ``defaults`` in labelled rows."""
    return [count("*").alias("loans"), sum_or_zero(LABEL).alias("defaults")]


def summed_outcome_counts() -> list[Column]:
    """Return aggregate expressions that sum existing ``loans`` and ``defaults`` counts."""
    return [
        sum_or_zero("loans").alias("loans"),
        sum_or_zero("defaults").alias("defaults"),
    ]


def threshold_table_from_counts(
    counts: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Build a threshold table from the ``loans`` and ``defaults`` counts of each distinct score.

    Adds ``goods``, the number of non-defaults with that score. ``tp`` and ``fp`` count the defaults
    and non-defaults at or above it, out of ``defaults_total`` and ``goods_total``.
    """
    class_counts = counts.withColumn("goods", col("loans") - col("defaults"))
    cumulative = running_totals(
        class_counts,
        group_cols,
        [desc(name) for name in score_cols],
        ["defaults", "goods"],
    )
    return cumulative.withColumnsRenamed(
        {"defaults_through": "tp", "goods_through": "fp"}
    )


def build_threshold_table(
    scored: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Build a threshold table from labelled rows, with one row per group and distinct score."""
    return threshold_table_from_counts(
        scored.groupBy(*group_cols, score_col).agg(*outcome_counts()),
        group_cols,
        [score_col],
    )


def _share_of_defaults_above() -> Column:
    """Return the fraction of defaults ranked above a non-default at this score; ties count half."""
    return safe_divide(col("tp") - col("defaults") / 2, "defaults_total")


def _share_of_goods_above() -> Column:
    """Return the fraction of non-defaults ranked above a default at this score; ties count half."""
    return safe_divide(col("fp") - col("goods") / 2, "goods_total")


def auc_from_thresholds() -> Column:
    """Aggregate a threshold table into ROC AUC. Ties count half; null if either class is absent."""
    concordant_pairs = F.sum(col("goods") * (col("tp") - col("defaults") / 2))
    return safe_divide(
        concordant_pairs, F.sum("defaults").cast("double") * F.sum("goods")
    )


def roc_auc(
    scored: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``loans``, ``defaults`` and ``roc_auc`` per group."""
    thresholds = build_threshold_table(scored, group_cols, score_col)
    return thresholds.groupBy(*group_cols).agg(
        *summed_outcome_counts(), auc_from_thresholds().alias("roc_auc")
    )


def _confusion_counts(
    score_col: str, threshold: float, defaults: Column, non_defaults: Column
) -> list[Column]:
    predicted_default = col(score_col) > threshold
    return [
        sum_or_zero(when(predicted_default, defaults)).alias("tp"),
        sum_or_zero(when(predicted_default, non_defaults)).alias("fp"),
        sum_or_zero(when(~predicted_default, defaults)).alias("fn"),
        sum_or_zero(when(~predicted_default, non_defaults)).alias("tn"),
    ]


def _confusion_ratios() -> dict[str, Column]:
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": safe_divide(tp + tn, "loans"),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def confusion_metrics(
    scored: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1; score > threshold is positive."""
    count_exprs = _confusion_counts(score_col, threshold, col(LABEL), 1 - col(LABEL))
    counts = scored.groupBy(*group_cols).agg(count("*").alias("loans"), *count_exprs)
    return counts.withColumns(_confusion_ratios())


def evaluate_scores(
    scored: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute :func:`confusion_metrics`, ``defaults`` and ``roc_auc`` in one pass."""
    count_exprs = _confusion_counts(score_col, threshold, col("defaults"), col("goods"))
    ratios = _confusion_ratios()
    return (
        build_threshold_table(scored, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(
            auc_from_thresholds().alias("roc_auc"),
            *summed_outcome_counts(),
            *count_exprs,
        )
        .withColumns(ratios)
        .select(
            *group_cols, "loans", "defaults", "tp", "fp", "fn", "tn", *ratios, "roc_auc"
        )
    )


def ranking_metrics(
    scored: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC, the Kolmogorov-Smirnov statistic and average precision.

    All three are null unless both classes are present.
    """
    tp, fp = col("tp"), col("fp")
    cdf_diff = F.abs(safe_divide(tp, "defaults_total") - safe_divide(fp, "goods_total"))
    average_precision = safe_divide(
        F.sum(tp / (tp + fp) * col("defaults")), F.sum("defaults")
    )
    return (
        build_threshold_table(scored, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(
            *summed_outcome_counts(),
            auc_from_thresholds().alias("roc_auc"),
            F.max(cdf_diff).alias("ks"),
            when(F.sum("goods") > 0, average_precision).alias("average_precision"),
        )
    )


def roc_curve(
    scored: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the ROC and precision-recall curves at every distinct score.

    ``best`` marks each group's highest F1 score, with ties broken by the highest threshold.
    """
    tp, fp = col("tp"), col("fp")
    curve = build_threshold_table(scored, group_cols, score_col).select(
        *group_cols,
        col(score_col).alias("threshold"),
        tp,
        fp,
        safe_divide(tp, "defaults_total").alias("recall"),
        safe_divide(fp, "goods_total").alias("false_positive_rate"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(2 * tp, tp + fp + col("defaults_total")).alias("f1"),
    )
    curve = materialize(curve)
    best_thresholds = curve.groupBy(*group_cols).agg(
        F.max(struct("f1", "threshold"))["threshold"].alias("peak")
    )
    return (
        lookup_join(curve, materialize(best_thresholds), group_cols)
        .withColumn("best", col("threshold") == col("peak"))
        .drop("peak")
    )


def auc_interval(
    scored: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Compute ROC AUC with a DeLong confidence interval; null if a class has fewer than two loans.

    The DeLong variance needs only the fraction of the other class ranked above each loan, which
    is the same for tied scores. This avoids pairwise comparisons and resampling.
    """

    def variance_of_mean(fraction: Column, weight_col: str) -> Column:
        sample_size = F.sum(weight_col).cast("double")
        mean = safe_divide(F.sum(col(weight_col) * fraction), sample_size)
        mean_square = safe_divide(
            F.sum(col(weight_col) * fraction * fraction), sample_size
        )
        return safe_divide(
            greatest(mean_square - mean * mean, lit(0.0)), sample_size - 1
        )

    variance = variance_of_mean(_share_of_goods_above(), "defaults") + variance_of_mean(
        _share_of_defaults_above(), "goods"
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * sqrt(variance)
    auc = auc_from_thresholds()
    has_enough_samples = (F.sum("defaults") >= 2) & (F.sum("goods") >= 2)
    return (
        build_threshold_table(scored, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(
            *summed_outcome_counts(),
            when(has_enough_samples, auc).alias("roc_auc"),
            when(has_enough_samples, greatest(auc - margin, lit(0.0))).alias("auc_low"),
            when(has_enough_samples, least(auc + margin, lit(1.0))).alias("auc_high"),
        )
    )


def segment_performance(
    scored: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the observed default rate, mean predicted probability and ROC AUC per group."""
    return (
        build_threshold_table(scored, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(
            *summed_outcome_counts(),
            safe_divide(F.sum("defaults"), F.sum("loans")).alias("default_rate"),
            safe_divide(F.sum(col(score_col) * col("loans")), F.sum("loans")).alias(
                f"mean_{score_col}"
            ),
            auc_from_thresholds().alias("roc_auc"),
        )
    )


def score_deciles(
    scored: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute gains and lift by decile, riskiest first. Ties are broken by ``loan_id``."""
    ranked = with_position(
        scored.select(*group_cols, score_col, LOAN_KEY, LABEL),
        group_cols,
        [desc(score_col), LOAN_KEY],
    )
    deciles = (
        ranked.groupBy(
            *group_cols, expr("10 * (position - 1) div positions + 1").alias("decile")
        )
        .agg(
            *outcome_counts(),
            F.min(score_col).alias(f"min_{score_col}"),
            F.max(score_col).alias(f"max_{score_col}"),
        )
        .withColumn("default_rate", safe_divide("defaults", "loans"))
    )
    group_window = Window.partitionBy(*group_cols)
    total_defaults = F.sum("defaults").over(group_window)
    cumulative_defaults = F.sum("defaults").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": safe_divide(
                "default_rate", total_defaults / F.sum("loans").over(group_window)
            ),
            "captured_share": safe_divide(cumulative_defaults, total_defaults),
        }
    )


def calibration_table(
    scored: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    num_bands: int = 10,
) -> DataFrame:
    """Compute predicted and observed default rates, Brier score and log loss per equal-width band."""
    predicted, label = col(score_col), col(LABEL)
    band = least(floor(predicted * num_bands), lit(num_bands - 1))
    likelihood = when(label == 1, predicted).otherwise(1 - predicted)
    return scored.groupBy(*group_cols, band.alias("band")).agg(
        *outcome_counts(),
        avg(predicted).alias(f"mean_{score_col}"),
        avg(label).alias("default_rate"),
        avg((predicted - label) ** 2).alias("brier"),
        avg(-log(greatest(likelihood, lit(_MIN_LIKELIHOOD)))).alias("log_loss"),
    )
