"""Select probability of default (PD) estimates from external scorecards and compare scorecards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    month,
    pmod,
    sqrt,
    when,
    xxhash64,
    year,
)

from creditloom.functions.instants import utc_month
from creditloom.functions.numbers import is_probability, safe_divide, sum_or_zero
from creditloom.operators.metrics import outcome_counts, summed_outcome_counts
from creditloom.operators.ordering import running_totals
from creditloom.operators.quantiles import quantile
from creditloom.operators.selection import labelled_cohort, latest_per_key
from creditloom.policy import DECISION_THRESHOLD, LABEL, LOAN_KEY
from creditloom.sources.workspace import materialize

SCORECARD = "scorecard"

_PAIR_KEYS = ["scorecard_a", "scorecard_b"]
_RANK_SALTS = 1024


def latest_estimates(
    estimates: DataFrame, keys: Sequence[str] = (LOAN_KEY,)
) -> DataFrame:
    """Return the latest valid estimate per key, breaking timestamp ties by latest arrival."""
    valid = estimates.filter(is_probability("pd"))
    return latest_per_key(valid, keys, ["estimated_at", "estimate_id"], ["pd"])


def rated_outcomes(
    estimates: DataFrame, loans: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each scorecard's latest ``pd`` for each resolved loan to its ``default`` label."""
    outcomes = labelled_cohort(loans).select(LOAN_KEY, LABEL, *keep)
    latest = latest_estimates(estimates, [LOAN_KEY, SCORECARD]).select(
        LOAN_KEY, SCORECARD, "pd"
    )
    return latest.join(outcomes, LOAN_KEY)


def _with_centred_rank(counts: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add each score's average rank within its scorecard pair, minus the mean of all ranks."""
    ranked = running_totals(counts, _PAIR_KEYS, [score_col], ["loans"])
    rank = col("loans_through") - (col("loans") + col("loans_total")) / 2
    return ranked.withColumn(rank_col, rank)


def compare_scorecards(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compare each pair of scorecards on the loans scored by both.

    Reports both ROC AUCs, Spearman's rank correlation and the number of loans flagged by only one
    scorecard. The AUCs and the correlation are computed from rank sums. A loan has one row per
    scorecard, so the self-join yields one row per loan and scorecard pair.
    """

    def with_suffix(suffix: str) -> DataFrame:
        return scored.withColumnsRenamed(
            {SCORECARD: f"scorecard_{suffix}", "pd": f"pd_{suffix}"}
        )

    pair_counts = (
        with_suffix("a")
        .join(with_suffix("b"), [LOAN_KEY, LABEL])
        .filter(col("scorecard_a") < col("scorecard_b"))
        .groupBy(*_PAIR_KEYS, "pd_a", "pd_b")
        .agg(*outcome_counts())
        # A coarse scorecard gives many loans the same score, so salt the join key to avoid skew.
        .withColumn("salt", pmod(xxhash64("pd_b"), lit(_RANK_SALTS)))
    )
    pair_counts = materialize(pair_counts)

    by_score_a = pair_counts.groupBy(*_PAIR_KEYS, "pd_a").agg(
        F.sum("loans").alias("loans"), collect_set("salt").alias("salts")
    )
    ranks_a = _with_centred_rank(by_score_a, "pd_a", "rank_a").select(
        *_PAIR_KEYS, "pd_a", explode("salts").alias("salt"), "rank_a"
    )

    loans = col("loans")
    defaults = col("defaults")
    rank_a, rank_b = col("rank_a"), col("rank_b")
    flagged_a = col("pd_a") > threshold
    flagged_b = col("pd_b") > threshold
    by_score_b = (
        pair_counts.join(ranks_a, [*_PAIR_KEYS, "pd_a", "salt"])
        .groupBy(*_PAIR_KEYS, "pd_b")
        .agg(
            *summed_outcome_counts(),
            F.sum(loans * rank_a).alias("ranks_a"),
            F.sum(loans * rank_a * rank_a).alias("squared_ranks_a"),
            F.sum(defaults * rank_a).alias("default_ranks_a"),
            sum_or_zero(when(flagged_a & ~flagged_b, loans)).alias("only_a_flags"),
            sum_or_zero(when(flagged_b & ~flagged_a, loans)).alias("only_b_flags"),
        )
    )

    def compute_auc(default_ranks: Column) -> Column:
        num_pairs = F.sum(defaults).cast("double") * F.sum(loans - defaults)
        return safe_divide(F.sum(default_ranks) + num_pairs / 2, num_pairs)

    denominator = sqrt(F.sum("squared_ranks_a") * F.sum(loans * rank_b * rank_b))
    return (
        _with_centred_rank(by_score_b, "pd_b", "rank_b")
        .groupBy(*_PAIR_KEYS)
        .agg(
            *summed_outcome_counts(),
            compute_auc(col("default_ranks_a")).alias("auc_a"),
            compute_auc(defaults * rank_b).alias("auc_b"),
            safe_divide(F.sum(col("ranks_a") * rank_b), denominator).alias(
                "rank_correlation"
            ),
            F.sum("only_a_flags").alias("only_a_flags"),
            F.sum("only_b_flags").alias("only_b_flags"),
        )
    )


def score_drift(
    estimates: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each scorecard's monthly volume, invalid count, mean PD and exact quantiles."""
    group_keys = [SCORECARD, "month"]
    value, count = col("value"), col("count")
    value_counts = (
        estimates.withColumns(
            {
                "month": utc_month("estimated_at"),
                "value": when(is_probability("pd"), col("pd")),
            }
        )
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("estimates"), F.count(value).alias("count"))
    )
    flagged_count = sum_or_zero(when(value > threshold, count))
    monthly = (
        running_totals(value_counts, group_keys, ["value"], ["count"])
        .groupBy(*group_keys)
        .agg(
            F.sum("estimates").alias("estimates"),
            F.sum(col("estimates") - count).alias("invalid"),
            safe_divide(F.sum(value * count), F.sum(count)).alias("mean_pd"),
            quantile(0.5).alias("median_pd"),
            quantile(0.9).alias("p90_pd"),
            safe_divide(flagged_count, F.sum(count)).alias("flagged_share"),
        )
    )
    month_window = Window.partitionBy(SCORECARD).orderBy(
        year("month") * 12 + month("month")
    )
    previous_month_window = month_window.rangeBetween(-1, -1)
    return monthly.withColumn(
        "previous_mean_pd", F.max("mean_pd").over(previous_month_window)
    )
