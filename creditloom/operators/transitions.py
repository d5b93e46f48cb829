"""Monthly loan status transitions and Markov chain charge-off projections."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    months_between,
    posexplode,
    when,
)

from creditloom.functions.instants import utc_day_start, utc_month
from creditloom.operators.selection import latest_per_key
from creditloom.operators.servicing import REPORT_ORDER, Period
from creditloom.policy import (
    CHARGED_OFF,
    FULLY_PAID,
    GRADES,
    KNOWN_STATUSES,
    LOAN_KEY,
    STATUS,
)
from creditloom.sources.tables import create_small_dataframe

UNKNOWN = "Unknown"

_ABSORBING_STATES = [
    KNOWN_STATUSES.index(CHARGED_OFF),
    KNOWN_STATUSES.index(FULLY_PAID),
]
_OUTLOOK_SCHEMA = "grade string, loan_status string, moves bigint, within_12_months double, eventually double"


def _status_code() -> Column:
    """Encode the status as its 1-based position in ``KNOWN_STATUSES``, or 0 if unknown."""
    position = array_position(lit(list(KNOWN_STATUSES)), col(STATUS))
    return coalesce(position, lit(0)).cast("int")


def monthly_transitions(
    loans: DataFrame, updates: DataFrame, period: Period, keep: Sequence[str] = ()
) -> DataFrame:
    """Count ``loans`` by ``keep``, ``month``, ``from_status`` and ``to_status``.

    Every loan has one transition per month, including self-transitions. Loans with the same status
    history are aggregated before the histories are exploded into months, which avoids generating
    one row per loan per month.
    """
    first_month = lit(period.month(0))
    boundaries = [f"at_{offset}" for offset in range(period.months + 1)]
    # An update applies from the start of the next month, or the start of the period if later.
    month_offset = months_between(utc_month("effective_at"), first_month).cast("int")
    boundary = greatest(month_offset + 1, lit(0))
    eligible = updates.filter(
        col("effective_at") < utc_day_start(period.month(period.months))
    )
    encoded = eligible.withColumns({"boundary": boundary, "code": _status_code()})
    pivoted_statuses = (
        latest_per_key(encoded, [LOAN_KEY, "boundary"], REPORT_ORDER, ["code"])
        .groupBy(LOAN_KEY)
        .agg(
            *(
                F.max(when(col("boundary") == offset, col("code"))).alias(name)
                for offset, name in enumerate(boundaries)
            )
        )
    )
    history = array(
        *(
            coalesce(*boundaries[offset::-1], "at_cut")
            for offset in range(len(boundaries))
        )
    )
    status_names = lit([UNKNOWN, *KNOWN_STATUSES])
    return (
        loans.select(LOAN_KEY, *keep, _status_code().alias("at_cut"))
        .join(pivoted_statuses, LOAN_KEY, "left")
        .groupBy(*keep, history.alias("history"))
        .count()
        .select(
            "*",
            posexplode(F.slice("history", 2, period.months)).alias("offset", "code"),
        )
        .groupBy(
            *keep,
            add_months(first_month, "offset").alias("month"),
            get(status_names, get("history", "offset")).alias("from_status"),
            get(status_names, "code").alias("to_status"),
        )
        .agg(F.sum("count").alias("loans"))
    )


def roll_rates(loans: DataFrame, updates: DataFrame, period: Period) -> DataFrame:
    """Compute each transition's share of the loans that began the month in its ``from_status``."""
    window = Window.partitionBy("month", "from_status")
    transitions = monthly_transitions(loans, updates, period)
    return transitions.withColumn(
        "roll_rate", col("loans") / F.sum("loans").over(window)
    )


def _charge_off_probabilities(
    counts: np.ndarray,
) -> Iterator[tuple[str, int, float, float]]:
    """Yield charge-off probabilities per non-absorbing status from a transition count matrix."""
    row_totals = counts.sum(axis=1)
    non_absorbing = row_totals > 0
    non_absorbing[_ABSORBING_STATES] = False
    matrix = np.eye(len(counts))
    matrix[non_absorbing] = counts[non_absorbing] / row_totals[non_absorbing, None]

    charged_off_idx = KNOWN_STATUSES.index(CHARGED_OFF)
    prob_12m = np.minimum(np.linalg.matrix_power(matrix, 12)[:, charged_off_idx], 1.0)
    # Exclude statuses that cannot reach charge-off to keep the linear system non-singular.
    at_risk = non_absorbing & (
        np.linalg.matrix_power(matrix, len(matrix))[:, charged_off_idx] > 0
    )
    prob_lifetime = np.zeros(len(matrix))
    prob_lifetime[at_risk] = np.linalg.solve(
        np.eye(at_risk.sum()) - matrix[np.ix_(at_risk, at_risk)],
        matrix[at_risk, charged_off_idx],
    )
    prob_lifetime = np.clip(prob_lifetime, prob_12m, 1.0)
    for i in np.flatnonzero(non_absorbing):
        yield KNOWN_STATUSES[i], int(row_totals[i]), float(prob_12m[i]), float(
            prob_lifetime[i]
        )


def charge_off_outlook(
    loans: DataFrame, updates: DataFrame, period: Period
) -> DataFrame:
    """Estimate 12-month and lifetime charge-off probabilities by grade and status.

    The period's transitions are pooled into one Markov chain per grade and solved with NumPy. Only
    one count per grade and pair of known statuses is collected: at most 252, for any book size.
    """
    graded = loans.filter(col("grade").isin(*GRADES))
    transition_counts = (
        monthly_transitions(graded, updates, period, keep=["grade"])
        .filter((col("from_status") != UNKNOWN) & (col("to_status") != UNKNOWN))
        .groupBy("grade", "from_status", "to_status")
        .agg(F.sum("loans"))
    )
    matrices = defaultdict(lambda: np.zeros((len(KNOWN_STATUSES),) * 2, np.int64))
    for grade, from_status, to_status, count in transition_counts.collect():
        matrices[grade][
            KNOWN_STATUSES.index(from_status), KNOWN_STATUSES.index(to_status)
        ] = count
    rows = [
        (grade, *row)
        for grade in matrices
        for row in _charge_off_probabilities(matrices[grade])
    ]
    return create_small_dataframe(loans.sparkSession, rows, _OUTLOOK_SCHEMA)
