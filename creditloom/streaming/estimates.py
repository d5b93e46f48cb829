"""Streaming jobs on probability of default (PD) estimates: expected loss and outcome matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    shiftright,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.instants import MICROS_PER_DAY
from creditloom.functions.numbers import is_probability
from creditloom.functions.status import is_default
from creditloom.operators.joins import SHARD_ROWS, salted_join
from creditloom.operators.losses import exposures, with_expected_loss
from creditloom.operators.scorecards import SCORECARD, latest_estimates
from creditloom.policy import LOAN_KEY, STATUS
from creditloom.sources.files import join_path, exists
from creditloom.sources.key_ranges import (
    RANGE_BITS,
    append_batch_to_log,
    build_key_range_filter,
)
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import create_small_dataframe, write_table
from creditloom.sources.workspace import materialize
from creditloom.streaming.runner import deduplicate_stream, start

HORIZON_DAYS = 365

_HORIZON_MICROS = HORIZON_DAYS * MICROS_PER_DAY
_OUTCOME_TABLE = "outcomes"
_STATE_LOSSES_SCHEMA = "state string, loans bigint, ead double, expected_loss double, last_estimated_at timestamp"
_OUTCOMES_SCHEMA = (
    "estimate_id bigint, update_id bigint, loan_id bigint, scorecard string, pd double, "
    "loan_status string, days_to_default bigint"
)


def _state_losses_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output, "state_losses"), ["state"])


def _aggregate_losses(losses: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("loans", "ead", "expected_loss"))
    return losses.groupBy(*keys).agg(
        *sums, F.max("last_estimated_at").alias("last_estimated_at")
    )


def start_expected_loss(
    estimates: DataFrame,
    loans: DataFrame,
    lgd_rates: DataFrame,
    output: str,
    every: str | None = None,
    range_bits: int = RANGE_BITS + 4,
) -> StreamingQuery:
    """Update ``loan_losses`` and its per-state totals, ``state_losses``, as estimates arrive.

    The stream keeps the latest estimate per loan, so a late-arriving older one has no effect.
    Loan exposures are snapshotted on the first run. Subtotals are kept for each range of
    ``2**range_bits`` loan ids, and a batch reads and re-aggregates only the ranges it affects.
    Totals are recomputed instead of adjusted by deltas, so rounding errors do not accumulate.
    """
    spark = estimates.sparkSession
    loan_exposures = KeyedTable(spark, join_path(output, "exposures"), [LOAN_KEY])
    loan_losses = KeyedTable(spark, join_path(output, "loan_losses"), [LOAN_KEY])
    subtotals = KeyedTable(
        spark, join_path(output, "range_losses"), ["id_range", "state"]
    )
    if not loan_exposures.exists():
        exposures_df = exposures(loans.dropna(subset="state"), lgd_rates, "inner")
        loan_exposures.replace(exposures_df.select(LOAN_KEY, "state", "lgd", "ead"))

    def update_losses(batch_df: DataFrame, batch_id: int) -> None:
        # A join may skip its input when the other side is empty; materializing the batch first
        # ensures that all of the stream's state is committed.
        latest_df = materialize(batch_df)
        range_filter = build_key_range_filter(latest_df, LOAN_KEY, range_bits)
        updated_losses = with_expected_loss(
            loan_exposures.read().filter(range_filter).join(latest_df, LOAN_KEY)
        )
        loan_losses.upsert(updated_losses, batch_id)
        subtotal_columns = {
            "id_range": shiftright(LOAN_KEY, range_bits),
            "loans": lit(1),
            "last_estimated_at": col("estimated_at"),
        }
        losses_in_range = (
            loan_losses.read().filter(range_filter).withColumns(subtotal_columns)
        )
        subtotals.upsert(
            _aggregate_losses(losses_in_range, "id_range", "state"), batch_id
        )
        _state_losses_table(spark, output).replace(
            _aggregate_losses(subtotals.read(), "state"), batch_id
        )

    writer = (
        latest_estimates(estimates)
        .writeStream.outputMode("update")
        .foreachBatch(update_losses)
    )
    return start(spark, writer, output, every)


def read_state_losses(spark: SparkSession, output: str) -> DataFrame:
    """Read the current exposure and expected loss for each state."""
    return _state_losses_table(spark, output).read(_STATE_LOSSES_SCHEMA)


def build_loan_events(estimates: DataFrame, updates: DataFrame) -> DataFrame:
    """Union valid estimates and deduplicated default reports, with event time in ``micros``."""
    valid_estimates = estimates.filter(is_probability("pd")).select(
        LOAN_KEY,
        unix_micros("estimated_at").alias("micros"),
        "estimate_id",
        SCORECARD,
        "pd",
    )
    defaults = updates.filter(is_default()).select(
        LOAN_KEY, unix_micros("effective_at").alias("micros"), "update_id", STATUS
    )
    return valid_estimates.unionByName(
        deduplicate_stream(defaults, ["update_id"]), allowMissingColumns=True
    )


def find_new_matches(
    new_events: DataFrame, previous_events: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Join estimates to default reports in the next 365 days, where at least one side is new.

    A report is joined only to estimates in its own 365-day bucket and the previous one, so its
    cost does not grow with the length of an account's history.
    """

    def build_join_side(id_column: str, *event_dfs: DataFrame) -> DataFrame:
        first_df, second_df = (
            df.withColumn("meeting", lit(i)) for i, df in enumerate(event_dfs)
        )
        return first_df.unionByName(second_df).dropna(subset=id_column)

    period = expr(f"(micros - pmod(micros, {_HORIZON_MICROS})) div {_HORIZON_MICROS}")
    estimates = build_join_side("estimate_id", new_events, previous_events).select(
        LOAN_KEY,
        "meeting",
        period.alias("period"),
        "estimate_id",
        SCORECARD,
        "pd",
        "micros",
    )
    defaults = build_join_side(
        "update_id", new_events.unionByName(previous_events), new_events
    ).select(
        LOAN_KEY,
        "meeting",
        explode(array(period - 1, period)).alias("period"),
        "update_id",
        STATUS,
        col("micros").alias("reported_micros"),
    )
    join_keys = [LOAN_KEY, "meeting", "period"]
    id_columns = ("estimate_id", "update_id")
    days_to_default = expr(f"waited div {MICROS_PER_DAY}").alias("days_to_default")
    return (
        salted_join(estimates, defaults, join_keys, id_columns, shard_rows)
        .withColumn("waited", col("reported_micros") - col("micros"))
        .filter(col("waited").between(1, _HORIZON_MICROS))
        .select(*id_columns, LOAN_KEY, SCORECARD, "pd", STATUS, days_to_default)
    )


def start_outcome_matching(
    estimates: DataFrame,
    updates: DataFrame,
    output: str,
    every: str | None = None,
    shard_rows: int = SHARD_ROWS,
) -> StreamingQuery:
    """Join both streams, regardless of arrival order, and append each match to ``outcomes`` once.

    Every event is logged once, and a batch reads from the log only its own loan id ranges within
    a year of its event times. Skewed accounts are salted per batch, using their current row counts.
    """

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events, previous_events = append_batch_to_log(
            batch_df, LOAN_KEY, join_path(output, "events"), batch_id
        )
        min_time, max_time = (
            time or 0
            for time in new_events.agg(F.min("micros"), F.max("micros")).first()
        )
        within_horizon = col("micros").between(
            min_time - _HORIZON_MICROS, max_time + _HORIZON_MICROS
        )
        candidate_events = previous_events.filter(
            within_horizon & build_key_range_filter(new_events, LOAN_KEY)
        )
        matches = find_new_matches(new_events, candidate_events, shard_rows)
        write_table(matches, output, join_path(_OUTCOME_TABLE, f"batch={batch_id}"))

    writer = build_loan_events(estimates, updates).writeStream.foreachBatch(match_batch)
    return start(estimates.sparkSession, writer, output, every)


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the estimate-to-default matches written so far."""
    path = join_path(output, _OUTCOME_TABLE)
    if not exists(spark, path):
        return create_small_dataframe(spark, [], _OUTCOMES_SCHEMA)
    return spark.read.schema(_OUTCOMES_SCHEMA).parquet(path).drop("batch")
