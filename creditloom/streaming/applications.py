"""Score and monitor streaming applications. Duplicates are dropped however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.instants import MICROS_PER_DAY, micros_between, utc_day
from creditloom.functions.numbers import to_indicator, sum_or_zero
from creditloom.models.risk_model import RiskModel
from creditloom.operators.features import drop_nonpredictive
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import COLUMN_NAME, cells, count_column_values
from creditloom.operators.selection import nan_to_null
from creditloom.policy import APPLICATION_KEY, CATEGORY_COLUMNS, JOINT
from creditloom.sources.files import join_path
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.workspace import materialize
from creditloom.streaming.runner import deduplicate_stream, start

_SCORES_SCHEMA = (
    "application_id bigint, received_at timestamp, scorable boolean, probability double, "
    "predicted bigint"
)
_DAILY_METRICS_SCHEMA = (
    "day date, applications bigint, late_applications bigint, requested_amount bigint, "
    "joint_share double, mean_income double, mean_debt_to_income double, "
    "emp_length_null_rate double"
)
_ALERTS_SCHEMA = (
    "column_name string, level string, applications bigint, first_received_at timestamp, "
    "last_received_at timestamp"
)


def start_scoring(
    applications: DataFrame, model_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Score each application with a saved model and append it to ``scores`` exactly once."""
    spark = applications.sparkSession
    model = RiskModel.load(spark, model_dir)
    deduplicated_df = deduplicate_stream(
        drop_nonpredictive(applications), [APPLICATION_KEY]
    )
    scores = model.score(deduplicated_df, keep=[APPLICATION_KEY, "received_at"])
    writer = scores.writeStream.format("parquet").option(
        "path", join_path(output, "scores")
    )
    return start(spark, writer, output, every)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the application scores written so far."""
    return spark.read.schema(_SCORES_SCHEMA).parquet(join_path(output, "scores"))


def _daily_metrics_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output, "daily_figures"), ["day"])


def start_daily_monitor(
    applications: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain volume, late counts, amounts, means and null rates per UTC day of submission.

    An application is late if it was received more than 24 hours after it was submitted.
    """
    spark = applications.sparkSession
    metric_inputs = nan_to_null(applications.dropna(subset="submitted_at")).select(
        APPLICATION_KEY,
        utc_day("submitted_at").alias("day"),
        to_indicator(
            micros_between("submitted_at", "received_at") > MICROS_PER_DAY
        ).alias("late"),
        to_indicator(col("application_type") == JOINT).alias("joint"),
        to_indicator(col("emp_length").isNull()).alias("no_emp_length"),
        "loan_amount",
        "annual_income",
        "debt_to_income",
    )
    daily_metrics = (
        deduplicate_stream(metric_inputs, [APPLICATION_KEY])
        .groupBy("day")
        .agg(
            count("*").alias("applications"),
            F.sum("late").alias("late_applications"),
            sum_or_zero("loan_amount").alias("requested_amount"),
            avg("joint").alias("joint_share"),
            avg("annual_income").alias("mean_income"),
            avg("debt_to_income").alias("mean_debt_to_income"),
            avg("no_emp_length").alias("emp_length_null_rate"),
        )
    )
    table = _daily_metrics_table(spark, output)
    writer = daily_metrics.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(spark, writer, output, every)


def read_daily_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current metrics for every day with applications."""
    return _daily_metrics_table(spark, output).read(_DAILY_METRICS_SCHEMA)


def _alert_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output, "level_alerts"), [COLUMN_NAME, "level"])


def start_level_alerts(
    applications: DataFrame, baseline: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each incoming category level that does not appear in ``baseline``.

    Known levels are dropped first, so only applications that raise an alert enter the state store.
    """
    spark = applications.sparkSession
    join_keys = [COLUMN_NAME, "value"]
    known_levels = materialize(
        count_column_values(baseline, CATEGORY_COLUMNS, "string").select(*join_keys)
    )
    incoming_levels = cells(
        applications, CATEGORY_COLUMNS, "string", [APPLICATION_KEY, "received_at"]
    )
    unseen_levels = lookup_join(
        incoming_levels.dropna(subset="value"), known_levels, join_keys, "left_anti"
    )
    alerts = (
        deduplicate_stream(unseen_levels, [APPLICATION_KEY, COLUMN_NAME])
        .groupBy(COLUMN_NAME, col("value").alias("level"))
        .agg(
            count("*").alias("applications"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    table = _alert_table(spark, output)
    writer = alerts.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(spark, writer, output, every)


def read_level_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts raised so far for unseen category levels."""
    return _alert_table(spark, output).read(_ALERTS_SCHEMA)
