"""Streaming job that updates each loan's status and label from servicer reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.numbers import to_indicator
from creditloom.functions.status import is_default, known_label
from creditloom.operators.joins import lookup_join
from creditloom.operators.servicing import loan_labels
from creditloom.policy import LABEL, LOAN_KEY, STATUS
from creditloom.sources.files import join_path
from creditloom.sources.key_ranges import append_batch_to_log, build_key_range_filter
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.workspace import materialize
from creditloom.streaming.runner import start

_LABELS_SCHEMA = (
    "loan_id bigint, updates bigint, loan_status string, effective_at timestamp, default bigint, "
    "first_default_at timestamp"
)


def _label_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output_dir, "labels"), [LOAN_KEY])


def _deduplicate_reports(updates: DataFrame) -> DataFrame:
    """Keep the report with the highest ``update_id`` for each loan and effective time.

    ``is_new`` marks keys first seen in the current batch. In a stream, ``current_timestamp`` is
    the batch timestamp, so it stays the same when a batch is replayed.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        updates.withColumn("batch_time", current_timestamp())
        .groupBy(LOAN_KEY, "effective_at")
        .agg(
            F.max(struct("update_id", STATUS)).alias("counted"), is_new.alias("is_new")
        )
        .select(LOAN_KEY, "effective_at", "counted.*", "is_new")
    )


def _merge_label_changes(labels: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update the labels of loans with changed reports.

    The result is not valid for a loan whose first default was retracted.
    """
    label_changes = changes.select(
        LOAN_KEY,
        to_indicator(col("is_new")).alias("updates"),
        STATUS,
        "effective_at",
        when(is_default(), col("effective_at")).alias("first_default_at"),
        lit(True).alias("is_change"),
    )
    existing = labels.join(changes.select(LOAN_KEY).distinct(), LOAN_KEY, "left_semi")
    return (
        label_changes.unionByName(
            existing.drop(LABEL).withColumn("is_change", lit(False))
        )
        .groupBy(LOAN_KEY)
        .agg(
            F.sum("updates").alias("updates"),
            max_by(STATUS, struct("effective_at", "is_change")).alias(STATUS),
            F.max("effective_at").alias("effective_at"),
            F.min("first_default_at").alias("first_default_at"),
        )
        .withColumn(LABEL, known_label())
        .select(*labels.columns)
    )


def relabel(labels: DataFrame, changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return updated labels for the loans with deduplicated reports in ``changes``.

    ``history`` is read only to recompute loans whose first default was retracted by a correction.
    """
    cleared = changes.filter(to_indicator(is_default()) == 0)
    cleared = cleared.select(LOAN_KEY, col("effective_at").alias("first_default_at"))
    retracted = materialize(
        labels.join(cleared, cleared.columns, "left_semi").select(LOAN_KEY)
    )
    if retracted.isEmpty():
        return _merge_label_changes(labels, changes)
    reports = history.filter(build_key_range_filter(retracted, LOAN_KEY)).unionByName(
        changes
    )
    recomputed = loan_labels(lookup_join(reports, retracted, [LOAN_KEY], "left_semi"))
    return (
        _merge_label_changes(labels, changes)
        .join(retracted, LOAN_KEY, "left_anti")
        .unionByName(recomputed)
    )


def start_labelling(
    updates: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts each batch's loans into the ``labels`` table.

    State holds one small entry per loan and effective time, so an account with a long history is
    spread over all state stores. Each batch merges its changes into the stored labels, reading
    only the affected key ranges.
    """
    spark = updates.sparkSession
    table = _label_table(spark, output_dir)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        changes, history = append_batch_to_log(
            batch, LOAN_KEY, join_path(output_dir, "report_history"), batch_id
        )
        labels = table.read(_LABELS_SCHEMA).filter(
            build_key_range_filter(changes, LOAN_KEY)
        )
        table.upsert(relabel(labels, changes, history), batch_id)

    writer = (
        _deduplicate_reports(updates)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(spark, writer, output_dir, trigger_interval)


def read_labels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current label of every loan reported so far."""
    return _label_table(spark, output_dir).read(_LABELS_SCHEMA)
