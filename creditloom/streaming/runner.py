"""Shared helpers for starting streaming jobs and deduplicating redelivered rows.

Late rows must be processed however late they arrive, so no job sets a watermark and keys are
never evicted from state. State is stored in RocksDB, off the executor heap, and is checkpointed
inside the job's output directory. To start from scratch, use a new directory.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.functions.kernels import first_of_each
from creditloom.sources.files import join_path, exists
from creditloom.sources.workspace import is_local

_CHECKPOINT_DIR = "checkpoint"
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    defaults = dict(_STATE_STORE_CONFIG)
    if is_local(spark):
        # Each partition gets a state store, and streams cannot coalesce Spark's default of 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def has_started(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` contains a checkpoint that a job would resume from."""
    return exists(spark, join_path(output_dir, _CHECKPOINT_DIR))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running. Otherwise it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", join_path(output_dir, _CHECKPOINT_DIR)
    ).trigger(**trigger)
    with _state_store_defaults(spark):
        return writer.start()


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical.

    Streaming deduplication shuffles every input row, so duplicates are first reduced within each
    input task. This avoids skew when a row is redelivered millions of times. Only the key columns
    leave the JVM for that step.
    """
    is_first = arrow_udf(first_of_each, "boolean").asNondeterministic()
    return stream.filter(is_first(struct(*keys))).dropDuplicates(keys)
