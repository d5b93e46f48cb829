"""Streaming ingestion of CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.jobs.ingest import ingest_lines
from creditloom.operators.csv_lines import (
    FILE_AUDIT_METRICS,
    build_file_audit,
    header_names,
    aggregate_file_audit,
)
from creditloom.sources.csv_files import number_rows, stream_lines
from creditloom.sources.files import join_path
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import LOAN_RECORD
from creditloom.streaming.runner import start

_LINE_IDS_PER_BATCH = 10**12
_LEDGER_SCHEMA = ", ".join(
    [
        "file_name string",
        "landed_at timestamp",
        *(f"{name} bigint" for name in FILE_AUDIT_METRICS),
    ]
)


def _ledger_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output, "file_ledger"), ["file_name"])


def read_file_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the audit metrics for each file ingested so far."""
    return _ledger_table(spark, output).read(_LEDGER_SCHEMA)


def _load_batch(
    spark: SparkSession, output: str, lines: DataFrame, batch_id: int
) -> None:
    ingested = ingest_lines(lines, output, batch=batch_id)
    batch_files = lines.select("file_name").distinct()
    previous_entries = read_file_ledger(spark, output).join(
        batch_files, "file_name", "left_semi"
    )
    entries = previous_entries.unionByName(
        build_file_audit(lines, ingested.records, ingested.rejected)
    )
    _ledger_table(spark, output).upsert(aggregate_file_audit(entries), batch_id)


def start_ingestion(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``loans``, invalid ones to ``rejected_lines``; update ``file_ledger``.

    Each batch writes one partition of both tables and one version of the ledger, so replaying a
    batch after a restart is idempotent and creates no duplicates.
    """
    spark = lines.sparkSession
    writer = lines.writeStream.foreachBatch(partial(_load_batch, spark, output))
    return start(spark, writer, output, every)


def start_folder_ingestion(
    spark: SparkSession, landing_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest CSV exports from a landing folder, as in :func:`start_ingestion`.

    Files must be complete when they are moved in. An export whose header does not match the
    declared schema fails the job before any of its batch is written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = number_rows(batch_df, "line_id", after=batch_id * _LINE_IDS_PER_BATCH)
        if header_names(lines) != LOAN_RECORD.names:
            raise ValueError(f"New exports in {landing_dir} lack the declared header")
        _load_batch(spark, output, lines, batch_id)

    return start(
        spark,
        stream_lines(spark, landing_dir).writeStream.foreachBatch(process_batch),
        output,
        every,
    )
