"""Ingestion queries for the raw CSV exports, stored one row per line in ``loan_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.ingest import QUARANTINE_TABLE, ingest_by_header, ingest_lines
from creditloom.operators.csv_lines import field_types_by_file, rejected_lines
from creditloom.operators.csv_tables import values_by_type
from creditloom.operators.joins import repartition_if_needed
from creditloom.sources.tables import read_table, write_table
from creditloom.sources.workspace import resolve_output_folder


def ingest_loan_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed loan table and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "loan_csv_lines")
    return ingest_lines(lines, resolve_output_folder(spark, output)).records


def load_csv_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each CSV export using its header instead of a fixed schema, and list values by type."""
    lines = read_table(spark, data_dir, "loan_csv_lines")
    return values_by_type(
        ingest_by_header(lines, resolve_output_folder(spark, output)).table
    )


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return rejected lines with their reasons, so they can be fixed upstream."""
    lines = repartition_if_needed(
        read_table(spark, data_dir, "loan_csv_lines"), "line_id"
    )
    return write_table(
        rejected_lines(lines), resolve_output_folder(spark, output), QUARANTINE_TABLE
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file and count the values that prevent a numeric type."""
    return field_types_by_file(
        repartition_if_needed(read_table(spark, data_dir, "loan_csv_lines"), "line_id")
    )
