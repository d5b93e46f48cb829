"""Parquet table I/O: batch and streaming reads of input tables, and writes of job outputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creditloom.sources.files import join_path, claim_output_path
from creditloom.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<name>.parquet``, which may be a file or a folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans with their stored schema, which may have extra or missing columns."""
    return spark.read.parquet(table_path(data_dir, "loans"))


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time.

    A backlog is processed in batches of a gigabyte per core, or of ``files_per_batch`` files.
    """
    # By default Spark skips files over a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 2**30
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = file_stream(spark, files_per_batch).schema(TABLE_SCHEMAS[name])
    # The file source rejects a single-file path, but a glob can match a file or a folder.
    return reader.parquet(join_path(data_dir, f"{{{name}}}.parquet"))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write rows as the table ``name`` in a folder, overwriting any previous run's output.

    Returns the written table, so that downstream steps read it instead of recomputing it.
    """
    path = claim_output_path(rows.sparkSession, folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = list(rows)
    columns = {
        name: [record[i] for record in records]
        for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
