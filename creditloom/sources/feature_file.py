"""Read and write the feature file, which passes the feature table from the build to training.

Its folder contains ``features/`` (one or more CSV part files with headers), ``schema.json`` and
the encoder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.policy import LOAN_KEY
from creditloom.sources.csv_files import CSV_DIALECT, STRICT_READ_OPTIONS, read_csv
from creditloom.sources.files import (
    join_path,
    exists,
    claim_output_path,
    read_json,
    write_json,
)

_FEATURES_DIR = "features"
_SCHEMA_FILE = "schema.json"


def write_feature_file(features: DataFrame, folder: str) -> None:
    """Write a feature table and its schema to a folder, overwriting any previous run's output."""
    spark = features.sparkSession
    features.write.mode("overwrite").options(**CSV_DIALECT).csv(
        claim_output_path(spark, folder, _FEATURES_DIR)
    )
    write_json(spark, join_path(folder, _SCHEMA_FILE), features.schema.jsonValue())


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature folder using its saved schema.

    Also accepts a plain CSV from another tool: its types are inferred, and its rows are numbered
    if it has no ``loan_id``.
    """
    if not exists(spark, join_path(path, _SCHEMA_FILE)):
        return read_csv(spark, path, key=LOAN_KEY)
    schema = StructType.fromJson(read_json(spark, join_path(path, _SCHEMA_FILE)))
    reader = spark.read.schema(schema).options(**CSV_DIALECT, **STRICT_READ_OPTIONS)
    return reader.csv(join_path(path, _FEATURES_DIR))
