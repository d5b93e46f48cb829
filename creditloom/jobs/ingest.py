"""Load raw CSV exports into a typed loan table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count, count_if, lit, replace
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from creditloom.operators.csv_lines import (
    accepted_records,
    field_types_by_file,
    header_names,
    is_skipped,
    parse_records,
    rejected_lines,
)
from creditloom.operators.csv_tables import ParsedRecords, read_by_header
from creditloom.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    size_in_bytes,
    repartition_if_needed,
)
from creditloom.policy import LOAN_KEY
from creditloom.sources.csv_files import read_lines
from creditloom.sources.files import join_path
from creditloom.sources.schemas import LOAN_RECORD, TABLE_SCHEMAS, build_schema
from creditloom.sources.tables import write_table

LOAN_TABLE = "loans"
QUARANTINE_TABLE = "rejected_lines"


@dataclass(frozen=True)
class Exports:
    """Raw CSV lines and their record schema."""

    lines: DataFrame
    record: StructType


@dataclass(frozen=True)
class IngestResult:
    """The accepted and rejected tables of an ingestion, with total and skipped line counts."""

    records: DataFrame
    rejected: DataFrame
    lines: int
    skipped: int


def _infer_types(lines: DataFrame, columns: list[str]) -> dict[str, DataType]:
    """Infer column types, using numeric types only if all values fit, to avoid rejecting loans."""
    types = dict.fromkeys(columns, StringType())
    grouped = field_types_by_file(lines, build_schema(**types)).groupBy("column_name")
    for name, integers, decimals, others in grouped.sum(
        "integers", "decimals", "others"
    ).collect():
        if not others:
            types[name] = LongType() if integers and not decimals else DoubleType()
    return types


def read_exports(spark: SparkSession, path: str) -> Exports:
    """Read the loan exports at ``path``, taking column names from the header.

    Known loan columns use their declared types. Types of extra columns are inferred from the data.
    """
    lines = read_lines(spark, path)
    columns = header_names(lines)
    types = {field.name: field.dataType for field in TABLE_SCHEMAS["loans"]}
    if set(columns) - types.keys():
        is_header = replace("line_text", lit('"')) == ",".join(columns)
        types = _infer_types(lines.filter(~is_header), columns) | types
    return Exports(lines, build_schema(**{name: types[name] for name in columns}))


def ingest_lines(
    lines: DataFrame,
    output: str,
    schema: StructType = LOAN_RECORD,
    batch: int | None = None,
) -> IngestResult:
    """Write parsed records to ``loans`` and malformed lines, with a reason, to ``rejected_lines``.

    The first pass validates and counts the lines, and the second parses those not rejected.
    If a streaming ``batch`` ID is given, only that batch's partition of each table is overwritten.
    """

    def write(df: DataFrame, name: str) -> DataFrame:
        return write_table(
            df, output, name if batch is None else join_path(name, f"batch={batch}")
        )

    lines = repartition_if_needed(lines, "line_id")
    observation = Observation()
    count_exprs = (
        count("*").alias("lines"),
        count_if(is_skipped(schema)).alias("skipped"),
    )
    rejected = write(
        rejected_lines(lines.observe(observation, *count_exprs), schema),
        QUARANTINE_TABLE,
    )

    rejected_ids = rejected.select("line_id")
    if size_in_bytes(rejected_ids) <= BROADCAST_LIMIT_BYTES:
        records = parse_records(
            lines.join(broadcast(rejected_ids), "line_id", "left_anti"), schema
        )
    else:
        # Revalidating every line is cheaper than shuffling all the text for a join.
        records = accepted_records(lines, schema)
    return IngestResult(write(records, LOAN_TABLE), rejected, **observation.get)


def ingest_by_header(lines: DataFrame, output: str) -> ParsedRecords:
    """Write ``loans`` and ``rejected_lines``, inferring the loan schema from the files."""
    parsed = read_by_header(repartition_if_needed(lines, "line_id"))
    return ParsedRecords(
        write_table(parsed.table, output, LOAN_TABLE),
        write_table(parsed.rejected, output, QUARANTINE_TABLE),
    )


def ingest_exports(spark: SparkSession, path: str, output: str) -> IngestResult:
    """Run :func:`ingest_lines` on a CSV file with a header, or a directory of such files."""
    exports = read_exports(spark, path)
    return ingest_lines(exports.lines, output, exports.record)


def to_loan_book(records: DataFrame) -> DataFrame:
    """Convert ingested records to a loan book, keyed by ``line_id`` if there is no key column."""
    if LOAN_KEY not in records.columns:
        records = records.withColumnRenamed("line_id", LOAN_KEY)
    return records.drop("line_id", "file_name", "batch")
