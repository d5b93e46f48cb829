"""Validate the lines of CSV exports and classify them as accepted, rejected or skipped.

The input has one row per line, with at least ``line_id``, ``file_name`` and ``line_text``. A regex
fast path validates nearly all lines; only the rest are split and validated field by field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    replace,
    split,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from creditloom.functions.columns import constant_array, codegen_barrier
from creditloom.functions.csv_text import (
    parse_field,
    matches_type,
    is_missing,
    passes_fast_validation,
    infer_narrowest_type,
    split_record,
    split_well_formed_record,
)
from creditloom.functions.numbers import to_indicator, sum_or_zero
from creditloom.functions.status import is_resolved
from creditloom.operators.selection import null_cells
from creditloom.sources.schemas import LOAN_RECORD

FILE_AUDIT_METRICS = (
    "lines",
    "skipped",
    "rejected",
    "accepted",
    "resolved",
    "null_cells",
    "total_amount",
)


def _field_types(schema: StructType) -> list[str]:
    return [field.dataType.simpleString() for field in schema]


def _split_fields() -> Column:
    return split_record(col("line_text"))


def is_skipped(schema: StructType = LOAN_RECORD) -> Column:
    """Return whether a line is empty or a header."""
    return col("line_text").isin("", ",".join(schema.names))


def header_names(lines_df: DataFrame, schema: StructType = LOAN_RECORD) -> list[str]:
    """Return the column names from the file headers, or from the schema if there is no header.

    A file has a header if its first non-empty line contains most of the schema's column names; any
    later line is a record. Mismatched headers raise ``ValueError``: fields are read by position, so
    values could silently end up in the wrong columns.
    """
    names = split(replace("line_text", lit('"')), ",")
    match_count = array_size(array_intersect(names, constant_array(schema.names)))
    # Data records contain numbers; ruling those lines out first avoids splitting them.
    is_header_candidate = ~col("line_text").rlike(r',"?[0-9.]+"?,') & (
        match_count > len(schema) / 2
    )
    headers = (
        lines_df.filter(col("line_text") != "")
        .groupBy("file_name", when(is_header_candidate, names).alias("names"))
        .agg(F.min("line_id").alias("line_id"))
        .groupBy("file_name")
        .agg(min_by("names", "line_id").alias("names"))
        .dropna(subset="names")
        .groupBy("names")
        .agg(F.min("file_name").alias("file_name"))
        .take(2)
    )
    if len(headers) > 1:
        files = " and ".join(sorted(header.file_name for header in headers))
        raise ValueError(f"{files} have different headers; load them separately")
    return headers[0].names if headers else schema.names


def _first_invalid_column(schema: StructType) -> Column:
    types = _field_types(schema)

    def is_invalid(field: Column, dtype: Column) -> Column:
        checks = (
            when(dtype == name, ~matches_type(field, name))
            for name in dict.fromkeys(types)
        )
        return ~is_missing(field) & coalesce(*checks)

    invalid_flags = zip_with(_split_fields(), constant_array(types), is_invalid)
    return get(
        constant_array(schema.names),
        array_position(invalid_flags, True).cast("int") - 1,
    )


def _rejection_reason(schema: StructType) -> Column:
    """Return the first validation error of a non-skipped line, or null if it is valid."""
    return (
        when(passes_fast_validation(col("line_text"), _field_types(schema)), None)
        .when(_split_fields().isNull(), "bad_quoting")
        .when(array_size(_split_fields()) != len(schema), "field_count")
        .when(_first_invalid_column(schema).isNotNull(), "bad_number")
    )


def accepted_records(
    lines_df: DataFrame, schema: StructType = LOAN_RECORD
) -> DataFrame:
    """Return ``line_id``, ``file_name`` and the typed fields of every valid line."""
    return parse_records(lines_df.filter(_rejection_reason(schema).isNull()), schema)


def parse_records(lines_df: DataFrame, schema: StructType = LOAN_RECORD) -> DataFrame:
    """Parse like :func:`accepted_records`, but assume every line is valid, empty or a header."""
    typed_columns = (
        parse_field(f"get(fields, {index})", dtype).alias(name)
        for index, (name, dtype) in enumerate(zip(schema.names, _field_types(schema)))
    )
    fields = split_well_formed_record(col("line_text"), len(schema))
    return (
        lines_df.filter(~is_skipped(schema))
        .select("line_id", "file_name", fields.alias("fields"))
        .select(codegen_barrier("line_id"), "file_name", *typed_columns)
    )


def rejected_lines(lines_df: DataFrame, schema: StructType = LOAN_RECORD) -> DataFrame:
    """Return the malformed lines with their ``reason``: bad_quoting, field_count or bad_number.

    ``field_count`` is null for bad quoting; ``column_name`` is the first invalid numeric column.
    """
    reason = col("reason")
    return (
        lines_df.withColumn("reason", _rejection_reason(schema))
        .filter(~is_skipped(schema) & reason.isNotNull())
        .select(
            "line_id",
            "file_name",
            reason,
            array_size(_split_fields()).cast("bigint").alias("field_count"),
            when(reason == "bad_number", _first_invalid_column(schema)).alias(
                "column_name"
            ),
            "line_text",
        )
    )


def aggregate_file_audit(entries_df: DataFrame) -> DataFrame:
    """Sum the audit metrics per file, keeping the latest ``landed_at``."""
    metric_sums = (sum_or_zero(name).alias(name) for name in FILE_AUDIT_METRICS)
    return entries_df.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), *metric_sums
    )


def build_file_audit(
    lines_df: DataFrame, accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Build a per-file audit with line counts by outcome and totals for the accepted loans."""
    one = lit(1)
    line_metrics_df = lines_df.select(
        "file_name",
        "landed_at",
        one.alias("lines"),
        to_indicator(is_skipped()).alias("skipped"),
    )
    accepted_metrics_df = accepted_df.select(
        "file_name",
        one.alias("accepted"),
        to_indicator(is_resolved()).alias("resolved"),
        null_cells(LOAN_RECORD.names).alias("null_cells"),
        col("loan_amount").alias("total_amount"),
    )
    rejected_metrics_df = rejected_df.select("file_name", one.alias("rejected"))
    entries_df = line_metrics_df.unionByName(
        accepted_metrics_df, allowMissingColumns=True
    )
    return aggregate_file_audit(
        entries_df.unionByName(rejected_metrics_df, allowMissingColumns=True)
    )


def field_types_by_file(
    lines_df: DataFrame, schema: StructType = LOAN_RECORD
) -> DataFrame:
    """Return the inferred type of each column in each file, with the supporting value counts.

    Fields of well-formed lines are counted as missing, integers, decimals or others. One non-numeric
    value makes a column a string, and one missing value widens an integer column to double.
    """
    well_formed = when(array_size("fields") == len(schema), col("fields"))
    value_type = col("kind")
    type_conditions = {
        "missing": value_type.isNull(),
        "integers": value_type == "bigint",
        "decimals": value_type == "double",
        "others": value_type.isin("boolean", "string"),
    }
    inferred_type = (
        when(col("others") > 0, "string")
        .when(col("decimals") + col("missing") > 0, "double")
        .otherwise("bigint")
    )
    return (
        lines_df.filter(~is_skipped(schema))
        .select("file_name", _split_fields().alias("fields"))
        .select("file_name", posexplode(well_formed).alias("index", "text"))
        .select("file_name", "index", infer_narrowest_type(col("text")).alias("kind"))
        .groupBy("file_name", "index")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in type_conditions.items()
            )
        )
        .select(
            "file_name",
            get(constant_array(schema.names), "index").alias("column_name"),
            *type_conditions,
            inferred_type.alias("inferred_type"),
        )
    )
