"""Load CSV records with schema inference, using each file's own header.

The input has one row per record, with at least ``line_id``, ``file_name`` and ``line_text``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    col,
    explode,
    get,
    lit,
    posexplode,
    replace,
    transform,
    when,
)

from creditloom.functions.columns import (
    constant_array,
    deduplicate_column_names,
    quoted,
    codegen_barrier,
)
from creditloom.functions.csv_text import (
    parse_field,
    infer_narrowest_type,
    split_record,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import array_of
from creditloom.sources.workspace import materialize

_LINEAGE_COLUMNS = ("line_id", "file_name")
_HEADER_NAME = "header_name"

# The value types that each column type accepts, narrowest first; None is a missing value.
NUMBER_TYPES = {"bigint": {"bigint"}, "double": {"bigint", "double", None}}
NUMBER_AND_BOOLEAN_TYPES = NUMBER_TYPES | {"boolean": {"boolean", None}}


@dataclass(frozen=True)
class ParsedRecords:
    """The accepted records as a typed table, and the rejected ones with their text and reason."""

    table: DataFrame
    rejected: DataFrame


def infer_types(
    df: DataFrame, num_columns: int, types: Mapping[str, set[str | None]] = NUMBER_TYPES
) -> list[str]:
    """Infer a type per index of ``cells``: the first that fits all its values, otherwise string.

    Numbers may have leading or trailing spaces, and infinity is a double.
    """
    cell_types_df = df.select(posexplode("cells")).select(
        "pos", infer_narrowest_type(col("col"), True)
    )
    observed_types = [set() for _ in range(num_columns)]
    for index, dtype in cell_types_df.distinct().collect():
        observed_types[index].add(dtype)
    return [
        next((name for name in types if seen <= types[name]), "string")
        for seen in observed_types
    ]


def read_by_header(lines_df: DataFrame) -> ParsedRecords:
    """Union files by exact column name, sorting columns by code point and inferring their types.

    A file's first record is its header; repeated headers and empty lines are skipped. Short records
    and missing columns are padded with nulls. A record is rejected as ``bad_header`` if its file's
    header has malformed quoting or duplicate names, as ``bad_quoting``, or as ``too_many_fields``.
    Only column names and inferred types are collected to the driver.
    """
    records_df = lines_df.filter(col("line_text") != "").select(
        *_LINEAGE_COLUMNS, "line_text"
    )
    headers_df = materialize(_extract_headers(records_df))
    names = sorted(
        name for (name,) in headers_df.select(explode("names")).distinct().collect()
    )
    field_indices = transform(
        constant_array(names),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    layouts_df = headers_df.select(
        "file_name",
        "header",
        array_size("names").alias("width"),
        field_indices.alias("places"),
    )
    reason = (
        when(col("width").isNull(), "bad_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(array_size("fields") > col("width"), "too_many_fields")
    )
    # A generator runs once per record. A plain column would be inlined and re-split for each cell.
    fields = explode(array(split_record(col("line_text"))))
    validated_df = (
        lookup_join(records_df, layouts_df, ["file_name"])
        .filter(col("line_text") != col("header"))
        .withColumn("fields", fields)
        .withColumn("reason", reason)
    )
    cells = transform("places", lambda index: get("fields", index))
    accepted_df = validated_df.filter(col("reason").isNull()).select(
        *_LINEAGE_COLUMNS, cells.alias("cells")
    )
    rejected_df = validated_df.filter(col("reason").isNotNull()).select(
        *_LINEAGE_COLUMNS, "reason", "line_text"
    )
    return ParsedRecords(_to_typed_columns(accepted_df, names), rejected_df)


def values_by_type(df: DataFrame) -> DataFrame:
    """Pack a :func:`read_by_header` table into ``bigints``, ``doubles`` and ``strings`` arrays.

    Unlike the input, the result has a fixed schema regardless of the file headers.
    """

    def pack_columns(dtype: str) -> Column:
        names = (
            name
            for name, column_type in df.dtypes[len(_LINEAGE_COLUMNS) :]
            if column_type == dtype
        )
        return array_of(map(quoted, names), dtype).alias(f"{dtype}s")

    return df.select(*_LINEAGE_COLUMNS, *map(pack_columns, [*NUMBER_TYPES, "string"]))


def _extract_headers(records_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` text and column ``names`` (null if the header is invalid)."""
    header_ids_df = records_df.groupBy("file_name").agg(
        F.min("line_id").alias("line_id")
    )
    headers_df = lookup_join(
        records_df,
        materialize(header_ids_df.select("line_id")),
        ["line_id"],
        "left_semi",
    )
    names = transform(
        split_record(col("line_text")), lambda name: replace(name, lit('""'), lit('"'))
    )
    valid_names = when(array_size(array_distinct(names)) == array_size(names), names)
    return headers_df.select(
        "file_name", col("line_text").alias("header"), valid_names.alias("names")
    )


def _to_typed_columns(accepted_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand ``cells`` into typed columns. Metadata keeps header names, as aliases may differ."""
    aliases = deduplicate_column_names(
        (name or "unnamed" for name in names), _LINEAGE_COLUMNS
    )
    dtypes = infer_types(accepted_df, len(names))
    typed_columns = (
        parse_field(f"get(cells, {index})", dtype).alias(
            alias, metadata={_HEADER_NAME: name}
        )
        for index, (name, alias, dtype) in enumerate(zip(names, aliases, dtypes))
    )
    return accepted_df.select(codegen_barrier("line_id"), "file_name", *typed_columns)
