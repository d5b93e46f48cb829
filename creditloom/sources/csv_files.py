"""Read CSV files with headers as raw lines for validation, or as a table with inferred types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from creditloom.functions.columns import quoted
from creditloom.functions.csv_text import (
    is_single_record,
    split_record,
    null_if_missing,
)
from creditloom.operators.csv_tables import NUMBER_AND_BOOLEAN_TYPES, infer_types
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import running_totals, with_position
from creditloom.operators.reshape import array_of
from creditloom.sources.tables import file_stream
from creditloom.sources.workspace import materialize

# Spark options for RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail on a row with the wrong number of fields, or a file with a mismatched header.
STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False}

_BLOCK_COLUMN = "_block"
_CORRUPT_RECORD_COLUMN = "_ragged"
_EXTRA_FIELDS_MESSAGE = "More fields than the header has: "


def _with_file_block(df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each row of a file scan."""
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    return df.withColumn(_BLOCK_COLUMN, block)


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits so that they are not replanned for each action.

    Spark sizes splits by the available cores, which change as executors are added or removed.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def number_rows(df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Number scanned rows from ``after + 1``, ordered by file path and position in the file.

    One pass counts the rows per block, and later scans add the block's offset to each row's index.
    The text is neither persisted nor shuffled, and the numbers do not depend on the file splits.
    """
    # Join on a hash instead of the path, so the offsets of a million blocks can still be broadcast.
    join_keys = {"_task": spark_partition_id(), "_digest": xxhash64(_BLOCK_COLUMN)}
    monotonic_id = {"_serial": monotonically_increasing_id()}
    indexed_df = _with_fixed_splits(df.withColumns(join_keys | monotonic_id))
    block_counts = indexed_df.groupBy(_BLOCK_COLUMN, *join_keys).agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    offsets = running_totals(block_counts, [], [_BLOCK_COLUMN], ["rows"]).select(
        *join_keys, (col("rows_through") - col("last") + after).alias("_offset")
    )
    return lookup_join(indexed_df, materialize(offsets), list(join_keys)).select(
        (col("_serial") + col("_offset")).alias(key),
        *map(quoted, df.drop(_BLOCK_COLUMN).columns),
    )


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return _with_file_block(text_df).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line_text"),
        _BLOCK_COLUMN,
    )


def read_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder as lines: ``line_id``, ``file_name``, ``landed_at``, ``line_text``.

    With ``multi_line``, a line that ends inside quotes is merged with the next. Files stay
    splittable, but an unbalanced quote merges all lines up to the next unbalanced quote.
    """
    if not multi_line:
        return number_rows(_select_line_columns(spark.read.text(path)), "line_id")
    return _join_quoted_lines(_select_line_columns(spark.read.text(path, lineSep="\n")))


def _join_quoted_lines(raw_lines: DataFrame) -> DataFrame:
    lines = number_rows(raw_lines, "line_id")
    quote_counts = lines.withColumn("quotes", regexp_count("line_text", lit('"')))
    is_record_start = (col("quotes_through") - col("quotes")) % 2 == 0
    flagged_df = running_totals(
        quote_counts, ["file_name"], ["line_id"], ["quotes"]
    ).select(*lines.columns, when(is_record_start, col("line_id")).alias("first"))
    record_lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    return (
        running_totals(flagged_df, ["file_name"], ["line_id"], ["first"], F.max)
        .groupBy("first_through", "file_name", "landed_at")
        .agg(
            regexp_replace(array_join(record_lines, "\n"), r"\r\z", "").alias(
                "line_text"
            )
        )
        .withColumnRenamed("first_through", "line_id")
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the files in a landing folder. Pass each batch to :func:`number_rows`."""
    return _select_line_columns(file_stream(spark).text(folder))


def _fail_on_extra_fields(df: DataFrame, num_columns: int) -> DataFrame:
    """Fail on rows with more fields than the header.

    Spark marks both short and long rows as corrupt; reparsing with an extra field tells them apart.
    """
    extended_schema = ", ".join(f"field_{i} string" for i in range(num_columns + 1))
    options = {"escape": CSV_DIALECT["escape"]}
    has_extra_fields = from_csv(_CORRUPT_RECORD_COLUMN, extended_schema, options)[
        f"field_{num_columns}"
    ].isNotNull()
    error = raise_error(concat(lit(_EXTRA_FIELDS_MESSAGE), _CORRUPT_RECORD_COLUMN))
    return df.filter(when(has_extra_fields, error).otherwise(True))


def _read_multi_line_records(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame | None:
    """Read the non-header records in parallel as ``line_id``, ``line_text``, ``cells``.

    Record boundaries are found by counting quotes, which requires valid quoting and lines that end
    in a line feed. Returns None if either does not hold, or if the files' headers differ.
    """
    lines = _select_line_columns(spark.read.text(path, lineSep="\n"))
    records = _join_quoted_lines(
        lines.withColumn("file_name", col(_BLOCK_COLUMN)["file_path"])
    )
    records = materialize(records.filter(trim("line_text") != "").drop("landed_at"))
    if not records.filter(~is_single_record(col("line_text"))).isEmpty():
        return None

    fields = split_record(col("line_text"))
    cells = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    parsed_df = records.select("line_id", "line_text", cells.alias("cells"))
    header_ids = materialize(
        records.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    )
    headers = (
        lookup_join(parsed_df, header_ids, ["line_id"], "left_semi")
        .select("cells")
        .distinct()
    )
    if [len(header.cells) for header in headers.take(2)] != [len(columns)]:
        return None
    return lookup_join(parsed_df, header_ids, ["line_id"], "left_anti")


def _cast_to_inferred_types(
    df: DataFrame, columns: list[str], key: str | None
) -> DataFrame:
    num_columns = len(columns)
    padded_cells = F.slice(
        concat("cells", array_repeat(lit(""), num_columns)), 1, num_columns
    )
    error = raise_error(concat(lit(_EXTRA_FIELDS_MESSAGE), "line_text"))
    validated_cells = when(get("cells", num_columns) != "", error).otherwise(
        padded_cells
    )
    dtypes = infer_types(
        df.select(validated_cells.alias("cells")), num_columns, NUMBER_AND_BOOLEAN_TYPES
    )
    typed_columns = [
        null_if_missing(f"get(cells, {i})").cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(zip(columns, dtypes))
    ]
    if not key or key in columns:
        return df.select(*typed_columns)
    numbered_df = with_position(df.drop("line_text"), [], ["line_id"])
    return numbered_df.select(col("position").alias(key), *typed_columns)


def read_csv(
    spark: SparkSession, path: str, key: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV with a header, nulling missing-value markers and inferring types from all values.

    Numbers may be padded with spaces or be infinite, and an integer column with nulls becomes
    a double. A short row is padded with nulls, and a row with extra values fails the load.
    If ``key`` names a column that the file lacks, it is added as a row number.
    ``multi_line`` allows line breaks inside quotes. Files stay splittable, at the cost of shuffling
    their text. The read falls back to one task per file only if there are stray quotes, bare
    carriage returns or mismatched headers.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        enforceSchema=False,
        multiLine=multi_line,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    header_schema = reader.csv(path).schema
    columns = header_schema.names
    if (
        multi_line
        and (records := _read_multi_line_records(spark, path, columns)) is not None
    ):
        return _cast_to_inferred_types(records, columns, key)
    raw_df = reader.schema(
        StructType([*header_schema]).add(_CORRUPT_RECORD_COLUMN, "string")
    ).csv(path)

    cells = array_of(map(quoted, columns), "string").alias("cells")
    validated_df = _fail_on_extra_fields(raw_df, len(columns)).select(cells)
    dtypes = infer_types(validated_df, len(columns), NUMBER_AND_BOOLEAN_TYPES)
    if key and key not in columns:
        raw_df = number_rows(_with_file_block(raw_df), key)
    typed_columns = {
        name: null_if_missing(quoted(name)).cast(dtype)
        for name, dtype in zip(columns, dtypes)
    }
    return raw_df.withColumns(typed_columns).drop(_CORRUPT_RECORD_COLUMN)
