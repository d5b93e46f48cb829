"""Key-range data skipping: read only the part of a large table that a small batch affects.

Parquet stores min/max statistics for every page. If files are sorted by key, a filter on a few
key ranges skips all other pages, so the rows read scale with the batch instead of the table.
A batch with keys spread across the whole key space still causes a full scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, shiftright

from creditloom.functions.columns import quoted
from creditloom.sources.files import claim_output_path

RANGE_BITS = 12

_MAX_RANGES = 256
_PAGE_ROWS = 2_000


def sorted_writer(df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    """Return a writer that sorts each file by key and uses small Parquet pages."""
    writer = df.sortWithinPartitions(*keys).write.mode("overwrite")
    return writer.option("parquet.page.row.count.limit", _PAGE_ROWS)


def append_batch_to_log(
    df: DataFrame, key: str, folder: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Append a micro-batch to a log, sorted by key. Return that batch and all previous batches."""
    spark = df.sparkSession
    sorted_writer(df, [key]).parquet(
        claim_output_path(spark, folder, f"batch={batch_id}")
    )
    log_df = spark.read.schema(f"{df.schema.toDDL()}, batch bigint").parquet(folder)
    batch_col = col("batch")
    return log_df.filter(batch_col == batch_id).drop("batch"), log_df.filter(
        batch_col < batch_id
    ).drop("batch")


def build_key_range_filter(df: DataFrame, key: str, bits: int = RANGE_BITS) -> Column:
    """Build a predicate matching each range of ``2**bits`` integer keys that has a key in ``df``.

    If there are too many ranges, fall back to fewer, wider ranges that cover them.
    """
    range_rows = (
        df.select(shiftright(key, bits)).distinct().coalesce(1).take(_MAX_RANGES + 1)
    )
    if len(range_rows) > _MAX_RANGES:
        return build_key_range_filter(df, key, bits + 4)
    range_ids = {range_id for (range_id,) in range_rows}
    starts = sorted(
        range_id << bits for range_id in range_ids if range_id - 1 not in range_ids
    )
    ends = sorted(
        (range_id + 1 << bits) - 1
        for range_id in range_ids
        if range_id + 1 not in range_ids
    )
    column = quoted(key)
    predicates = (
        f"{column} >= {start}L AND {column} <= {end}L"
        for start, end in zip(starts, ends)
    )
    return expr(" OR ".join(predicates) or "false")
