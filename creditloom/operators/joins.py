"""Skew-aware joins and repartitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from creditloom.functions.columns import (
    column,
    columns_of_type,
    constant_array,
    text_columns,
)
from creditloom.functions.numbers import sum_or_zero
from creditloom.sources.workspace import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# A stream's key distribution is not known in advance, so each key is salted into this many shards.
STREAM_SHARDS = 64

# Target number of rows per shard for each key, on each side of a many-to-many join.
SHARD_ROWS = 2_000

_HASH_BUCKETS = 1 << 14
_SHARD_COL = "_shard"
_GRID_SHARD_COLUMNS = ("_left_shard", "_right_shard")


def size_in_bytes(table: DataFrame) -> int:
    """Estimate a table's size as 8 bytes per cell and array element, plus its string bytes."""
    string_bytes = [octet_length(column(name)) for name in text_columns(table)]
    array_bytes = [
        8 * array_size(column(name)) for name in columns_of_type(table, ArrayType)
    ]
    cell_bytes = count("*") * 8 * len(table.columns)
    return table.agg(
        sum(map(sum_or_zero, string_bytes + array_bytes), cell_bytes)
    ).first()[0]


def shards_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of shards to salt each key into: 1 unless its hash bucket is skewed.

    A shard holds at most twice the rows of an average bucket, so there are at most 1.5 shards per
    bucket on average, regardless of skew.
    """
    if rows.isStreaming:
        return lit(STREAM_SHARDS)
    dtypes = dict(rows.dtypes)
    bucket = pmod(
        F.hash(*(column(key).cast(dtypes[key]) for key in keys)), lit(_HASH_BUCKETS)
    )
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    shard_rows = max(1, 2 * sum(bucket_sizes.values()) / _HASH_BUCKETS)
    shard_counts = (
        math.ceil(bucket_sizes.get(i, 1) / shard_rows) for i in range(_HASH_BUCKETS)
    )
    return get(constant_array(shard_counts, "int"), bucket)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join rows that may be skewed on ``keys`` to a lookup table with one row per key.

    The lookup table is broadcast if its estimated size is within ``broadcast_limit``. Otherwise
    both sides are shuffled, with hot keys salted and their lookup rows replicated to each shard.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The size check means the table
    is read twice, so materialize it if it is expensive to compute. A limit of 0 skips the size
    check and always uses the salted join.
    """
    if broadcast_limit and size_in_bytes(table) <= broadcast_limit:
        return rows.join(broadcast(table), list(keys), how)
    num_shards = shards_per_key(rows, keys)
    # The partition ID spreads duplicate rows across shards and is stable across task retries.
    row_hash = F.hash(spark_partition_id(), *map(column, rows.columns))
    salted = rows.withColumn(_SHARD_COL, pmod(row_hash, num_shards))
    replicated = table.withColumn(_SHARD_COL, explode(sequence(lit(0), num_shards - 1)))
    return salted.join(replicated, [*keys, _SHARD_COL], how).drop(_SHARD_COL)


def salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    shard_rows: int,
) -> list[DataFrame]:
    """Salt both sides of a join so that each matching pair shares exactly one salt combination.

    Each side is hashed by its column in ``ids`` into shards of about ``shard_rows`` per key, and
    replicated once per shard of the other side. Most keys need one shard; unmatched keys are dropped.
    """
    num_shards = ceil(count("*") / shard_rows)
    left_shard_counts, right_shard_counts = (
        side.groupBy(*keys).agg(num_shards.alias(shard_col))
        for side, shard_col in zip((left, right), _GRID_SHARD_COLUMNS)
    )
    shard_counts = materialize(left_shard_counts.join(right_shard_counts, list(keys)))
    return [
        lookup_join(side, shard_counts, keys)
        .withColumn(shard_col, pmod(xxhash64(id_col), shard_col))
        .withColumn(
            other_shard_col, explode(sequence(lit(0), col(other_shard_col) - 1))
        )
        for side, id_col, (shard_col, other_shard_col) in zip(
            (left, right), ids, (_GRID_SHARD_COLUMNS, _GRID_SHARD_COLUMNS[::-1])
        )
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Inner join with salting to handle skew on either or both sides. Each side is read twice."""
    left, right = salt_join_sides(left, right, keys, ids, shard_rows)
    return left.join(right.hint("merge"), [*keys, *_GRID_SHARD_COLUMNS]).drop(
        *_GRID_SHARD_COLUMNS
    )


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input with few non-empty partitions so costly per-row work uses every core.

    An input that already keeps most cores busy, as any large one does, is returned unshuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= 2 * num_cores:
        # A mid-sized file gets one split per core, but row groups are read whole, so some may be empty.
        num_partitions = rows.select(spark_partition_id()).distinct().count()
    return rows if num_partitions > num_cores / 2 else rows.repartition(num_cores, key)
