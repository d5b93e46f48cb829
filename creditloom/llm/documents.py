"""Column expressions and joins shared by the corpus operators. All run in the JVM, without UDFs."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    row_number,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from creditloom.functions.columns import column

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def split_lines(text: Column) -> Column:
    """Split a text into lines, keeping blank lines."""
    return split(text, "\n")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at the given zero-based positions from a text."""

    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda position: lines[position]), "\n")

    return when(
        size(positions) > 0, bind_once(split_lines(text), join_remaining)
    ).otherwise(text)


def is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold, one of ``n_folds``, not used to train."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def unique_column_name(df: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{stem}"
    while name in existing_names:
        name += "_"
    return name


def document_key(*context: Column) -> Column:
    """Build a join key from ``doc_id`` and a hash of the text and any ``context`` columns.

    Duplicate rows share a key. Identical texts with different ids do not, which avoids hot keys.
    """
    content_hash = xxhash64(
        sanitized_text(), *(to_json(array(value)) for value in context)
    )
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content"))


def join_document_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join results computed on narrow rows back to ``docs``. Only this step shuffles the text.

    ``results`` must have a ``key`` column. ``build_columns`` maps a struct of its other columns to
    the columns to add or replace. If ``once`` is set, ``docs`` is first deduplicated by join key.
    """
    left_key, right_key, result_col, row_num_col = (
        unique_column_name(docs, stem) for stem in ("own", "key", "found", "copy")
    )
    keyed = docs.withColumn(left_key, join_key)
    if once:
        tiebreaker = to_json(
            struct(*(column(name) for name in docs.columns if name != "text"))
        )
        row_num = row_number().over(Window.partitionBy(left_key).orderBy(tiebreaker))
        keyed = keyed.withColumn(row_num_col, row_num).filter(col(row_num_col) == 1)
    keyed_results = results.select(
        col("key").alias(right_key),
        struct(*results.drop("key").columns).alias(result_col),
    )
    joined = keyed.join(keyed_results, col(left_key) == col(right_key), how)
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        left_key, right_key, result_col, row_num_col
    )
