"""A smoothed unigram model of a corpus, with exact counts for a vocabulary of any size.

Tokens are words with ASCII letters lowercased. ``END_TOKEN`` is appended to every text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from creditloom.llm.arrays import chunk_slices, offsets, run_sums, to_lists, to_numpy
from creditloom.llm.batches import value_lengths
from creditloom.llm.documents import sanitized_text
from creditloom.llm.tokens import Tokens, lookup_indices, split_words
from creditloom.sources.workspace import materialize

# Words are never empty, so the end-of-text sentinel cannot collide with one.
END_TOKEN = ""
SMOOTHING = 0.1
MAX_COMMON_TOKENS = 2**22
LOOKUP_SCHEMA = "n_tokens long, n_common long, common_sum double, rare array<string>"

_COMMON_TOKEN_BYTES = 24
_COUNT_BUFFER_BYTES = 16 * 2**20


def tokenize_corpus(texts: pa.Array) -> Tokens:
    """Tokenize each text and append ``END_TOKEN``, which is the last vocabulary entry."""
    vocabulary, ids, sizes = split_words(pc.ascii_lower(texts))
    ids = np.insert(ids, offsets(sizes)[1:], len(vocabulary))
    return Tokens(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        ids,
        sizes + 1,
    )


class CommonTokens(NamedTuple):
    """Lookup table of frequent tokens and their log10 smoothed counts, available to every task."""

    tokens: pa.Array
    log_counts: pa.Array

    def look_up(self, tokens: Tokens) -> list[np.ndarray | pa.Array]:
        """Build ``LOOKUP_SCHEMA`` columns: sum common tokens' log counts and list rare tokens."""
        vocabulary, ids, sizes = tokens
        indices = lookup_indices(self.tokens, vocabulary)
        log_counts = self.log_counts.take(pa.array(indices, mask=indices < 0))
        is_rare = (indices < 0)[ids]
        n_rare = run_sums(is_rare, sizes, np.int64)
        common_sum = run_sums(to_numpy(log_counts.fill_null(0))[ids], sizes)
        return [
            sizes,
            sizes - n_rare,
            common_sum,
            to_lists(vocabulary.take(ids[is_rare]), n_rare),
        ]


@dataclass(frozen=True)
class WordCounts:
    """A (``token``, ``count``) table, plus the total token, distinct token and text counts."""

    table: DataFrame
    total: int
    distinct: int
    texts: int

    def common(self, limit: int = MAX_COMMON_TOKENS) -> CommonTokens:
        """Collect short tokens with relative frequency >= 1 / ``limit`` (at most ``limit`` tokens)."""
        is_short = octet_length("token") <= _COMMON_TOKEN_BYTES
        frequent_df = self.table.filter((col("count") >= self.total / limit) & is_short)
        arrow_table = frequent_df.select(
            "token", log10(col("count") + SMOOTHING)
        ).toArrow()
        return CommonTokens(
            *(column.combine_chunks() for column in arrow_table.columns)
        )

    def complete(self, lookup_df: DataFrame) -> DataFrame:
        """Replace the ``LOOKUP_SCHEMA`` columns with ``n_tokens``, ``n_known`` and ``base_score``.

        The score sums log10((count + 0.1) / (total + 0.1 (distinct + 1))) over a text's tokens.
        Only rare tokens are joined to the counts, which avoids join skew from frequent words.
        """
        indexed_df = materialize(
            lookup_df.withColumn("row", monotonically_increasing_id())
        )
        # Cast to decimal so the sum does not depend on aggregation order.
        gain = log10(1 + col("count") / SMOOTHING).cast("decimal(18, 14)")
        rare_stats_df = (
            indexed_df.select("row", explode("rare").alias("token"))
            .join(self.table.hint("merge"), "token")
            .groupBy("row")
            .agg(count("*").alias("n_rare"), F.sum(gain).cast("double").alias("gain"))
        )
        log_total = math.log10(self.total + SMOOTHING * (self.distinct + 1))
        oov_baseline = (col("n_tokens") - col("n_common")) * math.log10(SMOOTHING)
        log_count_sum = col("common_sum") + oov_baseline + coalesce("gain", lit(0.0))
        return (
            indexed_df.join(rare_stats_df.hint("merge"), "row", "left")
            .withColumn("n_known", col("n_common") + coalesce("n_rare", lit(0)))
            .withColumn("base_score", log_count_sum - col("n_tokens") * log_total)
            .drop("row", "n_common", "common_sum", "rare", "n_rare", "gain")
        )


def count_words(docs: DataFrame) -> WordCounts:
    """Count tokens in every row's full text. Null or empty texts contribute only ``END_TOKEN``."""
    partial_counts_df = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_batch_tokens, "token string, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    end_token_count = when(col("token") == END_TOKEN, col("count"))
    totals = counts_df.agg(F.sum("count"), count("*"), F.sum(end_token_count)).first()
    return WordCounts(counts_df, *(total or 0 for total in totals))


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(value_lengths(batch["text"]), _COUNT_BUFFER_BYTES):
            vocabulary, ids, _ = tokenize_corpus(batch["text"][chunk])
            yield pa.record_batch({"token": vocabulary, "count": np.bincount(ids)})
