"""Weighted source mixing in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. For each output shard, the number of
slots per source is sampled from a multinomial distribution. A source's n-th slot gets the n-th
block of a pseudorandom permutation that changes every epoch, so blocks are sampled without
replacement within an epoch. Slots are then joined to blocks on (source, block index). Only
:meth:`Mixture.blocks` and :meth:`Mixture.documents` shuffle any text.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from creditloom.llm.arrays import run_ids, concat_ranges, mix64
from creditloom.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    join_document_results,
    bind_once,
    sanitized_text,
    word_count,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import running_totals
from creditloom.sources.tables import create_small_dataframe
from creditloom.sources.workspace import materialize

Source = str | None

# Shards are sampled in cycles. Each gets an equal share of every quota, so cycles are independent.
_SHARDS_PER_CYCLE = 32
_FEISTEL_STEPS = 6


@dataclass(frozen=True)
class MixLayout:
    """Output layout: words per block, maximum blocks per shard, and the random seed."""

    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing ``docs``.

    ``packed`` has one row per document. ``spans`` has one row per document span assigned to a slot,
    with the document ``key``, ``first_word``, length in ``words``, ``offset`` within the block, and
    the block's ``shard``, ``slot`` and ``epoch``.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (``taken``)."""
        sampled_counts = self.spans.groupBy("key").agg(F.sum("words").alias("taken"))
        return self.packed.join(sampled_counts, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixture with one row per document and ``epoch`` in which it is sampled.

        ``text`` is unchanged if the whole document is sampled in that epoch. Otherwise it contains
        only the sampled words.
        """
        epoch_spans = self.spans.groupBy("key", "epoch").agg(
            sort_array(collect_list(struct("first_word", "words"))).alias("spans"),
            (F.sum("words") == F.max("size")).alias("whole"),
        )

        def build_columns(result: Column) -> dict[str, Column]:
            def build_excerpt(words: Column) -> Column:
                slices = transform(
                    result["spans"], lambda span: _slice_span_words(span, words)
                )
                return concat_ws("", flatten(slices))

            spaced_words = regexp_extract_all(
                "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
            text = when(result["whole"], col("text")).otherwise(
                bind_once(spaced_words, build_excerpt)
            )
            return {"text": text, "epoch": result["epoch"]}

        return join_document_results(
            self.docs, _key(), epoch_spans, build_columns, "inner", once=True
        )

    def blocks(self) -> DataFrame:
        """Return the mixture with one row per block.

        The columns are ``shard``, ``slot``, ``source``, ``epoch``, ``doc_ids`` and ``words``.
        Partial blocks occur only at the end of a source or of its quota.
        """
        span = struct("shard", "slot", "epoch", "offset", "first_word", "words")
        doc_spans = self.spans.groupBy("key").agg(collect_list(span).alias("spans"))

        def build_columns(result: Column) -> dict[str, Column]:
            def slice_spans(words: Column) -> Column:
                return transform(
                    result["spans"],
                    lambda span: span.withField(
                        "words", _slice_span_words(span, words)
                    ),
                )

            return {
                "pieces": bind_once(
                    regexp_extract_all("text", lit(WORD_PATTERN), 0), slice_spans
                )
            }

        docs = self.docs.select("doc_id", "source", "text")
        sorted_spans = sort_array(collect_list(struct("offset", "doc_id", "words")))
        return (
            join_document_results(
                docs, _key(), doc_spans, build_columns, "inner", once=True
            )
            .select("doc_id", "source", inline_outer("pieces"))
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                sorted_spans["doc_id"].alias("doc_ids"),
                flatten(sorted_spans["words"]).alias("words"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_epochs: int = 3,
    layout: MixLayout = MixLayout(),
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus word count, allocated to sources by weight.

    Each source contributes its target, rounded to a whole word, and no word is sampled more than
    ``max_epochs`` times. The result is deterministic for a given seed, regardless of row order or
    partitioning.

    The ``None`` key sets the weight for documents with a null source. Sources missing from
    ``weights`` contribute nothing, and neither do null or blank texts. Duplicate rows count as one
    document. One row per source is collected to the driver, which already holds ``weights``.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        _key().alias("key"),
        _source_column().alias("source"),
        word_count(sanitized_text()).alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct())
    sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).orderBy("source").collect()
    )
    targets = compute_capped_targets(
        sizes, weights, budget * sum(sizes.values()), max_epochs
    )

    sources = create_small_dataframe(
        spark,
        (
            (name, index, size, targets[name])
            for index, (name, size) in enumerate(sizes.items())
        ),
        "source string, source_number long, source_size long, target double",
    )
    join_key = to_json(array("source"))
    joined = lookup_join(
        doc_sizes.withColumn("name", join_key),
        sources.withColumn("name", join_key).drop("source"),
        ["name"],
    )
    with_sort_key = joined.drop("name").withColumn(
        "draw", xxhash64("key", lit(layout.seed))
    )
    packed = materialize(
        running_totals(with_sort_key, ["source_number"], ["draw", "key"], ["size"])
    )

    quotas = np.array([round(targets[name]) for name in sizes], np.int64)
    slots = sample_slots(
        spark, np.array(list(sizes.values()), np.int64), quotas, layout
    )
    return Mixture(
        docs, packed, _join_slots_to_documents(packed, slots, layout.block_words)
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` and redistributing excess."""
    if (
        total < 0
        or max_epochs < 1
        or any(not 0 <= w < math.inf for w in weights.values())
    ):
        raise ValueError(
            "The budget and weights must be finite and >= 0, and max_epochs >= 1"
        )
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, 0.0)
    words_left = Fraction(total)
    weight_left = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        target = min(
            words_left * active_weights[name] / weight_left, max_epochs * sizes[name]
        )
        targets[name] = float(target)
        words_left = words_left - target
        weight_left = weight_left - active_weights[name]
    return targets


def sample_slots(
    spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray, layout: MixLayout
) -> DataFrame:
    """Assign a source and ``block`` to each ``slot`` of each ``shard``.

    ``sizes`` and ``quotas`` are the available and target word counts per source. The ``room``
    column is the slot's capacity in words.
    """
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    slots = full_epochs * _ceil_div(sizes, layout.block_words) + _ceil_div(
        remainder, layout.block_words
    )
    cycles = _ceil_div(int(slots.sum()), layout.shard_blocks * _SHARDS_PER_CYCLE)
    num_partitions = max(1, min(cycles, spark.sparkContext.defaultParallelism))
    return spark.range(0, cycles, 1, num_partitions).mapInArrow(
        partial(_sample_cycles, sizes, quotas, slots, cycles, layout),
        "shard long, slot long, source_number long, epoch long, block long, room long",
    )


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in
    range. No lookup table is built, so a source can have any number of blocks.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        for step in range(_FEISTEL_STEPS):
            high, low = low, high ^ (mix64(low ^ mix64(keys[pending] + step)) & mask)
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _source_column() -> Column:
    return col("source").cast("string")


def _key() -> Column:
    return document_key(_source_column())


def _ceil_div(dividend, divisor: int):
    return -(-dividend // divisor)


def _slice_span_words(span: Column, words: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
    )


def _sample_counts(
    rng: np.random.Generator, slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts weighted by and capped at ``available``, resampling any excess."""
    counts = np.zeros_like(available)
    while unfilled := slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _sample_cycles(
    sizes: np.ndarray,
    quotas: np.ndarray,
    slots: np.ndarray,
    cycles: int,
    layout: MixLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for cycle in (cycle for batch in batches for cycle in batch["id"].to_pylist()):
        num_shards = _ceil_div(_ceil_div(slots, cycles).sum(), layout.shard_blocks)
        next_slot = slots * cycle // cycles
        end_slot = slots * (cycle + 1) // cycles
        for shard_offset in range(num_shards):
            shard = cycle * num_shards + shard_offset
            rng = np.random.default_rng([layout.seed, shard])
            shard_size = _ceil_div(
                (end_slot - next_slot).sum(), num_shards - shard_offset
            )
            counts = _sample_counts(rng, shard_size, end_slot - next_slot)
            source = run_ids(counts)
            slot_columns = {
                "shard": np.full(shard_size, shard),
                "slot": rng.permutation(shard_size),
            }
            block_columns = _select_blocks(
                source, concat_ranges(next_slot, counts), sizes, quotas, layout
            )
            yield pa.record_batch(slot_columns | block_columns)
            next_slot += counts


def _select_blocks(
    source: np.ndarray,
    slot_idx: np.ndarray,
    sizes: np.ndarray,
    quotas: np.ndarray,
    layout: MixLayout,
) -> dict[str, np.ndarray]:
    """Map per-source slot indexes to blocks. A trailing partial block comes last in each epoch."""
    size = sizes[source]
    block_words = layout.block_words
    epoch, index = np.divmod(slot_idx, _ceil_div(size, block_words))
    keys = mix64(mix64(source << 32 | epoch) + np.uint64(layout.seed))
    block = index.copy()
    is_full = index < size // block_words
    block[is_full] = permute(
        index[is_full], size[is_full] // block_words, keys[is_full]
    )
    capacity = np.minimum(
        block_words, quotas[source] - epoch * size - index * block_words
    )
    return {"source_number": source, "epoch": epoch, "block": block, "room": capacity}


def _join_slots_to_documents(
    packed: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join slots to the documents in their blocks (at most ``block_words`` documents per block)."""
    end = col("size_through")
    start = end - col("size")
    first_block, last_block = (
        call_function("div", offset, lit(block_words)) for offset in (start, end - 1)
    )
    doc_blocks = packed.filter("size > 0").withColumn(
        "block", explode(sequence(first_block, last_block))
    )

    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + col("room"))
    return (
        # Force a sort-merge join: Spark sizes slots from the cycle range and would broadcast them.
        doc_blocks.join(slots.hint("merge"), ["source_number", "block"])
        .filter(span_start < span_end)
        .select(
            "key",
            "size",
            "shard",
            "slot",
            "epoch",
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (span_end - span_start).alias("words"),
        )
    )
