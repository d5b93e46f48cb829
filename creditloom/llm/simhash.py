"""Near-duplicate detection using SimHash and a binary trie self-join.

Fingerprints are deduplicated first. The trie of distinct fingerprints is too large for one task,
so it is partitioned into subtries that can be joined independently: two fingerprints within
Hamming distance d match on at least one of any d + 1 disjoint bit masks. Each mask defines a
prefix, and fingerprints with the same prefix form a subtrie. Oversized subtries are split
recursively, so no edge is lost and large near-duplicate groups do not skew task sizes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from creditloom.llm.arrays import to_numpy
from creditloom.llm.batches import with_kernel_columns
from creditloom.llm.components import connected_components, merge_labels
from creditloom.llm.documents import (
    document_key,
    join_document_results,
    bind_once,
    sanitized_text,
)
from creditloom.llm.hamming_trie import build_tries, find_close_pairs
from creditloom.operators.joins import lookup_join
from creditloom.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TRIE_CAPACITY = 2**19

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    Only ASCII letters are lower-cased. A text shorter than ``shingle_words`` is a single shingle,
    and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_capacity: int = TRIE_CAPACITY,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and blank
    texts have fingerprint 0 and are linked like any other. Other columns are not returned.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, trie_capacity)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_capacity: int = TRIE_CAPACITY,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids last and ties broken by a hash of the text.
    If that row has exact duplicates, only one copy is kept.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, trie_capacity)
    representatives = (
        grouped.filter(col("key") == col("first"))
        .select("key", "fingerprint")
        .distinct()
    )
    return join_document_results(
        docs, document_key(), representatives, lambda _: {}, "left_semi", once=True
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    trie_capacity: int = TRIE_CAPACITY,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as all near-duplicate pairs.

    Each subtrie emits a spanning forest, so it has fewer edges than distinct fingerprints.
    ``trie_capacity`` limits the fingerprints per subtrie and does not affect connectivity.
    """
    if not 0 <= max_distance < 64 or trie_capacity < 2 ** (max_distance + 1):
        raise ValueError("max_distance must be 0 to 63, and below log2(trie_capacity)")
    assignments = _partition_into_subtries(
        fingerprints.select("fingerprint"), max_distance + 1, trie_capacity
    )
    unsigned_order = [col("fingerprint") < 0, "fingerprint"]
    return (
        assignments.repartition("mask", "prefix")
        .sortWithinPartitions("mask", "prefix", *unsigned_order)
        .mapInArrow(
            partial(_link_within_subtries, max_distance), "node long, root long"
        )
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, trie_capacity: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's representative key (``first``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = to_numpy(texts.cast(pa.large_binary()))
        return [
            pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())
        ]

    hashed_docs = with_kernel_columns(
        docs.select("doc_id", "text"),
        fingerprint_batch,
        "fingerprint long",
        sanitized_text(),
    )
    hashed_docs = materialize(
        hashed_docs.select(document_key().alias("key"), "fingerprint")
    )
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("order"))
    )

    components = connected_components(
        link_fingerprints(fingerprints, max_distance, trie_capacity)
    )
    with_roots = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(
        F.min("order")["key"].alias("first")
    )
    # Both tables have about one row per document, so they are never worth broadcasting.
    group_lookup = lookup_join(
        with_roots.drop("order"), representatives, ["root"], broadcast_limit=0
    ).drop("root")
    return lookup_join(hashed_docs, group_lookup, ["fingerprint"], broadcast_limit=0)


def _partition_into_subtries(
    fingerprints: DataFrame, num_masks: int, trie_capacity: int
) -> DataFrame:
    """Assign each fingerprint to its subtries, keyed by ``mask`` and masked ``prefix``."""
    subtrie_keys = ["mask", "prefix"]
    initial_masks = [
        sum(1 << bit for bit in range(mask_index, 64, num_masks))
        for mask_index in range(num_masks)
    ]
    signed_masks = np.array(initial_masks, np.uint64).view(np.int64)
    pending = fingerprints.withColumn("masks", lit(signed_masks))
    completed = []
    for depth in count():
        assignments = pending.select(
            explode("masks").alias("mask"), "fingerprint"
        ).select(
            "mask",
            col("fingerprint").bitwiseAND(col("mask")).alias("prefix"),
            "fingerprint",
        )
        if depth:
            # Deduplicate, since different split orders can produce the same subtrie.
            assignments = materialize(assignments.distinct())
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized = materialize(
            assignments.groupBy(*subtrie_keys)
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > trie_capacity)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, assignments)
        completed.append(lookup_join(assignments, oversized, subtrie_keys, "left_anti"))
        extended_masks = _distribute_bits(col("mask"), col("varying"), num_masks)
        pending = lookup_join(
            assignments,
            oversized.select(*subtrie_keys, extended_masks.alias("masks")),
            subtrie_keys,
        )


def _distribute_bits(mask: Column, varying_bits: Column, num_masks: int) -> Column:
    """Distribute ``varying_bits`` round-robin across ``num_masks`` copies of ``mask``."""
    single_bits = lit(np.int64(1) << np.arange(64))

    def extend_mask(bits: Column, mask_index: int) -> Column:
        assigned_bits = F.filter(bits, lambda _, i: i % num_masks == mask_index)
        return aggregate(assigned_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return bind_once(
        F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0),
        lambda bits: array(
            *(extend_mask(bits, mask_index) for mask_index in range(num_masks))
        ),
    )


def _rebatch_by_subtrie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, prefix, fingerprint) rows so that no subtrie spans two batches."""
    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.column_stack([to_numpy(c) for c in batch.columns])]
        )
        if last_subtrie_start := int(
            np.argmax((buffer[:, :2] == buffer[-1, :2]).all(axis=1))
        ):
            yield buffer[:last_subtrie_start]
            buffer = buffer[last_subtrie_start:]
    if len(buffer):
        yield buffer


def _link_within_subtries(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_subtrie(batches):
        changes = np.vstack([[True] * 3, rows[1:] != rows[:-1]])
        is_distinct = changes.any(axis=1)
        fingerprints = rows[is_distinct, 2]
        is_trie_start = changes[is_distinct, :2].any(axis=1)
        labels = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            build_tries(fingerprints.view(np.uint64), is_trie_start), budget
        ):
            labels = merge_labels(labels, left, right)
        edges = np.stack([fingerprints, fingerprints[labels]])[
            :, fingerprints != fingerprints[labels]
        ]
        yield pa.record_batch({"node": edges.max(axis=0), "root": edges.min(axis=0)})
