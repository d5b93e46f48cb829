"""Exact top-k BM25 search over an inverted index that is sharded by document.

Each task indexes its input into shards of bounded size, which avoids shuffling text or collecting
a term's postings in one task. Shards are searched with block-max WAND using corpus-wide
statistics, so per-shard scores are final and merging the per-shard top hits is exact.
Shards are searched in waves of increasing size, each using the current k-th best score as its
pruning threshold, so the number of hits per query grows logarithmically with the shard count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    log1p,
    row_number,
    shiftright,
    struct,
)

from creditloom.llm.arrays import (
    SparseRows,
    chunk_slices,
    offsets,
    run_ids,
    to_lists,
    to_numpy,
)
from creditloom.llm.batches import CHUNK_BYTES, value_lengths
from creditloom.llm.documents import sanitized_text
from creditloom.llm.tokens import split_terms
from creditloom.llm.wand import CHUNK_POSTINGS, ShardIndex
from creditloom.operators.joins import size_in_bytes
from creditloom.sources.files import join_path, claim_output_path
from creditloom.sources.tables import create_small_dataframe
from creditloom.sources.workspace import materialize, resolve_output_folder

SHARD_POSTINGS = 2_500_000

_SCORE_GRID = 2.0**30
_TEXT_BYTES_PER_POSTING = 10
_WAVE_GROWTH_FACTOR = 8
_NUM_WAVES = 10
_INDEX_NAME = "index"
_SHARD_SCHEMA = (
    "shard long, wave int, ids array<long>, sizes array<int>, "
    "lexicon binary, members binary, frequencies binary"
)
# Lexicons are stored in Arrow IPC format so that the JVM only has to copy bytes.
_LEXICON_SCHEMA = pa.schema({"term": pa.string(), "length": pa.int32()})
_HITS_SCHEMA = "block long, member int, query_id long, doc_id long, score double"


class Bm25Params(NamedTuple):
    """BM25 term frequency saturation (``k1``) and document length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class SearchIndex:
    """A persisted index with one row per shard, and its corpus statistics."""

    shards: DataFrame
    documents: int
    mean_size: float
    waves: list[int]

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25Params = Bm25Params(),
        block_postings: int = SHARD_POSTINGS,
    ) -> DataFrame:
        """Find the top ``k`` documents for each (``query_id``, ``text``) row of ``queries``.

        Returns ``query_id``, ``rank``, ``doc_id`` and ``score``. Each distinct query term counts
        once, with idf = ln(1 + (N - df + 0.5) / (df + 0.5)), and its score contribution is stored
        in single precision. Ties are broken by id, nulls last. A hit must share at least one term
        with the query, so a null or empty query returns no hits. Duplicate query rows each get
        their own results.

        Query blocks are cross joined with shards, so the worst case is O(queries * documents).
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        query_texts = materialize(_select_id_and_text(queries, "query_id"))
        # A block that exceeds this size estimate is split further within its task.
        num_partitions = (
            size_in_bytes(query_texts) // (_TEXT_BYTES_PER_POSTING * block_postings) + 1
        )
        blocks = self._query_blocks(
            query_texts.repartition(num_partitions), block_postings
        )
        partition_id = shiftright("block", 32).cast("int")
        order = [desc("score"), asc_nulls_last("doc_id")]
        rank = row_number().over(Window.partitionBy("block", "member").orderBy(*order))
        search_pairs = partial(_search_pairs, k, bm25, self.mean_size)

        top_hits = create_small_dataframe(spark, [], f"{_HITS_SCHEMA}, rank int")
        for wave in self.waves:
            kth_scores = top_hits.filter(col("rank") == k).groupBy("block")
            thresholds = kth_scores.agg(
                collect_list(struct("member", "score")).alias("known")
            )
            with_thresholds = blocks.join(thresholds.hint("merge"), "block", "left")
            with_thresholds = materialize(
                with_thresholds.repartitionById(num_partitions, partition_id)
            )
            pairs = _cross_join_query_blocks(
                self.shards.filter(col("wave") == wave), with_thresholds
            )
            hits = pairs.mapInArrow(search_pairs, _HITS_SCHEMA).unionByName(
                top_hits.drop("rank")
            )
            top_hits = materialize(
                hits.withColumn("rank", rank).filter(col("rank") <= k)
            )
        return top_hits.select("query_id", "rank", "doc_id", "score")

    def _query_blocks(self, query_texts: DataFrame, block_postings: int) -> DataFrame:
        """Index queries into blocks, adding each term's ``idf`` and lexicon position (``places``)."""
        blocks = materialize(
            query_texts.mapInArrow(
                partial(_build_index_shards, block_postings), _SHARD_SCHEMA
            )
        )
        doc_frequency = F.sum("length")
        idf = log1p((self.documents - doc_frequency + 0.5) / (doc_frequency + 0.5))
        term_idf = _explode_lexicons(self.shards).groupBy("term").agg(idf.alias("idf"))
        weights = (
            _explode_lexicons(blocks)
            .join(term_idf.hint("merge"), "term")
            .groupBy("shard")
            .agg(collect_list(struct("place", "idf")).alias("weights"))
            .selectExpr(
                "shard", "CAST(weights.place AS array<int>) AS places", "weights.idf"
            )
        )
        weighted = blocks.join(weights.hint("merge"), "shard").withColumnRenamed(
            "shard", "block"
        )
        return materialize(
            weighted.select("block", "ids", "lexicon", "members", "places", "idf")
        )


def build_index(
    docs: DataFrame, folder: str | None = None, shard_postings: int = SHARD_POSTINGS
) -> SearchIndex:
    """Build and persist an inverted index. Terms are lower-cased runs of letters and digits.

    Every row counts as a document, including duplicates and rows with null or empty text. Only
    ``doc_id`` and ``text`` are read. Each shard holds about ``shard_postings`` postings, which
    bounds task memory and does not affect results.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    shards = _select_id_and_text(docs, "doc_id").mapInArrow(
        partial(_build_index_shards, shard_postings), _SHARD_SCHEMA
    )
    # Write one shard per file so that readers never load several of these large rows at once.
    writer = shards.write.mode("overwrite").option("maxRecordsPerFile", 1)
    writer.partitionBy("wave").parquet(claim_output_path(spark, folder, _INDEX_NAME))
    return load_index(spark, folder)


def load_index(spark: SparkSession, folder: str) -> SearchIndex:
    """Load the index that :func:`build_index` wrote to ``folder``."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(join_path(folder, _INDEX_NAME))
    doc_lengths = shards.select("wave", explode("sizes").alias("size"))
    statistics = doc_lengths.agg(count("*"), avg("size"), collect_set("wave"))
    doc_count, mean_size, waves = statistics.first()
    return SearchIndex(shards, doc_count, mean_size or 1.0, sorted(waves))


def _select_id_and_text(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        col(id_column).cast("long").alias("id"), sanitized_text().alias("text")
    )


def _explode_lexicons(shards: DataFrame) -> DataFrame:
    """Return a row per shard and ``term``, with its lexicon position and posting list length."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            lexicon = _read_lexicon(row)
            shard_ids = pa.repeat(row["shard"], len(lexicon))
            positions = pa.array(np.arange(len(lexicon)))
            yield lexicon.append_column("shard", shard_ids).append_column(
                "place", positions
            )

    schema = "term string, length int, shard long, place long"
    return shards.select("shard", "lexicon").mapInArrow(unpack, schema)


def _read_lexicon(row: pa.StructScalar) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(row["lexicon"].as_buffer(), _LEXICON_SCHEMA)


def _cross_join_query_blocks(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Cross join query blocks with shards. Tasks read both from storage, avoiding a shuffle."""
    block_structs = blocks.select(struct("*").alias("block")).hint(
        "shuffle_replicate_nl"
    )
    return shards.select(struct("*").alias("shard")).join(block_structs)


class _BagsOfWords(NamedTuple):
    ids: pa.Array
    sizes: np.ndarray
    vocabulary: pa.Array
    counts: SparseRows


def _build_index_shards(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition's texts into index shards. A text without terms counts as one posting."""
    pending: list[_BagsOfWords] = []
    shard_number = 0
    for batch in batches:
        for chunk in chunk_slices(
            value_lengths(batch["text"]), min(CHUNK_BYTES, limit)
        ):
            terms = split_terms(batch["text"][chunk])
            sizes, columns, counts = terms.bags()
            term_counts = SparseRows(
                sizes, columns.astype(np.int32), _downcast_counts(counts)
            )
            # Copy the ids: a slice would keep the whole batch, including its texts, in memory.
            ids = pa.concat_arrays([batch["id"][chunk]])
            pending.append(
                _BagsOfWords(ids, terms.sizes, terms.vocabulary, term_counts)
            )

            # Buffer 4/3 of the limit before flushing to avoid a tiny final shard.
            cumulative_postings = np.cumsum(
                [len(part.ids) + len(part.counts.columns) for part in pending]
            )
            if 3 * cumulative_postings[-1] >= 4 * limit:
                split_index = cumulative_postings.searchsorted(limit) + 1
                yield _build_shard_row(pending[:split_index], shard_number)
                pending, shard_number = pending[split_index:], shard_number + 1
    if pending:
        yield _build_shard_row(pending, shard_number)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for keys below 2**31, computed in place in the output array."""
    order = keys.astype(np.int64)
    order <<= 32
    order |= np.arange(len(keys), dtype=np.uint32)
    order.sort()
    order &= 0xFFFFFFFF
    return order


def _release_arrow_memory() -> None:
    """Release freed memory retained by Arrow's allocator, which NumPy cannot otherwise reuse."""
    pa.default_memory_pool().release_unused()


def _build_shard_row(parts: list[_BagsOfWords], shard_number: int) -> pa.RecordBatch:
    """Build one shard row, with documents sorted by id and a posting list for each term."""
    ids = pa.concat_arrays([part.ids for part in parts])
    id_order = to_numpy(pc.sort_indices(ids))
    doc_indices = _downcast_counts(np.argsort(id_order))
    doc_indices = doc_indices.repeat(
        np.concatenate([part.counts.sizes for part in parts])
    )

    vocabulary = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    term_id_map = to_numpy(vocabulary.indices)
    starts = offsets([len(part.vocabulary) for part in parts])
    _release_arrow_memory()
    term_ids = np.concatenate(
        [term_id_map[start + part.counts.columns] for part, start in zip(parts, starts)]
    )
    lexicon = pa.record_batch(
        [vocabulary.dictionary, np.bincount(term_ids)], schema=_LEXICON_SCHEMA
    )
    term_order = _stable_argsort(term_ids)
    frequencies = np.concatenate([part.counts.values for part in parts])[term_order]

    partition_id = TaskContext.get().partitionId()
    doc_lengths = np.concatenate([part.sizes for part in parts])
    # Every 8th shard is searched one wave earlier, every 64th two waves earlier, and so on.
    wave = sum(
        (partition_id + shard_number) % _WAVE_GROWTH_FACTOR**power > 0
        for power in range(_NUM_WAVES)
    )
    return pa.record_batch(
        {
            "shard": [partition_id << 32 | shard_number],
            "wave": pa.array([wave], pa.int32()),
            "ids": to_lists(ids.take(id_order), [len(ids)]),
            "sizes": to_lists(doc_lengths[id_order], [len(ids)]),
            "lexicon": [lexicon.serialize().to_pybytes()],
            "members": [doc_indices[term_order].tobytes()],
            "frequencies": [frequencies.tobytes()],
        }
    )


def _search_pairs(
    k: int, bm25: Bm25Params, mean_size: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["block"]):
            yield _search_shard(shard, block, k, bm25, mean_size)


def _unpack_postings(
    row: pa.StructScalar, column: str, term_mask: np.ndarray
) -> np.ndarray:
    """Decode a packed column for the terms in ``term_mask``, inferring dtype from buffer size."""
    posting_mask = term_mask.repeat(to_numpy(_read_lexicon(row)["length"]))
    packed = row[column].as_buffer()
    return np.frombuffer(
        packed, f"u{packed.size // len(posting_mask) if packed.size else 1}"
    )[posting_mask]


def _build_scored_index(
    shard: pa.StructScalar, idf: np.ndarray, bm25: Bm25Params, mean_size: float
) -> ShardIndex:
    """Build a BM25-scored index of the shard's queried terms; other terms have an ``idf`` of 0."""
    is_queried = idf > 0
    doc_lengths = to_numpy(shard["sizes"].values)
    list_lengths = to_numpy(_read_lexicon(shard)["length"])[is_queried]
    doc_indices, frequencies = (
        _unpack_postings(shard, name, is_queried) for name in ("members", "frequencies")
    )
    length_norms = bm25.k1 * (1 - bm25.b + bm25.b * doc_lengths / mean_size)
    weights = idf[is_queried] * (bm25.k1 + 1) * _SCORE_GRID
    list_offsets = offsets(list_lengths)
    scores = np.empty(len(doc_indices), np.float32)
    for chunk in chunk_slices(list_lengths, CHUNK_POSTINGS):
        span = slice(list_offsets[chunk.start], list_offsets[chunk.stop])
        saturation = frequencies[span] / (
            length_norms.take(doc_indices[span]) + frequencies[span]
        )
        scores[span] = np.ceil(saturation * weights[chunk].repeat(list_lengths[chunk]))
    scores /= _SCORE_GRID
    return ShardIndex(len(doc_lengths), list_lengths, doc_indices, scores)


def _match_query_terms(
    shard: pa.StructScalar, block: pa.StructScalar
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the idf of each shard term (0 if not queried) and each query's posting list ids."""
    query_lexicon = _read_lexicon(block)
    shard_terms = _read_lexicon(shard)["term"]
    shard_positions = to_numpy(
        pc.index_in(query_lexicon["term"], shard_terms).fill_null(-1)
    )
    _release_arrow_memory()
    in_shard = shard_positions >= 0
    query_positions, weights = (
        to_numpy(block[name].values) for name in ("places", "idf")
    )
    idf = np.zeros(len(shard_terms))
    idf[shard_positions[query_positions[in_shard[query_positions]]]] = weights[
        in_shard[query_positions]
    ]

    query_indices = _unpack_postings(block, "members", in_shard)
    query_offsets = offsets(
        np.bincount(query_indices, minlength=len(block["ids"]))
    ).tolist()
    list_ids = (np.cumsum(idf > 0, dtype=np.int32) - 1)[shard_positions[in_shard]]
    query_order = _stable_argsort(query_indices)
    query_list_ids = list_ids.repeat(to_numpy(query_lexicon["length"])[in_shard])[
        query_order
    ]
    return idf, [query_list_ids[start:end] for start, end in pairwise(query_offsets)]


def _search_shard(
    shard: pa.StructScalar,
    block: pa.StructScalar,
    k: int,
    bm25: Bm25Params,
    mean_size: float,
) -> pa.RecordBatch:
    """Return one shard's top hits for each query in a block."""
    idf, queries = _match_query_terms(shard, block)
    index = _build_scored_index(shard, idf, bm25, mean_size)
    query_ids = block["ids"].values
    thresholds = np.zeros(len(query_ids))
    if block["known"].is_valid:
        threshold_indices, scores = map(to_numpy, block["known"].values.flatten())
        thresholds[threshold_indices] = scores

    doc_indices, scores = zip(*index.tops(queries, k, thresholds.tolist()))
    query_indices = run_ids([len(hits) for hits in doc_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "block": np.full(len(query_indices), block["block"].as_py()),
            "member": query_indices,
            "query_id": query_ids.take(query_indices),
            "doc_id": shard["ids"].values.take(np.concatenate(doc_indices)),
            "score": np.concatenate(scores),
        }
    )
