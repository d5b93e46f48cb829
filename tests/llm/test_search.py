"""Tests for BM25 search against brute-force scoring of every document."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import regex

from creditloom.llm import wand
from creditloom.llm.queries import similar_documents
from creditloom.llm.search import build_index, load_index
from creditloom.llm.wand import ShardIndex
from tests.llm import corpus


def tokenize(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in text or "")
    )


def reference_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_terms = [(row[0], Counter(tokenize(row[1]))) for row in docs]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    avg_doc_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)
    idf = {
        term: math.log(1 + (len(doc_terms) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def score(terms: set[str], tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return math.fsum(
            idf[t] * 2.2 * tf[t] / (tf[t] + length_norm) for t in terms & tf.keys()
        )

    results = []
    for query_id, text, *_ in queries:
        terms = set(tokenize(text))
        hits = sorted((-score(terms, tf), i is None, i or 0, i) for i, tf in doc_terms)[
            :k
        ]
        results += [
            (query_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(hits, 1)
            if hit[0]
        ]
    return results


def assert_same_hits(actual: list, expected: list[tuple]) -> None:
    for hits in (actual, expected):
        hits.sort(key=lambda hit: (repr(hit[:3]), hit[3]))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


def test_sample_corpus_matches_brute_force(spark, medium_corpus):
    docs = [(row["doc_id"], row["text"]) for row in corpus.read_rows(medium_corpus)]
    expected = reference_search(docs, [row for row in docs if row[0] % 20 == 0], 10)
    assert_same_hits(similar_documents(spark, medium_corpus).collect(), expected)


def test_merge_across_shards_and_blocks_is_exact_with_ties(spark, tmp_path):
    doc_ids = random.Random(0).sample(range(1000), 300)
    docs = [(i, corpus.generate_text(i * (i % 3 > 0), 25)) for i in doc_ids]
    queries = [(i, corpus.generate_text(i, 1 + i)) for i in range(30)] + [
        (-1, corpus.generate_text(0, 25))
    ]
    build_index(corpus.documents(spark, docs), str(tmp_path), shard_postings=200)
    index = load_index(spark, str(tmp_path))
    assert index.shards.count() > 20 and len(index.waves) == 3
    queries_df = corpus.documents(spark, queries).withColumnRenamed(
        "doc_id", "query_id"
    )
    actual = index.search(queries_df, k=7, block_postings=250).collect()
    assert_same_hits(actual, reference_search(docs, queries, 7))


def test_pruning_skips_most_documents_without_changing_results():
    rng = np.random.default_rng(0)
    density = 0.9 / np.arange(1, 61)[:, None]
    has_term = rng.random((60, 5000)) < density
    scores = has_term * np.ceil(-np.log(density) * rng.integers(4, 9, has_term.shape))
    index = ShardIndex(
        5000, has_term.sum(axis=1), np.nonzero(has_term)[1], scores[has_term]
    )
    num_matches = 0
    for size in [*range(1, 41)] * 3:
        term_ids = rng.choice(60, size, replace=False)
        totals = scores[term_ids].sum(axis=0)
        ranked = np.argsort(-totals, kind="stable")[:10]
        threshold = rng.choice([0, totals[ranked[3]], totals[ranked[-1]] / 2])
        expected = ranked[totals[ranked] >= threshold]
        doc_ids, hit_scores = index.top(term_ids, 10, threshold)
        assert np.array_equal(doc_ids, expected) and np.array_equal(
            hit_scores, totals[expected]
        )
        num_matches += (totals > 0).sum()
    assert index.evaluated < num_matches / 10


def test_shard_load_peak_memory_is_close_to_retained_memory():
    rng = np.random.default_rng(0)
    lengths = np.array([2000] * 200 + [200] * 3000)
    doc_ids = np.concatenate(
        [rng.choice(8000, n, replace=False) for n in lengths]
    ).astype("u2")
    scores = rng.integers(1, 9, len(doc_ids)).astype(np.float32)
    tracemalloc.start()
    try:
        index = ShardIndex(8000, lengths, doc_ids, scores)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.3 * retained_bytes
    assert (
        index.top(np.arange(len(lengths)), 1, 0)[1]
        == np.bincount(doc_ids, scores).max()
    )


def test_quantized_bounds_keep_hits_exactly_at_threshold(monkeypatch):
    monkeypatch.setattr(wand, "_GROUP_PAIRS", 5000)
    rng = np.random.default_rng(0)
    has_term = rng.random((400, 500)) < 8 / np.arange(10, 410)[:, None]
    scores = has_term * rng.uniform(1, 8, has_term.shape).astype(np.float32)
    index = ShardIndex(
        500, has_term.sum(axis=1), np.nonzero(has_term)[1], scores[has_term]
    )
    queries = [rng.choice(400, size, replace=False) for size in range(1, 400)]
    totals = np.array(
        [scores[term_ids].sum(axis=0, dtype=float) for term_ids in queries]
    )
    doc_ids, hit_scores = map(
        np.concatenate, zip(*index.tops(queries, 1, totals.max(axis=1)))
    )
    assert np.array_equal(doc_ids, totals.argmax(axis=1))
    assert np.array_equal(hit_scores, totals.max(axis=1))


def test_per_query_threshold_limits_scan_of_long_posting_lists(monkeypatch):
    scores = np.tile(np.arange(1, 641, dtype=np.float32), 3)
    index = ShardIndex(640, np.full(3, 640), np.tile(np.arange(640), 3), scores)
    scan_sizes, original_pivots = {}, index._pivots

    def pivots_spy(partial, reach, threshold):
        scan_sizes[threshold] = len(reach.leading)
        return original_pivots(partial, reach, threshold)

    monkeypatch.setattr(index, "_pivots", pivots_spy)
    actual = index.tops([np.arange(3)] * 2, 1, [1, 1920])
    assert [(*doc_ids, *totals) for doc_ids, totals in actual] == [(639, 1920)] * 2
    assert scan_sizes[1920] < scan_sizes[1] / 4


@pytest.mark.parametrize("lists", [1, 7, 8, 9, 1024, 1100])
def test_finds_documents_at_max_score_level_in_every_posting_list(lists):
    weights = 2.0 ** np.arange(-30, 5)
    num_docs = len(weights)
    doc_ids = np.tile(np.arange(num_docs), lists)
    scores = np.tile(weights.astype("f4"), lists)
    index = ShardIndex(num_docs, np.full(lists, num_docs), doc_ids, scores)
    actual = index.tops([np.arange(lists)] * num_docs, num_docs, lists * weights)
    for last_doc_id, (hits, totals) in enumerate(actual):
        assert hits.tolist() == list(range(num_docs - 1, last_doc_id - 1, -1))
        assert np.array_equal(totals, lists * weights[hits])


def test_handles_edge_case_rows_as_documents_and_queries(spark):
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.make_edge_case_rows()), "score", "rank", "id"
    )
    actual = build_index(docs).search(
        docs.withColumnRenamed("doc_id", "query_id"), k=100
    )
    assert_same_hits(
        actual.collect(),
        reference_search(
            corpus.make_edge_case_rows(), corpus.make_edge_case_rows(), 100
        ),
    )


@pytest.mark.parametrize(
    ("docs", "queries"),
    [
        ([], [(1, "word")]),
        ([(1, "word")], []),
        ([(1, None), (2, "?!")], [(1, "word"), (2, None)]),
    ],
)
def test_empty_tables_and_texts_return_no_hits(spark, docs, queries):
    queries_df = corpus.documents(spark, queries).withColumnRenamed(
        "doc_id", "query_id"
    )
    assert build_index(corpus.documents(spark, docs)).search(queries_df).collect() == []
