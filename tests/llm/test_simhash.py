"""Tests for SimHash grouping against a brute-force comparison of all fingerprints."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.components import connected_components
from creditloom.llm.hamming_trie import build_tries, find_close_pairs
from creditloom.llm.queries import simhash_groups
from creditloom.llm.simhash import (
    _partition_into_subtries,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm import corpus

_UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = corpus.split_words(corpus.lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) & _UINT64_MASK).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_result(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_groups({fp for _, fp in doc_fingerprints})

    def min_doc_id(group: set[int]) -> int | None:
        return min(
            (i for i, fp in doc_fingerprints if fp in group and i is not None),
            default=None,
        )

    return Counter(
        (i, f"{fp:016x}", min_doc_id(groups[fp])) for i, fp in doc_fingerprints
    )


def generate_fingerprint_cluster(
    seed: int, size: int, num_variable_bits: int
) -> set[int]:
    """Generate signed fingerprints by flipping a few bits of a centre, from a fixed set of bits."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    bits = rng.sample(range(64), num_variable_bits)
    masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7)))
        for _ in range(size)
    )
    return {(centre ^ mask) - 2**63 for mask in masks}


@given(
    st.lists(
        st.sets(st.sets(st.sampled_from([0, 1, 5, 31, 32, 40, 62, 63])).map(frozenset))
    ),
    st.integers(0, 4),
)
@settings(deadline=None)
def test_trie_join_finds_each_close_pair_once(groups, max_distance):
    runs = [
        sorted(sum(1 << bit for bit in bits) for bits in group) for group in groups
    ] + [[7]]
    leaves = [(trie_id, fp) for trie_id, run in enumerate(runs) for fp in run]
    is_trie_start = np.array([i == 0 for run in runs for i in range(len(run))])
    tries = build_tries(np.array([fp for _, fp in leaves], np.uint64), is_trie_start)
    actual = sorted(
        tuple(sorted(pair))
        for a, b in find_close_pairs(tries, max_distance)
        for pair in zip(a, b)
    )
    assert actual == [
        (i, j)
        for (i, (trie_a, a)), (j, (trie_b, b)) in combinations(enumerate(leaves), 2)
        if trie_a == trie_b and (a ^ b).bit_count() <= max_distance
    ]


def test_sample_corpus_with_near_duplicates_matches_brute_force(
    spark, medium_corpus, tmp_path
):
    rows = [(row["doc_id"], row["text"]) for row in corpus.read_rows(medium_corpus)]
    rows += [(-1 - doc_id, f"{text} edited") for doc_id, text in rows[::10]]
    expected = reference_result(rows)
    actual = simhash_groups(spark, corpus.write_corpus(tmp_path, rows)).collect()
    assert Counter(map(tuple, actual)) == expected
    assert len({canonical_id for _, _, canonical_id in expected}) < len(
        {fp for _, fp, _ in expected}
    )


def test_edge_case_rows_match_brute_force(spark, tmp_path):
    actual = simhash_groups(
        spark, corpus.write_corpus(tmp_path, corpus.make_edge_case_rows())
    ).collect()
    assert Counter(map(tuple, actual)) == reference_result(corpus.make_edge_case_rows())


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_subtries_preserves_connectivity(spark, distance):
    fingerprints = generate_fingerprint_cluster(
        1, 400, 24
    ) | generate_fingerprint_cluster(2, 100, 64)
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    sizes = (
        _partition_into_subtries(df, distance + 1, 32)
        .groupBy("mask", "prefix")
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) <= 32
    assert len({row.mask for row in sizes}) > distance + 1

    roots = dict(connected_components(link_fingerprints(df, distance, 32)).collect())
    expected = {
        fp: min(group) for fp, group in reference_groups(fingerprints, distance).items()
    }
    assert {fp: roots.get(fp, fp) for fp in fingerprints} == expected


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert sorted(components.collect()) == [(node, -100) for node in range(-99, 100)]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = corpus.generate_text(9, 4000)
    rows = [
        *corpus.make_edge_case_rows(),
        (21, long_text, "a"),
        (20, long_text + " coda", "a"),
    ]
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    expected = [1, 4, 5, 6, 7, 8, 10, 10, None, -(2**63), 2**63 - 1, 20]
    assert Counter(row.doc_id for row in actual) == Counter(expected)
    assert corpus.colliding_columns_preserved(actual)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).collect() == []
