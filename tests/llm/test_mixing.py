"""Tests for source mixing, using hand-computed targets and word-level lineage of blocks."""

from collections import Counter

import numpy as np
import pytest

from creditloom.llm.mixing import (
    MixLayout,
    compute_capped_targets,
    sample_slots,
    mix_sources,
    permute,
)
from creditloom.llm.queries import source_mix, build_default_mixture
from tests.llm import corpus

LAYOUT = MixLayout(block_words=8, shard_blocks=4)
WEIGHTS = {"large": 1, "middle": 2, None: 3}


def make_traceable_rows() -> list[tuple]:
    """Build document rows in which each word encodes its document ID and position."""
    sources = ["large"] * 90 + ["middle"] * 25 + [None] * 3 + ["unwanted"] * 2
    return [
        (i, "  ".join(f"{i}:{position}" for position in range(i * 7 % 31)), source)
        for i, source in enumerate(sources)
    ]


def test_caps_targets_and_redistributes_excess():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 3, "b": 1, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert compute_capped_targets(sizes, {"a": 1}, 1000, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
    }
    with pytest.raises(ValueError):
        compute_capped_targets(sizes, {"a": -1}, 1000, 3)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_each_key_selects_a_permutation(size):
    indexes = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(indexes, sizes, np.full(size, key, np.uint64)) for key in (1, 2**63)
    )
    assert sorted(first) == sorted(second) == list(indexes)
    if size >= 1000:
        assert np.corrcoef([indexes, first, second]) == pytest.approx(
            np.eye(3), abs=0.1
        )


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas(spark):
    layout = MixLayout(block_words=1, shard_blocks=100)
    slots = sample_slots(
        spark, np.array([9000, 4000]), np.array([3200, 9600]), layout
    ).toPandas()
    counts = slots.groupby(["shard", "source_number"]).size().unstack()
    assert counts.sum().tolist() == [3200, 9600] and set(counts.sum(axis=1)) == {100}
    assert counts[0].std() == pytest.approx((100 * 0.25 * 0.75) ** 0.5, rel=0.35)
    assert not slots.duplicated(["shard", "slot"]).any()
    assert not slots.duplicated(["source_number", "epoch", "block"]).any()


def test_word_counts_match_across_blocks_documents_and_usage(spark):
    rows = make_traceable_rows()
    mixture = mix_sources(corpus.documents(spark, rows), WEIGHTS, layout=LAYOUT)
    blocks = mixture.blocks().collect()
    usage = mixture.usage().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert (
        Counter(w for row in mixture.documents().collect() for w in row.text.split())
        == word_counts
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert {row.doc_id: row.taken for row in usage} == {
        i: words_per_doc[i] for i, _, _ in rows
    }

    assert max(len(block.words) for block in blocks) == 8
    assert sum(len(block.words) < 8 for block in blocks) <= 3 * len(WEIGHTS)
    for source, target in {row.source: row.target for row in usage}.items():
        counts = [
            word_counts[word]
            for _, text, doc_source in rows
            if doc_source == source
            for word in text.split()
        ]
        assert (
            sum(counts) == round(target)
            and max(counts) - min(counts) <= 1
            and max(counts) <= 3
        )


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(rows: list[tuple], num_partitions: int, seed: int) -> set:
        docs = corpus.documents(spark, rows, num_partitions)
        return set(
            mix_sources(docs, WEIGHTS, layout=MixLayout(8, 4, seed)).usage().collect()
        )

    rows = make_traceable_rows()
    assert (
        collect_usage(rows, 1, 1)
        == collect_usage(rows[::-1], 7, 1)
        != collect_usage(rows, 1, 2)
    )


def test_each_source_meets_its_target_on_sample_corpus(spark, medium_corpus):
    rows = corpus.read_rows(medium_corpus)
    sizes = {row["doc_id"]: len(corpus.split_words(row["text"])) for row in rows}
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted({row["source"] for row in rows}))
    }
    usage = source_mix(spark, medium_corpus).toPandas()
    assert dict(zip(usage["doc_id"], usage["size"])) == sizes
    assert (usage["taken"] <= 3 * usage["size"]).all()
    for source, source_usage in usage.groupby("source"):
        target = sum(sizes.values()) * weights[source] / sum(weights.values())
        assert source_usage["target"].tolist() == pytest.approx(
            [target] * len(source_usage)
        )
        assert source_usage["taken"].sum() == round(target)
        assert set(source_usage["source_size"]) == {source_usage["size"].sum()}


def test_mixes_edge_case_rows_and_counts_duplicates_once(spark):
    mixture = build_default_mixture(
        corpus.with_colliding_columns(
            corpus.documents(spark, corpus.make_edge_case_rows())
        )
    )
    usage = mixture.usage().collect()
    mixed = mixture.documents().collect()
    assert len(usage) == len(set(corpus.make_edge_case_rows()))
    assert all(row.taken == 3 * row.size for row in usage if row.source != "c")
    total_words = sum(row.size for row in usage)
    assert sum(len(corpus.split_words(row.text)) for row in mixed) == total_words
    assert corpus.colliding_columns_preserved(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    mixture = build_default_mixture(corpus.documents(spark, rows))
    assert [row[1:5] for row in mixture.usage().collect()] == [(0, 0, 0.0, 0)] * len(
        rows
    )
    assert mixture.documents().collect() == mixture.blocks().collect() == []
