"""Tests for the quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, try_parse_url

from creditloom.llm.quality_rules import (
    LineThresholds,
    apply_quality_rules,
    remove_frequent_lines,
)
from creditloom.llm.queries import quality_verdicts
from tests.llm import corpus


def reference_metrics(text: str) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def reference_verdicts(rows: list[dict]) -> Counter:
    def normalize_lines(text: str) -> list[str]:
        collapsed = (" ".join(corpus.split_words(line)) for line in text.split("\n"))
        return [re.sub("[0-9]+", "0", line).lower() for line in collapsed if line]

    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for row in rows:
        for line in normalize_lines(row["text"] or ""):
            texts_by_host[row["source"]].add(row["text"])
            texts_by_host_line[row["source"], line].add(row["text"])

    def compute_verdict(row: dict) -> tuple:
        lines = normalize_lines(row["text"] or "")
        metrics = reference_metrics(row["text"] or "")
        threshold = max(3, min(0.01 * len(texts_by_host[row["source"]]), 200))
        remaining = [
            line
            for line in lines
            if len(texts_by_host_line[row["source"], line]) <= threshold
        ]
        num_chars = sum(map(len, remaining))
        depleted = remaining != lines and (
            num_chars < 30 or num_chars < 0.2 * sum(map(len, lines))
        )
        passed = not (metrics[-1] or depleted)
        return row["doc_id"], *metrics, passed, len(lines) - len(remaining), depleted

    return Counter(map(compute_verdict, rows))


def test_sample_corpus_matches_reference(spark, medium_corpus):
    actual = quality_verdicts(spark, medium_corpus).collect()
    assert Counter(map(tuple, actual)) == reference_verdicts(
        corpus.read_rows(medium_corpus)
    )
    assert any(row.n_removed_lines for row in actual)


def test_edge_case_and_repetitive_rows_match_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = (
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], k=size)) for size in range(60)
    )
    rows = [
        *corpus.make_edge_case_rows(),
        (99, "a a a a a a", "r"),
        *enumerate(texts, 100),
    ]
    data_dir = corpus.write_corpus(tmp_path, rows)
    actual = Counter(map(tuple, quality_verdicts(spark, data_dir).collect()))
    assert actual == reference_verdicts(corpus.read_rows(data_dir))


def test_line_frequency_is_per_host_and_counts_duplicate_documents_once(spark):
    footers = ["Page 1 of 9", " page 22  OF 9", "PAGE 3\tof 100 ", "Page 4 of 9"]
    rows = [
        (i, f"{corpus.generate_text(i)}\n\n{footer}", "a")
        for i, footer in enumerate(footers)
    ]
    rows += [
        (4, "Page 5 of 9\nok", "a"),
        (5, f"{corpus.generate_text(5)}\nPage 1 of 9", None),
    ]
    rows += [(i, corpus.generate_text(6), "a") for i in range(6, 30)]
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, rows), "kept", "N_WORDS"
    )
    actual = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert [row.text for row in actual[:5]] == [
        *(corpus.generate_text(i) + "\n" for i in range(4)),
        "ok",
    ]
    assert [row.text for row in actual[5:]] == [text for _, text, _ in rows[5:]]
    assert [row.doc_id for row in actual if row.depleted] == [4]
    assert corpus.colliding_columns_preserved(actual)


@pytest.mark.parametrize(
    ("share", "ceiling", "removed"), [(0.5, 99, 0), (0.2, 99, 5), (0.5, 4, 5)]
)
def test_frequency_threshold_scales_with_host_size(spark, share, ceiling, removed):
    texts = (corpus.generate_text(i) + "\nmenu" * (i < 5) for i in range(20))
    rows = [(i, text, f"https://example.org/{i}") for i, text in enumerate(texts)]
    host = try_parse_url("source", lit("HOST"))
    thresholds = LineThresholds(host_share=share, ceiling=ceiling)
    cleaned = remove_frequent_lines(corpus.documents(spark, rows), host, thresholds)
    assert sum(row.n_removed_lines for row in cleaned.collect()) == removed


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus.documents(spark, [])).collect() == []
