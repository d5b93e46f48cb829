"""Tests for each stage of the corpus pipeline."""

import os
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_simhash import reference_result

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def results(spark, medium_corpus, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, medium_corpus, output_dir)
    return {
        name: spark.read.parquet(os.path.join(output_dir, name)) for name in STAGE_NAMES
    }


def collect_texts(docs) -> dict[int, str]:
    return dict(docs.select("doc_id", "text").collect())


def test_intermediate_stages_preserve_document_schema(spark, medium_corpus, results):
    schema = spark.read.parquet(f"{medium_corpus}/documents.parquet").schema
    for name in STAGE_NAMES[:-1]:
        assert results[name].schema == schema
        assert results[name].filter("n_chars != length(text)").isEmpty()


def test_classifier_drops_low_quality_and_keeps_clean_documents(medium_corpus, results):
    retained = collect_texts(results["quality_classifier"])
    labels = corpus.read_rows(medium_corpus, "labels")
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_line_dedup_leaves_no_line_in_three_distinct_texts(results):
    def max_doc_frequency(texts: dict[int, str]) -> int:
        lines = (
            line
            for text in set(texts.values())
            for line in set(text.split("\n"))
            if line
        )
        return max(Counter(lines).values())

    before = collect_texts(results["quality_classifier"])
    after = collect_texts(results["line_dedup"])
    assert before.keys() == after.keys()
    assert max_doc_frequency(after) < 3 < max_doc_frequency(before)


def test_near_dedup_keeps_lowest_doc_id_per_group(results):
    before = collect_texts(results["line_dedup"])
    after = collect_texts(results["simhash_near_dedup"])
    canonical_ids = {
        canonical_id for _, _, canonical_id in reference_result(list(before.items()))
    }
    assert after == {i: before[i] for i in canonical_ids} != before


def test_mixing_preserves_word_count_and_samples_documents_at_most_three_times(results):
    before = collect_texts(results["simhash_near_dedup"])
    mixed = results["source_mixing"].collect()
    num_words = sum(len(corpus.split_words(text)) for text in before.values())
    assert sum(len(corpus.split_words(row.text)) for row in mixed) == pytest.approx(
        num_words, abs=10
    )
    assert 1 < max(Counter(row.doc_id for row in mixed).values()) <= 3


def test_bpe_encoding_round_trips_mixed_documents(results, tokenizer):
    encoded = results["bpe_encoding"].collect()
    decoded = tokenizer.decode(pa.array([row.token_ids for row in encoded])).to_pylist()
    assert [row.decoded_sha256 for row in encoded] == [
        sha256(text).hexdigest() for text in decoded
    ]
    expected = Counter(
        (row.doc_id, row.text.encode()) for row in results["source_mixing"].collect()
    )
    assert Counter(zip((row.doc_id for row in encoded), decoded)) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, small_corpus, name, stage
):
    output_columns = ("score", "predicted", "removed_lines", "epoch", "token_ids")
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.make_edge_case_rows()), *output_columns
    )
    result = stage(spark, docs, small_corpus)
    rows = result.collect()
    assert rows
    if name == STAGE_NAMES[-1]:
        assert len(rows) == len(corpus.make_edge_case_rows())
    else:
        assert result.dtypes == docs.dtypes and corpus.colliding_columns_preserved(rows)
        assert all(row[column] == "mine" for row in rows for column in output_columns)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, [])).collect() == []
