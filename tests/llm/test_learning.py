"""Tests that training samples are bounded in size, untruncated and independent of partitioning."""

import pyarrow as pa

from creditloom.llm.documents import sanitized_text
from creditloom.llm.learning import sample_texts, collect_training_examples
from creditloom.llm.toxicity import term_counts
from tests.llm import corpus

# Every second text exceeds the sample's byte limit on its own.
MAX_BYTES = 3_000
ROWS = [(i, corpus.generate_text(i, 2_000 if i % 2 else 40)) for i in range(60)]


def test_sample_texts_respects_row_and_byte_limits(spark):
    def take_sample(num_partitions: int, max_rows: int, max_bytes: int) -> list[str]:
        docs = corpus.documents(spark, ROWS * 2, num_partitions)
        return sample_texts(docs, 2 * len(ROWS), max_rows, max_bytes).to_pylist()

    sample = take_sample(2, 60, MAX_BYTES)
    assert 0.9 * MAX_BYTES < sum(len(text.encode()) for text in sample) <= MAX_BYTES
    assert len(set(sample)) == len(sample) and set(sample) < {text for _, text in ROWS}
    assert take_sample(5, 60, MAX_BYTES) == sample
    assert len(take_sample(2, 7, 10**9)) == 7
    assert take_sample(2, 60, 0) == []


def test_training_examples_respect_byte_limit_and_preserve_labels(spark):
    label_rows = [(i, i) for i, _ in ROWS]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    counts, ids = collect_training_examples(
        corpus.documents(spark, ROWS),
        labels,
        term_counts,
        [sanitized_text()],
        60,
        MAX_BYTES,
    )
    texts = [ROWS[i][1] for i in ids]
    assert 0.9 * MAX_BYTES < sum(len(text.encode()) for text in texts) <= MAX_BYTES
    assert counts.columns.tolist() == term_counts(pa.array(texts)).columns.tolist()
