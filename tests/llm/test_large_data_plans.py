"""Tests that query plans for large data return the same rows and avoid unnecessary shuffles."""

import re
from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from creditloom.llm import queries
from creditloom.llm.bpe import encode_texts
from creditloom.llm.quality_rules import apply_quality_rules
from creditloom.operators import joins
from tests.llm import corpus
from tests.support import CLUSTER_LIKE_CONFIG, session_settings


@pytest.fixture(scope="module")
def skewed_corpus(tmp_path_factory) -> str:
    """Write a corpus that is one third exact duplicates and one third near-duplicates.

    All documents share the same source and footer.
    """

    def make_body(i: int) -> str:
        near_duplicate = f"{corpus.generate_text(1, 300)} {corpus.generate_text(i, 1)}"
        return [corpus.generate_text(0), near_duplicate, corpus.generate_text(i)][i % 3]

    rows = [(i, f"{make_body(i)}\nSee all our pages") for i in range(300)]
    labels = [(i, i % 2, int(i % 3 == 1)) for i in range(300)]
    return corpus.write_corpus(tmp_path_factory.mktemp("skewed"), rows, labels)


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by discarding shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.similar_documents,
        queries.source_mix,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.language_model_scores,
    ],
)
def test_executor_loss_after_each_checkpoint_preserves_results(
    spark, skewed_corpus, monkeypatch, query
):
    expected = Counter(map(repr, query(spark, skewed_corpus).collect()))
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result = query(spark, skewed_corpus)
    for _ in range(2):
        assert Counter(map(repr, result.collect())) == expected
        simulate_executor_loss(spark)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.source_mix,
        queries.quality_verdicts,
        queries.deduplicated_lines,
    ],
)
def test_salted_joins_and_small_batches_preserve_results(
    spark, skewed_corpus, monkeypatch, query
):
    expected = Counter(map(repr, query(spark, skewed_corpus).collect()))
    monkeypatch.setattr(
        joins, "size_in_bytes", lambda df: joins.BROADCAST_LIMIT_BYTES + 1
    )
    with session_settings(spark, CLUSTER_LIKE_CONFIG):
        assert Counter(map(repr, query(spark, skewed_corpus).collect())) == expected


def test_quality_rules_avoid_python_udfs_and_text_shuffles(
    spark, skewed_corpus, like_a_cluster, capsys
):
    docs = spark.read.parquet(f"{skewed_corpus}/documents.parquet")
    apply_quality_rules(docs).select("doc_id", "kept").explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        re.search(r"\btext#", columns) for columns in shuffle_inputs
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_filter_on_udf_output_evaluates_udf_once(
    spark, skewed_corpus, tokenizer, capsys
):
    docs = spark.read.parquet(f"{skewed_corpus}/documents.parquet")
    encode_texts(docs, tokenizer).filter("size(token_ids) > 5").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
