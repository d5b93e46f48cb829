"""Corpus preprocessing pipeline: filter, clean, deduplicate, mix and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes all
input rows. Every stage except the last preserves the input columns and updates ``n_chars`` when
the text changes. In all stages, null text is treated as empty, null ids and sources are treated
as ordinary values, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, when

from creditloom.functions.columns import column
from creditloom.llm.bpe import encode_and_decode, load_tokenizer
from creditloom.llm.line_dedup import remove_recurring_lines
from creditloom.llm.queries import (
    build_default_mixture,
    token_checksums,
    train_quality_model,
)
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.operators.joins import repartition_if_needed
from creditloom.sources.tables import table_path, write_table
from creditloom.sources.workspace import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``."""
    model = train_quality_model(spark, sf_dir)
    return _to_document_schema(docs, lambda df: model.score(df).filter("predicted = 1"))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines that recur across documents, without dropping any rows.

    The first document containing a template keeps it. Otherwise a group of near duplicates would
    lose its text here, before the next stage can select one document to keep.
    """
    return _to_document_schema(
        docs, lambda df: remove_recurring_lines(df, keep_first=True)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return _to_document_schema(docs, drop_near_duplicates)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source contributes its target share of words.

    A document appears once per epoch that samples words from it, up to three times. Each output
    row keeps the original id and contains only the sampled words.
    """
    return _to_document_schema(docs, lambda df: build_default_mixture(df).documents())


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and checksums of the ids and decoded text."""
    encoded = encode_and_decode(
        repartition_if_needed(docs, "doc_id"), load_tokenizer(spark)
    )
    return encoded.select("doc_id", *token_checksums(), "source", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name in ``output_dir`` (by default,
    the session's shared directory), then read back as the next stage's input.
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs


def _to_document_schema(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and project its output back to the columns of ``docs``.

    Passthrough columns are packed into a struct so the operator's output cannot overwrite them.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    packed = repartition_if_needed(docs, "doc_id").select(
        "doc_id",
        "text",
        "source",
        "n_chars",
        octet_length("text").alias("bytes_before"),
        struct(*map(column, passthrough_cols)).alias("others"),
    )
    is_unchanged = octet_length("text").eqNullSafe(col("bytes_before"))
    output_exprs = {name: col("others")[name] for name in passthrough_cols} | {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length("text")),
    }
    return operator(packed).select(
        *(output_exprs[name].alias(name) for name in docs.columns)
    )
