"""Entry points that run each corpus operator with production settings, given (spark, data_dir).

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for the
supervised operators, ``labels.parquet`` (doc_id, quality, toxic).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
)

from creditloom.llm.bpe import encode_and_decode, load_tokenizer
from creditloom.llm.documents import is_held_out, sanitized_text
from creditloom.llm.language_model import fit_language_model
from creditloom.llm.licences import fit_licence_classifier, scan_licences
from creditloom.llm.line_dedup import remove_recurring_lines
from creditloom.llm.mixing import Mixture, mix_sources
from creditloom.llm.quality_model import QualityModel, fit_quality_model
from creditloom.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from creditloom.llm.search import build_index
from creditloom.llm.simhash import find_near_duplicate_groups
from creditloom.llm.toxicity import fit_severity_model
from creditloom.operators.joins import repartition_if_needed
from creditloom.sources.tables import table_path

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUERY_SAMPLE_INTERVAL = 20
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out fold."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_held_out(CLASSIFIER_FOLDS)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, using the log2 bucket of the recorded length as metadata."""
    length = coalesce("n_chars", F.length(sanitized_text()))
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    return fit_quality_model(docs, labels, metadata=[floor(log2(length))])


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture, weighting sources 1, 2, 3, 1... in name order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    names = [row.source for row in sources.orderBy(asc_nulls_last("source")).collect()]
    return mix_sources(docs, dict(zip(names, cycle(SOURCE_WEIGHTS))))


def token_checksums() -> list[Column]:
    """Return columns for the token count and checksums of the token ids and decoded bytes."""
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits for the full text of every 20th id, including self-matches."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return build_index(docs).search(
        queries.select(col("doc_id").alias("query_id"), "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    return build_default_mixture(read_documents(spark, data_dir)).usage()


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and toxicity flag."""
    docs = read_documents(spark, data_dir)
    scored = fit_severity_model(docs, read_training_labels(spark, data_dir)).score(docs)
    held_out = is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "severity", "grade", held_out
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence and the paragraphs containing licence statements."""
    docs = read_documents(spark, data_dir)
    scanned = scan_licences(docs, fit_licence_classifier(docs))
    return scanned.select("doc_id", "licence", "families", "findings")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with BPE, and return token counts and checksums."""
    round_tripped = encode_and_decode(
        read_documents(spark, data_dir), load_tokenizer(spark)
    )
    return round_tripped.select("doc_id", *token_checksums())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality rule results, using ``source`` as the host."""
    flagged = apply_quality_rules(read_documents(spark, data_dir))
    return flagged.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    scored = train_quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    held_out = is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring template lines from each text and report which lines were removed."""
    cleaned = remove_recurring_lines(read_documents(spark, data_dir))
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select("doc_id", "text", n_removed, "removed_lines")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under language models trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs.filter(~held_out), load_tokenizer(spark))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.counts.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
