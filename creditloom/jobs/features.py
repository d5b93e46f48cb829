"""Jobs that build and write feature tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creditloom.concurrency import run_concurrently
from creditloom.functions.columns import text_columns
from creditloom.operators.encoder import FeatureEncoder
from creditloom.operators.features import prepare, prepare_cohort
from creditloom.operators.indicators import to_wide_layout
from creditloom.operators.joins import repartition_if_needed
from creditloom.operators.selection import distinct_applications
from creditloom.operators.splitting import SPLIT, TEST, TRAIN, Holdout, stratified_split
from creditloom.policy import APPLICATION_TIMES, LOAN_KEY
from creditloom.sources.feature_file import read_feature_file, write_feature_file
from creditloom.sources.tables import write_table

log = logging.getLogger(__name__)


def drop_text_columns(features: DataFrame) -> DataFrame:
    """Drop string columns passed through from the loan book, since models cannot use them."""
    if text_cols := text_columns(features):
        log.warning(
            "Text columns are left out of the trainer's input: %s", ", ".join(text_cols)
        )
    return features.drop(*text_cols)


def write_features(loans: DataFrame, output_dir: str) -> FeatureEncoder:
    """Write the feature file and fitted encoder for resolved loans, and return the encoder."""
    cohort = prepare_cohort(loans)
    encoder = FeatureEncoder.fit(cohort)
    encoded = repartition_if_needed(
        drop_text_columns(encoder.encode_coded(cohort)), LOAN_KEY
    )
    writes = (
        partial(write_feature_file, to_wide_layout(encoded), output_dir),
        partial(encoder.save, loans.sparkSession, output_dir),
    )
    run_concurrently(loans.sparkSession, writes)
    return encoder


def build_feature_file(loans: DataFrame, output_dir: str) -> DataFrame:
    """Run :func:`write_features` and read the feature file back as a DataFrame."""
    write_features(loans, output_dir)
    return read_feature_file(loans.sparkSession, output_dir)


def write_splits(holdout: Holdout, output_dir: str) -> DataFrame:
    """Write the ``train`` and ``test`` tables and return their union with a ``split`` column."""

    def write_split(split: str) -> DataFrame:
        return write_table(holdout.part(split), output_dir, split).withColumn(
            SPLIT, lit(split)
        )

    writes = (partial(write_split, split) for split in (TRAIN, TEST))
    train, test = run_concurrently(holdout.rows.sparkSession, writes)
    return train.union(test)


def build_split_features(loans: DataFrame, output_dir: str) -> DataFrame:
    """Split the loans, then encode both splits with medians and categories fitted on train only.

    Writes ``train``, ``test`` and the encoder, and returns the rows with indicators in list form.
    No information from a test loan leaks into any other row.
    """
    holdout = stratified_split(prepare_cohort(loans))
    encoder = FeatureEncoder.fit(holdout.part(TRAIN))
    encoder.save(loans.sparkSession, output_dir)
    write_splits(Holdout(encoder.encode(holdout.rows), holdout.quotas), output_dir)
    return encoder.encode_listed(holdout.rows)


def encode_applications(
    applications: DataFrame, encoder_dir: str, output_dir: str
) -> DataFrame:
    """Write ``encoded_applications``: each application once, in the columns used for training.

    Returns the same rows with their indicators listed.
    """
    encoder = FeatureEncoder.load(applications.sparkSession, encoder_dir)
    prepared = prepare(applications.drop(*APPLICATION_TIMES))
    # Deduplication is cheapest here, while the encoded rows are narrow and fixed-width.
    encoded = distinct_applications(encoder.encode_coded(prepared))
    write_table(to_wide_layout(encoded), output_dir, "encoded_applications")
    return distinct_applications(encoder.encode_listed(prepared))
