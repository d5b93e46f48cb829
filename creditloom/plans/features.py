"""Queries for feature tables, the feature encoder and the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import features as jobs
from creditloom.models.vectors import assemble_vectors
from creditloom.operators import splitting
from creditloom.operators.encoder import FeatureEncoder, build_features
from creditloom.operators.features import prepare_cohort
from creditloom.operators.selection import is_complete, labelled_cohort, select_columns
from creditloom.operators.splitting import SPLIT, TRAIN
from creditloom.operators.validation import split_by_completeness
from creditloom.policy import LABEL, LOAN_KEY
from creditloom.sources.tables import read_loans, read_table
from creditloom.sources.workspace import resolve_output_folder


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled, imputed and one-hot encoded cohort without writing any output."""
    features, _ = build_features(read_loans(spark, data_dir))
    return features


def build_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training feature file and return its rows with the active indicators listed."""
    loans = read_loans(spark, data_dir)
    encoder = jobs.write_features(loans, resolve_output_folder(spark, output))
    return encoder.encode_listed(prepare_cohort(loans))


def _save_encoder(spark: SparkSession, data_dir: str, folder: str) -> None:
    FeatureEncoder.fit(prepare_cohort(read_loans(spark, data_dir))).save(spark, folder)


def fit_feature_encoder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the encoder, then reload it and return its medians and category levels."""
    folder = resolve_output_folder(spark, output)
    _save_encoder(spark, data_dir, folder)
    return FeatureEncoder.load(spark, folder).describe(spark)


def encode_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each application with the cohort's saved medians and category levels."""
    folder = resolve_output_folder(spark, output)
    _save_encoder(spark, data_dir, folder)
    applications = read_table(spark, data_dir, "loan_applications")
    encoded = jobs.encode_applications(applications, folder, folder)
    return encoded.withColumn("complete", is_complete(encoded))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and a fixed-order feature vector for each loan with complete features."""
    complete, _ = split_by_completeness(feature_table(spark, data_dir))
    return assemble_vectors(complete)


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the resolved loans 80/20 with exact class quotas and write the train and test sets."""
    split = splitting.stratified_split(labelled_cohort(read_loans(spark, data_dir)))
    return jobs.write_splits(split, resolve_output_folder(spark, output)).select(
        LOAN_KEY, LABEL, SPLIT
    )


def split_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's size and default rate, and the training class weights."""
    sizes = splitting.class_sizes(labelled_cohort(read_loans(spark, data_dir)))
    return splitting.describe_split(spark, splitting.holdout_quotas(sizes))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training loan with its balanced class weight."""
    split = splitting.stratified_split(labelled_cohort(read_loans(spark, data_dir)))
    weight = splitting.weight_column(splitting.balanced_weights(split.quotas[TRAIN]))
    return split.part(TRAIN).select(LOAN_KEY, LABEL, weight.alias("weight"))


def train_only_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build features using medians and category levels fitted on the training set only."""
    encoded = jobs.build_split_features(
        read_loans(spark, data_dir), resolve_output_folder(spark, output)
    )
    return select_columns(encoded, dict.fromkeys([LOAN_KEY, SPLIT, *encoded.columns]))
