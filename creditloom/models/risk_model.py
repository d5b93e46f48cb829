"""Training, scoring and persistence for a classifier bundled with its feature preprocessing."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import get_args

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, struct, when

from creditloom.concurrency import run_concurrently
from creditloom.functions.columns import require_columns, codegen_barrier
from creditloom.models.estimators import VECTOR_COL, WEIGHT_COL
from creditloom.models.forest import ForestModel
from creditloom.models.growing import (
    is_supported_forest,
    can_train_together,
    train_forests,
)
from creditloom.models.vectors import (
    DENSE_FEATURES,
    feature_array,
    input_array,
    input_names,
    model_features,
    with_vector,
)
from creditloom.operators.encoder import FeatureEncoder
from creditloom.operators.features import prepare
from creditloom.operators.indicators import Feature, to_coded_layout
from creditloom.operators.splitting import (
    ClassCounts,
    balanced_weights,
    class_sizes,
    weight_column,
)
from creditloom.policy import DECISION_THRESHOLD, LABEL, LOAN_KEY
from creditloom.sources.files import (
    join_path,
    exists,
    claim_output_path,
    read_json,
    write_json,
)
from creditloom.sources.workspace import materialize

PROBABILITY = "probability"
SCORE_COLUMNS = ("scorable", PROBABILITY, "predicted")

CLASSIFIER_FOLDER = "classifier"

Classifier = ForestModel | GBTClassificationModel | LogisticRegressionModel

_CLASSIFIERS = {model_cls.__name__: model_cls for model_cls in get_args(Classifier)}
_METADATA_FILE = "model.json"
_CLASS_PROBABILITIES_COL = "_chances"

# Above this row count, forests use the histogram trainer, as MLlib would cache 2 kB per row.
MLLIB_FOREST_ROWS = 100_000

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier, its features in vector order and, optionally, their encoder."""

    classifier: Classifier
    features: list[Feature]
    encoder: FeatureEncoder | None = None

    def score_features(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``scorable``, ``probability`` and ``predicted`` to encoded batch or streaming rows.

        Rows with a missing feature are kept, with ``scorable`` false and a null probability.
        """
        coded_df = to_coded_layout(encoded_df, self.features)
        require_columns(coded_df, input_names(self.features), "The model")
        # A higher-order function also keeps this wide projection out of whole-stage code
        # generation, where it runs at a third of the speed.
        scorable = ~F.exists(input_array(self.features), isnan)
        if (
            getattr(self.classifier, "nodes", None)
            and len(self.features) <= DENSE_FEATURES
        ):
            df = coded_df.withColumn("scorable", scorable)
            feature_values = feature_array(self.features)
            probability = self.classifier.probability_of(
                coded_df.sparkSession, feature_values
            )
        else:
            vectors_df = with_vector(coded_df, self.features, VECTOR_COL).withColumn(
                "scorable", scorable
            )
            df = self.classifier.transform(vectors_df)
            probability = vector_to_array(col(_CLASS_PROBABILITIES_COL))[1]
        return (
            df.withColumn(PROBABILITY, when(col("scorable"), probability))
            .withColumn(
                "predicted", (col(PROBABILITY) > DECISION_THRESHOLD).cast("bigint")
            )
            .drop(VECTOR_COL, _CLASS_PROBABILITIES_COL)
        )

    def encode(self, raw_df: DataFrame) -> DataFrame:
        """Encode raw loans or applications with the encoder used for training."""
        if self.encoder is None:
            raise ValueError(
                "This model was trained without its encoder; give it encoded rows"
            )
        return self.encoder.encode_coded(prepare(raw_df))

    def score(self, raw_df: DataFrame, keep: list[str]) -> DataFrame:
        """Score raw loans or applications, passing the ``keep`` columns through unchanged."""
        scored_df = self.score_features(
            self.encode(raw_df.withColumn("_kept", struct(*keep)))
        )
        return scored_df.select("_kept.*", *SCORE_COLUMNS)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its metadata to a folder, overwriting any existing model.

        The metadata file is cleared first and written last, so an interrupted save cannot
        leave a new classifier to be loaded with a stale encoder.
        """
        classifier_path = claim_output_path(spark, folder, CLASSIFIER_FOLDER)
        write_json(spark, join_path(folder, _METADATA_FILE), {})
        self.classifier.write().overwrite().save(classifier_path)
        if self.encoder:
            self.encoder.save(spark, folder)
        metadata = {
            "classifier": type(self.classifier).__name__,
            "features": [asdict(feature) for feature in self.features],
            "has_encoder": self.encoder is not None,
        }
        write_json(spark, join_path(folder, _METADATA_FILE), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """Load the model saved in a folder."""
        metadata_path = join_path(folder, _METADATA_FILE)
        metadata = exists(spark, metadata_path) and read_json(spark, metadata_path)
        if not metadata:
            raise FileNotFoundError(f"{folder} holds no completely saved model")
        return cls(
            _CLASSIFIERS[metadata["classifier"]].load(
                join_path(folder, CLASSIFIER_FOLDER)
            ),
            [Feature(**feature) for feature in metadata["features"]],
            FeatureEncoder.load(spark, folder) if metadata["has_encoder"] else None,
        )


def training_instances(
    rows: DataFrame, sizes: ClassCounts, balanced: bool = True
) -> DataFrame:
    """Convert complete feature rows to labels, vectors and weights, given the class ``sizes``.

    MLlib's bootstrap samples depend on partition and row position. Rows are first partitioned and
    sorted using only their keys and the row count, so the model is reproducible for any input
    layout or cluster size. Materializing them to shared storage truncates the lineage for the many
    training passes, and lets a lost executor's sample be reproduced with a single read.
    """
    weights = balanced_weights(sizes)
    features = model_features(rows)
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(sum(sizes.values()) / _ROWS_PER_PARTITION)
    )
    sorted_df = (
        to_coded_layout(rows, features)
        .repartition(num_partitions, LOAN_KEY)
        .sortWithinPartitions(LOAN_KEY)
    )
    weight = weight_column(weights) if balanced else lit(1.0)
    vectors_df = with_vector(sorted_df, features, VECTOR_COL)
    return materialize(vectors_df.select(LABEL, VECTOR_COL, weight.alias(WEIGHT_COL)))


def _drop_summary(classifier: Classifier, spark: SparkSession) -> None:
    """Detach MLlib's training summary, which would be sent to every scoring task.

    It references the session, and a session that has observed a metric cannot be serialized.
    """
    if getattr(classifier, "hasSummary", False):
        classifier._java_obj.setSummary(spark._jvm.scala.Option.empty())


def fit_model(
    estimator: Estimator,
    rows: DataFrame,
    encoder: FeatureEncoder | None = None,
    sizes: ClassCounts | None = None,
    balanced: bool = True,
) -> RiskModel:
    """Fit an estimator on complete feature rows. Pass ``sizes`` to avoid recounting the classes."""
    return fit_models([estimator], rows, encoder, sizes, balanced)[0]


def fit_models(
    estimators: Sequence[Estimator],
    rows: DataFrame,
    encoder: FeatureEncoder | None = None,
    sizes: ClassCounts | None = None,
    balanced: bool = True,
) -> list[RiskModel]:
    """Fit each estimator as in :func:`fit_model`. Compatible forests share passes on large data."""
    spark, sizes, features = (
        rows.sparkSession,
        sizes or class_sizes(rows),
        model_features(rows),
    )
    num_rows = sum(sizes.values())

    def fit_single(estimator: Estimator) -> Classifier:
        if should_use_histograms(estimator):
            return fit_with_histograms([estimator])[0]
        classifier = estimator.fit(training_instances(rows, sizes, balanced))
        _drop_summary(classifier, spark)
        return classifier

    def should_use_histograms(estimator: Estimator) -> bool:
        return num_rows > MLLIB_FOREST_ROWS and is_supported_forest(
            estimator, len(features)
        )

    def fit_with_histograms(forests: Sequence[Estimator]) -> list[ForestModel]:
        weights = balanced_weights(sizes) if balanced else dict.fromkeys(sizes, 1.0)
        feature_values = feature_array(features).alias("numbers")
        train_df = to_coded_layout(rows, features).select(
            codegen_barrier(LOAN_KEY), LABEL, feature_values
        )
        return train_forests(forests, train_df, num_rows, len(features), weights)

    if all(map(should_use_histograms, estimators)) and can_train_together(estimators):
        classifiers = fit_with_histograms(estimators)
    elif len(estimators) == 1:
        classifiers = [fit_single(*estimators)]
    else:
        classifiers = run_concurrently(
            spark, (partial(fit_single, estimator) for estimator in estimators)
        )
    for classifier in classifiers:
        classifier.setProbabilityCol(_CLASS_PROBABILITIES_COL).setRawPredictionCol(
            ""
        ).setPredictionCol("")
    return [RiskModel(classifier, features, encoder) for classifier in classifiers]
