"""A quality classifier: a factorisation machine (Rendle, 2010) on words, structure and metadata.

Each feature has a linear weight and a latent vector, and each pair of features interacts through
the dot product of their vectors. The pairwise term is computed in linear time using the identity

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod

from creditloom.functions.columns import column
from creditloom.llm.arrays import (
    SparseRows,
    from_lists,
    run_ids,
    run_sums,
    mix64,
    to_numpy,
)
from creditloom.llm.batches import with_kernel_columns
from creditloom.llm.documents import sanitized_text
from creditloom.llm.learning import (
    MAX_LABELLED_BYTES,
    Adam,
    Parameters,
    sigmoid,
    collect_training_examples,
)
from creditloom.llm.tokens import Tokens, hash_strings, contains_pattern, split_words

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10

# RE2 patterns for word classes. The fraction of words matching each one is a structural feature.
_WORD_PATTERNS = (r"\pN", r"^[^\pL\pN]+$", r"[^\pL\pN]{2}$", r"[\pL\pN][.,]$")
_NUM_STATISTICS = len(_WORD_PATTERNS) + 10
_NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _NUM_STATISTICS

# Statistics lie in [0, 1]. Scale them up so they are regularised less than the sparse word features.
_STATISTIC_SCALE = 4.0


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters for the factorisation machine.

    ``max_rows`` and ``max_bytes`` limit the size of the labelled training set.
    """

    max_rows: int = 10_000
    max_bytes: int = MAX_LABELLED_BYTES
    rank: int = 8
    steps: int = 400
    batch_rows: int = 64
    rate: float = 0.03
    penalty: float = 1e-3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata expressions used to train it."""

    parameters: Parameters
    metadata: Sequence[Column]

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        Null text is scored as an empty string, and null metadata is a separate category.
        """
        parameters = self.parameters

        def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
            return [
                sigmoid(
                    compute_margins(parameters, quality_features(texts, metadata))[0]
                )
            ]

        scored = with_kernel_columns(
            docs, score_batch, "score double", *_input_columns(self.metadata)
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[Column] = (),
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a classifier on the binary ``label_column`` of ``labels``, joined on ``doc_id``.

    ``metadata`` expressions over ``docs`` are used as categorical features. Null labels and labels
    with no matching document are ignored. With no training examples, every score is 0.5.
    """
    binary_labels = labels.select(
        "doc_id", (column(label_column).cast("int") > 0).cast("int").alias("label")
    )
    features, targets = collect_training_examples(
        docs,
        binary_labels,
        quality_features,
        _input_columns(metadata),
        config.max_rows,
        config.max_bytes,
    )
    return QualityModel(
        fit_factorization_machine(features, targets, _NUM_FEATURES, config),
        tuple(metadata),
    )


def compute_margins(
    parameters: Parameters, features: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and the weighted sum of its features' latent vectors."""
    vectors = parameters["vectors"]
    vector_sums = features.dot(vectors)
    squared_norms = features._replace(values=features.values**2).dot(
        (vectors**2).sum(axis=0)
    )
    interactions = ((vector_sums**2).sum(axis=0) - squared_norms) / 2
    return (
        parameters["bias"] + features.dot(parameters["weights"]) + interactions,
        vector_sums,
    )


def loss_gradients(
    parameters: Parameters, features: SparseRows, targets: np.ndarray
) -> Parameters:
    """Compute the gradient of the mean logistic loss."""
    vectors = parameters["vectors"]
    num_features = vectors.shape[1]
    log_odds, vector_sums = compute_margins(parameters, features)
    errors = (sigmoid(log_odds) - targets) / len(targets)
    self_terms = features._replace(values=features.values**2).column_sums(
        errors, num_features
    )
    return {
        "bias": errors.sum(keepdims=True),
        "weights": features.column_sums(errors, num_features),
        "vectors": features.column_sums(errors * vector_sums, num_features)
        - self_terms * vectors,
    }


def fit_factorization_machine(
    features: SparseRows,
    targets: np.ndarray,
    num_features: int,
    config: QualityTrainingConfig,
) -> Parameters:
    """Minimise the L2-regularised logistic loss with Adam over random mini-batches."""
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((config.rank, num_features))
    parameters = {
        "bias": np.zeros(1),
        "weights": np.zeros(num_features),
        "vectors": vectors,
    }
    if not len(targets):
        return parameters
    vectors += rng.normal(0, 0.01, vectors.shape)
    optimiser = Adam(parameters, config.rate, config.steps)
    for _ in range(config.steps):
        batch_indices = rng.integers(len(targets), size=config.batch_rows)
        gradients = loss_gradients(
            parameters, features.take(batch_indices), targets[batch_indices]
        )
        for name in ("weights", "vectors"):
            gradients[name] += config.penalty * parameters[name]
        optimiser.step(gradients)
    return parameters


def quality_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build L2-normalised hashed word frequencies, metadata indicators and statistics per text."""
    words = split_words(texts)
    buckets = hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_BUCKETS
    word_counts = SparseRows.tally(run_ids(words.sizes), buckets[words.ids], len(texts))
    frequencies = word_counts._replace(
        values=np.sqrt(word_counts.values / words.sizes.repeat(word_counts.sizes))
    )

    categories, sizes = from_lists(metadata)
    indicators = SparseRows(
        sizes, WORD_BUCKETS + to_numpy(categories), np.ones(len(categories))
    )
    statistics = SparseRows(
        np.full(len(texts), _NUM_STATISTICS),
        np.tile(np.arange(_NUM_FEATURES - _NUM_STATISTICS, _NUM_FEATURES), len(texts)),
        _STATISTIC_SCALE * _structural_features(texts, words, word_counts).ravel(),
    )
    return frequencies.beside(indicators.beside(statistics))


def _structural_features(
    texts: pa.Array, words: Tokens, word_counts: SparseRows
) -> np.ndarray:
    """Compute word-class fractions, length and repetition statistics for each text."""
    vocabulary, ids, sizes = words
    word_lengths = to_numpy(pc.utf8_length(vocabulary))
    text_ids = run_ids(sizes)
    word_features = [
        *(contains_pattern(vocabulary, pattern) for pattern in _WORD_PATTERNS),
        to_numpy(pc.utf8_is_alpha(vocabulary)),
        to_numpy(pc.utf8_is_upper(vocabulary)) & (word_lengths > 1),
        word_lengths <= 3,
        np.minimum(word_lengths, 20) / 20,
    ]
    same_text = text_ids[1:] == text_ids[:-1]
    first = ids[:-1][same_text]
    second = ids[1:][same_text]
    bigram_text_ids = text_ids[1:][same_text]
    hashes = hash_strings(vocabulary)
    bigram_hashes = mix64(hashes)[first] + hashes[second]
    bigram_counts = SparseRows.tally(bigram_text_ids, bigram_hashes >> 32, len(sizes))
    total_words = np.maximum(sizes, 1)
    counts = [
        *(run_sums(feature[ids], sizes, float) for feature in word_features),
        sizes - word_counts.sizes,
        run_sums(word_counts.values * (word_counts.values - 1), word_counts.sizes)
        / total_words,
        run_sums(bigram_counts.values - 1, bigram_counts.sizes),
        np.bincount(bigram_text_ids[first == second], minlength=len(sizes)),
        to_numpy(pc.count_substring(texts, "\n")),
    ]
    return np.column_stack(
        [*(count / total_words for count in counts), np.log1p(sizes) / 10]
    ).clip(0, 1)


def _input_columns(metadata: Sequence[Column]) -> list[Column]:
    categories = (
        pmod(F.hash(lit(field_index), value.cast("string")), lit(METADATA_BUCKETS))
        for field_index, value in enumerate(metadata)
    )
    return [sanitized_text(), array(*categories).cast("array<int>")]
