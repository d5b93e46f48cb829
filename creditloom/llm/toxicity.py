"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text gets one score, w . x, over sparse hashed term features. Ordered thresholds divide the
score into grades that share the same weights:  P(grade > g) = sigmoid(w . x - threshold[g]).
Weights are non-negative and features are not length-normalized, so adding benign text cannot
dilute the score of an abusive passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.functions.columns import column
from creditloom.llm.arrays import SparseRows, run_ids, run_sums, mix64, to_lists
from creditloom.llm.batches import with_kernel_columns
from creditloom.llm.documents import sanitized_text
from creditloom.llm.learning import (
    MAX_LABELLED_BYTES,
    Adam,
    Parameters,
    sigmoid,
    collect_training_examples,
)
from creditloom.llm.tokens import hash_strings, split_terms

GRADES = ("none", "mild", "strong", "severe")
FEATURE_BUCKETS = 2**24
STEM_CHARS = 5


@dataclass(frozen=True)
class SeverityTrainingConfig:
    """Training settings. The labelled sample is capped at ``max_rows`` and ``max_bytes``.

    A feature is a candidate if it is overrepresented in toxic documents with a log-likelihood ratio
    of at least ``min_evidence``. ``penalty`` is the L1 penalty per weight, relative to the summed
    loss. Each step drops a ``dropout`` fraction of the features, so that abusive words which
    usually co-occur each learn a weight that is sufficient on its own.
    """

    max_rows: int = 8_000
    max_bytes: int = MAX_LABELLED_BYTES
    min_evidence: float = 3.5
    penalty: float = 1.5
    dropout: float = 0.5
    steps: int = 400
    rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: the sorted active hash buckets, their weights, and ascending thresholds."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``severity`` (the expected grade) and ``grade_probabilities`` (indexed from grade 0).

        Also adds the median ``grade``, ``toxic_probability`` (P(grade > 0)) and ``toxic``
        (``toxic_probability >= 0.5``). Null or empty texts get the minimum possible score.
        """
        buckets = self.buckets
        weights = self.weights
        thresholds = self.thresholds

        def score_batch(texts: pa.Array) -> list[np.ndarray | pa.Array]:
            scores = _sublinear_tf(_select_buckets(term_counts(texts), buckets)).dot(
                weights
            )
            tail_probs = sigmoid(scores[:, None] - thresholds)
            grade_probs = -np.diff(tail_probs, prepend=1, append=0)
            prob_lists = to_lists(
                grade_probs.ravel(), np.full(len(texts), grade_probs.shape[1])
            )
            exceeds = tail_probs >= 0.5
            return [
                tail_probs.sum(axis=1),
                prob_lists,
                exceeds.sum(axis=1),
                tail_probs[:, 0],
                exceeds[:, 0],
            ]

        schema = (
            "severity double, grade_probabilities array<double>, grade int, "
            "toxic_probability double, toxic boolean"
        )
        return with_kernel_columns(docs, score_batch, schema, sanitized_text())


def fit_severity_model(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    graded: bool = False,
    n_grades: int = len(GRADES),
    config: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a severity model on ``label_col`` of ``labels_df``, joined to documents on ``doc_id``.

    If ``graded`` is true, labels are grades from 0 to ``n_grades - 1``. Otherwise they are binary,
    and :func:`grade_by_evidence` converts them to grades. Null labels and labels with no matching
    document are ignored. With no toxic examples, the model classifies every text as non-toxic.
    """
    if n_grades < 2:
        raise ValueError("An ordinal scale needs at least two grades")
    targets_df = labels_df.select(
        "doc_id", column(label_col).cast("int").alias("label")
    )
    counts, labels = collect_training_examples(
        docs,
        targets_df,
        term_counts,
        [sanitized_text()],
        config.max_rows,
        config.max_bytes,
    )
    return fit_severity(counts, labels.clip(0, n_grades - 1), graded, n_grades, config)


def term_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed terms and hashed stems (fixed-length term prefixes) in each text."""
    vocabulary, ids, sizes = split_terms(texts)
    term_buckets = hash_strings(vocabulary) % FEATURE_BUCKETS
    stem_hashes = mix64(
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, STEM_CHARS))
    )
    row_ids = run_ids(sizes)
    has_stem = (pc.utf8_length(vocabulary).to_numpy() >= STEM_CHARS)[ids]
    buckets = np.concatenate(
        [term_buckets[ids], (stem_hashes % FEATURE_BUCKETS)[ids[has_stem]]]
    )
    return SparseRows.tally(
        np.concatenate([row_ids, row_ids[has_stem]]), buckets, len(sizes)
    )


def fit_severity(
    counts: SparseRows,
    labels: np.ndarray,
    graded: bool,
    n_grades: int,
    config: SeverityTrainingConfig,
) -> SeverityModel:
    """Fit the regression to the term counts and labels of a bounded sample."""
    buckets, log_ratios = _select_candidate_features(
        counts, labels > 0, config.min_evidence
    )
    counts = _select_buckets(counts, buckets)
    penalties = config.penalty / log_ratios
    if not graded:
        weights, _ = _fit_ordinal(
            _sublinear_tf(counts), np.minimum(labels, 1), 2, penalties, config
        )
        labels = grade_by_evidence(labels > 0, counts.dot(weights), n_grades)
    weights, thresholds = _fit_ordinal(
        _sublinear_tf(counts), labels, n_grades, penalties, config
    )
    return SeverityModel(buckets[weights > 0], weights[weights > 0], thresholds)


def grade_by_evidence(
    is_toxic: np.ndarray, evidence: np.ndarray, n_grades: int
) -> np.ndarray:
    """Convert binary labels to grades by binning toxic documents into ``evidence`` quantiles."""
    if not is_toxic.any():
        return np.zeros(len(is_toxic), np.int64)
    bin_edges = np.quantile(
        evidence[is_toxic], np.arange(1, n_grades - 1) / (n_grades - 1)
    )
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, evidence), 0)


def ordered_thresholds(cuts: np.ndarray) -> np.ndarray:
    """Map unconstrained ``cuts`` (the first threshold, then log gaps) to ascending thresholds."""
    return np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def loss_gradients(
    parameters: Parameters, features: SparseRows, grades: np.ndarray
) -> Parameters:
    """Compute the gradient of the summed negative log-likelihood of the grades."""
    cuts = parameters["cuts"]
    weights = parameters["weights"]
    edges = np.concatenate([[-np.inf], ordered_thresholds(cuts), [np.inf]])
    scores = features.dot(weights)
    lower = edges[grades]
    upper = edges[grades + 1]

    # P(grade) = sigmoid(score - lower) sigmoid(upper - score) (1 - exp(lower - upper))
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    d_edges = np.zeros(len(edges))
    np.add.at(d_edges, grades, prob_below + gap_term)
    np.add.at(d_edges, grades + 1, -prob_above - gap_term)
    d_cuts = np.cumsum(d_edges[-2:0:-1])[::-1] * np.concatenate([[1], np.exp(cuts[1:])])
    return {
        "cuts": d_cuts,
        "weights": features.column_sums(prob_above - prob_below, len(weights)),
    }


def _fit_ordinal(
    features: SparseRows,
    labels: np.ndarray,
    n_grades: int,
    penalties: np.ndarray,
    config: SeverityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros(len(penalties))
    cuts = np.ones(n_grades - 1)
    optimiser = Adam({"weights": weights, "cuts": cuts}, config.rate, config.steps)
    rng = np.random.default_rng(config.seed)
    for _ in range(config.steps):
        masked = features.values * (rng.random(len(features.values)) >= config.dropout)
        gradients = loss_gradients(
            optimiser.parameters, features._replace(values=masked), labels
        )
        gradients["weights"] += penalties
        optimiser.step(gradients)
        np.maximum(weights, 0, out=weights)

    # Scores are higher without dropout, so refit the threshold gaps on the full features.
    optimiser = Adam({"gaps": cuts[1:]}, config.rate, config.steps)
    for _ in range(config.steps):
        gradients = loss_gradients({"weights": weights, "cuts": cuts}, features, labels)
        optimiser.step({"gaps": gradients["cuts"][1:]})
    return weights, ordered_thresholds(cuts)


def _select_candidate_features(
    counts: SparseRows, is_toxic: np.ndarray, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets overrepresented in toxic documents and their log frequency ratios."""
    toxic_mask = np.repeat(is_toxic, counts.sizes)
    prior = (toxic_mask.sum() + 1) / (len(toxic_mask) + 2)
    buckets, n_toxic = np.unique(counts.columns[toxic_mask], return_counts=True)
    doc_freq = np.bincount(
        _select_buckets(counts, buckets).columns, minlength=len(buckets)
    )
    n_benign = doc_freq - n_toxic
    evidence = n_toxic * np.log(n_toxic / (doc_freq * prior))
    evidence += n_benign * np.log(np.maximum(n_benign, 1) / (doc_freq * (1 - prior)))
    log_ratios = np.log((n_toxic + prior) / prior) - np.log(
        (n_benign + 1 - prior) / (1 - prior)
    )
    is_candidate = (evidence >= min_evidence) & (log_ratios >= 1)
    return buckets[is_candidate], log_ratios[is_candidate]


def _select_buckets(rows: SparseRows, buckets: np.ndarray) -> SparseRows:
    """Select the columns in the sorted ``buckets`` array and reindex them by position in it."""
    is_selected = np.zeros(FEATURE_BUCKETS, bool)
    is_selected[buckets] = True
    mask = is_selected[rows.columns]
    columns = np.searchsorted(buckets, rows.columns[mask])
    return SparseRows(run_sums(mask, rows.sizes, np.int32), columns, rows.values[mask])


def _sublinear_tf(counts: SparseRows) -> SparseRows:
    return counts._replace(values=1 + np.log(counts.values))
