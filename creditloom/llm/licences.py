"""Licence scanning with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph a licence
family or ``unknown``. It is trained on augmented copies of known notices, with corpus paragraphs
as examples of the unknown class. The temperature and the unknown-class bias are calibrated on
held-out examples. Each prediction is then verified by word-level alignment of the paragraph with
the predicted family's notices.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, get, lit

from creditloom.llm.arrays import (
    SparseRows,
    from_lists,
    offsets,
    run_ids,
    to_lists,
    to_numpy,
    to_structs,
)
from creditloom.llm.batches import with_kernel_columns
from creditloom.llm.documents import sanitized_text
from creditloom.llm.learning import Adam, sample_texts
from creditloom.llm.licence_notices import HARD_NEGATIVES, NOTICES
from creditloom.llm.tokens import split_terms

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.7

_OTHER_TERM = -1
_CALIBRATION_FOLDS = 4
_FINDINGS_SCHEMA = (
    "findings array<struct<paragraph int, start long, end long, family string, "
    "probability double, similarity double, confirmed boolean>>"
)


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Training settings for the licence classifier.

    Each notice generates ``variants`` examples. The unknown class uses up to ``max_paragraphs``
    paragraphs from a sample limited by ``max_documents`` and ``max_bytes``.
    """

    max_documents: int = 300
    max_bytes: int = 16 * 2**20
    max_paragraphs: int = 2000
    variants: int = 40
    steps: int = 150
    rate: float = 0.3
    penalty: float = 1e-5
    seed: int = 42


class Ngrams(NamedTuple):
    """N-gram vocabulary of the notices: unigrams in ``terms``, sorted bigram codes in ``pairs``."""

    terms: pa.Array
    pairs: np.ndarray

    def read(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode paragraphs as term ids and lengths, normalising "licence" to "license"."""
        vocabulary, ids, sizes = split_terms(paragraphs)
        vocabulary = pc.replace_substring(vocabulary, "licenc", "licens")
        return (
            to_numpy(pc.index_in(vocabulary, self.terms).fill_null(_OTHER_TERM))[ids],
            sizes,
        )

    def adjacent(
        self, numbers: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and code of each bigram of in-vocabulary terms."""
        row_ids = run_ids(sizes)
        in_vocab = numbers != _OTHER_TERM
        starts = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (row_ids[:-1] == row_ids[1:])
        )
        return (
            row_ids[starts],
            numbers[starts].astype(np.int64) * len(self.terms) + numbers[starts + 1],
        )

    def features(self, numbers: np.ndarray, sizes: np.ndarray) -> SparseRows:
        """Build binary unigram and bigram features per paragraph, without length normalisation."""
        in_vocab = numbers != _OTHER_TERM
        bigram_rows, codes = self.adjacent(numbers, sizes)
        is_known_bigram = np.isin(codes, self.pairs)
        row_ids = np.concatenate(
            [run_ids(sizes)[in_vocab], bigram_rows[is_known_bigram]]
        )
        bigrams = len(self.terms) + np.searchsorted(self.pairs, codes[is_known_bigram])
        counts = SparseRows.tally(
            row_ids, np.concatenate([numbers[in_vocab], bigrams]), len(sizes)
        )
        return counts._replace(values=np.ones(len(counts.values)))


class Template(NamedTuple):
    """A notice's term ids and weights. Weights sum to 1 and favour family-specific terms."""

    terms: np.ndarray
    weights: np.ndarray

    def similarity(self, paragraph: np.ndarray) -> float:
        """Return 1 minus the weighted word edit distance to the closest span of ``paragraph``.

        A missing or substituted term costs its weight; an extra word costs half the mean weight.
        """
        insertion_costs = np.arange(len(paragraph) + 1) / (2 * len(self.terms))
        costs = np.zeros_like(insertion_costs)
        for term, weight in zip(self.terms, self.weights):
            substitution_costs = costs[:-1] + weight * (paragraph != term)
            costs = np.minimum(costs + weight, np.append(np.inf, substitution_costs))
            costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
        return round(1 - costs.min(), 9)


class LicenceClassifier(NamedTuple):
    """Calibrated weights and notice templates for each family, with ``unknown`` at index 0."""

    families: list[str]
    ngrams: Ngrams
    weights: np.ndarray
    biases: np.ndarray
    templates: list[list[Template]]

    def probabilities(self, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (families, paragraphs)."""
        return _softmax(
            self.ngrams.features(numbers, sizes).dot(self.weights) + self.biases
        )


def scan_licences(
    docs: DataFrame,
    classifier: LicenceClassifier,
    separator: str = "\n",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Classify each paragraph and add ``findings``, ``families`` and ``licence`` columns.

    Each paragraph classified as a licence family produces a finding with its index and its
    ``start`` and ``end`` offsets in code points, all zero-based. A finding is ``confirmed`` if its
    ``similarity`` to one of that family's notices is at least ``min_similarity``.

    ``families`` lists the confirmed families in order of appearance. ``licence`` is the first of
    them, or ``unknown`` if there are none, including for null and empty texts. For hard-wrapped
    text, pass a blank line as ``separator``.
    """
    kernel = partial(_scan_batch, classifier, separator, min_similarity)
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return (
        with_kernel_columns(docs, kernel, _FINDINGS_SCHEMA, sanitized_text())
        .withColumn("families", array_distinct(confirmed["family"]))
        .withColumn("licence", coalesce(get("families", 0), lit(UNKNOWN)))
    )


def fit_licence_classifier(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    separator: str = "\n",
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceClassifier:
    """Train a classifier on ``notices``, using paragraphs sampled from ``docs`` as negatives."""
    sample = sample_texts(docs, docs.count(), config.max_documents, config.max_bytes)
    paragraphs = (part for text in sample.to_pylist() for part in text.split(separator))
    unique_paragraphs = list(dict.fromkeys(paragraphs))
    return fit_on_paragraphs(
        unique_paragraphs[: config.max_paragraphs], notices, config
    )


def fit_on_paragraphs(
    paragraphs: Sequence[str],
    notices: Mapping[str, Sequence[str]] = NOTICES,
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceClassifier:
    """Train with unlabelled paragraphs as negatives, excluding any that match a notice."""
    reference_texts = pa.array(
        [text for texts in (*notices.values(), HARD_NEGATIVES) for text in texts]
    )
    unigrams = Ngrams(split_terms(reference_texts).vocabulary, np.empty(0, np.int64))
    ngrams = unigrams._replace(
        pairs=np.unique(unigrams.adjacent(*unigrams.read(reference_texts))[1])
    )
    templates = _build_weighted_templates(
        [
            _to_term_sequences(ngrams, texts)
            for texts in (HARD_NEGATIVES, *notices.values())
        ]
    )

    notice_templates = [template for family in templates[1:] for template in family]
    negatives = [
        seq
        for seq in _to_term_sequences(ngrams, paragraphs)
        if not _contains_notice(seq, notice_templates)
    ]
    sequences, labels = zip(*_generate_examples(negatives, templates, config))
    features = ngrams.features(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    targets = np.arange(len(templates))[:, None] == labels

    fold = np.arange(len(labels)) % _CALIBRATION_FOLDS
    train_idx = np.flatnonzero(fold)
    holdout_idx = np.flatnonzero(fold == 0)
    num_features = len(ngrams.terms) + len(ngrams.pairs)
    weights, biases = _fit_softmax(
        features.take(train_idx), targets[:, train_idx], num_features, config
    )
    scale, shifts = _calibrate(
        features.take(holdout_idx).dot(weights) + biases, targets[:, holdout_idx]
    )
    families = [UNKNOWN, *notices]
    return LicenceClassifier(
        families, ngrams, scale * weights, scale * biases + shifts, templates
    )


def _scan_batch(
    classifier: LicenceClassifier,
    separator: str,
    min_similarity: float,
    texts: pa.Array,
) -> list[pa.Array]:
    paragraphs, paragraphs_per_text = from_lists(pc.split_pattern(texts, separator))
    term_ids, sizes = classifier.ngrams.read(paragraphs)
    probabilities = classifier.probabilities(term_ids, sizes)
    candidates = np.flatnonzero(predictions := probabilities.argmax(axis=0))

    term_offsets = offsets(sizes)
    similarities = np.zeros(len(candidates))
    for i, paragraph in enumerate(candidates):
        terms = term_ids[term_offsets[paragraph] : term_offsets[paragraph + 1]]
        similarities[i] = max(
            t.similarity(terms) for t in classifier.templates[predictions[paragraph]]
        )

    text_idx = run_ids(paragraphs_per_text)[candidates]
    first_paragraph = offsets(paragraphs_per_text)[text_idx]
    starts = offsets(to_numpy(pc.utf8_length(paragraphs)) + len(separator))
    findings = to_structs(
        paragraph=candidates - first_paragraph,
        start=starts[candidates] - starts[first_paragraph],
        end=starts[candidates + 1] - starts[first_paragraph] - len(separator),
        family=pa.array(classifier.families).take(predictions[candidates]),
        probability=probabilities[predictions[candidates], candidates],
        similarity=similarities,
        confirmed=similarities >= min_similarity,
    )
    return [to_lists(findings, np.bincount(text_idx, minlength=len(texts)))]


def _to_term_sequences(ngrams: Ngrams, texts: Sequence[str]) -> list[np.ndarray]:
    term_ids, sizes = ngrams.read(pa.array(texts, pa.string()))
    return np.split(term_ids, offsets(sizes)[1:])[:-1]


def _build_weighted_templates(families: list[list[np.ndarray]]) -> list[list[Template]]:
    """Build templates, weighting each term by the inverse of the number of families using it."""
    family_terms = np.concatenate(
        [np.unique(np.concatenate(sequences)) for sequences in families]
    )
    inverse_freq = 1 / np.bincount(family_terms).clip(1)
    return [
        [
            Template(seq, inverse_freq[seq] / inverse_freq[seq].sum())
            for seq in sequences
        ]
        for sequences in families
    ]


def _contains_notice(paragraph: np.ndarray, templates: list[Template]) -> bool:
    paragraph_terms = set(paragraph.tolist())
    return any(
        len(paragraph_terms.intersection(template.terms.tolist()))
        > len(template.terms) / 3
        and template.similarity(paragraph) >= MIN_SIMILARITY
        for template in templates
    )


def _generate_examples(
    negatives: list[np.ndarray],
    families: list[list[Template]],
    config: LicenceTrainingConfig,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (term sequence, class label) training examples.

    Notices are augmented by randomly masking low-weight terms and sometimes adding negative
    paragraphs as surrounding context.
    """
    rng = np.random.default_rng(config.seed)
    empty = np.empty(0, np.int32)
    contexts = [*negatives, *[empty] * (2 * len(negatives) + 1)]
    yield from ((seq, 0) for seq in [*negatives, *[empty] * config.variants])
    for family, templates in enumerate(families):
        for terms, weights in (t for t in templates for _ in range(config.variants)):
            is_masked = (rng.random(len(terms)) < 0.25) & (weights < weights.mean())
            prefix, suffix = (contexts[i] for i in rng.integers(len(contexts), size=2))
            yield np.concatenate(
                [prefix, np.where(is_masked, _OTHER_TERM, terms), suffix]
            ), family


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _fit_softmax(
    features: SparseRows,
    targets: np.ndarray,
    num_features: int,
    config: LicenceTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((len(targets), num_features))
    biases = np.zeros((len(targets), 1))
    optimiser = Adam({"weights": weights, "biases": biases}, config.rate, config.steps)
    for _ in range(config.steps):
        errors = (_softmax(features.dot(weights) + biases) - targets) / targets.shape[1]
        d_weights = (
            features.column_sums(errors, num_features) + config.penalty * weights
        )
        optimiser.step(
            {"weights": d_weights, "biases": errors.sum(axis=1, keepdims=True)}
        )
    return weights, biases


def _calibrate(
    logits: np.ndarray, targets: np.ndarray, steps: int = 200
) -> tuple[float, np.ndarray]:
    """Fit the logit scale (inverse temperature) and unknown-class shift on held-out examples."""
    is_unknown = (np.arange(len(targets)) == 0)[:, None]
    scale, shift = np.ones(1), np.zeros(1)
    optimiser = Adam({"scale": scale, "shift": shift}, 0.05, steps)
    for _ in range(steps):
        errors = _softmax(scale * logits + shift * is_unknown) - targets
        optimiser.step({"scale": (errors * logits).sum(), "shift": errors[0].sum()})
    return scale[0], shift * is_unknown
