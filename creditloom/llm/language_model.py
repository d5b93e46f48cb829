"""Score texts with a causal self-attention language model over subword ids.

A softmax over 50,000 subwords would dominate the runtime, so the output is factored by class
(Goodman, 2001): P(subword | context) = P(class | context) P(subword | class). The network
predicts the first factor. The second comes from exact counts over the whole training corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    SparseRows,
    chunk_slices,
    from_lists,
    offsets,
    run_sums,
    to_lists,
    to_numpy,
)
from creditloom.llm.attention import (
    Architecture,
    Windows,
    build_windows,
    init_parameters,
    log_probabilities,
    train,
)
from creditloom.llm.batches import CHUNK_BYTES, with_kernel_columns, value_lengths
from creditloom.llm.bpe import Tokenizer
from creditloom.llm.documents import sanitized_text
from creditloom.llm.learning import Parameters, sample_texts
from creditloom.llm.tokens import Tokens, lookup_indices
from creditloom.llm.word_counts import (
    MAX_COMMON_TOKENS,
    LOOKUP_SCHEMA,
    SMOOTHING,
    WordCounts,
    tokenize_corpus,
    count_words,
)

_CONTEXT_SUBWORDS = 512
_CLUSTER_PASSES = 12
_PAIR_BATCH_SIZE = 2**16
_MAX_ENCODED_WORDS = 2**22


@dataclass(frozen=True)
class NetworkTrainingConfig:
    """Training hyperparameters for the network.

    Training warms up for ``warm_steps`` on a sample capped by ``warm_texts`` and ``warm_bytes``.
    Each partition then trains a replica on all of its texts, and the replicas are averaged.
    The ``own_embeddings`` most frequent subwords get dedicated embeddings; the rest share one
    embedding per class.
    """

    shape: Architecture = Architecture()
    own_embeddings: int = 2048
    warm_texts: int = 1000
    warm_bytes: int = 16 * 2**20
    warm_steps: int = 400
    warm_rate: float = 0.03
    rate: float = 0.01
    seed: int = 42


class Speller(NamedTuple):
    """A tokenizer with cached subword encodings (``spellings``) of frequent ``words``."""

    tokenizer: Tokenizer
    words: pa.Array
    spellings: pa.ListArray

    @classmethod
    def knowing(cls, tokenizer: Tokenizer, words: pa.Array) -> "Speller":
        """Build an encoder with ``words`` precomputed. Other words are BPE-encoded on demand."""
        return cls(tokenizer, words, to_lists(*_encode_vocabulary(tokenizer, words)))


class SubwordVocabulary(NamedTuple):
    """Lookup tables from subword id to input id, class and within-class natural log-probability."""

    speller: Speller
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def windows(
        self, ids: np.ndarray, lengths: np.ndarray, arch: Architecture
    ) -> Windows:
        """Convert sequences of subword ids to input and target windows for the network."""
        return build_windows(self.inputs[ids], self.classes[ids], lengths, arch)


class Network(NamedTuple):
    """The vocabulary, architecture and parameters that a task needs to score texts."""

    subwords: SubwordVocabulary
    shape: Architecture
    parameters: Parameters

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the autoregressive log10 probability of each sequence of subword ids."""
        class_logp = log_probabilities(
            self.parameters, self.subwords.windows(ids, lengths, self.shape)
        )
        return run_sums(class_logp + self.subwords.log_shares[ids], lengths) / math.log(
            10
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts of its training corpus."""

    network: Network
    counts: WordCounts

    def score(
        self, docs: DataFrame, max_common_tokens: int = MAX_COMMON_TOKENS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``score``, ``n_known`` and ``base_score`` for each row.

        ``score`` is the network's log10 probability of the whole text, ignoring case and spacing.
        ``base_score`` is the same under a word unigram model. A null or blank text has only the
        end-of-text token. Other columns are dropped. ``max_common_tokens`` limits the word counts
        each task holds in memory and does not affect the result.
        """
        network = self.network
        common_counts = self.counts.common(max_common_tokens)

        def kernel(texts: pa.Array) -> list[np.ndarray | pa.Array]:
            tokens = tokenize_corpus(texts)
            ids, lengths = encode_subwords(network.subwords.speller, tokens)
            return [
                *common_counts.look_up(tokens),
                network.log10_probabilities(ids, lengths),
            ]

        schema = f"{LOOKUP_SCHEMA}, score double"
        scored = with_kernel_columns(
            docs.select("doc_id", "text"), kernel, schema, sanitized_text()
        )
        return self.counts.complete(scored.drop("text"))


def fit_language_model(
    docs: DataFrame,
    tokenizer: Tokenizer,
    config: NetworkTrainingConfig = NetworkTrainingConfig(),
) -> LanguageModel:
    """Fit a language model on all rows of ``docs``, including duplicates, without shuffling text.

    All counts are exact, including those used to cluster subwords. The network is trained with
    stochastic gradients, so it varies slightly with row order and partitioning.
    If ``docs`` is empty, all subwords are equally likely.
    """
    arch, counts = config.shape, count_words(docs)
    frequencies = _count_subwords(counts, tokenizer) + SMOOTHING
    texts = docs.select(sanitized_text().alias("text"))
    encoder = Speller.knowing(tokenizer, counts.common(_MAX_ENCODED_WORDS).tokens)
    subwords = _build_subword_vocabulary(encoder, frequencies, texts, config)

    sample = sample_texts(docs, counts.texts, config.warm_texts, config.warm_bytes)
    ids, lengths = encode_subwords(encoder, tokenize_corpus(sample))
    class_priors = np.bincount(subwords.classes, frequencies) / frequencies.sum()
    initial_params = init_parameters(
        subwords.inputs.max() + 1, class_priors, arch, config.seed
    )
    windows = subwords.windows(ids, lengths, arch)
    warm_params = train(
        initial_params, windows, config.warm_rate, config.seed, config.warm_steps
    )
    return LanguageModel(
        _train_distributed(Network(subwords, arch, warm_params), texts, config), counts
    )


def encode_subwords(encoder: Speller, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as subword ids, with a space before each word and a final end-of-text id."""
    indices = lookup_indices(encoder.words, tokens.vocabulary)
    uncached = indices < 0
    encoded = to_lists(
        *_encode_vocabulary(encoder.tokenizer, tokens.vocabulary.filter(uncached))
    )
    indices[uncached] = len(encoder.words) + np.arange(len(encoded))
    word_encodings = pa.concat_arrays([encoder.spellings, encoded]).take(indices)
    ids, lengths = from_lists(word_encodings.take(tokens.ids))
    return to_numpy(ids), run_sums(lengths, tokens.sizes)


def _encode_vocabulary(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = from_lists(
        tokenizer.encode_pieces(pc.binary_replace_slice(words, 0, 0, " "))
    )
    is_end = np.repeat(to_numpy(pc.binary_length(words)) == 0, lengths)
    return (
        np.where(is_end, len(tokenizer.tokens), to_numpy(ids)).astype(np.intp),
        lengths,
    )


def _encode_batches(
    encoder: Speller, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_slices(value_lengths(batch["text"]), CHUNK_BYTES):
            yield encode_subwords(encoder, tokenize_corpus(batch["text"][chunk]))


def _count_subwords(counts: WordCounts, tokenizer: Tokenizer) -> np.ndarray:
    """Count subword occurrences in the corpus, encoding each distinct word only once."""
    vocab_size = len(tokenizer.tokens) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, lengths = _encode_vocabulary(tokenizer, batch["token"])
            np.add.at(totals, ids, to_numpy(batch["count"]).repeat(lengths))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    totals_df = (
        counts.table.mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    ids, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(ids, totals, vocab_size)


def _build_subword_vocabulary(
    encoder: Speller,
    frequencies: np.ndarray,
    texts: DataFrame,
    config: NetworkTrainingConfig,
) -> SubwordVocabulary:
    ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
    classes = _cluster_subwords(
        ranks, _count_contexts(encoder, ranks, texts), config.shape.classes
    )
    n_dedicated = config.own_embeddings
    inputs = 1 + np.where(ranks < n_dedicated, ranks, n_dedicated + classes)
    log_probs = np.log(frequencies / np.bincount(classes, frequencies)[classes])
    return SubwordVocabulary(
        encoder, inputs.astype(np.int32), classes.astype(np.int32), log_probs
    )


def _count_contexts(
    encoder: Speller, ranks: np.ndarray, texts: DataFrame
) -> SparseRows:
    """Count bigrams over all texts as a sparse matrix of subwords (rows) by contexts (columns).

    A context is the previous subword's frequency rank, with rare subwords sharing the last column.
    The matrix size is therefore bounded by the vocabulary, regardless of corpus size.
    """
    contexts = np.minimum(ranks, _CONTEXT_SUBWORDS - 1).astype(np.int32)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _ in _encode_batches(encoder, batches):
            # Every text ends with the end-of-text id, so np.roll makes it each text's first context.
            cells = ids.astype(np.int32) * _CONTEXT_SUBWORDS + np.roll(contexts[ids], 1)
            yield pa.record_batch(
                list(np.unique(cells, return_counts=True)), ["cell", "count"]
            )

    totals_df = (
        texts.mapInArrow(count_partition, "cell int, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, totals = (
        column.to_numpy() for column in totals_df.toArrow().sort_by("cell").columns
    )
    row_lengths = np.bincount(cells // _CONTEXT_SUBWORDS, minlength=len(ranks))
    return SparseRows(row_lengths, cells % _CONTEXT_SUBWORDS, totals)


def _cluster_subwords(
    ranks: np.ndarray, bigrams: SparseRows, n_classes: int
) -> np.ndarray:
    """Cluster subwords by their distribution of preceding subwords: k-means with KL divergence.

    The most frequent subwords seed the classes. Subwords not seen in the corpus go to class 0.
    """
    batches = [
        np.arange(rows.start, rows.stop)
        for rows in chunk_slices(bigrams.sizes, _PAIR_BATCH_SIZE)
    ]
    is_seed = ranks < n_classes - 1
    classes = np.where(is_seed, ranks + 1, 0)
    for _ in range(_CLUSTER_PASSES):
        class_counts = np.full((n_classes, _CONTEXT_SUBWORDS), SMOOTHING)
        np.add.at(
            class_counts,
            (classes.repeat(bigrams.sizes), bigrams.columns),
            bigrams.values,
        )
        log_centroids = np.log(class_counts / class_counts.sum(axis=1, keepdims=True))
        assignments = [
            bigrams.take(rows).dot(log_centroids).argmax(axis=0) for rows in batches
        ]
        classes = np.where(is_seed, classes, np.concatenate(assignments))
    return classes


def _train_distributed(
    network: Network, texts: DataFrame, config: NetworkTrainingConfig
) -> Network:
    """Train a replica per partition and take the token-weighted mean (Zinkevich et al., 2010)."""
    subwords, arch, initial = network

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, n_tokens = initial, 0
        for ids, lengths in _encode_batches(subwords.speller, batches):
            windows = subwords.windows(ids, lengths, arch)
            trained = train(trained, windows, config.rate, config.seed)
            n_tokens += len(ids)
        if n_tokens:
            delta = np.concatenate(
                [(trained[name] - initial[name]).ravel() for name in initial]
            )
            indices = np.arange(len(delta))
            weights = np.full(len(delta), n_tokens)
            yield pa.record_batch(
                {"place": indices, "weighted": delta * weights, "seen": weights}
            )

    deltas = (
        texts.mapInArrow(train_partition, "place long, weighted double, seen long")
        .groupBy("place")
        .agg((F.sum("weighted") / F.sum("seen")).alias("change"))
        .toArrow()
    )
    bounds = offsets([values.size for values in initial.values()])
    mean_delta = np.bincount(
        deltas["place"].to_numpy(), deltas["change"].to_numpy(), bounds[-1]
    )
    updated = {
        name: values + delta.reshape(values.shape).astype(values.dtype)
        for (name, values), delta in zip(
            initial.items(), np.split(mean_delta, bounds[1:-1])
        )
    }
    return network._replace(parameters=updated)
