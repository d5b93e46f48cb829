"""Tests for the attention model's numerics, held-out performance and exact unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm.attention import (
    NO_TARGET,
    Architecture,
    build_windows,
    init_parameters,
    log_probabilities,
    loss_gradients,
)
from creditloom.llm.documents import is_held_out
from creditloom.llm.language_model import NetworkTrainingConfig, fit_language_model
from creditloom.llm.queries import language_model_scores, read_documents
from tests.llm import corpus

TINY_ARCHITECTURE = Architecture(window=5, stride=3, embedding=4, head=3, classes=6)


@pytest.fixture
def parameters():
    rng = np.random.default_rng(0)
    initial_params = init_parameters(7, np.full(6, 1 / 6), TINY_ARCHITECTURE, 0)
    return {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_params.items()
    }


@pytest.fixture(scope="module")
def model(spark, medium_corpus, tokenizer):
    docs = read_documents(spark, medium_corpus)
    return fit_language_model(docs.filter(~is_held_out(10)), tokenizer)


def make_tiny_windows(ids, lengths):
    return build_windows(
        np.array(ids) + 1, np.array(ids), np.array(lengths), TINY_ARCHITECTURE
    )


def reference_baseline(rows: list[dict]) -> list[tuple]:
    tokenized = [
        [*corpus.split_words(corpus.lower_ascii(row["text"])), None] for row in rows
    ]
    held_out_mask = [corpus.in_fold_zero(row["doc_id"], 10) for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized, held_out_mask)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            (
                row["doc_id"],
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for row, tokens, held_out in zip(rows, tokenized, held_out_mask)
    ]


def test_windows_target_each_token_once_with_correct_context():
    lengths = np.array([1, 3, 4, 11, 2])
    ids = np.arange(1, lengths.sum() + 1)
    inputs, targets = build_windows(ids, ids, lengths, TINY_ARCHITECTURE)
    assert targets[targets != NO_TARGET].tolist() == ids.tolist()
    first_tokens = {1, 2, 5, 9, 20}
    previous_tokens = inputs[:, -TINY_ARCHITECTURE.stride :][targets != NO_TARGET]
    assert previous_tokens.tolist() == [
        0 if token in first_tokens else token - 1 for token in ids
    ]
    assert inputs[5].tolist() == [9, 10, 11, 12, 13]


def test_attention_is_causal_and_respects_document_boundaries(parameters):
    ids = [1, 4, 2, 0, 3, 5, 1, 2, 4, 4, 0, 3]
    original = log_probabilities(parameters, make_tiny_windows(ids, [9, 3]))
    ids[4] = 2
    changed = log_probabilities(parameters, make_tiny_windows(ids, [9, 3])) != original
    assert np.flatnonzero(changed).tolist() == [4, 5, 6, 7, 8]


def test_gradients_match_finite_differences(parameters):
    windows = make_tiny_windows([1, 4, 2, 0, 3, 5, 1, 2, 4], [7, 2])

    def compute_loss() -> float:
        return -log_probabilities(parameters, windows).mean()

    for name, gradient in loss_gradients(parameters, windows).items():
        for index, analytic in np.ndenumerate(gradient):
            numeric = corpus.numeric_gradient(compute_loss, parameters[name], index)
            assert analytic == pytest.approx(numeric, abs=1e-7), name


def test_next_subword_probabilities_sum_to_one(model):
    network = model.network
    prefix = np.array([262, 286])
    vocab_size = len(network.subwords.classes)
    sequences = np.column_stack(
        [np.tile(prefix, (vocab_size, 1)), np.arange(vocab_size)]
    )
    joint_log_probs = network.log10_probabilities(
        sequences.ravel(), np.full(vocab_size, 3)
    )
    prefix_log_prob = network.log10_probabilities(prefix, np.array([2]))
    assert (10 ** (joint_log_probs - prefix_log_prob)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_context_improves_held_out_scores(spark, medium_corpus, tokenizer, model):
    docs = read_documents(spark, medium_corpus)
    unigram_config = NetworkTrainingConfig(warm_steps=1, warm_rate=0, rate=0)
    unigram_model = fit_language_model(
        docs.filter(~is_held_out(10)), tokenizer, unigram_config
    )
    context_score, unigram_score = (
        sum(row.score for row in scorer.score(docs.filter(is_held_out(10))).collect())
        for scorer in (model, unigram_model)
    )
    assert context_score / unigram_score < 0.85


def test_scrambled_texts_score_lower(spark, medium_corpus, model):
    rows = corpus.read_rows(medium_corpus)
    texts = [row["text"] for row in rows if corpus.in_fold_zero(row["doc_id"], 10)]
    texts = [text for text in texts if len(text) > 100]
    # Build synthetic texts by shuffling the characters of each original.
    scrambled = ["".join(random.Random(0).sample(text, len(text))) for text in texts]
    scored = model.score(corpus.documents(spark, enumerate(texts + scrambled))).orderBy(
        "doc_id"
    )
    original_scores, scrambled_scores = np.array(
        [row.score for row in scored.collect()]
    ).reshape(2, -1)
    assert (original_scores > scrambled_scores).all()


@pytest.mark.parametrize(
    "rows", [None, corpus.make_edge_case_rows(), []], ids=["sample", "odd", "empty"]
)
def test_baseline_matches_python_reference(spark, small_corpus, tmp_path, rows):
    data_dir = small_corpus if rows is None else corpus.write_corpus(tmp_path, rows)
    scored = language_model_scores(spark, data_dir).collect()
    actual = [(row[:5], row.base_score) for row in scored]
    actual, expected = (
        sorted(results, key=lambda result: (repr(result[0]), result[1]))
        for results in (actual, reference_baseline(corpus.read_rows(data_dir)))
    )
    assert actual == [
        (counts, pytest.approx(score, rel=1e-10)) for counts, score in expected
    ]
    assert all(-math.inf < row.score < 0 for row in scored)


def test_scores_match_for_in_memory_and_joined_counts(spark, medium_corpus, model):
    docs = corpus.with_colliding_columns(
        read_documents(spark, medium_corpus), "score", "row"
    )
    in_memory, joined = (
        np.array(sorted(model.score(docs, limit).collect())) for limit in (10**7, 100)
    )
    assert joined == pytest.approx(in_memory, rel=1e-6)


def test_network_learns_from_texts_outside_warm_up_sample(spark, tokenizer):
    docs = corpus.documents(
        spark, [(i, corpus.generate_text(i, 300)) for i in range(300)]
    )

    def fit_and_score(learning_rate: float) -> float:
        config = NetworkTrainingConfig(warm_texts=2, warm_steps=5, rate=learning_rate)
        scored = fit_language_model(docs, tokenizer, config).score(docs)
        return sum(row.score for row in scored.collect())

    assert fit_and_score(0.01) / fit_and_score(0) < 0.97


def test_subword_classes_use_full_corpus_not_warm_up_sample(spark, tokenizer):
    # The last synthetic text contains words that appear in no other text.
    texts = ["the cat and a dog " * (i + 1) for i in range(20)] + [
        "the horse and a river"
    ]
    docs = corpus.documents(spark, enumerate(texts))

    def fit_classes(warm_texts: int, num_partitions: int) -> np.ndarray:
        config = NetworkTrainingConfig(
            TINY_ARCHITECTURE, warm_texts=warm_texts, warm_steps=1
        )
        fitted = fit_language_model(docs.repartition(num_partitions), tokenizer, config)
        return fitted.network.subwords.classes

    classes = fit_classes(1, 3)
    ids = tokenizer.encode_pieces(
        pa.array([" cat", " horse", " dog", " river"])
    ).flatten()
    cat, horse, dog, river = classes[ids.to_numpy()]
    assert horse == cat != dog == river
    assert (classes == fit_classes(len(texts), 1)).all()


def test_empty_training_set_gives_uniform_subword_distribution(spark, tokenizer):
    untrained = fit_language_model(corpus.documents(spark, []), tokenizer)
    row = untrained.score(corpus.documents(spark, [(1, "The of")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(len(tokenizer.tokens) + 1))
