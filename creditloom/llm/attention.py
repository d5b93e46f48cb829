"""A small causal self-attention network in NumPy, with manual backpropagation.

A single masked attention head with a learned relative position bias attends to the context
embeddings. Its output and the current token's embedding produce the next token's class logits.
"""

from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import offsets, run_ids, concat_ranges
from creditloom.llm.learning import Adam, Parameters

PADDING = 0
NO_TARGET = -1

# Clipping prevents float32 overflow in exp() and is cheaper than subtracting each row's maximum.
_LOGIT_LIMIT = 30.0
_WINDOW_BATCH_SIZE = 128

# Softmax is shift-invariant, so without an L2 penalty the scores drift toward the clipping limit.
_SCORE_PENALTY = 1e-3


class Architecture(NamedTuple):
    """Network dimensions and sliding window sizes.

    Each window scores its last ``stride`` positions, so after the start of a text every token has
    from ``window - stride + 1`` to ``window`` tokens of context. ``embedding`` must be even.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 16
    head: int = 16
    classes: int = 32


class Windows(NamedTuple):
    """Overlapping windows of input ids, with target classes for their trailing positions."""

    inputs: np.ndarray
    targets: np.ndarray


def build_windows(
    inputs: np.ndarray, targets: np.ndarray, lengths: np.ndarray, arch: Architecture
) -> Windows:
    """Build sliding windows over token sequences so each token is a target exactly once, in order.

    ``inputs`` and ``targets`` hold each token's input id and class. Sequences are left-padded,
    so no window crosses a sequence boundary.
    """
    left_pad = arch.window - arch.stride + 1
    window_counts = -(-lengths // arch.stride)
    seq_offsets = offsets(window_counts * arch.stride + left_pad)
    positions = concat_ranges(seq_offsets[:-1] + left_pad, lengths)
    starts = (
        seq_offsets[run_ids(window_counts)]
        + concat_ranges(0, window_counts) * arch.stride
    )

    def extract_windows(
        values: np.ndarray, fill_value: int, offset: int, width: int
    ) -> np.ndarray:
        padded = np.full(seq_offsets[-1] + width, fill_value, np.int32)
        padded[positions] = values
        return np.lib.stride_tricks.sliding_window_view(padded, width)[starts + offset]

    contexts = extract_windows(inputs, PADDING, 0, arch.window)
    return Windows(contexts, extract_windows(targets, NO_TARGET, left_pad, arch.stride))


def init_parameters(
    vocab_size: int, class_priors: np.ndarray, arch: Architecture, seed: int
) -> Parameters:
    """Initialise the network so that it predicts ``class_priors`` in every context."""
    rng = np.random.default_rng(seed)
    projection_shape = (arch.embedding, arch.head)
    parameters = {
        "embedding": rng.normal(0, 0.3, (vocab_size, arch.embedding)),
        "query": rng.normal(0, 0.1, projection_shape),
        "key": rng.normal(0, 0.1, projection_shape),
        "value": rng.normal(0, 0.3, projection_shape),
        "distance": -np.log1p(np.arange(arch.window)),
        "own_output": np.zeros((arch.embedding, arch.classes)),
        "head_output": np.zeros((arch.head, arch.classes)),
        "bias": np.log(class_priors),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


class _ForwardPass(NamedTuple):
    """Activations from a forward pass. ``attention`` and ``odds`` are unnormalised."""

    context: np.ndarray
    transposed: np.ndarray
    probes: np.ndarray
    attention: np.ndarray
    attention_scales: np.ndarray
    mixed: np.ndarray
    odds: np.ndarray


def _relative_positions(stride: int, window: int) -> np.ndarray:
    """Return each query position minus each key position; negative for future tokens."""
    return np.arange(window - stride, window)[:, None] - np.arange(window)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _row_sums(rows: np.ndarray, repeats: int = 1) -> np.ndarray:
    """Return each row's sum, repeated. On short rows, matmul beats ``sum`` and broadcasting."""
    return rows @ np.ones((rows.shape[-1], repeats), rows.dtype)


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.mT @ right).sum(axis=0)


def _sum_by_id(vectors: np.ndarray, ids: np.ndarray, n_ids: int) -> np.ndarray:
    """Scatter-add vectors by id, using a complex view to add two elements at a time."""
    complex_view = vectors.view(np.result_type(vectors, 1j))
    sums = np.zeros((n_ids, complex_view.shape[-1]), complex_view.dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(ids, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), complex_view.ravel())
    return sums.view(vectors.dtype)


def _forward(parameters: Parameters, inputs: np.ndarray, stride: int) -> _ForwardPass:
    """Run the forward pass, multiplying per window so that each product fits in the L1 cache.

    Key and value weights are fused into the query and output ones to avoid projecting the context.
    """
    context = parameters["embedding"].take(inputs, axis=0)
    current = context[:, -stride:]
    context_t = np.ascontiguousarray(context.mT)
    queries = current @ (parameters["query"] @ parameters["key"].T)

    distances = _relative_positions(stride, inputs.shape[1])
    attention = _exp_in_place(queries @ context_t)
    attention *= np.exp(parameters["distance"])[distances] * (distances >= 0)
    scales = 1 / _row_sums(attention, context.shape[2])
    attended = attention @ context
    attended *= scales

    logits = current @ parameters["own_output"]
    logits += attended @ (parameters["value"] @ parameters["head_output"])
    logits += np.tile(parameters["bias"], (stride, 1))
    return _ForwardPass(
        context, context_t, queries, attention, scales, attended, _exp_in_place(logits)
    )


def _flat_target_indices(targets: np.ndarray, n_classes: int) -> np.ndarray:
    return np.arange(targets.size).reshape(targets.shape) * n_classes + targets.clip(0)


def log_probabilities(parameters: Parameters, windows: Windows) -> np.ndarray:
    """Return the natural log-probability of each target, in order."""
    probs = np.empty(windows.targets.shape, parameters["bias"].dtype)
    for start in range(0, len(probs), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        odds = _forward(parameters, windows.inputs[batch], probs.shape[1]).odds
        target_odds = odds.take(
            _flat_target_indices(windows.targets[batch], odds.shape[2])
        )
        probs[batch] = target_odds / _row_sums(odds)[..., 0]
    return np.log(probs[windows.targets != NO_TARGET])


def loss_gradients(parameters: Parameters, windows: Windows) -> Parameters:
    """Compute the gradients of the targets' mean negative log-likelihood."""
    inputs, targets = windows
    stride = targets.shape[1]
    activations = _forward(parameters, inputs, stride)
    context, context_t, queries, attention, scales, attended, odds = activations
    embedding, query, key, value = (
        parameters[name] for name in ("embedding", "query", "key", "value")
    )
    current = context[:, -stride:]
    head_output = parameters["head_output"]

    d_logits = odds
    d_logits /= _row_sums(odds, odds.shape[2])
    d_logits.ravel()[_flat_target_indices(targets, odds.shape[2])] -= 1
    d_logits[targets == NO_TARGET] = 0
    d_fused_output = _outer_sum(attended, d_logits)
    d_attended = d_logits @ (head_output.T @ value.T)
    d_attended *= scales

    d_scores = d_attended @ context_t
    d_scores -= _row_sums(d_attended * attended, inputs.shape[1])
    d_scores *= attention
    d_queries = d_scores @ context
    d_fused_query = _outer_sum(current, d_queries)

    d_context = attention.mT @ d_attended
    d_context += d_scores.mT @ queries
    d_context[:, -stride:] += d_queries @ (key @ query.T)
    d_context[:, -stride:] += d_logits @ parameters["own_output"].T.copy()

    distances = _relative_positions(stride, inputs.shape[1]).clip(0).ravel()
    gradient_sums = {
        "embedding": _sum_by_id(d_context, inputs, len(embedding)),
        "query": d_fused_query @ key,
        "key": d_fused_query.T @ query,
        "value": d_fused_output @ head_output.T,
        "distance": np.bincount(distances, d_scores.sum(axis=0).ravel()).astype(
            embedding.dtype
        ),
        "own_output": _outer_sum(current, d_logits),
        "head_output": value.T @ d_fused_output,
        "bias": d_logits.sum(axis=0).sum(axis=0),
    }
    n_targets = int((targets != NO_TARGET).sum())
    return {name: total / n_targets for name, total in gradient_sums.items()}


def train(
    parameters: Parameters,
    windows: Windows,
    lr: float,
    seed: int,
    steps: int | None = None,
) -> Parameters:
    """Train a copy of the parameters on shuffled windows for ``steps`` (default: one epoch)."""
    trained = {name: values.copy() for name, values in parameters.items()}
    order = np.random.default_rng(seed).permutation(len(windows.inputs))
    if len(order):
        steps = steps or -(-len(order) // _WINDOW_BATCH_SIZE)
        optimiser = Adam(trained, lr, steps)
        for batch in np.resize(order, (steps, _WINDOW_BATCH_SIZE)):
            gradients = loss_gradients(
                trained, Windows(*(array[batch] for array in windows))
            )
            for name in ("query", "key"):
                gradients[name] += _SCORE_PENALTY * trained[name]
            optimiser.step(gradients)
    return trained
