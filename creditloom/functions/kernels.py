"""The few NumPy routines that run inside tasks, each on one bounded piece of the data.

This module imports nothing else from the package and is pickled by value, so executors need
NumPy and pandas but not the library itself.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Four matrices whose entry ``[i, j]`` describes the rows that hold both column i and j.

    They give those rows' number, the mean of i, the scatter of i, and the scatter of i with j.
    Values are measured from their column's median, so a constant has exactly no scatter.
    """
    present = ~np.isnan(values)
    middle = present.sum(axis=0, keepdims=True) // 2
    origin = np.nan_to_num(np.take_along_axis(np.sort(values, axis=0), middle, axis=0))
    offsets = np.where(present, values - origin, 0)
    ones = present.astype(float)
    size = ones.T @ ones
    sums = offsets.T @ ones
    squares = (offsets**2).T @ ones
    shift = sums / np.maximum(size, 1)
    own = squares - sums * shift
    joint = offsets.T @ offsets - sums * shift.T
    moments = np.array([size, origin.T + shift, own, joint])

    # Where a pair's rows lie far from the median, digits have cancelled: measure those rows alone.
    cancelled = (own < squares / 1000) & (size < len(values))
    for i, j in np.argwhere(np.triu(cancelled | cancelled.T, 1)):
        alone = _compute_moments(values[:, [i, j]][present[:, i] & present[:, j]])
        moments[:, i, j], moments[:, j, i] = alone[:, 0, 1], alone[:, 1, 0]
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Chan's update, which avoids the cancellation of raw sums of squares."""
    size, _, own, joint = left + right
    (left_size, left_mean), (right_size, right_mean) = left[:2], right[:2]
    shift = right_mean - left_mean
    share = right_size / np.maximum(size, 1)
    mean = np.where(left_size > 0, left_mean + shift * share, right_mean)
    weighted = shift * left_size * share
    return np.array([size, mean, own + weighted * shift, joint + weighted * shift.T])


def pair_moments(
    names: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Summarize a partition: per pair of columns, the moments of the rows that hold both."""
    per_batch = (
        _compute_moments(batch.to_numpy(np.float64)) for batch in batches if len(batch)
    )
    size, mean, own, joint = reduce(
        _merge_moments, per_batch, np.zeros((4, *[len(names)] * 2))
    )
    a, b = np.nonzero(np.triu(size, 1))
    figures = (
        size[a, b].astype(int),
        mean[a, b],
        mean[b, a],
        own[a, b],
        own[b, a],
        joint[a, b],
    )
    if len(a):
        yield pd.DataFrame(zip(np.take(names, a), np.take(names, b), *figures))


def pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring score ranges until their default rates rise strictly.

    ``steps`` holds ``from_score``, ``to_score``, ``loans`` and ``defaults``; any other column is
    taken from the first range of each merged step.
    """
    steps = steps.sort_values("from_score")
    starts, totals = [], []
    counts = zip(steps["loans"].tolist(), steps["defaults"].tolist())
    for start, (loans, defaults) in enumerate(counts):
        while totals and totals[-1][1] * loans >= defaults * totals[-1][0]:
            start = starts.pop()
            earlier_loans, earlier_defaults = totals.pop()
            loans, defaults = loans + earlier_loans, defaults + earlier_defaults
        starts.append(start)
        totals.append((loans, defaults))
    return steps.iloc[starts].assign(
        to_score=np.maximum.reduceat(steps["to_score"].to_numpy(), starts),
        loans=[loans for loans, _ in totals],
        defaults=[defaults for _, defaults in totals],
    )


def first_of_each(keys: pa.Array) -> pa.Array:
    """Whether each of a batch's keys, which are structs, occurs there for the first time."""
    codes = (
        field.dictionary_encode(null_encoding="encode").indices
        for field in keys.flatten()
    )
    repeated = pd.DataFrame(np.column_stack(list(codes))).duplicated().to_numpy()
    return pa.array(~repeated)


class TreeNodes(NamedTuple):
    """Trees as flat arrays with one entry per node. A leaf is its own left and right child.

    A row goes right if its input ``feature`` lies above ``threshold`` and not above ``ceiling``.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    ceiling: np.ndarray
    left: np.ndarray
    right: np.ndarray
    default_share: np.ndarray
    depth: int


def path_contributions(nodes: TreeNodes, vectors: np.ndarray) -> np.ndarray:
    """Per row and feature, how far its splits moved the default share, summed over the trees."""
    flat = vectors.ravel()
    row_starts = np.arange(len(vectors)) * vectors.shape[1]
    moved = np.zeros(flat.shape)
    for root in nodes.roots:
        at = np.full(len(vectors), root)
        for _ in range(nodes.depth):
            cell = row_starts + nodes.feature[at]
            value = flat[cell]
            goes_right = (value > nodes.threshold[at]) & (value <= nodes.ceiling[at])
            below = np.where(goes_right, nodes.right[at], nodes.left[at])
            moved[cell] += nodes.default_share[below] - nodes.default_share[at]
            at = below
    return moved.reshape(vectors.shape)


def forest_probabilities(
    nodes: dict[str, np.ndarray], depth: int, vectors: pa.Array
) -> pa.Array:
    """Each row's mean share of defaults in the leaves it reaches, added up in MLlib's order.

    The arrays of ``nodes`` have two entries per node: ``onward`` has its children's places, or its
    own if it is a leaf, and ``share`` its two classes. ``feature`` and ``threshold`` repeat.
    """
    size = len(vectors)
    if not size:
        return pa.array([], pa.float64())
    by_feature = vectors.flatten().to_numpy().reshape(size, -1).T.ravel()
    rows = np.arange(size)
    starts = nodes["feature"] * size
    votes = np.zeros((2, size))
    for root in nodes["roots"]:
        at = np.full(size, root)
        for _ in range(depth):
            values = by_feature.take(starts.take(at, mode="wrap") + rows, mode="wrap")
            at += values > nodes["threshold"].take(at, mode="wrap")
            at = nodes["onward"].take(at, mode="wrap")
        votes[0] += nodes["share"].take(at)
        votes[1] += nodes["share"].take(at + 1)
    return pa.array(votes[1] / (votes[0] + votes[1]))
