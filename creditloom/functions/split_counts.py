"""Counting and comparing a forest's candidate splits, inside tasks, on one piece of the data.

A feature's value is one byte, the number of its bin. Like :mod:`creditloom.functions.kernels`,
this module is pickled by value and imports nothing else from the package.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows are handled in pieces of this size, which stay in the processor's cache.
_CHUNK_ROWS = 16_384

# A bootstrap takes a row a Poisson(1) number of times; these are that law's 65,536 quantiles.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(times) for times in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# A joint table of several features pays off while it is small beside the rows, and in the cache.
_ROWS_PER_CELL = 16
_MAX_CELLS = 8_192

# From this many of a task's rows in the average node, it is quicker to count node by node.
_LARGE_NODE_ROWS = 8_192


class Frontier(NamedTuple):
    """The nodes of a tree that are to be split next, and the way to them.

    ``route`` has an array per level above, with each open node's feature, its last left bin, and
    whether its left and right child are open. ``tried`` has the features that each node may use.
    """

    tree: int
    salt: int | None
    route: list[np.ndarray]
    tried: np.ndarray


def binned(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of ``lot``, ``label`` and ``numbers`` into one row of bytes."""
    for batch in filter(len, batches):
        numbers = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        bins = np.empty(numbers.shape, np.uint8)
        for feature, edges in enumerate(thresholds):
            bins[:, feature] = edges.searchsorted(numbers[:, feature])
        parts = {
            "lots": batch["lot"].to_numpy(),
            "labels": batch["label"].to_numpy(),
            "bins": bins,
        }
        yield pa.record_batch({name: [part.tobytes()] for name, part in parts.items()})


def _take(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places are always in range, and wrapping them is quicker than checking that they are."""
    return values.take(places, mode="wrap")


def _valid_bin_mask(frontier: Frontier, widths: np.ndarray) -> np.ndarray:
    """By node and tried feature, which of the widest feature's bins that feature has."""
    return np.arange(widths.max()) < widths[frontier.tried][..., None]


def bootstrap_counts(lots: np.ndarray, salt: int | None) -> np.ndarray:
    """How often the tree with an odd ``salt`` draws each row; without a salt, once."""
    draws = np.ones(len(lots), np.uint8)
    for start in range(0, len(lots), _CHUNK_ROWS) if salt else []:
        piece = slice(start, start + _CHUNK_ROWS)
        quantiles = lots[piece] * np.uint64(salt) >> np.uint64(48)
        draws[piece] = _take(_POISSON_LOOKUP, quantiles.view(np.int64))
    return draws


def _route_rows_to_nodes(
    route: list[np.ndarray], columns: list, rows: np.ndarray
) -> list[np.ndarray]:
    """Send rows down a tree, and list those that reach each open node."""
    nodes = [rows]
    for level in route:
        parents, nodes = nodes, []
        for rows, (feature, cut, left_open, right_open) in zip(parents, level.tolist()):
            if left_open or right_open:
                goes_left = _take(columns[feature], rows) <= 2 * cut + 1
                if left_open:
                    nodes.append(rows.compress(goes_left))
                if right_open:
                    nodes.append(rows.compress(~goes_left))
    return nodes


def _iter_feature_histograms(
    features: list[int],
    sizes: list[int],
    columns: list,
    rows: np.ndarray,
    draws: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each feature in turn, a node's draws by bin and label.

    In a large node, several features are counted at once, in a joint table that is then summed.
    """
    weights = _take(draws, rows).astype(float)
    start = 0
    most_cells = min(len(rows) // _ROWS_PER_CELL, _MAX_CELLS)
    while start < len(features):
        cells = _take(columns[features[start]], rows)
        shape = [sizes[features[start]], 2]
        for feature in features[start + 1 :]:
            if math.prod(shape) * sizes[feature] > most_cells:
                break
            bins = _take(columns[feature], rows) & 0xFE
            cells = cells + bins * np.uint16(math.prod(shape) // 2)
            shape.insert(0, sizes[feature])
        table = np.bincount(cells, weights, math.prod(shape))
        start, later = start + len(shape) - 1, []
        for size in shape[:-2]:
            table = table.reshape(size, -1, 2)
            later.append(np.einsum("brl->bl", table, order="F").ravel())
            table = table.sum(axis=0)
        yield table.ravel()
        yield from reversed(later)


def _count_large_nodes(
    frontier: Frontier, widths: np.ndarray, lots: np.ndarray, columns: list
) -> np.ndarray:
    """Count large nodes one at a time. A feature's column has twice the bin plus the label."""
    draws = bootstrap_counts(lots, frontier.salt)
    tallies = []
    nodes = _route_rows_to_nodes(frontier.route, columns, np.flatnonzero(draws > 0))
    for rows, features in zip(nodes, frontier.tried.tolist(), strict=True):
        tallies += _iter_feature_histograms(
            features, widths.tolist(), columns, rows, draws
        )
    return np.concatenate(tallies)


def _count_small_nodes(
    frontier: Frontier, widths: np.ndarray, pieces: list
) -> np.ndarray:
    """Count many small nodes at once. They are numbered from 1; 0 takes the rows in leaves."""
    width, steps = int(widths.max()), []
    # A row's place is its node's number times the width, so that adding a bin finds the next one.
    for level in (
        np.pad(level, [(1, 0), (0, 0)]).astype(np.intp) for level in frontier.route
    ):
        children = level[:, 2:].cumsum().reshape(-1, 2) * level[:, 2:] * width
        onward = np.where(
            np.arange(width) > level[:, 1:2], children[:, 1:], children[:, :1]
        )
        steps.append((level[:, 0].repeat(width), onward.ravel()))
    tried = np.pad(frontier.tried, [(1, 0), (0, 0)]).T.astype(np.intp, order="C")
    counts = np.zeros((len(tried), tried.shape[1] * 2 * width))
    for lots, labels, bins in pieces:
        draws = bootstrap_counts(lots, frontier.salt)
        rows = np.flatnonzero(draws > 0)
        starts = rows * bins.shape[1]
        at = np.full_like(rows, width)
        for feature, onward in steps:
            at += _take(bins, starts + _take(feature, at))
            at = _take(onward, at)
        nodes = at // width
        cells = 2 * at + _take(labels, rows) * np.uint8(width)
        weights = _take(draws, rows).astype(float)
        for tally, feature in zip(counts, tried):
            places = _take(feature, nodes)
            places += starts
            np.add.at(tally, np.add(cells, _take(bins, places), out=places), weights)
    by_node = counts.reshape(len(tried), -1, 2, width).transpose(1, 0, 3, 2)[1:]
    return by_node[_valid_bin_mask(frontier, widths)].ravel()


def build_histograms(
    frontiers: Sequence[Frontier], widths: np.ndarray, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tree, a partition's drawn rows counted by node, tried feature, bin and label."""
    batches = list(blocks)
    lots, labels, bins = (
        np.frombuffer(
            b"".join(part.as_buffer() for b in batches for part in b[name]), kind
        )
        for name, kind in (
            ("lots", np.uint64),
            ("labels", np.uint8),
            ("bins", np.uint8),
        )
    )
    batches.clear()
    if not len(lots):
        return
    bins = bins.reshape(len(lots), -1)
    if len(lots) >= _LARGE_NODE_ROWS * max(
        len(frontier.tried) for frontier in frontiers
    ):
        columns = [2 * column + labels for column in bins.T]
        count = partial(_count_large_nodes, lots=lots, columns=columns)
    else:
        cuts = range(_CHUNK_ROWS, len(lots), _CHUNK_ROWS)
        pieces = zip(*(np.split(part, cuts) for part in (lots, labels, bins)))
        count = partial(_count_small_nodes, pieces=list(pieces))
    for frontier in frontiers:
        counts = count(frontier, widths)
        packed = counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()
        yield pa.record_batch({"tree": [frontier.tree], "counts": [packed]})


def gini(weighted: np.ndarray) -> np.ndarray:
    """The impurity of nodes whose two classes' weights lie along the last axis."""
    goods = weighted[..., 0]
    defaults = weighted[..., 1]
    total = np.maximum(goods + defaults, np.finfo(float).tiny)
    return 1 - (goods / total) ** 2 - (defaults / total) ** 2


def find_best_splits(
    frontier: Frontier,
    widths: np.ndarray,
    weights: np.ndarray,
    leaf_rows: int,
    parts: pa.Table,
) -> pa.Table:
    """Add up a tree's histograms, and pick each node's split with the largest gain.

    ``sides`` counts the drawn rows of either class on the left, then on the right.
    """
    used = _valid_bin_mask(frontier, widths)
    counts = np.zeros((*used.shape, 2), np.int64)
    total = np.zeros(2 * used.sum(), np.int64)
    for part in (part.as_buffer() for part in parts["counts"]):
        total += np.frombuffer(part, f"u{part.size // len(total)}")
    counts[used] = total.reshape(-1, 2)

    left = counts.cumsum(axis=2).reshape(len(counts), -1, 2)
    whole = left[:, -1:]
    right, gains = whole - left, gini(whole * weights)
    for side in (left, right):
        gains = gains - (side @ weights) / (whole @ weights) * gini(side * weights)
        gains[side[..., 0] + side[..., 1] < leaf_rows] = -np.inf
    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    slots, cuts = np.divmod(best, counts.shape[2])
    return pa.table(
        {
            "tree": np.full(len(nodes), frontier.tree),
            "node": nodes,
            "feature": frontier.tried[nodes, slots].astype(np.int64),
            "cut": cuts,
            "gain": gains[nodes, best],
            "sides": np.hstack([left[nodes, best], right[nodes, best]]).tolist(),
        }
    )
