"""Hamming distance self-join of 64-bit fingerprints using binary tries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ALL_BITS = np.uint64(2**64 - 1)

# Node pairs are traversed depth first in batches of at most this size to bound memory usage.
_FRONTIER_LIMIT = 2**16


class Tries(NamedTuple):
    """Path-compressed tries. For n fingerprints, leaf i is node i and internal nodes start at n.

    ``path`` is a fingerprint in the node's subtree; ``known`` masks the subtree's common prefix.
    """

    roots: np.ndarray
    path: np.ndarray
    known: np.ndarray
    zero: np.ndarray
    one: np.ndarray


def build_tries(fingerprints: np.ndarray, is_start: np.ndarray) -> Tries:
    """Build one trie per run of distinct, ascending fingerprints; ``is_start`` marks run starts.

    Each adjacent pair branches at its highest differing bit, which defines one internal node.
    Merging subtrees bottom-up from the lowest bit builds all tries at once.
    """
    n = len(fingerprints)
    suffix_mask = fingerprints[:-1] ^ fingerprints[1:]
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_mask |= suffix_mask >> shift
    heights = np.where(is_start[1:], 0, np.bitwise_count(suffix_mask))

    left, right = np.zeros((2, 2 * n - 1), np.int64)
    roots, opposite_end = np.arange(n), np.arange(n)
    for height in np.unique(heights[heights > 0]):
        splits = np.flatnonzero(heights == height)
        first = opposite_end[splits]
        last = opposite_end[splits + 1]
        left[n + splits], right[n + splits] = roots[splits], roots[splits + 1]
        roots[first] = roots[last] = n + splits
        opposite_end[first], opposite_end[last] = last, first

    path = np.concatenate([fingerprints, fingerprints[:-1]])
    return Tries(
        roots[is_start],
        path,
        np.concatenate([np.full(n, _ALL_BITS), ~suffix_mask]),
        left,
        right,
    )


def find_close_pairs(
    tries: Tries, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs from the same trie within Hamming distance ``max_distance``.

    Node pairs are traversed from (root, root) and compared on the prefix bits defined for both.
    Once that distance exceeds ``max_distance``, the pair and its descendants are pruned.
    """
    _, path, prefix_mask, left, right = tries
    stack = [(tries.roots, tries.roots)]
    while stack:
        a, b = stack.pop()
        common_mask = prefix_mask[a] & prefix_mask[b]
        is_close = np.bitwise_count((path[a] ^ path[b]) & common_mask) <= max_distance
        both_leaves = common_mask == _ALL_BITS
        same_node = a == b
        if (is_match := is_close & both_leaves & ~same_node).any():
            yield a[is_match], b[is_match]

        # A self-pair expands into three child pairs; otherwise, expand the shallower node.
        self_paired = a[same_node & ~both_leaves]
        a, b = a[active := is_close & ~both_leaves & ~same_node], b[active]
        shallow, deep = np.where(prefix_mask[a] <= prefix_mask[b], (a, b), (b, a))
        a = np.concatenate(
            [
                left[self_paired],
                left[self_paired],
                right[self_paired],
                left[shallow],
                right[shallow],
            ]
        )
        b = np.concatenate(
            [left[self_paired], right[self_paired], right[self_paired], deep, deep]
        )
        for start in range(0, len(a), _FRONTIER_LIMIT):
            stack.append(
                (a[start : start + _FRONTIER_LIMIT], b[start : start + _FRONTIER_LIMIT])
            )
