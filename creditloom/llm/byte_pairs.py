"""Byte-pair merging on padded matrices, inside a task."""

import heapq
from collections.abc import Mapping

import numpy as np

from creditloom.llm.arrays import offsets, concat_ranges

NO_MERGE = np.iinfo(np.int32).max

# Pieces are bucketed by length, so that padding is at most a third of any wider matrix.
_WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_EMPTY_SLOT = -1


class PairRanks:
    """An open-addressing hash table from two adjacent token ids to the id they merge into.

    A token's id is its rank, and any two tokens whose bytes together are a token can merge.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T
        self.bits = (3 * len(pairs) + 1).bit_length()
        self.pairs = np.full(1 << self.bits, _EMPTY_SLOT, np.int64)
        self.merged = np.full(1 << self.bits, NO_MERGE, np.int32)
        slots = self._home(pairs)
        while len(pairs):
            free = self.pairs[slots] == _EMPTY_SLOT
            self.pairs[slots[free]] = pairs[free]
            stored = self.pairs[slots] == pairs
            self.merged[slots[stored]] = merged[stored]
            pairs = pairs[~stored]
            merged = merged[~stored]
            slots = self._next(slots[~stored])

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self.bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.pairs) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or ``NO_MERGE``."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(pairs)
        held = self.pairs[slots]
        probing = np.flatnonzero((held != pairs) & (held != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            held = self.pairs[slots[probing]]
            probing = probing[(held != pairs[probing]) & (held != _EMPTY_SLOT)]
        return self.merged[slots].reshape(left.shape)


def merge_pieces(
    table: PairRanks, ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each piece, a run of single-byte ids, as far as it goes. Returns the new runs."""
    starts = offsets(sizes)[:-1]
    merged = np.empty_like(ids)
    merged_sizes = np.zeros_like(sizes)
    buckets = np.searchsorted(_WIDTHS, sizes)
    for bucket, width in enumerate(_WIDTHS):
        if len(pieces := np.flatnonzero(buckets == bucket)):
            matrix = np.full((len(pieces), width), NO_MERGE, np.int32)
            filled = np.arange(width) < sizes[pieces, None]
            matrix[filled] = ids[concat_ranges(starts[pieces], sizes[pieces])]
            matrix = _merge_matrix(table, matrix)
            filled = matrix != NO_MERGE
            merged_sizes[pieces] = filled.sum(axis=1)
            merged[concat_ranges(starts[pieces], merged_sizes[pieces])] = matrix[filled]
    if len(overlong := np.flatnonzero(buckets == len(_WIDTHS))):
        stored = table.pairs != _EMPTY_SLOT
        merges = dict(zip(table.pairs[stored].tolist(), table.merged[stored].tolist()))
        for piece, start in zip(overlong, starts[overlong]):
            tokens = _merge_with_heap(
                merges, ids[start : start + sizes[piece]].tolist()
            )
            merged[start : start + len(tokens)], merged_sizes[piece] = tokens, len(
                tokens
            )
    return merged[concat_ranges(starts, merged_sizes)], merged_sizes


def _merge_matrix(table: PairRanks, matrix: np.ndarray) -> np.ndarray:
    """In each step every row merges its leftmost pair of minimum rank, and the matrix narrows.

    A row with nothing left to merge leaves. Only the two pairs beside a merge are looked up anew;
    a column of padding on either side gives every token both neighbours.
    """
    result = np.full_like(matrix, NO_MERGE)
    # Rows are short and many, so they are held transposed, where NumPy's inner loops are long.
    tokens = np.full((matrix.shape[1] + 2, len(matrix)), NO_MERGE, np.int32)
    tokens[1:-1] = matrix.T
    ranks = np.full_like(tokens[1:], NO_MERGE)
    ranks[1:-1] = table.lookup(tokens[1:-2], tokens[2:-1])
    origins = np.arange(len(matrix))
    while len(origins):
        best = ranks.min(axis=0)
        if len(done := np.flatnonzero(best == NO_MERGE)):
            result[origins[done], : len(tokens) - 2] = tokens[1:-1].take(done, axis=1).T
            going = np.flatnonzero(best != NO_MERGE)
            tokens = tokens.take(going, axis=1)
            ranks = ranks.take(going, axis=1)
            origins, best = origins[going], best[going]
        places = np.arange(len(ranks), dtype=np.int16)[:, None]
        at = len(ranks) - ((ranks == best) * (len(ranks) - places)).max(axis=0)
        before = places < at
        tokens = tokens[1:] + before * (tokens[:-1] - tokens[1:])
        ranks = ranks[1:] + before[:-1] * (ranks[:-1] - ranks[1:])

        step = len(origins)
        cells = at.astype(np.intp) * step + np.arange(step)
        tokens.put(cells, best)
        ranks.put(cells - step, table.lookup(tokens.take(cells - step), best))
        ranks.put(cells, table.lookup(best, tokens.take(cells + step)))
    return result


def _merge_with_heap(merges: Mapping[int, int], ids: list[int]) -> list[int]:
    """The same merges in the same order, from a heap: a matrix row costs its length squared."""
    tokens = [NO_MERGE, *ids, NO_MERGE]
    before = list(range(-1, len(ids) + 1))
    after = list(range(1, len(ids) + 3))
    heap: list[int] = []

    def rank_at(position: int) -> int:
        return merges.get(tokens[position] << 32 | tokens[after[position]], NO_MERGE)

    def offer(position: int) -> None:
        if (rank := rank_at(position)) != NO_MERGE:
            heapq.heappush(heap, rank << 32 | position)

    for position in range(1, len(ids)):
        offer(position)
    while heap:
        rank, position = divmod(heapq.heappop(heap), 1 << 32)
        if rank_at(position) == rank:
            absorbed = after[position]
            tokens[position], tokens[absorbed] = rank, NO_MERGE
            after[position], before[after[absorbed]] = after[absorbed], position
            offer(before[position])
            offer(position)
    return [token for token in tokens if token != NO_MERGE]
