"""Block-max WAND (Ding and Suel, 2011) over the inverted index of one shard, inside a task.

A query's posting lists are ordered by their highest score. The long lists whose highest scores
together stay under the threshold lag behind, and the others lead. A document is a *pivot* if its
leading score plus those highest scores reaches the threshold. A pivot is checked against the
maxima of the lagging lists' blocks, and only if it passes are those lists moved to it. Every
document that enters the top k raises the threshold for the pivots after it.

NumPy is fast only on arrays, so lists advance over a run of pivots at once, not one at a time. The
leading long lists are read as *levels*, which are scores rounded up to fit in part of a byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import chunk_slices, offsets, run_ids

BLOCK_DOCUMENTS = 64

# Postings are converted in pieces of about this many, so that no wide copy of them all is made.
CHUNK_POSTINGS = 2**16

# A list is long if it holds this share of the shard. It is unpacked, so moving it costs nothing.
# To bound memory, any long lists beyond the most are read in full like short ones.
_LONG_LIST_FRACTION = 1 / 24
_MAX_LONG_LISTS = 1024

# Lists could lag until their highest scores fill the threshold, but most documents then are pivots.
_LAG_FRACTION = 0.2

# A mass below this share of the threshold is bound enough for all of a document's long lists.
_LIGHT_FRACTION = 0.8

# This many lists are added up in bytes, which the highest level leaves room for.
_STACK_SIZE = 8
_MAX_QUANTIZED_LEVEL = 255 // _STACK_SIZE

# A group has as many queries as give this many pairs with the shard's blocks or long lists.
_GROUP_PAIRS = 2**16

# A single-precision sum over the long lists is never too low by as much as this factor.
_ROUND_UP_FACTOR = 1 + _MAX_LONG_LISTS * np.finfo(np.float32).eps

_INITIAL_RUN_SIZE = 64
_DOCUMENT_ID_MASK = 2**29 - 1
_MIN_POSITIVE_SCORE = np.finfo(float).tiny
_NO_DOCUMENTS = np.empty(0, np.intp)
_NO_SCORES = np.empty(0)

Hits = tuple[np.ndarray, np.ndarray]


class _ShortPostingLists:
    """Lists that are read in full. Each is kept as bytes, which join far faster than arrays do.

    A posting is one double: a single-precision score leaves its low bits free for the document's
    number in ``places``. A list that is not marked in ``short`` is left empty.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        documents: np.ndarray,
        scores: np.ndarray,
        places: np.ndarray,
        short: np.ndarray,
    ):
        edges, lists = offsets(lengths), []
        for piece in chunk_slices(lengths, CHUNK_POSTINGS):
            run = slice(edges[piece.start], edges[piece.stop])
            postings = scores[run].astype(np.float64).view(np.int64) | places.take(
                documents[run]
            )
            data, starts = postings.tobytes(), 8 * (edges[piece] - run.start)
            ends = starts + 8 * short[piece] * lengths[piece]
            lists += [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
        self.lists = np.array(lists, object)
        self.size = len(places)

    def sums(self, chosen: np.ndarray) -> np.ndarray:
        postings = np.frombuffer(
            bytearray().join(self.lists.take(chosen).tolist()), np.int64
        )
        documents = postings & _DOCUMENT_ID_MASK
        postings ^= documents
        return np.bincount(documents, postings.view(np.float64), self.size)


class _ScoreUpperBounds(NamedTuple):
    """The most that a query's long lists can give.

    ``leading`` is by document, for those whose mass is not bound enough. The lagging lists add at
    most ``lagging`` anywhere, and at most ``by_block`` in each block.
    """

    leading: np.ndarray
    lagging: float
    by_block: np.ndarray


class ShardIndex:
    """Scored posting lists over documents 0 to ``size - 1``, with their list and block maxima.

    ``documents`` and ``scores`` hold one run per list. Scores are positive, of single precision
    and on a fixed binary grid, so their sums in double precision are exact in any order. Bounds are
    summed in single precision, and rounded up.

    A document's *mass* is its score in all long lists together. The lists are ordered by falling
    mass, so a query reads the long ones only as far as the mass can matter. Long lists are numbered
    by their highest score.
    """

    def __init__(
        self, size: int, lengths: np.ndarray, documents: np.ndarray, scores: np.ndarray
    ):
        blocks = -(-size // BLOCK_DOCUMENTS)
        edges = offsets(lengths)
        long = np.flatnonzero(
            lengths >= max(_LONG_LIST_FRACTION * size, BLOCK_DOCUMENTS / 8)
        )
        long = long[np.argsort(-lengths[long])[:_MAX_LONG_LISTS]]
        long = long[
            np.argsort([scores[edges[each] : edges[each + 1]].max() for each in long])
        ]
        self.long_number = np.full(len(lengths), -1, np.int16)
        self.long_number[long] = np.arange(len(long))

        runs = [slice(edges[each], edges[each + 1]) for each in long]
        masses = np.zeros(blocks * BLOCK_DOCUMENTS)
        for run in runs:
            masses[documents[run]] += scores[run]
        self.documents = np.argsort(-masses)
        self.masses, places = masses[self.documents], np.argsort(self.documents)

        self.long_scores = np.zeros((len(long), len(masses)), np.float32)
        for unpacked, run in zip(self.long_scores, runs):
            unpacked[places.take(documents[run])] = scores[run]
        self.block_maxima = self.long_scores.reshape(-1, blocks, BLOCK_DOCUMENTS).max(
            axis=2
        )
        self.list_maxima = self.block_maxima.max(axis=1)

        # Each document has its own step between levels. An empty last list fills up the stacks.
        steps = self.long_scores.max(axis=0, initial=0) * (
            _ROUND_UP_FACTOR / _MAX_QUANTIZED_LEVEL
        )
        self.levels = np.zeros((len(long) + 1, len(masses)), np.uint8)
        for levels, run in zip(self.levels, runs):
            holders = places.take(documents[run])
            levels[holders] = np.ceil(scores[run] / steps.take(holders))
        self.steps = steps * _ROUND_UP_FACTOR

        self.short_lists = _ShortPostingLists(
            lengths, documents, scores, places, self.long_number < 0
        )
        self.evaluated = 0

    def top(self, lists: np.ndarray, k: int, threshold: float) -> Hits:
        """The best ``k`` documents and their scores, of those that reach ``threshold``.

        Equal scores rank by document. A document in none of the lists is never returned.
        """
        return self.tops([lists], k, [threshold])[0]

    def tops(
        self, queries: Sequence[np.ndarray], k: int, thresholds: Sequence[float]
    ) -> list[Hits]:
        """:meth:`top` for each query's lists, with that query's threshold."""
        longs = [
            numbers[numbers >= 0] for numbers in map(self.long_number.take, queries)
        ]
        floors = np.array(
            [
                max(
                    threshold or self._opening_threshold(lists, long, k),
                    _MIN_POSITIVE_SCORE,
                )
                for lists, long, threshold in zip(
                    queries, longs, thresholds, strict=True
                )
            ]
        )
        # Queries with the same commonest term and like thresholds read much the same postings.
        order = np.lexsort(
            [floors, [long.min(initial=_MAX_LONG_LISTS) for long in longs]]
        )
        step = max(1, _GROUP_PAIRS // max(self.block_maxima.shape))
        found = [(_NO_DOCUMENTS, _NO_SCORES)] * len(queries)
        for start in range(0, len(order), step):
            group = order[start : start + step].tolist()
            for each, reach in zip(
                group, self._reaches([longs[i] for i in group], floors[group])
            ):
                partial = self.short_lists.sums(queries[each])
                found[each] = self._best(partial, longs[each], reach, k, floors[each])
        return found

    def _reaches(
        self, longs: list[np.ndarray], thresholds: np.ndarray
    ) -> Iterator[_ScoreUpperBounds]:
        """Divide each query's long lists into lagging and leading ones, and read the latter."""
        asked = np.zeros((len(longs), len(self.long_scores)), np.float32)
        asked[run_ids([len(long) for long in longs]), np.concatenate(longs)] = (
            _ROUND_UP_FACTOR
        )
        reaches = (asked * self.list_maxima).cumsum(axis=1)
        lagging = asked * (reaches < _LAG_FRACTION * thresholds[:, None])

        leads = asked > lagging
        sizes = leads.sum(axis=1)
        fillers = -sizes % _STACK_SIZE
        stacked = np.hstack([leads, np.arange(_STACK_SIZE) < fillers[:, None]])
        lists = np.minimum(
            np.flatnonzero(stacked) % stacked.shape[1], len(self.long_scores)
        )
        runs = pairwise(offsets(sizes + fillers).tolist())
        heavy = (
            (-self.masses).searchsorted(-_LIGHT_FRACTION * thresholds, "right").tolist()
        )
        # Reading for the whole group in one go keeps the levels in the processor's cache.
        sums = [
            self._read(lists[start:end], far) for (start, end), far in zip(runs, heavy)
        ]
        return map(
            _ScoreUpperBounds,
            sums,
            (lagging @ self.list_maxima).tolist(),
            lagging @ self.block_maxima,
        )

    def _read(self, lists: np.ndarray, heavy: int) -> np.ndarray:
        """The most that whole stacks of long lists give each of the first ``heavy`` documents."""
        stacks = self.levels[lists, :heavy].reshape(
            _STACK_SIZE, len(lists) // _STACK_SIZE, heavy
        )
        levels = np.add.reduce(np.add.reduce(stacks, 0, np.uint8), 0, np.uint16)
        return levels * self.steps[:heavy]

    def _best(
        self,
        partial: np.ndarray,
        long: np.ndarray,
        reach: _ScoreUpperBounds,
        k: int,
        threshold: float,
    ) -> Hits:
        """Evaluate the pivots, most promising first, until none can reach the rising threshold."""
        pivots, bounds = self._pivots(partial, reach, threshold)
        best = _NO_DOCUMENTS
        best_scores = _NO_SCORES
        run = max(k, _INITIAL_RUN_SIZE)
        while len(passed := (bounds >= threshold).nonzero()[0]):
            if len(passed) > run:
                passed = passed[np.argpartition(-bounds[passed], run)]
            taken, later = pivots[passed[:run]], passed[run:]
            scores = self._evaluate(taken, partial, long)
            if len(hits := (scores >= threshold).nonzero()[0]):
                best = np.concatenate([best, self.documents[taken[hits]]])
                best_scores = np.concatenate([best_scores, scores[hits]])
                order = np.lexsort([best, -best_scores])[:k]
                best = best[order]
                best_scores = best_scores[order]
                threshold = best_scores[-1] if len(best) == k else threshold
            pivots = pivots[later]
            bounds = bounds[later]
            run = 2 * run
        return best, best_scores

    def _pivots(
        self, partial: np.ndarray, reach: _ScoreUpperBounds, threshold: float
    ) -> Hits:
        """The pivots by the lists' maxima, and their tighter bounds by the blocks' maxima."""
        heavy = len(reach.leading)
        ceilings = np.concatenate([reach.leading + reach.lagging, self.masses[heavy:]])
        ceilings += partial
        (pivots,) = (ceilings >= threshold).nonzero()

        bounds = ceilings[pivots]
        if len(checked := pivots[: pivots.searchsorted(heavy)]):
            from_long = (
                reach.leading[checked] + reach.by_block[checked // BLOCK_DOCUMENTS]
            )
            bounds[: len(checked)] = partial[checked] + from_long
        return pivots, bounds

    def _evaluate(
        self, documents: np.ndarray, partial: np.ndarray, long: np.ndarray
    ) -> np.ndarray:
        """Move the long lists to some documents, to complete their scores from the short ones."""
        self.evaluated += len(documents)
        cells = documents[:, None] + long * np.intp(len(self.masses))
        return partial[documents] + self.long_scores.take(cells).sum(
            axis=1, dtype=float
        )

    def _opening_threshold(self, lists: np.ndarray, long: np.ndarray, k: int) -> float:
        """A score that k documents reach: the least among the k that lead on the short lists."""
        if k > len(self.masses):
            return 0.0
        partial = self.short_lists.sums(lists)
        return self._evaluate(np.argpartition(-partial, k - 1)[:k], partial, long).min()
