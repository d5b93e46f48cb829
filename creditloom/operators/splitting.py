"""Stratified random splits with exact class quotas, without sorting or shuffling the rows.

Each loan gets a seeded 64-bit hash of its key, and each class is split at the hash cutoffs that
have exactly the required number of loans below them. The cutoffs are found by radix selection on
small histograms. A loan's split then depends only on its own key and label, so it is deterministic
across passes, partitionings and retries.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64

from creditloom.functions.numbers import round_half_even
from creditloom.policy import LABEL, LOAN_KEY, SEED
from creditloom.sources.tables import create_small_dataframe

SPLIT = "split"
TRAIN = "train"
TEST = "test"
TEST_SHARE = Fraction(1, 5)
CLASSES = (0, 1)

_HASH_BITS = 64
_RADIX_BITS = 11
_SUMMARY_SCHEMA = (
    "split string, default bigint, loans bigint, split_loans bigint, default_rate double, "
    "weight double"
)

ClassCounts = Mapping[int, int]


class SplitError(ValueError):
    """Raised when the rows cannot be split as requested."""


def split_hash(*seeds: int | str) -> Column:
    """Hash the loan key. For fixed seeds XXH64 is one-to-one on keys, so hashes never collide."""
    return xxhash64(*map(lit, seeds), col(LOAN_KEY))


def in_stable_holdout(test_share: Fraction = TEST_SHARE, seed: int = SEED) -> Column:
    """Test whether a loan is in the fixed holdout, independent of its label and of other loans.

    Quotas are only approximate, but models trained at different times share the same holdout.
    """
    return split_hash(seed) < int(test_share * 2**_HASH_BITS) - 2 ** (_HASH_BITS - 1)


def class_sizes(rows: DataFrame) -> dict[int, int]:
    """Count the rows in each class."""
    return _fill_class_sizes(dict(rows.groupBy(_checked_label()).count().collect()))


def _checked_label() -> Column:
    return when(col(LABEL).isin(*CLASSES), col(LABEL))


def _fill_class_sizes(counts: Mapping[int | None, int]) -> dict[int, int]:
    if None in counts:
        raise SplitError(f"{counts[None]} rows have a label other than 0 or 1")
    return {label: counts.get(label, 0) for label in CLASSES}


def holdout_quotas(
    sizes: ClassCounts, test_share: Fraction = TEST_SHARE
) -> dict[str, ClassCounts]:
    """Compute the per-class row counts for ``test`` and ``train``.

    The test size is rounded up. Training rows are allocated to the classes proportionally by the
    largest remainder method, with ties going to class 0.
    """
    total = sum(sizes.values())
    test_size = math.ceil(total * test_share)
    train_size = total - test_size
    if min(*sizes.values(), test_size, train_size) < 2:
        raise SplitError(
            f"Each class and each part needs two rows or more; the classes have {dict(sizes)}, "
            f"and the parts would have {train_size} and {test_size}"
        )
    # With two classes the remainders sum to one, so rounding class 0 half up determines both.
    train_negatives = math.floor(
        Fraction(train_size * sizes[0], total) + Fraction(1, 2)
    )
    train = {0: train_negatives, 1: train_size - train_negatives}
    return {
        TEST: {label: sizes[label] - train[label] for label in CLASSES},
        TRAIN: train,
    }


def fold_quotas(sizes: ClassCounts, num_folds: int) -> dict[int, ClassCounts]:
    """Divide each class among folds 1 to ``num_folds``, with counts differing by at most one."""
    return {
        fold: {
            label: (size + num_folds - fold) // num_folds
            for label, size in sizes.items()
        }
        for fold in range(1, num_folds + 1)
    }


def balanced_weights(sizes: ClassCounts) -> dict[int, float]:
    """Compute class weights that give both classes the same total weight."""
    if not all(sizes.values()):
        raise SplitError(f"Both classes are needed, but their sizes are {dict(sizes)}")
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def weight_column(weights: Mapping[int, float]) -> Column:
    """Map each row's label to its class weight."""
    return when(col(LABEL) == 1, weights[1]).otherwise(weights[0])


def describe_split(spark: SparkSession, quotas: Mapping[str, ClassCounts]) -> DataFrame:
    """Summarize each split's size and default rate, and the balanced training class weights."""
    weights = balanced_weights(quotas[TRAIN])
    rows = []
    for split, sizes in quotas.items():
        total = sum(sizes.values())
        for label, size in sizes.items():
            weight = weights[label] if split == TRAIN else None
            rows.append((split, label, size, total, sizes[1] / total, weight))
    summary = create_small_dataframe(spark, rows, _SUMMARY_SCHEMA)
    return summary.withColumn("default_rate", round_half_even(col("default_rate"), 3))


@dataclass(frozen=True)
class _Cut:
    """Search state for one cutoff: its hash prefix and its rank within that prefix (``owed``)."""

    label: int
    prefix: int
    owed: int

    def narrowed(self, histogram: Mapping[int, int]) -> "_Cut":
        """Extend the prefix by one radix digit, given the class's row count per extended prefix."""
        remaining = self.owed
        for prefix in sorted(histogram):
            if remaining < histogram[prefix]:
                return _Cut(self.label, prefix, remaining)
            remaining -= histogram[prefix]
        raise SplitError("The rows changed while they were being split")


class StratifiedSplitter:
    """Assigns labelled rows to splits by hash. Each pass reads only the key and the label."""

    def __init__(self, rows: DataFrame, seed: int = SEED):
        self._lot = split_hash(seed)
        self._rows = rows.select(_checked_label().alias(LABEL), self._lot.alias("lot"))
        self._first_digits = self._histograms(self._rows, _HASH_BITS - _RADIX_BITS)
        self.sizes = _fill_class_sizes(
            {label: sum(h.values()) for label, h in self._first_digits.items()}
        )

    @staticmethod
    def _histograms(rows: DataFrame, shift: int) -> dict[int, dict[int, int]]:
        """Count rows by class and hash prefix: at most 2,048 bins per class and pending cutoff."""
        histograms = defaultdict(dict)
        prefix_counts = rows.groupBy(LABEL, shiftright("lot", shift)).count()
        for label, prefix, count in prefix_counts.collect():
            histograms[label][prefix] = count
        return histograms

    def _cutoffs(
        self, target_ranks: Sequence[tuple[int, int]]
    ) -> dict[tuple[int, int], int]:
        """For each ``(label, rank)``, find a hash with exactly ``rank`` class rows below it."""
        shift = _HASH_BITS - _RADIX_BITS
        cuts = {
            (label, rank): _Cut(label, 0, rank).narrowed(self._first_digits[label])
            for label, rank in target_ranks
        }
        cutoffs = {}
        while True:
            cutoffs |= {
                key: cut.prefix << shift for key, cut in cuts.items() if not cut.owed
            }
            cuts = {key: cut for key, cut in cuts.items() if cut.owed}
            if not cuts:
                return cutoffs
            if not shift:
                raise SplitError(f"Exact quotas need a unique {LOAN_KEY}")
            is_candidate = shiftright("lot", shift).isin(
                [cut.prefix for cut in cuts.values()]
            )
            bits = min(_RADIX_BITS, shift)
            shift -= bits
            histograms = self._histograms(self._rows.filter(is_candidate), shift)
            for key, cut in cuts.items():
                bins = {
                    p: n
                    for p, n in histograms[cut.label].items()
                    if p >> bits == cut.prefix
                }
                cuts[key] = cut.narrowed(bins)

    def deal(self, quotas: Mapping[str | int, ClassCounts]) -> Column:
        """Return a column assigning each row to a split, given each split's class quotas."""
        bounds = {
            label: list(
                zip(quotas, accumulate(sizes[label] for sizes in quotas.values()))
            )
            for label in CLASSES
        }
        cutoffs = self._cutoffs(
            [
                (label, end)
                for label in CLASSES
                for _, end in bounds[label]
                if end < self.sizes[label]
            ]
        )
        cases = []
        for label in CLASSES:
            for split, end in bounds[label]:
                in_split = col(LABEL) == label
                if (label, end) in cutoffs:
                    in_split &= self._lot < cutoffs[label, end]
                cases.append(when(in_split, split))
        return coalesce(*cases)


@dataclass(frozen=True)
class Holdout:
    """Rows assigned to ``train`` or ``test`` in the ``split`` column, with per-class counts."""

    rows: DataFrame
    quotas: Mapping[str, ClassCounts]

    def part(self, name: str) -> DataFrame:
        """Return the rows of the named split, without the ``split`` column."""
        return self.rows.filter(col(SPLIT) == name).drop(SPLIT)

    def size(self, name: str) -> int:
        """Return the row count of the named split."""
        return sum(self.quotas[name].values())


def stratified_split(
    rows: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> Holdout:
    """Randomly split labelled rows into train and test sets, preserving the class ratio."""
    splitter = StratifiedSplitter(rows, seed)
    quotas = holdout_quotas(splitter.sizes, test_share)
    return Holdout(rows.withColumn(SPLIT, splitter.deal(quotas)), quotas)
