"""Ragged and sparse NumPy arrays, stored as a flat array split into runs (contiguous segments)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    run_offsets = offsets(sizes)
    return np.repeat(starts - run_offsets[:-1], sizes) + np.arange(run_offsets[-1])


def run_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run along the last axis; empty runs sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), dtype or values.dtype)
    nonempty_runs = np.flatnonzero(sizes)
    sums[..., nonempty_runs] = np.add.reduceat(
        values, offsets(sizes)[nonempty_runs], -1, sums.dtype
    )
    return sums


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of runs with at most ``limit`` values each; a longer run gets its own slice."""
    run_offsets, start = offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(run_offsets, run_offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and run sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and run sizes of an Arrow list array; null lists become empty runs."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any type to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: each row is a run of ``columns`` and their ``values``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def tally(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Count occurrences of each (row, column) pair. Column indices must be below 2**32."""
        keys, counts = np.unique(
            rows << 32 | columns.astype(np.int64), return_counts=True
        )
        return cls(
            np.bincount(keys >> 32, minlength=num_rows), keys & 0xFFFFFFFF, counts
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        indices = concat_ranges(offsets(self.sizes)[rows], self.sizes[rows])
        return SparseRows(self.sizes[rows], self.columns[indices], self.values[indices])

    def beside(self, other: "SparseRows") -> "SparseRows":
        """Concatenate each row's entries with those of the corresponding row in ``other``."""
        row_ends = np.repeat(offsets(self.sizes)[1:], other.sizes)
        columns = np.insert(self.columns, row_ends, other.columns)
        values = np.insert(self.values, row_ends, other.values)
        return SparseRows(self.sizes + other.sizes, columns, values)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a vector, or batch of vectors, of column weights."""
        return run_sums(weights.take(self.columns, axis=-1) * self.values, self.sizes)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return each column's weighted sum for a vector, or batch of vectors, of row weights."""
        if row_weights.ndim > 1:
            return np.stack(
                [self.column_sums(weights, num_columns) for weights in row_weights]
            )
        weighted_values = np.repeat(row_weights, self.sizes) * self.values
        return np.bincount(self.columns, weighted_values, num_columns).astype(
            float, copy=False
        )
