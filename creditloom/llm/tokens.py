"""Splitting an Arrow batch of texts into words or search terms, inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creditloom.llm.arrays import SparseRows, from_lists, run_ids, run_sums, to_numpy

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


class Tokens(NamedTuple):
    """The tokens of some texts. Work on a token is done once, on its ``vocabulary`` entry."""

    vocabulary: pa.Array
    ids: np.ndarray
    sizes: np.ndarray

    def bags(self) -> SparseRows:
        """How often each text holds each entry of the vocabulary."""
        return SparseRows.tally(run_ids(self.sizes), self.ids, len(self.sizes))


def split_words(texts: pa.Array) -> Tokens:
    """The words of each text: the runs of characters between ASCII white space."""
    pieces, sizes = from_lists(pc.ascii_split_whitespace(texts))
    filled = to_numpy(pc.binary_length(pieces)) > 0
    if not filled.all():
        pieces = pieces.filter(filled)
        sizes = run_sums(filled, sizes, np.int32)
    encoded = pieces.dictionary_encode()
    return Tokens(encoded.dictionary, to_numpy(encoded.indices), sizes)


def split_terms(texts: pa.Array) -> Tokens:
    """The terms of each text: its runs of letters and digits, in lower case."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    validity, edges, data = lowered.buffers()
    # A byte table replaces ASCII punctuation many times faster than a regular expression does.
    spaced = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return split_words(
        pa.Array.from_buffers(lowered.type, len(lowered), [validity, edges, spaced])
    )


def lookup_indices(table: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Where each entry of a vocabulary is in a table of distinct strings, or -1.

    The vocabulary is what gets hashed, as it is the smaller of the two.
    """
    entries = pc.index_in(table, vocabulary)
    places = np.full(len(vocabulary), -1)
    places[to_numpy(entries.drop_null())] = np.flatnonzero(to_numpy(entries.is_valid()))
    return places


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    encoded = to_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def contains_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Whether each string contains a match of an RE2 pattern."""
    return to_numpy(pc.match_substring_regex(strings, pattern))
