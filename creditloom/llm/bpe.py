"""Byte-level BPE encoding and decoding with a published rank file. Neither needs a shuffle."""

import base64
import os
from collections.abc import Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.llm.arrays import from_lists, offsets, run_sums, to_lists, to_numpy
from creditloom.llm.batches import with_kernel_columns, value_lengths
from creditloom.llm.byte_pairs import PairRanks, merge_pieces
from creditloom.llm.documents import sanitized_text
from creditloom.llm.tokens import contains_pattern
from creditloom.sources.files import join_path

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used to train the published ranks; tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"


def _pretokenize(pattern: str, text: str, has_recent_characters: bool) -> list[str]:
    """Split a text into pieces matching ``pattern``.

    The ``regex`` module adopts new Unicode versions before tokenizer libraries, which treat unknown
    letters and digits as symbols. For compatibility, those unknown to Arrow are treated likewise.
    """
    if not has_recent_characters:
        return regex.findall(pattern, text, concurrent=False)
    characters = pa.array(set(text))
    non_alnum = "".join(
        characters.filter(pc.invert(pc.utf8_is_alnum(characters))).to_pylist()
    )
    replacements = dict.fromkeys(
        map(ord, regex.findall(r"[\p{L}\p{N}]", non_alnum)), "?"
    )
    matches = regex.finditer(pattern, text.translate(replacements))
    return [text[match.start() : match.end()] for match in matches]


class Tokenizer:
    """A byte-level BPE tokenizer with no special tokens. Uses a few megabytes of memory."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must rank all 256 single bytes")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pair_ranks = PairRanks(ranks)

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as token ids. Pieces already in the vocabulary skip merging."""
        pieces = pieces.cast(pa.binary())
        vocab_ids = pc.index_in(pieces, self.tokens)
        in_vocab = to_numpy(vocab_ids.is_valid())
        oov_pieces = pieces.filter(~in_vocab)
        lengths = value_lengths(oov_pieces)
        data = np.frombuffer(oov_pieces.buffers()[2], np.uint8, lengths.sum())
        merged_ids, merged_lengths = merge_pieces(
            self.pair_ranks, self.byte_ids[data], lengths
        )

        token_counts = np.ones(len(pieces), np.int32)
        token_counts[~in_vocab] = merged_lengths
        vocab_mask = np.repeat(in_vocab, token_counts)
        ids = np.empty(len(vocab_mask), np.int32)
        ids[vocab_mask], ids[~vocab_mask] = to_numpy(vocab_ids.drop_null()), merged_ids
        return to_lists(ids, token_counts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct piece is encoded only once per batch."""
        has_unassigned = contains_pattern(texts, _UNASSIGNED_CHAR_PATTERN)
        pretokenized = map(
            _pretokenize, repeat(self.pattern), to_numpy(texts), has_unassigned
        )
        chunks = [pa.array(pieces, pa.string()) for pieces in pretokenized]
        pieces = (
            pa.chunked_array(chunks, pa.string()).combine_chunks().dictionary_encode()
        )
        ids, lengths = from_lists(
            self.encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_lists(
            ids, run_sums(lengths, np.array([len(chunk) for chunk in chunks], int))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is not in the vocabulary."""
        ids, lengths = from_lists(id_lists)
        ids = to_numpy(ids.fill_null(-1))
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets(lengths), tokens), b"")


def load_tokenizer(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a file of base64 tokens and ranks, by default in ``$TOKENIZER_DIR``.

    Local paths are opened only on the submitting machine; URIs are read through Spark.
    """
    path = path or join_path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if "://" in path:
        content = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    else:
        with open(path, "rb") as file:
            content = file.read()
    entries = (line.split() for line in content.splitlines() if line)
    return Tokenizer(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, empty for null or empty text. Special tokens are encoded as plain text."""
    schema = "token_ids array<int>"
    return with_kernel_columns(
        docs, lambda texts: [tokenizer.encode(texts)], schema, sanitized_text()
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    A null list decodes to empty bytes; a list containing a null or unknown id decodes to null.
    """
    return with_kernel_columns(
        df, lambda ids: [tokenizer.decode(ids)], "decoded binary", col("token_ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in one JVM-to-Python round trip."""

    def kernel(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return with_kernel_columns(
        docs, kernel, "token_ids array<int>, decoded binary", sanitized_text()
    )
