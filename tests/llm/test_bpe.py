"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from creditloom.llm.queries import bpe_round_trip
from tests.llm import corpus


def make_tiktoken_encoder(tokenizer: Tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_tiktoken_encoder(tokenizer)


def encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return tokenizer.encode(pa.array(texts, pa.string())).to_pylist()


@given(st.lists(st.text() | st.text("ab 's\n\t1.é\x1c\x85 "), max_size=5))
@settings(deadline=None)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_leftmost_first_for_all_buckets_and_oversized_pieces(
    tokenizer, expected_ids
):
    rng = random.Random(0)
    sizes = [*range(1, 70), 127, 128, 129, 511, 512, 513, 20_000]
    texts = [unit * size for size in sizes for unit in ("a", "-", "ab", " ", "日")]
    texts += ["".join(rng.choices("etaoin", k=size)) for size in sizes]
    assert encode(tokenizer, texts) == [expected_ids(text) for text in texts]


def test_splitting_matches_tiktoken_across_unicode_range(tokenizer, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert encode(tokenizer, texts) == [expected_ids(text) for text in texts]


def test_piece_in_vocabulary_is_encoded_without_merges():
    small_tokenizer = Tokenizer(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"cd": 257}
    )
    texts = ["abc", "abcd", "cdcd"]
    assert encode(small_tokenizer, texts) == [[256], [97, 98, 257], [257, 257]]
    assert encode(small_tokenizer, texts) == list(
        map(make_tiktoken_encoder(small_tokenizer), texts)
    )


@pytest.mark.parametrize("sample", [True, False])
def test_round_trip_digests_match_tiktoken(
    spark, small_corpus, tmp_path, expected_ids, sample
):
    data_dir = (
        small_corpus
        if sample
        else corpus.write_corpus(tmp_path, corpus.make_edge_case_rows())
    )

    def build_expected_row(row: dict) -> tuple:
        text = row["text"] or ""
        ids = expected_ids(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return row["doc_id"], len(ids), *digests

    actual = Counter(map(tuple, bpe_round_trip(spark, data_dir).collect()))
    assert actual == Counter(map(build_expected_row, corpus.read_rows(data_dir)))


def test_encoding_then_decoding_restores_every_text(spark, tokenizer):
    rows = [*corpus.make_edge_case_rows(), (30, "a <|endoftext|> b", "a")]
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, rows), "token_ids", "DECODED"
    )
    actual = decode_tokens(encode_texts(docs, tokenizer), tokenizer).collect()
    assert len(actual) == len(rows) and corpus.colliding_columns_preserved(actual)
    assert all(bytes(row.decoded).decode() == (row.text or "") for row in actual)


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [64], [64, 50256], [-1], [64, None]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in decode_tokens(df, tokenizer).collect()]
    assert decoded == [b"", b"", b"a", None, None, None]


def test_encoding_empty_input_returns_no_rows(spark, tokenizer):
    assert encode_texts(corpus.documents(spark, []), tokenizer).collect() == []
