"""Shared fixtures for the corpus operator tests."""

import pytest

from creditloom.llm.bpe import Tokenizer, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def small_corpus(small_book) -> str:
    return small_book


@pytest.fixture(scope="session")
def medium_corpus(medium_book) -> str:
    return medium_book


@pytest.fixture(scope="session")
def large_corpus(large_book) -> str:
    return large_book
