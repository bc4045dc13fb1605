"""Shared tokenizer fixtures for the corpus tests."""

import pytest
import tokenizers

from indexloom.llm import tables


@pytest.fixture(scope="session")
def tokenizer():
    return tables.load_standard_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(tables.tokenizer_path())
