"""Shared corpus and tokenizer fixtures for the LLM tests."""

import os

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import odd_corpus, write_corpus
from wickline.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Directory containing an edge-case corpus with many nulls, duplicates and unusual texts."""
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    """Directory in which every corpus table is empty."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    """Corpus directory, parametrized over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """The default tokenizer, loaded directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
