"""Tokenizer fixtures, loaded from the directory set in ``TOKENIZER_DIR``."""

import pytest

from nightledger.llm.vocabularies import (
    TIKTOKEN_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    Vocabulary,
)


@pytest.fixture(scope="session")
def piece_model(spark) -> Vocabulary:
    return Vocabulary.read(spark, SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def byte_ranks(spark) -> Vocabulary:
    return Vocabulary.read(spark, TIKTOKEN_RANKS_FILE)
