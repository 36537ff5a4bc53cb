"""Fixtures that load the same vocabulary with wayfeed and with the reference tokenizers library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from wayfeed.llm.bpe import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
