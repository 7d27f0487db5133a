"""Fixture that loads the reference tokenizer with the ``tokenizers`` library."""

import os

import pytest
from tokenizers import Tokenizer

from draughtline.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
