from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from corpuslab.llm.jobs import default_tokenizer


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a full text to token ids using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
