"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from orderloom.llm import queries


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_vocabulary(queries.PACKED_END_ID)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends an end token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    def encode_text(text, end_id=vocabulary.end_id):
        return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]

    return encode_text
