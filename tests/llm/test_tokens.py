"""Test that word-by-word encoding matches running the tokenizer on full texts."""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import tokens
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text

WHITESPACE_CHARS = " \t\n\r\x0b\x0c\x1c\x85\N{NO-BREAK SPACE}\N{LINE SEPARATOR}"
COMBINING_MARKS = (
    "\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}\N{COMBINING LONG SOLIDUS OVERLAY}"
)
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *COMBINING_MARKS,
    *"'.,!<aZJ09éİΣß漢\N{DEVANAGARI LETTER QA}",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.TextEncoder(vocabulary.definition, vocabulary.id_type)


def encode_parts(encoder, batches):
    results = encoder.encode([pa.array(texts, pa.binary()) for texts in batches])
    return [
        ids[start:end].tolist()
        for ids, offsets in results
        for start, end in pairwise(offsets)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=4), min_size=1, max_size=3))
def test_encoder_matches_tokenizer_for_any_text(encoder, encode, batches):
    assert encode_parts(encoder, batches) == [
        encode(text)[:-1] for texts in batches for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = tokens.TextEncoder(vocabulary.definition, vocabulary.id_type)
    for text in ["", *(random_text(n, 900, vocabulary=700) for n in range(3)), ""]:
        assert encode_parts(encoder, [[text]]) == [encode(text)[:-1]]


def test_invalid_utf8_is_decoded_as_replacement_character(encoder, encode):
    # The bytes are corrupted on purpose.
    assert encode_parts(encoder, [[b"caf\xc3 ok"]]) == [
        encode("caf\N{REPLACEMENT CHARACTER} ok")[:-1]
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = list(enumerate(text for _, text, _ in EDGE_CASE_ROWS))
    actual = tokens.tokenize(
        documents(spark, rows), tokens.Vocabulary.load(path, 50256)
    ).collect()
    tokenizer = Tokenizer.from_file(path)
    assert {row.doc_id: np.frombuffer(row.ids, "<u2").tolist() for row in actual} == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50256]
        for n, text in rows
    }
