"""Tokenize whole documents using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderloom.llm.batches import (
    expand_ranges,
    pack,
    unpack_binary_column,
    slice_by_weight,
)
from orderloom.llm.corpus import doc_id, text_bytes
from orderloom.shipping import ship_package

_SLICE_BYTES = 1 << 20
_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 500
_PROBE_TEXT = "It's  a Test,\tof 12 words... (and É. x.y)\n\nend.".encode()

# Byte classes used to detect word boundaries.
_OTHER, _LETTER, _STOP, _SPACE = range(4)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if byte.isalpha()
        else _SPACE if byte.isspace() else _STOP if byte in b".," else _OTHER
    )
    for byte in map(int.to_bytes, range(256))
)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A serialized tokenizer with its end-of-document id, token id dtype and end-of-word mask."""

    definition: str
    end_id: int
    id_type: np.dtype
    ends_word: np.ndarray

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> Vocabulary:
        """Load a tokenizer file, needed only on the driver. `end_id` terminates each document."""
        definition = Path(path).read_text(encoding="utf-8")
        ends_word = _word_end_mask(Tokenizer.from_str(definition))
        if not 0 <= end_id < len(ends_word):
            raise ValueError(f"{end_id} is no id of {path}")
        id_type = np.dtype("<u2" if len(ends_word) <= 1 << 16 else "<u4")
        return cls(definition, end_id, id_type, ends_word)

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode one partition for `tokenize`, given batches of `doc_id` and binary `text`."""
        encoder = _get_worker_encoder(self.definition, self.id_type)
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).to_numpy()
            parts = [
                batch[row_slice]
                for row_slice in slice_by_weight(text_sizes, _SLICE_BYTES)
            ]
            encoded = encoder.encode([part["text"] for part in parts])
            for part, (ids, offsets) in zip(parts, encoded, strict=True):
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                offsets += np.arange(len(offsets))
                columns = [
                    part["doc_id"],
                    np.diff(offsets),
                    pack(terminated_ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])
        # The worker is reused across tasks, and Arrow would otherwise retain hash table memory.
        pa.default_memory_pool().release_unused()


def tokenize(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each document, preserving row order.

    `ids` is a binary column of `vocabulary.id_type` values. Both `ids` and `n_tokens` include the
    end-of-document token. No other special tokens are added, and text is never truncated. Null or
    empty text yields only the end-of-document token; invalid UTF-8 is decoded as U+FFFD.
    """
    ship_package(documents_df.sparkSession)
    texts_df = documents_df.select(doc_id(), text_bytes().alias("text"))
    return texts_df.mapInArrow(
        vocabulary.encode_batches, "doc_id long, n_tokens long, ids binary"
    )


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` as little-endian uint32, regardless of their storage dtype."""
    return zlib.crc32(ids.astype("<u4"))


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word where possible, with identical output.

    Caching requires a tokenizer that marks word ends and drops whitespace, so that a word's ids
    are independent of its context. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._ends_word = _word_end_mask(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._word_ids = np.empty(0, id_type)
        self._word_bounds = np.zeros(1, np.int64)

        probe_words = _split_words(pa.array([_PROBE_TEXT]))[0].to_pylist()
        self._by_word = not self._ends_word.all() and np.array_equal(
            self._encode_each(probe_words)[0], self._encode_each([_PROBE_TEXT])[0]
        )

    def encode(
        self, parts: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each array of UTF-8 texts."""
        if not self._by_word:
            yield from (self._encode_each(texts.to_pylist()) for texts in parts)
            return
        words, text_offsets = zip(*map(_split_words, parts), strict=True)
        # Append an empty word so that a dictionary exists even when all texts are empty.
        dict_chunks = pa.chunked_array([*words, [b""]]).dictionary_encode().chunks
        starts, lengths = self._look_up(dict_chunks[-1].dictionary)
        remaining = pa.chunked_array([chunk.indices for chunk in dict_chunks])
        for offsets in text_offsets:
            indices = remaining[: offsets[-1]].to_numpy()
            remaining = remaining[offsets[-1] :]
            token_counts = lengths[indices]
            yield self._word_ids[
                expand_ranges(starts[indices], token_counts)
            ], _lengths_to_offsets(token_counts)[offsets]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offsets and token counts of the distinct `words`, caching any misses."""
        # Frequent words tend to appear early, so evict the newest entries.
        cached_words = self._words[:_REMEMBERED_WORDS]
        cached_offsets = self._word_bounds[: len(cached_words) + 1]
        # Build the hash table on the requested words rather than on the much larger cache.
        positions = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        id_chunks = [self._word_ids[: cached_offsets[-1]]]
        offset_chunks = [cached_offsets]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            new_ids, lengths = self._encode_words(
                new_words[start : start + _WORDS_PER_CALL].to_numpy(False)
            )
            id_chunks.append(new_ids)
            offset_chunks.append(offset_chunks[-1][-1] + np.cumsum(lengths))
        self._words, self._word_ids, self._word_bounds = (
            pa.concat_arrays([cached_words, new_words]),
            np.concatenate(id_chunks),
            np.concatenate(offset_chunks),
        )
        starts = self._word_bounds[cache_indices]
        return starts, self._word_bounds[cache_indices + 1] - starts

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `words` and the token count of each word.

        Alphabetic words are joined and encoded as one text, which is twice as fast. Each yields
        at least one end-of-word token, so if there are exactly as many of those tokens as words,
        the ids can be split on them. Otherwise the words are encoded individually.
        """
        texts = [word.strip().decode(errors="replace") for word in words]
        is_alpha = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        alpha_ids, _ = self._encode_each([b" ".join(words[is_alpha])])
        alpha_offsets = np.flatnonzero(np.append(True, self._ends_word[alpha_ids]))
        if len(alpha_offsets) != is_alpha.sum() + 1:
            alpha_ids, alpha_offsets = self._encode_each(words[is_alpha])
        other_ids, other_offsets = self._encode_each(words[~is_alpha])

        lengths = np.empty(len(words), np.int64)
        lengths[is_alpha], lengths[~is_alpha] = np.diff(alpha_offsets), np.diff(
            other_offsets
        )
        ids = np.empty(lengths.sum(), self._id_type)
        is_alpha_token = np.repeat(is_alpha, lengths)
        ids[is_alpha_token], ids[~is_alpha_token] = alpha_ids, other_ids
        return ids, lengths

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), self._id_type
        )
        return ids, _lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, id_type: np.dtype) -> TextEncoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition, id_type)


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of end-of-word token ids. Without an end-of-word suffix, all tokens match."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    vocab = tokenizer.get_vocab()
    mask = np.zeros(max(vocab.values()) + 1, bool)
    mask[[token_id for token, token_id in vocab.items() if token.endswith(suffix)]] = (
        True
    )
    return mask


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and per-text offsets.

    A full stop or comma after a letter starts a new word, which reduces word cardinality.
    """
    data, text_offsets = unpack_binary_column(texts, np.uint8)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.append(byte_classes == _SPACE, True)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pack(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, include_initial=True)
