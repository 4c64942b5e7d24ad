"""BM25 over tokenized documents: corpus-wide statistics, term weights and an inverted index.

A term is the 32-bit hash of a word, that is, of the token ids up to a word boundary. Document
frequencies are counted over all documents in a fixed number of hash buckets, so memory use is
independent of corpus size and no word is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    expand_ranges,
    pack,
    find_run_boundaries,
    unpack_binary_column,
    slice_by_weight,
)
from orderloom.llm.tokens import Vocabulary

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

TOKENS_PER_BATCH = 1 << 17

_BUCKET_BITS = 20
_NUM_STRIPES = 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Postings(NamedTuple):
    """One entry per distinct (document, term) pair, sorted by both. Documents are 0-indexed."""

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def build_postings(
    token_ids: np.ndarray, bounds: np.ndarray, ends_word: np.ndarray
) -> Postings:
    """Build postings for the documents `token_ids[bounds[n]:bounds[n + 1]]`.

    The last token of a document is always treated as a word boundary.
    """
    is_word_end = ends_word[token_ids]
    is_word_end[bounds[1:] - 1] = True
    # A word's hash is the sum of its token hashes, each mixed with the next token in the word.
    token_hashes = _mix_hash(token_ids.astype(np.uint32) + 1)
    token_hashes[:-1] += (token_hashes[1:] >> 3) * ~is_word_end[:-1]
    word_ends = np.flatnonzero(is_word_end)
    prefix_sums = np.cumsum(_mix_hash(token_hashes), dtype=np.uint32)[word_ends]
    terms = np.diff(prefix_sums, prepend=np.uint32(0))

    word_counts = np.diff(np.searchsorted(word_ends, bounds))
    keys = np.sort(np.repeat(np.arange(len(word_counts)) << 32, word_counts) | terms)
    run_bounds = find_run_boundaries(keys)
    distinct_keys = keys[run_bounds[:-1]]
    return Postings(
        distinct_keys >> 32, distinct_keys.astype(np.uint32), np.diff(run_bounds)
    )


@dataclass(frozen=True, eq=False)
class CorpusStatistics:
    """Corpus-wide statistics for BM25 scoring. Uses 4 MiB regardless of corpus size."""

    documents: int
    tokens: int
    idf_by_slot: np.ndarray

    def weights(self, postings: Postings, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each posting's contribution to its document's score when the term is queried."""
        length_norm = K1 * (1 - B + B * doc_lengths * (self.documents / self.tokens))
        saturation = (
            postings.counts
            * (K1 + 1)
            / (postings.counts + length_norm[postings.documents])
        )
        return self.idf_by_slot[_term_buckets(postings.terms)] * saturation


def compute_corpus_statistics(
    tokenized_df: DataFrame, vocabulary: Vocabulary
) -> CorpusStatistics:
    """Compute BM25 statistics over all rows of `tokenized_df`.

    Each task emits its partial counts once, split into stripes (contiguous ranges of buckets).
    """
    id_type = vocabulary.id_type
    ends_word = vocabulary.ends_word
    stripe_schema = "stripe long, counts binary"

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["n_tokens"].to_numpy(), TOKENS_PER_BATCH
            ):
                terms = build_postings(
                    *unpack_binary_column(batch["ids"][row_slice], id_type), ends_word
                ).terms
                np.add.at(counts, _term_buckets(terms), 1)
        if counts.any():
            bounds = np.linspace(0, len(counts), _NUM_STRIPES + 1, dtype=np.int64)
            packed = pack(counts.astype(np.uint32), bounds)
            yield pa.record_batch({"stripe": np.arange(_NUM_STRIPES), "counts": packed})

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack_binary_column(batch["counts"], np.uint32)[0]
            .reshape(len(batch), -1)
            .sum(0, np.int64)
            for batch in batches
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "counts": [total.tobytes()]})

    num_documents, num_tokens = tokenized_df.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    partial_counts_df = tokenized_df.select("n_tokens", "ids").mapInArrow(
        count_terms, stripe_schema
    )
    totals = (
        partial_counts_df.groupBy("stripe")
        .applyInArrow(sum_counts, stripe_schema)
        .toArrow()
        .sort_by("stripe")
    )
    doc_frequencies = np.frombuffer(b"".join(totals["counts"].to_pylist()), np.int64)
    # Cap the frequencies: terms that collide in a bucket can count the same document twice.
    idf = np.log(
        (num_documents + 1) / (np.minimum(doc_frequencies, num_documents) + 0.5)
    )
    return CorpusStatistics(num_documents, num_tokens, idf.astype(np.float32))


def compute_minhash_signatures(postings: Postings, weights: np.ndarray) -> np.ndarray:
    """Pack two sampled terms per document into a signature that similar documents tend to share.

    Each sample is a weighted MinHash: a term's hash determines an exponential variate, which is
    divided by the term's weight, and the term with the smallest value is selected.
    """
    doc_starts = find_run_boundaries(postings.documents)[:-1]

    def sample_terms(hashes: np.ndarray) -> np.ndarray:
        variates = -np.log((hashes + 0.5) / 2**32) / weights
        min_indices = np.flatnonzero(
            variates == np.minimum.reduceat(variates, doc_starts)[postings.documents]
        )
        return postings.terms[
            min_indices[np.searchsorted(min_indices, doc_starts)]
        ].astype(np.int64)

    hashes = _mix_hash(postings.terms)
    return sample_terms(hashes) << 32 | sample_terms(_mix_hash(hashes))


class InvertedIndex:
    """Posting lists for the documents in one shard."""

    def __init__(self, postings: Postings, weights: np.ndarray) -> None:
        sorted_keys = np.sort(
            postings.terms.astype(np.int64) << 31 | np.arange(len(weights))
        )
        order = sorted_keys & (1 << 31) - 1
        list_bounds = find_run_boundaries(sorted_keys >> 31)
        self._documents = postings.documents[order]
        self._weights = weights[order]
        self._terms_of = find_run_boundaries(postings.documents)
        # For each posting in document order, store the start and length of its term's posting list.
        lengths = np.diff(list_bounds)
        self._list_starts, self._list_lengths = np.empty((2, len(order)), np.int64)
        self._list_starts[order] = np.repeat(list_bounds[:-1], lengths)
        self._list_lengths[order] = np.repeat(lengths, lengths)

    def scores(self, query_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of `query_doc` as the query."""
        term_slice = slice(self._terms_of[query_doc], self._terms_of[query_doc + 1])
        hits = expand_ranges(
            self._list_starts[term_slice], self._list_lengths[term_slice]
        )
        return np.bincount(
            self._documents[hits], self._weights[hits], len(self._terms_of) - 1
        )


def _term_buckets(terms: np.ndarray) -> np.ndarray:
    return terms >> (32 - _BUCKET_BITS)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> 15)
