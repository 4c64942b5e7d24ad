"""Test that sequence packing is lossless and that its retrieval matches a reference BM25."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import bm25, packing, queries
from orderloom.llm.batches import unpack_binary_column
from orderloom.llm.tokens import tokenize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    crc_of_ids,
    documents,
    random_text,
    load_texts,
)
from tests.support import sorted_rows


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        assert piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def largest_task_share(pieces_df):
    task_totals_df = pieces_df.groupBy(F.shiftright("sequence_id", 32)).agg(
        F.sum("length")
    )
    token_counts = [count for _, count in sorted_rows(task_totals_df)]
    return max(token_counts) / sum(token_counts)


def test_sample_corpus_pieces_cover_documents_and_sequences_without_gaps(
    spark, shop, encode
):
    pieces = queries.packed_pieces(spark, shop).coalesce(1).orderBy("start").collect()
    ids_by_doc = {doc_id: encode(text, 1) for doc_id, text in load_texts(shop).items()}
    covered = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc_of_ids(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        covered[piece.doc_id] += piece.length
    assert covered == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) == 2048
    assert lengths.total() / (2048 * len(lengths)) > 0.995


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary, encode):
    pieces_df = packing.pack_documents(
        documents(spark, EDGE_CASE_ROWS), vocabulary, 128, 100
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(pieces_df).collect()
    }
    sorted_pieces = pieces_df.orderBy("start").collect()
    reconstructed = defaultdict(tuple)
    for piece in sorted_pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, vocabulary.id_type)
        reconstructed[piece.doc_id, piece.row_id] += tuple(
            ids[piece.offset :][: piece.length].tolist()
        )
    assert Counter(
        (doc_id, ids) for (doc_id, _), ids in reconstructed.items()
    ) == Counter((doc_id, tuple(encode(text))) for doc_id, text, _ in EDGE_CASE_ROWS)
    assert sequence_lengths(sorted_pieces) == {
        sequence_id: row.length for sequence_id, row in sequences.items()
    }
    assert max(row.length for row in sequences.values()) == 128


def test_index_scores_match_bm25_with_global_statistics(spark, vocabulary):
    texts = [random_text(n, 10 + 3 * n, vocabulary=150) for n in range(25)]
    tokenized_df = tokenize(documents(spark, list(enumerate(texts))), vocabulary)
    ids, offsets = unpack_binary_column(
        tokenized_df.orderBy("doc_id").toArrow()["ids"], vocabulary.id_type
    )
    postings = bm25.build_postings(ids, offsets, vocabulary.ends_word)
    lengths = np.diff(offsets)
    weights = bm25.compute_corpus_statistics(tokenized_df, vocabulary).weights(
        postings, lengths
    )

    term_counts = [Counter([*text.split(), "<end>"]) for text in texts]

    def compute_bm25_weight(term, n):
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * lengths[n] / lengths.mean())
        return idf * term_counts[n][term] * 2.2 / (term_counts[n][term] + length_norm)

    index = bm25.InvertedIndex(postings, weights)
    for query_doc in (0, 7, 24):
        expected = [
            sum(compute_bm25_weight(term, n) for term in term_counts[query_doc])
            for n in range(25)
        ]
        assert index.scores(query_doc) == pytest.approx(expected, rel=1e-5)


def test_sequences_group_documents_by_topic(spark, vocabulary):
    topics = [random_text(topic, 25, vocabulary=10**6).split() for topic in range(12)]
    rows = [
        (n, " ".join(random.Random(n).sample(topics[n % 12], 20))) for n in range(600)
    ]
    pieces_df = packing.pack_documents(documents(spark, rows), vocabulary, 256, 32)
    sequences = packing.assemble_sequences(pieces_df).collect()
    assert len({row.sequence_id >> 32 for row in sequences}) > 2
    assert np.mean([len({n % 12 for n in row.doc_ids}) == 1 for row in sequences]) > 0.8


def test_seed_document_retrieves_near_duplicate_with_many_shards(spark, vocabulary):
    rows = [
        (n, f"{random_text(n // 2, 30, vocabulary=300)} {n % 2}") for n in range(3000)
    ]
    pieces_df = packing.pack_documents(documents(spark, rows), vocabulary, 256, 16)
    seen_ids, hits = set(), []
    for piece, next_piece in pairwise(
        pieces_df.orderBy("sequence_id", "offset").collect()
    ):
        seen_ids.add(piece.doc_id)
        if piece.offset == 0 and piece.doc_id ^ 1 not in seen_ids:
            hits.append(next_piece.doc_id == piece.doc_id ^ 1)
    assert len(hits) > 200
    assert np.mean(hits) > 0.85


def test_duplicate_documents_do_not_share_a_sequence(spark, vocabulary):
    rows = [(n, random_text(n, 20)) for n in range(60)] * 2
    pieces_df = packing.pack_documents(documents(spark, rows), vocabulary, 128)
    sequences = packing.assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in sequences[:-2])


def test_skewed_text_is_balanced_across_tasks_regardless_of_partitioning(
    spark, vocabulary
):
    rows = [(n, random_text(n if n % 3 else 0)) for n in range(1500)]
    packed_dfs = [
        packing.pack_documents(
            documents(spark, rows, num_partitions), vocabulary, 256, 32
        )
        for num_partitions in (2, 5)
    ]
    assert sorted_rows(packed_dfs[0]) == sorted_rows(packed_dfs[1])
    assert largest_task_share(packed_dfs[0]) < 0.2


def test_duplicate_rows_and_null_texts_are_balanced_across_tasks(spark, vocabulary):
    rows = [(None, random_text(0))] * 500 + [(n, None) for n in range(50_000)]
    packed_df = packing.pack_documents(documents(spark, rows), vocabulary, 256, 32)
    assert packed_df.select("row_id").distinct().count() == len(rows)
    assert largest_task_share(packed_df) < 0.2


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary).isEmpty()
