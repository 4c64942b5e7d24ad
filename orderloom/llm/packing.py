"""Packs related documents into the same training sequences.

The corpus is split into shards, each with its own BM25 inverted index using corpus-wide statistics.
Documents are first sorted by a MinHash signature of their terms, so those with similar vocabulary
tend to share a shard. Within a shard, each window starts with a seed document and is filled with
its highest-scoring unused neighbours. A document that overflows is split, and its remainder seeds
the next window. As a result, only the last window of each shard can be partially filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import bm25
from orderloom.llm.batches import (
    pack,
    find_run_boundaries,
    unpack_binary_column,
    slice_by_weight,
)
from orderloom.llm.corpus import uniform
from orderloom.llm.tokens import Vocabulary, ids_crc32, tokenize
from orderloom.operators.bloom import might_contain
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# A document's sort key: its signature, followed by a salt that separates duplicate texts.
_SORT_KEY_DTYPE = np.dtype("S16")
# Identical rows that occur more often than this are salted individually, like duplicate texts.
_MAX_ADJACENT_REPEATS = 8
_SAMPLES_PER_TASK = 64
# Each task's sequence and row ids start at its task id, left-shifted by this many bits.
_TASK_SHIFT = 32
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, row_id long, ids binary"
)


class Piece(NamedTuple):
    """A span of `length` tokens from `start` in a shard's `document`, at `offset` in a `window`."""

    document: int
    start: int
    length: int
    window: int
    offset: int


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = 256,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. A piece has `doc_id`, `start` and `length` within its
    document's `doc_tokens` tokens, its `ids` and their `ids_crc32`, and its position: `sequence_id`
    and `offset`. A null or empty text yields only the end token; a long text can span sequences.

    `row_id` distinguishes rows with duplicate or null ids. Duplicate rows are all packed, and share
    a sequence only if their shard has no other documents left. Ties are broken by row hash, so the
    result is deterministic for a given number of shuffle partitions. Other columns are ignored.

    A shard holds about `shard_sequences` sequences, which bounds task memory. Larger shards offer
    more candidate neighbours and need less padding, but increase the cost per document.
    """
    if sequence_tokens < 1 or shard_sequences < 1:
        raise ValueError("sequence_tokens and shard_sequences must be at least 1")
    key_columns = {
        "key": F.xxhash64("doc_id", "ids"),
        "number": F.monotonically_increasing_id(),
    }
    tokenized = materialize(tokenize(documents, vocabulary).withColumns(key_columns))
    sc = documents.sparkSession.sparkContext
    statistics = sc.broadcast(bm25.compute_corpus_statistics(tokenized, vocabulary))
    shard_tokens = sequence_tokens * shard_sequences

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _split_into_shards(batches, shard_tokens)
        for task_id, task_shards in groupby(
            shards, key=lambda shard: shard["task"][0].as_py()
        ):
            sequence_id = row_id = task_id << _TASK_SHIFT
            for shard in task_shards:
                pieces = _pack_shard(
                    shard,
                    vocabulary,
                    statistics.value,
                    sequence_tokens,
                    sequence_id,
                    row_id,
                )
                yield pieces
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                row_id = row_id + len(shard)

    partitioned = _range_partition_by_signature(
        tokenized, vocabulary, statistics, shard_tokens
    )
    return partitioned.mapInArrow(pack_shards, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, ordered `doc_ids` and unpadded `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        ids.alias("ids"),
    )


def fill_windows(
    index: bm25.InvertedIndex, lengths: np.ndarray, keys: list[int], window_size: int
) -> Iterator[Piece]:
    """Greedily pack all documents of a shard into windows of `window_size` tokens.

    Documents with equal `keys` are duplicates of the same row.
    """
    unused = np.ones(len(lengths), bool)
    document, packed_tokens = 0, 0
    while document is not None:
        unused[document] = False
        start, length = 0, int(lengths[document])
        while start < length:
            window, offset = divmod(packed_tokens, window_size)
            if offset == 0:
                neighbours = _rank_neighbours(index, document, unused, keys)
            piece_length = min(length - start, window_size - offset)
            yield Piece(document, start, piece_length, window, offset)
            start = start + piece_length
            packed_tokens = packed_tokens + piece_length
        document = next(neighbours, None)


def _rank_neighbours(
    index: bm25.InvertedIndex, seed_document: int, unused: np.ndarray, keys: list[int]
) -> Iterator[int]:
    """Yield unused documents by descending BM25 score for `seed_document`, with duplicates last."""
    candidates = np.flatnonzero(unused)
    ranked = candidates[
        np.argsort(-index.scores(seed_document)[candidates], kind="stable")
    ]
    seen_keys, duplicates = {keys[seed_document]}, []
    for document in map(int, ranked):
        if keys[document] in seen_keys:
            duplicates.append(document)
        else:
            seen_keys.add(keys[document])
            yield document
    yield from duplicates


def _pack_shard(
    shard: pa.RecordBatch,
    vocabulary: Vocabulary,
    statistics: bm25.CorpusStatistics,
    sequence_tokens: int,
    first_sequence_id: int,
    first_row_id: int,
) -> pa.RecordBatch:
    ids, bounds = unpack_binary_column(shard["ids"], vocabulary.id_type)
    lengths = np.diff(bounds)
    postings = bm25.build_postings(ids, bounds, vocabulary.ends_word)
    index = bm25.InvertedIndex(postings, statistics.weights(postings, lengths))
    pieces = Piece(
        *np.array(
            list(
                fill_windows(index, lengths, shard["key"].to_pylist(), sequence_tokens)
            )
        ).T
    )

    starts = bounds[pieces.document] + pieces.start
    spans = [
        ids[start : start + n] for start, n in zip(starts, pieces.length, strict=True)
    ]
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(pieces.document),
            "start": pieces.start,
            "length": pieces.length,
            "ids_crc32": [ids_crc32(span) for span in spans],
            "doc_tokens": lengths[pieces.document],
            "sequence_id": first_sequence_id + pieces.window,
            "offset": pieces.offset,
            "row_id": first_row_id + pieces.document,
            "ids": pack(np.concatenate(spans), np.append(0, np.cumsum(pieces.length))),
        }
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows into shards of about `shard_tokens`, ignoring batch boundaries."""

    def iter_shard_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        token_offset = 0
        for batch in batches:
            starts = token_offset + np.cumulative_sum(
                batch["n_tokens"].to_numpy(), include_initial=True
            )
            shard_ids = starts[:-1] // shard_tokens
            token_offset = starts[-1]
            for start, end in pairwise(find_run_boundaries(shard_ids)):
                yield shard_ids[start], batch[start:end]

    for _, slices in groupby(iter_shard_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([batch for _, batch in slices])


def _range_partition_by_signature(
    tokenized: DataFrame,
    vocabulary: Vocabulary,
    statistics: Broadcast,
    shard_tokens: int,
) -> DataFrame:
    """Sort rows by signature into range partitions with roughly equal token counts.

    Partition boundaries come from a size-weighted sample. Spark's built-in range partitioning
    would compute every signature twice and choose different boundaries on each run.
    """

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(
                batch["n_tokens"].to_numpy(), bm25.TOKENS_PER_BATCH
            ):
                ids, bounds = unpack_binary_column(
                    batch["ids"][rows], vocabulary.id_type
                )
                postings = bm25.build_postings(ids, bounds, vocabulary.ends_word)
                weights = statistics.value.weights(postings, np.diff(bounds))
                key_parts = [
                    bm25.compute_minhash_signatures(postings, weights),
                    batch["salt"][rows],
                ]
                sort_keys = (
                    np.column_stack(key_parts)
                    .astype(">i8")
                    .view(_SORT_KEY_DTYPE)
                    .ravel()
                )
                yield batch[rows].append_column(
                    "place", pack(sort_keys, np.arange(len(bounds)))
                )

    def add_task_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in add_sort_keys(batches):
            task_ids = np.searchsorted(
                split_points, unpack_binary_column(batch["place"], _SORT_KEY_DTYPE)[0]
            )
            yield batch.append_column("task", pa.array(task_ids, pa.int32()))

    hot_keys = (
        tokenized.groupBy("key").count().filter(F.col("count") > _MAX_ADJACENT_REPEATS)
    )
    salt = F.xxhash64("key", F.when(might_contain(hot_keys, "key"), F.col("number")))
    salted = tokenized.select("doc_id", "n_tokens", "ids", "key", salt.alias("salt"))
    keyed_schema = f"{salted.schema.toNullable().toDDL()}, place binary"

    total_tokens = max(statistics.value.tokens, 1)
    num_tasks = min(
        -(-total_tokens // shard_tokens), shuffle_partitions(tokenized.sparkSession)
    )
    sample_prob = F.col("n_tokens") * (_SAMPLES_PER_TASK * num_tasks / total_tokens)
    sample = (
        salted.filter(uniform("salt") < sample_prob)
        .mapInArrow(add_sort_keys, keyed_schema)
        .select("place")
    )
    sampled_keys = np.sort(
        np.array(sample.toArrow()["place"].to_pylist(), _SORT_KEY_DTYPE)
    )
    split_points = np.concatenate(
        [part[:1] for part in np.array_split(sampled_keys, num_tasks)]
    )[1:]

    partitioned = salted.mapInArrow(
        add_task_ids, f"{keyed_schema}, task int"
    ).repartitionById(num_tasks, "task")
    return partitioned.sortWithinPartitions("place").drop("place", "salt")
