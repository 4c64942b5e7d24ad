"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    packing,
    quality,
    records,
    search,
    sharding,
    simhash,
)
from orderloom.llm.corpus import doc_id, read_corpus_table, text_bytes
from orderloom.llm.tokens import Vocabulary
from orderloom.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_END_ID = 1
STORED_END_ID = 2
EXACT_COPY_TO_KEEP = "largest"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
VECTOR_SCALE = 64
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def load_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.load(Path(directory, TOKENIZER_FILE), end_id)


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality.CompressionClassifier:
    """Fit the quality classifier on the `labels` table, excluding held-out ids."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_classifier(_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and its predicted label."""
    classifier = fit_quality_classifier(spark, data_dir)
    scored = quality.score_documents(_documents(spark, data_dir), classifier)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vectors = search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search.search(search.build_index(vectors), queries, NUM_NEIGHBOURS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is the one to keep."""
    groups = exact_dedup.find_exact_duplicates(
        _documents(spark, data_dir), EXACT_COPY_TO_KEEP
    )
    return groups.drop("document")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in training sequences of 2,048 tokens."""
    vocabulary = load_vocabulary(PACKED_END_ID, tokenizer_dir)
    return packing.pack_documents(_documents(spark, data_dir), vocabulary).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    return simhash.find_near_duplicates(_documents(spark, data_dir)).drop("document")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards of nearly equal byte size.

    Identical texts are adjacent, and share a shard unless that would unbalance the shards.
    """
    metadata = _documents(spark, data_dir).select(
        doc_id(),
        (F.octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    shard_key = F.xxhash64("text_crc32", "size")
    sharded = sharding.assign_shards(
        metadata, shard_key, F.col("doc_id"), F.col("size"), NUM_SHARDS
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document in a mixture with cyclic source weights 5, 2, 1."""
    documents = _documents(spark, data_dir)
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mixture(documents, weights).drop("document")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices in each document."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report what was removed."""
    cleaned = line_dedup.remove_repeated_lines(_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_lines", "removed_runs")


def stored_token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and return their metadata."""
    path = output_dir or new_scratch_path(spark, "records")
    vocabulary = load_vocabulary(STORED_END_ID, tokenizer_dir)
    records.write_records(_documents(spark, data_dir), vocabulary, path)
    return records.read_records(spark, path).drop("ids")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
