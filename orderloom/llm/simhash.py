"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.corpus import document_key, filter_by_decisions, text_bytes
from orderloom.llm.pigeonring import FINGERPRINT_BITS, find_spanning_edges
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import salted_join
from orderloom.shipping import ship_package
from orderloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
# The largest batch whose per-bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(votes > 0).view("<i8")[0])


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `max_distance`.

    For each input row, returns `doc_id`, `fingerprint` (hexadecimal), `component_id` (the smallest
    id in the cluster), `kept` (true for the document with that id) and `document` (the document
    key). Null and blank texts have fingerprint 0 and are clustered like any other. A row with a
    null id is kept only if no row in its cluster has an id. Duplicate rows get the same result.

    Fingerprints are deduplicated before comparison, so exact duplicates add no comparisons.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprint_col = simhash(text_bytes()).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(document_key().alias("document"), fingerprint_col)
    )
    precedence = F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(precedence).alias("first"))
    )

    components_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_df = members_df.groupBy("root").agg(
        F.min("first")["document"].alias("head")
    )
    assignments_df = salted_join(
        members_df.drop("first"), canonical_df, "root", "inner"
    )
    return salted_join(
        fingerprints_df, assignments_df.drop("root"), "fingerprint", "inner"
    ).select(
        "document.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0").alias(
            "fingerprint"
        ),
        F.col("head.doc_id").alias("component_id"),
        (F.col("document") == F.col("head")).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, preserving all columns."""
    return filter_by_decisions(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )
