"""Shared schema conventions and helpers for the corpus operators.

Documents are a DataFrame with an integer `doc_id` and a string `text`; any other columns are
ignored or passed through. Null text is treated as empty. Ids should be unique, but may be null or
duplicated: a document is identified by its `document_key`, which combines its id with a hash of
its text, and rows with the same key are duplicate rows of one document.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderloom.functions import ColumnOrName
from orderloom.operators.bloom import might_contain
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels` or `embeddings` table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a join key struct of `doc_id` and `text_hash`. It is non-null even if the id is null."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def filter_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row for each document marked `kept` in any row of `decisions`.

    `decisions` has one row per row of `documents`, with its key in `document`. A Bloom filter
    selects the dropped or duplicated documents, so that only their texts are shuffled.
    """
    key_col = unique_column_name(documents, "document")
    flagged_df = materialize(
        decisions.groupBy(F.to_json("document").alias(key_col))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_df = documents.withColumn(key_col, F.to_json(document_key()))
    maybe_flagged = might_contain(flagged_df, key_col)
    dropped_keys_df = broadcast_if_small(
        flagged_df.filter(~F.col("kept")).select(key_col)
    )
    deduped_df = (
        keyed_df.filter(maybe_flagged)
        .dropDuplicates([key_col])
        .join(dropped_keys_df, key_col, "left_anti")
    )
    return keyed_df.filter(~maybe_flagged).drop(key_col).union(deduped_df.drop(key_col))


def uniform(*keys: ColumnOrName, seed: int = 0) -> Column:
    """Hash `keys` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, keys: Sequence[str], limit: int, total_rows: int
) -> DataFrame:
    """Sample `limit` rows by a hash of `keys`, or return all rows if `total_rows` is smaller."""
    random_value = uniform(*keys)
    # Prefilter so that each task does not contribute `limit` rows of its own to the top-k.
    candidates_df = df.filter(random_value < (2 * limit + 100) / max(total_rows, 1))
    return candidates_df.orderBy(random_value, *keys).limit(limit)


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a nested value from one literal, as `F.lit` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
