"""Test the sharding guarantees: balanced sizes, key order and contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, sharding
from tests.llm.support import EDGE_CASE_ROWS, documents, has_python_operator, load_texts
from tests.support import sorted_rows


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_sample_corpus_is_split_into_forty_balanced_shards(spark, large_shop):
    result_df = queries.document_shards(spark, large_shop)
    assert not has_python_operator(result_df)
    table = result_df.toArrow()
    texts = {doc_id: text.encode() for doc_id, text in load_texts(large_shop).items()}
    assert sorted_rows(
        table.select(["doc_id", "size", "text_crc32", "law", "grown_shard"])
    ) == [
        (n, len(text) + 16, zlib.crc32(text), "bytes", None)
        for n, text in sorted(texts.items())
    ]
    pdf = table.to_pandas()
    assert_contiguous_slots(pdf)
    sizes = pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= 0.01 * sizes.mean() + pdf["size"].max()
    assert (pdf.groupby("text_crc32")["shard"].nunique() > 1).sum() < 5


@pytest.mark.parametrize("shards", [1, 7])
def test_hot_key_and_null_keys_are_split_in_sort_order(spark, shards):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, "hot").when(
        id_col % 3 == 1, F.md5(id_col.cast("string"))
    )
    df = spark.range(30_000, numPartitions=4).withColumns(
        {"key": key, "size": id_col % 97 + 1}
    )
    sharded_df = sharding.assign_shards(df, F.col("key"), id_col, F.col("size"), shards)
    pdf = sharded_df.toArrow().to_pandas()
    assert_contiguous_slots(pdf)
    sizes = pdf.groupby("shard")["size"].sum()
    assert list(sizes) == pytest.approx([sizes.sum() / shards] * shards, rel=0.01)
    sorted_by_key = pdf.sort_values(["key", "id"], na_position="first")
    assert list(sorted_by_key["id"]) == list(pdf.sort_values(["shard", "slot"])["id"])


def test_edge_case_rows_are_written_with_columns_preserved(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS + [EDGE_CASE_ROWS[0]] * 50).withColumn(
        "shard", F.lit("stale")
    )
    sharded_df = sharding.assign_shards(
        docs_df, F.col("source"), F.col("doc_id"), F.length("text"), 40
    )
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_contiguous_slots(stored_df.select("shard", "slot").toArrow().to_pandas())
    columns = ["doc_id", "text", "_range"]
    assert Counter(sorted_rows(stored_df.select(columns))) == Counter(
        sorted_rows(docs_df.select(columns))
    )


def test_empty_input_returns_empty_result(spark):
    id_col = F.col("doc_id")
    assert sharding.assign_shards(
        documents(spark, []), id_col, id_col, id_col, 4
    ).isEmpty()
