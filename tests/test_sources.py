"""Tests for input tables, JSON file sources, control files and scratch storage."""

from __future__ import annotations

import gzip
import json
import os
from types import SimpleNamespace

import pytest
from orderloom.sources import scratch
from orderloom.sources.files import Folder
from orderloom.sources.json_files import JsonFileSource
from orderloom.sources.tables import MissingColumnsError, read_table
from tests.support import (
    assert_results_equal,
    append_rows,
    make_table_df,
    load,
    sorted_rows,
)


def test_read_table_raises_on_missing_column(spark, small_shop, tmp_path):
    append_rows(
        tmp_path, "order_lines", load(small_shop, "order_lines").drop_columns(["b_gmv"])
    )
    with pytest.raises(
        MissingColumnsError, match="order_lines lacks the columns b_gmv"
    ):
        read_table(spark, str(tmp_path), "order_lines")


def test_read_table_supports_partitioning_and_ignores_extra_columns(
    spark, small_shop, tmp_path
):
    lines_df = read_table(spark, small_shop, "margin_lines").filter(
        "order_date > '2000-12-10'"
    )
    extended_df = lines_df.withColumn("note", lines_df.sku)
    extended_df.write.parquet(
        f"{tmp_path}/margin_lines.parquet", partitionBy="order_date"
    )
    assert_results_equal(read_table(spark, str(tmp_path), "margin_lines"), lines_df)


def test_json_source_returns_one_row_per_file_with_parse_status_and_value(
    spark, tmp_path
):
    # Some of the files are intentionally malformed.
    files = {
        "a.json": (b'{\n"n": 1}', "parsed", 1),
        "b.JSON": (b'{"n": 2}', "parsed", 2),
        "day/c.json.gz": (gzip.compress(b'{"n": 3}'), "parsed", 3),
        "day/hour/d.json": (b"", "empty", None),
        "e.json": (b"", "empty", None),
        "f.json": (b'{"n": 4} more', "not_json", None),
        "g.json": (b'{"n": "text"}', "other_shape", None),
    }
    ignored_files = dict.fromkeys(["notes.txt", "_work/h.json", "day/.i.json"], (b"",))
    for name, (content, *_) in (files | ignored_files).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    actual = sorted_rows(JsonFileSource(spark, str(tmp_path)).values("struct<n: int>"))
    assert actual == [
        (f"file:{tmp_path}/{name}", *expected) for name, (_, *expected) in files.items()
    ]


def test_release_deletes_scratch_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    path, *_ = (name.removeprefix("file:") for name in materialized_df.inputFiles())
    assert os.path.exists(path)
    scratch.release(materialized_df)
    assert not os.path.exists(path)


def test_publish_does_not_overwrite_existing_control_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    assert (folder.names(), folder.read("marker")) == ([], None)
    folder.publish("marker", "₹1")
    with pytest.raises(FileExistsError):
        folder.publish("marker", "₹2")
    assert (folder.names(), folder.read("marker")) == (["marker"], "₹1")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
