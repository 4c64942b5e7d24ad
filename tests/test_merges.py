"""Tests for incremental merges: out-of-order batches, idempotency and failure recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderloom.plans.merges import CurrentChats, CurrentConversions, CurrentOrderLines
from orderloom.sources import merge_table
from orderloom.sources.merge_table import (
    KeyIndex,
    MergeTable,
    read_merged,
    superseded_folders,
)
from orderloom.sources.schemas import LONG, TEXT, struct_of
from orderloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    corrupt_partition,
    export,
    make_table_df,
    make_df,
    sorted_rows,
)

SCHEMA = struct_of(key=LONG, week=TEXT, amount=LONG)


def add_up(rows):
    return rows.groupBy("key").agg(
        F.max("week").alias("week"), F.sum("amount").alias("amount")
    )


@pytest.fixture
def table(spark, tmp_path):
    target = MergeTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], F.col("week"))
    target.merge(
        make_df(spark, SCHEMA, [(1, "a", 1), (2, "b", 2), (None, None, 3)]), add_up, 0
    )
    return target


def test_merge_rewrites_only_partitions_with_matching_keys(spark, table):
    table.merge(make_df(spark, SCHEMA, [(2, "c", 10), (None, None, 10)]), add_up)
    assert sorted_rows(read_merged(spark, table.path)) == [
        (None, None, 13),
        (1, "a", 1),
        (2, "c", 12),
    ]
    superseded = superseded_folders(spark, table.path)
    assert sorted(folder.rsplit("=", 1)[1] for folder in superseded) == ["b", "none"]


@pytest.mark.parametrize("small_period_bytes", [0, merge_table.SMALL_PERIOD_BYTES])
def test_merge_skips_reduce_for_unchanged_rows_and_limits_file_count(
    spark, tmp_path, configure, no_broadcast, monkeypatch, small_period_bytes
):
    def make_batch(step):
        ids_df = spark.range(0, 30_000, step, numPartitions=32)
        return ids_df.selectExpr("id AS key", "string(id % 3) AS week", "1L AS amount")

    def counting_reducer(combined_df):
        reducer_input_counts.append(combined_df.count())
        return add_up(combined_df)

    configure({"spark.sql.shuffle.partitions": "32"})
    monkeypatch.setattr(merge_table, "SMALL_PERIOD_BYTES", small_period_bytes)
    target = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], F.col("week"))
    reducer_input_counts = []
    target.merge(make_batch(1), add_up)
    target.merge(make_batch(100), counting_reducer)
    assert reducer_input_counts[0] < 2 * 300 + 0.02 * 30_000
    assert sorted_rows(target.read().groupBy("amount").count()) == [
        (1, 29_700),
        (2, 300),
    ]
    assert len(target.read().inputFiles()) <= 2 * 3


def test_conversion_merge_reads_only_affected_partitions(spark, tmp_path):
    def make_run_log(run_number, *days):
        adjustment = {
            "click_id": "c",
            "adjustment_time": str(run_number),
            "adjusted_value": run_number,
        }
        return make_table_df(
            spark,
            "adjustment_log",
            *({**adjustment, "conversion_time": day} for day in days),
        )

    current = CurrentConversions(spark, str(tmp_path))
    current.merge(make_run_log(1, "2000-12-04", "2000-12-11"))
    corrupt_partition(current.table.path, "2000-12-04")
    current.merge(make_run_log(2, "2000-12-11"))
    assert sorted_rows(current.table.read(["2000-12-11"]).select("adjusted_value")) == [
        (2,)
    ]


def test_chat_merge_reads_only_affected_partitions(spark, tmp_path):
    # The sessions are synthetic test data.
    session = {"conversation": [{"msgText": "hello"}]}
    files = [(1, {"a": session}, "2000-11-06"), (2, {"b": session}, "2000-11-13")]
    chats = CurrentChats(spark, str(tmp_path))
    chats.merge(
        make_table_df(spark, "chat_exports", *(export(*file) for file in files))
    )
    for target in (chats.sessions, chats.messages):
        corrupt_partition(target.path, "2000-11-06")
    chats.merge(
        make_table_df(spark, "chat_exports", export(3, {"b": session}, "2000-11-20"))
    )
    messages_df = chats.messages.read(["2000-11-13", "2000-11-20"])
    assert sorted_rows(messages_df.select("session_id", "export_id")) == [("b", 3)]


def test_key_index_backfills_from_unindexed_table(spark, table):
    assert KeyIndex(table).admit(
        make_df(spark, SCHEMA, [(2, "c", 0), (9, "d", 0)])
    ) == {"b"}


def test_read_merged_raises_when_path_has_no_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_merged(spark, str(tmp_path))


def test_merge_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 1, 1):
        table.merge(make_df(spark, SCHEMA, [(1, "a", 10)]), add_up, batch_id)
    assert sorted_rows(table.read(["a"])) == [(1, "a", 11)]


def test_failed_merge_preserves_previous_state(spark, table):
    before = sorted_rows(table.read())
    batch_df = make_df(spark, SCHEMA, [(1, "a", 10)])
    error_expr = F.raise_error(F.lit("disk full")).cast("long")
    with pytest.raises(Exception, match="disk full"):
        table.merge(batch_df, lambda rows: rows.withColumn("amount", error_expr))
    assert sorted_rows(table.read()) == before

    table.merge(batch_df, add_up)
    assert sorted_rows(table.read(["a"])) == [(1, "a", 11)]


def test_concurrent_merge_fails_without_overwriting_first_commit(spark, table):
    def reduce_with_concurrent_write(rows):
        table.merge(make_df(spark, SCHEMA, [(1, "a", 100)]), add_up)
        return add_up(rows)

    with pytest.raises(FileExistsError):
        table.merge(
            make_df(spark, SCHEMA, [(1, "a", 10)]), reduce_with_concurrent_write
        )
    assert sorted_rows(table.read(["a"])) == [(1, "a", 101)]


def test_summary_refresh_applies_all_pending_changes(spark, table, tmp_path):
    summary = MergeTable(
        spark, str(tmp_path / "summary"), SCHEMA, ["key"], F.col("week")
    )
    summary.refresh_from(table, add_up)
    table.merge(make_df(spark, SCHEMA, [(1, "c", 10)]), add_up)
    table.merge(make_df(spark, SCHEMA, [(5, "d", 10)]), add_up)
    summary.refresh_from(table, add_up)
    assert sorted_rows(summary.read()) == sorted_rows(table.read())


def make_out_of_order_batches(rows, *columns):
    """Hash rows into three batches of mixed versions, returned out of order with one repeated."""
    return [
        rows.filter(F.pmod(F.hash(*columns), F.lit(3)) == bucket)
        for bucket in (2, 0, 1, 2)
    ]


def test_order_line_upsert_handles_out_of_order_batches(spark, small_shop, tmp_path):
    current = CurrentOrderLines(spark, str(tmp_path))
    lines_df = read_table(spark, small_shop, "order_lines")
    for batch_df in make_out_of_order_batches(lines_df, "report_date", "line_status"):
        current.merge(batch_df)
    assert_matches_sql(current.table.read(), small_shop, "order_lines_upsert")


def test_conversion_upsert_handles_out_of_order_batches(spark, small_shop, tmp_path):
    current = CurrentConversions(spark, str(tmp_path))
    for batch_df in make_out_of_order_batches(
        read_table(spark, small_shop, "adjustment_log"), "adjustment_time"
    ):
        current.merge(batch_df)
    assert_matches_sql(current.table.read(), small_shop, "adjustment_current_upsert")


def test_newer_chat_export_replaces_all_messages_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    def make_batch(export_id, exported_at, **texts):
        # The chat messages are synthetic test data.
        sessions = {
            key: {"conversation": [{"msgText": t} for t in texts[key]]} for key in texts
        }
        return make_table_df(
            spark, "chat_exports", export(export_id, sessions, exported_at)
        )

    def raise_interrupted(*_):
        raise InterruptedError

    chats = CurrentChats(spark, str(tmp_path))
    chats.merge(make_batch(1, "2000-11-10", a=["old", "older"], b=["old"]))
    newer_df = make_batch(2, "2000-12-01", a=["new"], b=[])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chats.messages, "replace_keys", raise_interrupted)
        chats.merge(newer_df)
    chats.merge(newer_df)
    chats.merge(make_batch(3, "2000-11-01", a=["late"], c=["only"]))

    assert sorted_rows(chats.messages.read().select("session_id", "msgText")) == [
        ("a", "new"),
        ("c", "only"),
    ]
    overview_df = chats.overview().select("session_id", "export_id", "messages")
    assert sorted_rows(overview_df) == [("a", 2, 1), ("b", 2, 0), ("c", 3, 1)]
