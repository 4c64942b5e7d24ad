"""Test that streaming jobs match their batch definitions regardless of input arrival order."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.margin.economics import COST, REVENUE
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.tables import stream_table
from orderloom.streaming import backlog, chat, margin
from orderloom.streaming.runner import run_streams
from tests.support import (
    assert_matches_sql,
    corrupt_partition,
    append_rows,
    export,
    load,
    sorted_rows,
    write_shop,
)

JOBS = {
    backlog.stream_backlog_movement: ["order_lines"],
    backlog.stream_open_backlog: ["order_lines"],
    chat.stream_chat_messages: ["chat_exports"],
    chat.stream_chat_hourly_volume: ["chat_exports"],
    margin.stream_margin_scoring: ["margin_lines"],
    margin.stream_conversion_adjustments: ["margin_lines", "order_clicks"],
}


def split_randomly(table, num_splits):
    indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[i::num_splits]) for i in range(num_splits)]


def delete_last_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_matches_batch_after_reordering_replay_and_restart(
    spark, small_shop, tmp_path, job
):
    shop = tmp_path / "shop"
    output_dir = tmp_path / "output"
    splits = {name: split_randomly(load(small_shop, name), 3) for name in JOBS[job]}
    for name in SCHEMAS:
        for table in splits[name][:2] if name in splits else [load(small_shop, name)]:
            append_rows(shop, name, table)
    job(spark, str(shop), str(output_dir), files_per_batch=1)

    delete_last_commit(output_dir)
    for name, tables in splits.items():
        append_rows(shop, name, tables[2])
    result_df = job(spark, str(shop), str(output_dir), files_per_batch=1)
    assert_matches_sql(result_df, small_shop, job.__name__)


def test_late_open_version_does_not_reopen_line(spark, tmp_path):
    shop = write_shop(tmp_path / "shop")

    def append_and_run(day, status):
        append_rows(
            shop,
            "order_lines",
            [{"line_id": 1, "report_date": day, "line_status": status}],
        )
        return sorted_rows(
            backlog.stream_open_backlog(spark, shop, str(tmp_path / "output"))
        )

    assert append_and_run("2000-12-02", "Packed") == [(None, 1, None, None)]
    assert append_and_run("2000-12-03", "shipped") == []
    assert append_and_run("2000-12-01", "Confirmed") == []


def test_processes_file_with_old_modification_time(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop", order_lines=[{"line_id": 1, "line_status": "Packed"}]
    )
    backlog.stream_open_backlog(spark, shop, str(tmp_path))
    append_rows(shop, "order_lines", [{"line_id": 2, "line_status": "Packed"}])
    os.utime(f"{shop}/order_lines.parquet/part-1.parquet", (10**9, 10**9))
    assert (
        backlog.stream_open_backlog(spark, shop, str(tmp_path)).first().open_lines == 2
    )


def test_newer_session_version_retracts_previous_counts(spark, tmp_path):
    shop = write_shop(tmp_path / "shop")

    def append_and_run(export_id, *timestamps):
        # Synthetic test session.
        session = {
            "conversation": [{"createdAt": timestamp} for timestamp in timestamps]
        }
        append_rows(shop, "chat_exports", [export(export_id, {"s": session})])
        volume_df = chat.stream_chat_hourly_volume(
            spark, shop, str(tmp_path / "output")
        )
        return sorted_rows(volume_df.drop("chat_date"))

    assert append_and_run(2, 3600, 3601) == [(1, "unknown", 2, 1)]
    assert append_and_run(3, "n/a") == []
    assert append_and_run(1, 7200) == []


def test_joins_clicks_and_lines_in_either_arrival_order(spark, tmp_path):
    model = [{"model_name": "current", "feature": "gp", "coefficient": 1.0}]
    shop = write_shop(tmp_path / "shop", margin_model=model)
    # Synthetic click ID.
    click = {"order_no": "007", "gclid": "click-1"}
    line = {"order_no": "7", "order_date": "2000-12-01", REVENUE: 30, COST: 20}

    def append_and_run(table_name, row):
        append_rows(shop, table_name, [row])
        conversions_df = margin.stream_conversion_adjustments(
            spark, shop, str(tmp_path / "output")
        )
        return sorted_rows(conversions_df.select("conversion_time", "adjusted_value"))

    assert append_and_run("order_clicks", click) == []
    assert append_and_run("margin_lines", line) == [(None, 10)]
    assert append_and_run("order_clicks", click) == [(None, 20)]
    with pytest.raises(ValueError, match="the run at 2000-12-15 06:00:00"):
        margin.ConversionValues(spark, str(tmp_path / "output"), datetime(2000, 12, 16))


def test_micro_batch_prunes_unrelated_order_partitions(spark, tmp_path):
    model = [{"model_name": "current", "feature": "gp", "coefficient": 1.0}]
    shop = write_shop(tmp_path / "shop", margin_model=model)
    output_dir = tmp_path / "output"

    def append_and_run(order_no):
        # Synthetic click IDs.
        append_rows(
            shop, "order_clicks", [{"order_no": order_no, "gclid": f"click-{order_no}"}]
        )
        line = {"order_no": order_no, "order_date": "2000-12-01", REVENUE: 30, COST: 20}
        append_rows(shop, "margin_lines", [line])
        conversions_df = margin.stream_conversion_adjustments(
            spark, shop, str(output_dir)
        )
        return sorted_rows(conversions_df.select("click_id", "adjusted_value"))

    append_and_run("4096")
    for state_table in ("clicks", "order_values"):
        corrupt_partition(output_dir / state_table, "4096")
    assert append_and_run("4200") == [("click-4096", 10), ("click-4200", 10)]


def test_quarantines_unparseable_exports(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop", chat_exports=[export(1, "cut {"), export(2, {})]
    )
    assert sorted_rows(chat.stream_chat_messages(spark, shop, str(tmp_path))) == []
    quarantine_df = spark.read.parquet(f"{tmp_path}/unreadable")
    assert sorted_rows(quarantine_df.select("export_id", "body")) == [(1, "cut {")]


def test_quarantines_lines_with_invalid_order_no_or_pincode(
    spark, small_shop, tmp_path
):
    margin.stream_margin_scoring(spark, small_shop, str(tmp_path))
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/malformed_lines").select("reason").distinct()
    )
    assert set(sorted_rows(reasons_df)) <= {("bad_order_no",), ("bad_pincode",)}
    assert not reasons_df.isEmpty()


def test_query_failure_stops_all_queries_in_continuous_job(spark, small_shop, tmp_path):
    stream_df = stream_table(spark, small_shop, "ops_owners", files_per_batch=1)
    failing_writer = stream_df.selectExpr(
        "raise_error('broken sink')"
    ).writeStream.format("noop")
    with pytest.raises(StreamingQueryException, match="broken sink"):
        run_streams(
            str(tmp_path),
            "1 second",
            good=stream_df.writeStream.format("noop"),
            bad=failing_writer,
        )
    assert spark.streams.active == []
