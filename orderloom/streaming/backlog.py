"""Streaming jobs that incrementally update the backlog tables from order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.fulfilment import backlog, marketplace, orders
from orderloom.functions.money import total
from orderloom.periods import DEFAULT_RUN_DATE
from orderloom.sources.merge_table import MergeTable
from orderloom.sources.scratch import cached, new_scratch_path
from orderloom.sources.tables import read_table, stream_table
from orderloom.streaming.runner import FILES_PER_BATCH, run_streams


def stream_backlog_movement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the daily received, shipped and cancelled marketplace GMV.

    Each micro-batch is joined separately so that its hot keys can be salted, then merged into the
    stored daily totals exactly once.
    """
    output_dir = output_dir or new_scratch_path(spark, "backlog-movement")
    stream_df = stream_table(spark, data_dir, "order_lines", files_per_batch)
    lookup_dfs = [
        read_table(spark, data_dir, name) for name in ("vendor_accounts", "liquidation")
    ]
    schema = backlog.daily_movement(stream_df).schema
    table = MergeTable(spark, f"{output_dir}/daily_movement", schema, ["movement_date"])

    def sum_by_date(movement_df: DataFrame) -> DataFrame:
        sum_exprs = (total(name).alias(name) for name in backlog.MOVEMENT_DATE_COLUMNS)
        return movement_df.groupBy("movement_date").agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = marketplace.build_report_lines(batch_df, *lookup_dfs, run_date)
        with cached(backlog.daily_movement(lines)) as movement_df:
            table.merge(movement_df, sum_by_date, batch_id)

    run_streams(
        output_dir,
        interval,
        daily_movement=stream_df.writeStream.foreachBatch(process_batch),
    )
    return table.read()


def stream_open_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each vendor's open line count, open GMV and oldest order.

    Closed lines are retained so that a late-arriving older version cannot reopen them. They are
    partitioned separately from open lines, so refreshing the totals does not scan the history.
    """
    output_dir = output_dir or new_scratch_path(spark, "open-backlog")
    stream_df = stream_table(spark, data_dir, "order_lines", files_per_batch)
    stream_df = stream_df.drop("allocated_vendor_name")
    partition_expr = orders.storage_period()
    state_table = MergeTable(
        spark,
        f"{output_dir}/line_states",
        stream_df.schema,
        ["line_id"],
        partition_expr,
    )

    def compute_open_totals() -> DataFrame:
        by_vendor = orders.aggregate_open_lines(
            state_table.read([orders.OPEN_PERIOD]), "allocated_vendor_code"
        )
        return by_vendor.withColumnRenamed("allocated_vendor_code", "vendor_code")

    path = f"{output_dir}/open_backlog"
    totals_table = MergeTable(
        spark, path, compute_open_totals().schema, ["vendor_code"]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            state_table.merge(batch_df, orders.current_versions)
        totals_table.replace_all(compute_open_totals())

    run_streams(
        output_dir,
        interval,
        open_backlog=stream_df.writeStream.foreachBatch(process_batch),
    )
    return totals_table.read()
