"""Backfill of historical backlog summaries, partitioned by run date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.fulfilment import backlog, marketplace
from orderloom.periods import DEFAULT_RUN_DATE, DateRange
from orderloom.sources.files import Folder
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table

DEFAULT_RUNS = 30


def pendency_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_date: date | None = None,
    last_run_date: date = DEFAULT_RUN_DATE,
    resume: bool = False,
) -> DataFrame:
    """Backfill the backlog summary for a range of run dates, by default the last 30.

    Partitions outside the range are left unchanged. With `resume`, partitions written by an
    earlier attempt are skipped too. Returns the stored rows for the range.
    """
    first_run_date = first_run_date or last_run_date - timedelta(DEFAULT_RUNS - 1)
    run_dates = DateRange(first_run_date, last_run_date)
    path = f"{output_dir or new_scratch_path(spark, 'backfill')}/pendency_summary"

    def partition_exists(day: date) -> bool:
        return bool(Folder(spark, f"{path}/run_date={day}").names())

    pending_dates = [day for day in run_dates if not (resume and partition_exists(day))]
    if pending_dates:
        summaries = _summarise_backlog(
            spark, data_dir, DateRange(pending_dates[0], pending_dates[-1])
        )
        writer = summaries.filter(
            F.col("run_date").isin(pending_dates)
        ).write.partitionBy("run_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )
    stored = spark.read.parquet(path).filter(run_dates.covers("run_date"))
    return stored.select("run_date", *stored.drop("run_date").columns)


def _summarise_backlog(
    spark: SparkSession, data_dir: str, run_dates: DateRange
) -> DataFrame:
    relevant_lines = read_table(spark, data_dir, "order_lines").filter(
        backlog.affects_summary(run_dates)
    )
    lines = marketplace.with_owner_email(
        marketplace.only_marketplace(relevant_lines),
        read_table(spark, data_dir, "vendor_accounts"),
    )
    return backlog.summarise_backlog_by_run(
        lines, read_table(spark, data_dir, "liquidation"), run_dates
    )
