"""Vendor queries over the tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.fulfilment.orders import filter_current_states
from orderloom.fulfilment.queries import read_report_lines
from orderloom.periods import DEFAULT_RUN_DATE, trailing_days
from orderloom.sources.csv_files import write_csv
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table
from orderloom.vendors import identity, performance, rankings, reallocation


def top_vendor_scorecard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    vendors: int = rankings.TOP_VENDORS,
) -> DataFrame:
    """Rank the top marketplace vendors and report their monthly booked and shipped GMV."""
    lines = read_report_lines(
        spark, data_dir, run_date, rankings.is_in_scorecard(run_date)
    )
    return rankings.build_scorecard(lines, run_date, vendors)


def vendor_monthly_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export monthly GMV for all marketplace vendors as globally sorted CSV files."""
    lines = read_report_lines(
        spark, data_dir, run_date, rankings.is_in_scorecard(run_date)
    )
    listing = rankings.build_monthly_listing(lines, run_date)
    output_dir = output_dir or new_scratch_path(spark, "vendor-export")
    write_csv(listing.orderBy("position"), f"{output_dir}/vendor_months")
    return listing


def vendor_rank_movement(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    vendors: int = rankings.TOP_VENDORS,
) -> DataFrame:
    """Compare each month's top marketplace vendors with their rank in the previous month."""
    return rankings.compute_rank_movement(
        read_report_lines(spark, data_dir, run_date), vendors
    )


def vendor_chase_list(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each vendor's highest-priority overdue lines, using each line's current version."""
    order_lines = read_table(spark, data_dir, "order_lines")
    overdue = filter_current_states(order_lines, performance.is_overdue(run_date))
    return performance.build_chase_list(overdue, run_date)


def vendor_reallocation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """For each overdue line, suggest the alternative vendor that recently shipped its SKU fastest."""
    is_relevant = performance.is_overdue(run_date) | reallocation.is_recent_shipment(
        run_date
    )
    current_lines = filter_current_states(
        read_table(spark, data_dir, "order_lines"), is_relevant
    )
    return reallocation.suggest_reallocations(current_lines, run_date)


def vendor_ship_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and tail percentiles of days to ship per vendor."""
    return performance.compute_ship_time_stats(
        read_table(spark, data_dir, "order_lines")
    )


def vendor_rolling_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's rolling 32-day GMV and fulfilment rate, ignoring month boundaries."""
    return performance.compute_rolling_fulfilment(
        read_table(spark, data_dir, "order_lines")
    )


def vendor_margin_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return fulfilment, returns and margin metrics per vendor for the last 32 days."""
    return performance.build_margin_scorecard(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "margin_lines"),
        trailing_days(run_date),
    )


def approx_vendor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order and SKU counts per vendor."""
    return performance.estimate_reach(read_table(spark, data_dir, "order_lines"))


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor codes that share trading names and are therefore merged in name-based reports."""
    return identity.build_identity_groups(read_table(spark, data_dir, "order_lines"))
