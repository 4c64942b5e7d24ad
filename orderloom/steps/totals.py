"""Aggregation steps of the fulfilment reports.

Unless noted otherwise, each step includes order lines of all fulfilment modes and counts each row
once, so its output can be reconciled directly with the source table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.fulfilment import ageing, backlog, display, marketplace, owners
from orderloom.functions.money import total
from orderloom.operators.aggregates import month_pivot, total_row
from orderloom.periods import DEFAULT_RUN_DATE, report_months
from orderloom.sources.tables import read_table
from orderloom.vendors import rankings


def latest_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest `report_date`, which is shown on the daily report."""
    return display.get_latest_report_date(read_table(spark, data_dir, "order_lines"))


def last_day_movement(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Sum the GMV received, shipped and cancelled the day before `run_date`, and the open GMV."""
    return backlog.aggregate_previous_day(
        read_table(spark, data_dir, "order_lines"), run_date
    )


def opening_backlog(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Add the derived opening backlog balance to `last_day_movement`."""
    return backlog.with_opening_balance(last_day_movement(spark, data_dir, run_date))


def ageing_by_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate pending GMV by status and ageing bucket."""
    return ageing.aggregate_by_status(
        read_table(spark, data_dir, "order_lines"), run_date
    )


def ageing_total(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return only the total row for `ageing_by_status`."""
    return total_row(ageing_by_status(spark, data_dir, run_date), "status")


def ageing_with_total(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return `ageing_by_status` with a total row appended."""
    return ageing.append_total_row(ageing_by_status(spark, data_dir, run_date))


def owner_month_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate booked, shipped and cancelled GMV per owner, pivoted by month."""
    lines = marketplace.with_owner_email(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "vendor_accounts"),
    )
    ops_owners = read_table(spark, data_dir, "ops_owners")
    return owners.aggregate_monthly_totals(lines, ops_owners, report_months(run_date))


def owner_clearance_value(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate marketplace GMV by owner and clearance flag, chaining the row-level transforms."""
    liquidation = read_table(spark, data_dir, "liquidation")
    return (
        read_table(spark, data_dir, "order_lines")
        .transform(marketplace.only_marketplace)
        .transform(
            marketplace.with_owner_email, read_table(spark, data_dir, "vendor_accounts")
        )
        .transform(marketplace.with_liquidation_flag, liquidation, run_date)
        .transform(owners.with_owner_name, read_table(spark, data_dir, "ops_owners"))
        .groupBy("spoc", "liquidation_flag")
        .agg(total("b_gmv").alias("gmv"))
    )


def vendor_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate booked and shipped GMV by month and vendor name variant."""
    return rankings.compute_monthly_gmv(
        read_table(spark, data_dir, "order_lines"), run_date
    )


def vendor_months_by_name(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Sort `vendor_months` by vendor name descending, then by month."""
    return vendor_months(spark, data_dir, run_date).orderBy(
        F.desc("spelling"), "order_month"
    )


def vendor_window_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Sum `vendor_months` per vendor across all months and name variants."""
    return rankings.compute_vendor_totals(vendor_months(spark, data_dir, run_date))


def vendor_totals_with_monthly_columns(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Left join each report month's GMV to the vendor totals. Months without sales are null."""
    by_name = vendor_months(spark, data_dir, run_date).groupBy(
        F.lower("spelling").alias("name")
    )
    measures = ("booked_gmv", "shipped_gmv")
    wide_df = by_name.agg(*(total(measure).alias(measure) for measure in measures))
    for label, month in report_months(run_date).items():
        month_totals = by_name.agg(
            *month_pivot("order_month", {label: month}, measures)
        )
        wide_df = wide_df.join(month_totals, "name", "left")
    return wide_df


def zero_filled_vendor_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the unrounded scorecard totals for all vendors, with nulls filled with 0."""
    monthly_gmv = vendor_months(spark, data_dir, run_date)
    return rankings.compute_vendor_totals(monthly_gmv, report_months(run_date)).fillna(
        0
    )


def top_vendors(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top 50 rows of `vendor_window_totals` by booked GMV."""
    return rankings.largest(vendor_window_totals(spark, data_dir, run_date))


def top_vendor_ranks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Add a rank column to `top_vendors`."""
    top_vendors_df = top_vendors(spark, data_dir, run_date)
    return top_vendors_df.withColumn("top_seller", rankings.seller_rank())


def top_vendor_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the `vendor_months` rows for the vendors in `top_vendors`."""
    # Safe to broadcast: at most 50 rows.
    vendor_names = F.broadcast(
        top_vendors(spark, data_dir, run_date).select("vendor_name")
    )
    monthly_gmv = vendor_months(spark, data_dir, run_date)
    return monthly_gmv.join(vendor_names, F.lower("spelling") == F.lower("vendor_name"))
