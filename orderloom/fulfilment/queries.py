"""Fulfilment queries over the tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.fulfilment import (
    ageing,
    backlog,
    cohorts,
    marketplace,
    orders,
    owners,
    rules,
)
from orderloom.periods import DEFAULT_RUN_DATE, DateRange, day_before, report_months
from orderloom.sources.tables import read_table

# Default start date for `backlog_daily_history`.
DEFAULT_HISTORY_START = date(1999, 9, 1)


def read_report_lines(
    spark: SparkSession, data_dir: str, run_date: date, condition: Column | None = None
) -> DataFrame:
    """Read the report lines for a run. `condition` filters the order lines before any shuffle."""
    order_lines = read_table(spark, data_dir, "order_lines")
    return marketplace.build_report_lines(
        order_lines if condition is None else order_lines.filter(condition),
        read_table(spark, data_dir, "vendor_accounts"),
        read_table(spark, data_dir, "liquidation"),
        run_date,
    )


def marketplace_lines(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return marketplace order lines with their mode, owner, clearance flag and payment type."""
    return marketplace.enrich_lines(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "vendor_accounts"),
        read_table(spark, data_dir, "liquidation"),
        run_date,
    )


def fulfilment_mode_mix(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate all lines by fulfilment mode, payment type and clearance flag, with subtotals."""
    order_lines = read_table(spark, data_dir, "order_lines")
    return marketplace.compute_mode_mix(
        order_lines, read_table(spark, data_dir, "liquidation"), run_date
    )


def pendency_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row summarising how the marketplace backlog changed on the day before the run."""
    condition = backlog.affects_summary(DateRange(run_date, run_date))
    return backlog.summarise_backlog(
        read_report_lines(spark, data_dir, run_date, condition), run_date
    )


def pendency_ageing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the marketplace backlog value by status and age, with a total row."""
    lines = read_report_lines(spark, data_dir, run_date, rules.is_ageing())
    return ageing.append_total_row(ageing.aggregate_by_status(lines, run_date))


def owner_backlog_ageing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the backlog ageing report per owner and vendor."""
    lines = read_report_lines(spark, data_dir, run_date, rules.is_ageing())
    return ageing.aggregate_by_owner_and_vendor(
        lines, read_table(spark, data_dir, "ops_owners"), run_date
    )


def backlog_daily_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    first_date: date = DEFAULT_HISTORY_START,
) -> DataFrame:
    """Return daily marketplace backlog balances from `first_date` to the day before the run."""
    lines = read_report_lines(spark, data_dir, run_date)
    return backlog.compute_daily_balances(
        lines, DateRange(first_date, day_before(run_date))
    )


def fulfilment_cohort_curves(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return cumulative shipped and cancelled shares of marketplace value by order month and age."""
    lines = marketplace.weighted_lines(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "vendor_accounts"),
        read_table(spark, data_dir, "liquidation"),
        run_date,
    )
    return cohorts.compute_cohort_curves(lines, day_before(run_date))


def owner_monthly_rates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each owner's shipped, cancelled and pending percentages for the last three months."""
    lines = read_report_lines(spark, data_dir, run_date)
    ops_owners = read_table(spark, data_dir, "ops_owners")
    return owners.compute_monthly_rates(lines, ops_owners, report_months(run_date))


def owner_rate_history(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each owner's monthly shipped, cancelled and pending shares, for trend analysis."""
    lines = read_report_lines(spark, data_dir, run_date)
    return owners.compute_rate_history(lines, read_table(spark, data_dir, "ops_owners"))


def unowned_vendor_value(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the value of marketplace vendors with no listed owner, which owner rates exclude."""
    lines = read_report_lines(spark, data_dir, run_date)
    return owners.aggregate_unowned_value(
        lines, read_table(spark, data_dir, "ops_owners")
    )


def order_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fulfilment state and time to completion of each customer order."""
    return orders.compute_order_completion(
        orders.get_current_states(read_table(spark, data_dir, "order_lines"))
    )
