"""The daily fulfilment report: backlog movement, ageing, owner rates and top vendors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.fulfilment import ageing, backlog, display, marketplace, owners
from orderloom.functions.dates import age_in_days
from orderloom.functions.money import total
from orderloom.periods import DEFAULT_RUN_DATE, day_before, report_months
from orderloom.plans.concurrency import write_concurrently
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.tables import read_table, write_parquet
from orderloom.vendors import rankings


def fulfilment_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the four fulfilment reports and their formatted cells for a run date.

    Each is written to `<output_dir>/<name>/run_date=<date>`, so a rerun overwrites only that
    partition. Returns the stored cells.
    """
    output_dir = output_dir or new_scratch_path(spark, "daily-report")

    def write_partition(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{output_dir}/{name}/run_date={run_date}")

    reports, report_date = build_reports(spark, data_dir, run_date)
    cells = display.display_cells(
        write_concurrently(reports, write_partition), run_date, report_date
    )
    return write_partition("display_cells", cells)


def report_display_tables(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Preview the formatted cells of the daily report without publishing it."""
    reports, report_date = build_reports(spark, data_dir, run_date)
    return display.display_cells(reports, run_date, report_date).drop("top_seller")


def build_reports(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[dict[str, DataFrame], date | None]:
    """Return the four reports keyed by name and the latest load date, computed in one pass."""
    observation = Observation()
    order_lines, vendor_accounts, liquidation, ops_owners = (
        read_table(spark, data_dir, name)
        for name in ("order_lines", "vendor_accounts", "liquidation", "ops_owners")
    )
    # Spark does not prune columns below an observation, so drop unused ones explicitly.
    pruned = order_lines.drop("line_id", "order_no", "payment_mode")
    observed = pruned.observe(observation, F.max("report_date").alias("last"))
    joined = marketplace.build_report_lines(
        observed, vendor_accounts, liquidation, run_date
    )
    lines = materialize(preaggregate_lines(joined, run_date))
    reports = {
        "pendency_summary": backlog.summarise_backlog(lines, run_date),
        "pendency_ageing": ageing.append_total_row(
            ageing.aggregate_by_status(lines, run_date)
        ),
        "owner_monthly_rates": owners.compute_monthly_rates(
            lines, ops_owners, report_months(run_date)
        ),
        "top_vendor_scorecard": rankings.build_scorecard(lines, run_date),
    }
    # Spark removes empty branches from the plan at runtime, along with their observations.
    if lines.isEmpty():
        return reports, display.get_latest_report_date(order_lines).first()[0]
    return reports, observation.get["last"]


def preaggregate_lines(lines: DataFrame, run_date: date) -> DataFrame:
    """Pre-aggregate order lines to the grain that this run's reports need.

    Shipping and cancellation dates are kept only if they fall on the last complete day, and order
    dates in the oldest ageing bucket are truncated to the month. The output size scales with the
    number of vendors rather than lines.
    """
    is_overdue = age_in_days("order_date", run_date) >= ageing.OVERDUE_DAYS
    date_columns = {
        "order_date": F.when(is_overdue, F.trunc("order_date", "month")).otherwise(
            lines.order_date
        ),
        **{
            name: F.when(F.col(name) == day_before(run_date), F.col(name))
            for name in ("shipped_date", "cancellation_date")
        },
    }
    return (
        lines.withColumns(date_columns)
        .groupBy(
            "allocated_vendor_name", "ops_spoc_email", "line_status", *date_columns
        )
        .agg(total("b_gmv").alias("b_gmv"))
    )
