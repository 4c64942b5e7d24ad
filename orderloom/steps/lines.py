"""Row-level steps of the fulfilment reports, applied to order lines of all fulfilment modes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.fulfilment import marketplace, owners, rules
from orderloom.functions.display import format_currency
from orderloom.functions.money import round_to_whole
from orderloom.operators.joins import lookup_join
from orderloom.periods import DEFAULT_RUN_DATE, TRAILING_DAYS, calendar_months
from orderloom.sources.tables import read_table


def line_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's fulfilment mode and the three columns it is derived from."""
    mode = rules.fulfilment_mode().alias("mode")
    lines = read_table(spark, data_dir, "order_lines")
    return lines.select("line_id", "utm_source", "sku_type", "allocation_mode", mode)


def dealer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the dealer suffix to each line's SKU type. A null type yields a null label."""
    label = F.concat("sku_type", F.lit(rules.DEALER_SUFFIX)).alias("dealer_label")
    return read_table(spark, data_dir, "order_lines").select(
        "line_id", "sku_type", label
    )


def line_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as cash on delivery or prepaid."""
    payment_type = rules.payment_type().alias("payment_type")
    return read_table(spark, data_dir, "order_lines").select(
        "line_id", "payment_mode", payment_type
    )


def open_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to order lines with an open status."""
    return read_table(spark, data_dir, "order_lines").filter(rules.is_open())


def shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to order lines with a shipped status."""
    lines = read_table(spark, data_dir, "order_lines").filter(rules.is_shipped())
    return lines.select("line_id", "line_status", "shipped_date", "b_gmv")


def lines_naming_a_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to order lines with a non-null vendor name, as needed for reports by vendor name."""
    lines = read_table(spark, data_dir, "order_lines").filter(
        F.isnotnull("allocated_vendor_name")
    )
    return lines.select("line_id", "allocated_vendor_code", "allocated_vendor_name")


def scorecard_window_lines(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Filter to lines ordered in the month of `run_date` or the previous three months."""
    lines = read_table(spark, data_dir, "order_lines").select(
        "line_id", "order_date", "b_gmv"
    )
    return lines.filter(calendar_months(run_date).covers("order_date"))


def line_owner_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to the owner email of every account matching its vendor code."""
    lines = read_table(spark, data_dir, "order_lines").select(
        "line_id", "allocated_vendor_code"
    )
    return marketplace.with_owner_email(
        lines, read_table(spark, data_dir, "vendor_accounts")
    )


def line_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose owner is in `ops_owners`, with the owner's display name."""
    ops_owners = read_table(spark, data_dir, "ops_owners")
    lines_with_owner = owners.with_owner_name(
        line_owner_emails(spark, data_dir), ops_owners
    )
    return lines_with_owner.select("line_id", "ops_spoc_email", "spoc")


def run_clearance_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the clearance snapshot used for `run_date`."""
    return marketplace.get_clearance_snapshot(
        read_table(spark, data_dir, "liquidation"), run_date
    )


def line_clearance_matches(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join each line to all matching clearance snapshot rows, keeping the snapshot's raw SKU."""
    snapshot = marketplace.with_sku_key(
        run_clearance_snapshot(spark, data_dir, run_date)
    )
    snapshot = snapshot.withColumnsRenamed(
        {"sku": "listed_sku", "report_date": "snapshot_date"}
    )
    lines = marketplace.with_sku_key(read_table(spark, data_dir, "order_lines"))
    matches = lookup_join(lines, snapshot, "sku_key")
    return matches.select("line_id", "sku", "listed_sku", "snapshot_date")


def line_clearance_flags(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each line's clearance flag."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "sku")
    liquidation = read_table(spark, data_dir, "liquidation")
    return marketplace.with_liquidation_flag(lines, liquidation, run_date)


def load_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the trailing-day window as of each row's `report_date`."""
    return read_table(spark, data_dir, "order_lines").select(
        "line_id",
        "order_date",
        F.date_sub("report_date", TRAILING_DAYS).alias("first_day"),
        F.date_sub("report_date", 1).alias("last_day"),
    )


def load_month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the scorecard's calendar-month window as of each row's `report_date`."""
    return read_table(spark, data_dir, "order_lines").select(
        "line_id",
        "order_date",
        F.trunc(F.add_months("report_date", -3), "month").alias("first_day"),
        F.last_day("report_date").alias("last_day"),
    )


def line_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's reporting month as a month number, without the year."""
    month = F.month("order_date").alias("order_month")
    return read_table(spark, data_dir, "order_lines").select(
        "line_id", "order_date", month
    )


def whole_rupee_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each line's GMV to whole rupees as on the scorecard (half away from zero)."""
    rounded_gmv = round_to_whole("b_gmv").alias("whole_gmv")
    return read_table(spark, data_dir, "order_lines").select(
        "line_id", "b_gmv", rounded_gmv
    )


def displayed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's GMV for display in reports, rounding half to even."""
    formatted_gmv = format_currency("b_gmv").alias("display_value")
    return read_table(spark, data_dir, "order_lines").select(
        "line_id", "b_gmv", formatted_gmv
    )
