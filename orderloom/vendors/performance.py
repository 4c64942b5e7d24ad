"""Ship time, fulfilment, margin and reach metrics per vendor code, across all fulfilment modes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.fulfilment.ageing import OVERDUE_DAYS
from orderloom.functions import sketches
from orderloom.functions.dates import age_in_days
from orderloom.functions.money import cast_to_total_type, safe_ratio, total, sum_or_zero
from orderloom.margin import economics
from orderloom.operators.aggregates import (
    cumulative_histogram,
    histogram_percentile,
    union_all,
)
from orderloom.operators.ranking import top_k_per_group
from orderloom.periods import TRAILING_DAYS, DateRange

MAX_CHASE_LINES_PER_VENDOR = 10


def allocated(lines: DataFrame) -> DataFrame:
    """Filter to lines allocated to a vendor and rename the code column to `vendor_code`."""
    renamed = lines.withColumnRenamed("allocated_vendor_code", "vendor_code")
    return renamed.filter(F.isnotnull("vendor_code"))


def is_overdue(run_date: date) -> Column:
    """Return a predicate for open lines in the oldest bucket of the ageing report."""
    return (F.col("order_date") <= run_date - timedelta(OVERDUE_DAYS)) & rules.is_open()


def build_chase_list(
    overdue_lines: DataFrame, run_date: date, k: int = MAX_CHASE_LINES_PER_VENDOR
) -> DataFrame:
    """Return each vendor's top `k` overdue lines, ranked by age and then GMV, both descending."""
    overdue = allocated(overdue_lines).withColumn(
        "age_days", age_in_days("order_date", run_date)
    )
    priority_order = [F.desc("age_days"), F.desc("b_gmv"), "line_id"]
    top_lines = top_k_per_group(overdue, ["vendor_code"], priority_order, k, "priority")
    overdue_counts = overdue.groupBy("vendor_code").agg(
        F.count("*").alias("vendor_overdue_lines")
    )
    columns = ("vendor_code", "priority", "line_id", "order_no", "age_days", "b_gmv")
    return top_lines.select(*columns).join(overdue_counts, "vendor_code")


def compute_ship_time_stats(order_lines: DataFrame) -> DataFrame:
    """Compute each vendor's mean and exact percentile days to ship from a whole-day histogram."""
    shipped = allocated(order_lines).withColumn("days", rules.days_to_ship())
    histogram = cumulative_histogram(
        shipped.filter(F.isnotnull("days")), ["vendor_code"], "days"
    )
    days, count = F.col("days"), F.col("count")
    return histogram.groupBy("vendor_code").agg(
        F.sum(count).alias("shipped_lines"),
        (F.sum(days * count) / F.sum(count)).alias("mean_days"),
        histogram_percentile("days", 50).alias("median_days"),
        histogram_percentile("days", 90).alias("p90_days"),
        histogram_percentile("days", 99).alias("p99_days"),
        F.sum(F.when(days >= OVERDUE_DAYS, count).otherwise(0)).alias("late_lines"),
    )


def compute_rolling_fulfilment(
    order_lines: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute GMV and fulfilment rate over the trailing `window_days`, per vendor and order date."""
    daily_totals = (
        allocated(order_lines.filter(F.isnotnull("order_date")))
        .groupBy("vendor_code", "order_date")
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero("b_gmv").alias("booked_gmv"),
            sum_or_zero("b_gmv", rules.is_shipped()).alias("shipped_gmv"),
        )
    )
    vendor_window = Window.partitionBy("vendor_code").orderBy(F.unix_date("order_date"))

    def rolling_sum(col_name: str) -> Column:
        return F.sum(col_name).over(vendor_window.rangeBetween(1 - window_days, 0))

    rolling_totals = daily_totals.withColumns(
        {
            "lines": rolling_sum("lines"),
            "booked_gmv": cast_to_total_type(rolling_sum("booked_gmv")),
            "shipped_gmv": cast_to_total_type(rolling_sum("shipped_gmv")),
        }
    )
    return rolling_totals.withColumn("ff_rate", safe_ratio("shipped_gmv", "booked_gmv"))


def build_margin_scorecard(
    order_lines: DataFrame, margin_lines: DataFrame, date_range: DateRange
) -> DataFrame:
    """Aggregate fulfilment, returns and margin per vendor for orders in `date_range`.

    Unioning the two tables before aggregating takes one shuffle and avoids an outer join.
    """
    gmv_columns = {
        f"{outcome}_gmv": value for outcome, value in rules.gmv_by_outcome().items()
    }
    fulfilment_df = allocated(
        order_lines.filter(date_range.covers("order_date"))
    ).withColumns(gmv_columns)
    margin_df = allocated(margin_lines.filter(date_range.covers("order_date"))).select(
        "vendor_code",
        economics.is_returned().alias("returned"),
        economics.contribution_margin().alias("cm"),
    )
    return (
        union_all([fulfilment_df.select("vendor_code", *gmv_columns), margin_df])
        .groupBy("vendor_code")
        .agg(
            *(total(name).alias(name) for name in gmv_columns),
            F.count("returned").alias("costed_lines"),
            F.count_if("returned").alias("returned_lines"),
            total("cm").alias("cm"),
        )
    )


def estimate_reach(order_lines: DataFrame) -> DataFrame:
    """Estimate distinct order and SKU counts per vendor. Only sketches are shuffled."""
    return (
        allocated(order_lines)
        .withColumn("merge_group", sketches.merge_group())
        .groupBy("vendor_code", "merge_group")
        .agg(
            F.count("*").alias("lines"),
            sketches.distinct_sketch("order_no").alias("orders"),
            sketches.distinct_sketch(F.lower("sku")).alias("skus"),
        )
        .groupBy("vendor_code")
        .agg(
            F.sum("lines").alias("lines"),
            sketches.estimate_distinct(sketches.merge_sketches("orders")).alias(
                "approx_orders"
            ),
            sketches.estimate_distinct(sketches.merge_sketches("skus")).alias(
                "approx_skus"
            ),
        )
    )
