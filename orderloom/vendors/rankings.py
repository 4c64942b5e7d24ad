"""Marketplace vendor rankings by GMV.

The scorecard and the monthly export group vendors by case-insensitive trading name and display
the lexicographically smallest spelling. Both pre-aggregate by the raw name to keep strings out
of the aggregation buffer, which would force a sort-based aggregation over every line.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.functions.money import total, rounded_percent, round_to_whole
from orderloom.operators.aggregates import conditional_totals, month_pivot
from orderloom.operators.ranking import global_window, number_rows, top_k
from orderloom.periods import calendar_months, report_months

TOP_VENDORS = 50

_MEASURES = ("booked_gmv", "shipped_gmv")


def is_in_scorecard(run_date: date) -> Column:
    """Return a predicate for lines with a vendor name, ordered in the run month or the prior three."""
    return F.isnotnull("allocated_vendor_name") & calendar_months(run_date).covers(
        "order_date"
    )


def compute_monthly_gmv(lines: DataFrame, run_date: date) -> DataFrame:
    """Sum booked and shipped GMV by raw vendor name (`spelling`) and `order_month`."""
    measure_filters = dict(zip(_MEASURES, (None, rules.is_shipped()), strict=True))
    return (
        lines.filter(is_in_scorecard(run_date))
        .groupBy(
            F.col("allocated_vendor_name").alias("spelling"),
            F.month("order_date").alias("order_month"),
        )
        .agg(*conditional_totals("b_gmv", measure_filters))
    )


def compute_vendor_totals(
    monthly_gmv: DataFrame, months: Mapping[str, int] | None = None
) -> DataFrame:
    """Sum the output of `compute_monthly_gmv` per vendor, with pivoted columns for `months`."""
    totals = monthly_gmv.groupBy(F.lower("spelling").alias("name_key")).agg(
        F.min("spelling").alias("vendor_name"),
        *(total(measure).alias(measure) for measure in _MEASURES),
        *month_pivot("order_month", months or {}, _MEASURES),
    )
    return totals.drop("name_key")


def largest(vendor_totals: DataFrame, k: int = TOP_VENDORS) -> DataFrame:
    """Return the top `k` vendors by booked GMV from the output of `compute_vendor_totals`."""
    return top_k(vendor_totals, [F.desc("booked_gmv"), "vendor_name"], k)


def seller_rank() -> Column:
    """Rank the vendors returned by `largest` by rounded GMV, as displayed in the report."""
    return F.row_number().over(
        global_window(round_to_whole("booked_gmv").desc(), "vendor_name")
    )


def build_scorecard(
    lines: DataFrame, run_date: date, k: int = TOP_VENDORS
) -> DataFrame:
    """Return the top `k` vendors with three months of GMV and fulfilment ("ff") rate.

    Totals and rank cover four months, one more than the monthly columns. Nulls are filled with 0.
    """
    months = report_months(run_date)
    month_columns = []
    for month in months:
        booked_col, shipped_col = (f"{month}_{measure}" for measure in _MEASURES)
        month_columns += [
            round_to_whole(booked_col).alias(booked_col),
            round_to_whole(shipped_col).alias(shipped_col),
            rounded_percent(shipped_col, booked_col).alias(f"ff_rate_{month}"),
        ]
    top_vendors = largest(
        compute_vendor_totals(compute_monthly_gmv(lines, run_date), months), k
    )
    return top_vendors.select(
        seller_rank().alias("top_seller"),
        "vendor_name",
        *month_columns,
        round_to_whole("booked_gmv").alias("total_gmv"),
        round_to_whole("shipped_gmv").alias("total_shipped_gmv"),
    ).fillna(0)


def build_monthly_listing(lines: DataFrame, run_date: date) -> DataFrame:
    """Return GMV per vendor and month, with a `position` ordered by name descending, then month."""
    vendor_months = (
        compute_monthly_gmv(lines, run_date)
        .groupBy(F.lower("spelling").alias("name_key"), "order_month")
        .agg(
            F.min("spelling").alias("spelling"), *(total(m).alias(m) for m in _MEASURES)
        )
        .withColumn(
            "vendor_name", F.min("spelling").over(Window.partitionBy("name_key"))
        )
    )
    numbered = number_rows(
        vendor_months, [F.desc("name_key"), "order_month"], "position"
    )
    return numbered.select("position", "vendor_name", "order_month", *_MEASURES)


def compute_rank_movement(lines: DataFrame, k: int = TOP_VENDORS) -> DataFrame:
    """Return each month's top `k` vendor codes with their previous month's rank and GMV.

    All vendors are ranked because the previous rank may be outside the top `k`. Rows are numbered
    globally, since a window partitioned by month would sort each month's vendors in one task.
    """
    monthly_gmv = (
        lines.dropna(subset=["allocated_vendor_code", "order_date", "b_gmv"])
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"),
            F.col("allocated_vendor_code").alias("vendor_code"),
        )
        .agg(total("b_gmv").alias("booked_gmv"))
    )
    numbered = number_rows(
        monthly_gmv, ["order_month", F.desc("booked_gmv"), "vendor_code"], "place"
    )
    # Safe to broadcast: one row per calendar month.
    month_offsets = F.broadcast(
        numbered.groupBy("order_month").agg(F.min("place").alias("first_place"))
    )
    rank = (F.col("place") - F.col("first_place") + 1).cast("int")

    vendor_window = Window.partitionBy("vendor_code").orderBy("order_month")
    has_previous_month = F.lag("order_month").over(vendor_window) == F.add_months(
        "order_month", -1
    )
    ranked = numbered.join(month_offsets, "order_month").select(
        "order_month",
        "vendor_code",
        rank.alias("seller_rank"),
        "booked_gmv",
        F.when(has_previous_month, F.lag(rank).over(vendor_window)).alias(
            "previous_rank"
        ),
        F.when(has_previous_month, F.lag("booked_gmv").over(vendor_window)).alias(
            "previous_gmv"
        ),
    )
    return ranked.filter(F.col("seller_rank") <= k)
