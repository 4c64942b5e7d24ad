"""Clearance ("liquidation") history. Daily snapshots may be missing, so dates can have gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.conditions import first_match
from orderloom.functions.money import safe_ratio, total
from orderloom.margin import economics
from orderloom.operators.aggregates import union_all
from orderloom.operators.ranking import global_window


def listing_periods(liquidation: DataFrame) -> DataFrame:
    """Return one row per SKU and run of consecutive snapshots that list it.

    A day without a snapshot does not end a run.
    """
    date_window = global_window("report_date")
    # Safe to broadcast: at most one row per calendar day.
    snapshots = F.broadcast(
        _snapshot_days(liquidation).withColumns(
            {
                "snapshot": F.row_number().over(date_window),
                "is_latest": F.isnull(F.lead("report_date").over(date_window)),
            }
        )
    )
    # Gaps and islands: the snapshot number minus the SKU's row number is constant within a run.
    sku_row_number = F.row_number().over(Window.partitionBy("sku").orderBy("snapshot"))
    return (
        _distinct_listings(liquidation)
        .join(snapshots, "report_date")
        .withColumn("spell", F.col("snapshot") - sku_row_number)
        .groupBy("sku", "spell")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.bool_or("is_latest").alias("is_current"),
        )
        .drop("spell")
    )


def margin_effect(margin_lines: DataFrame, liquidation: DataFrame) -> DataFrame:
    """Aggregate revenue and gross profit by category and clearance status as of the order date.

    Lines are pre-aggregated by category, SKU and day before the join with the listings, so
    best-selling SKUs do not skew that join.
    """
    valid_lines = margin_lines.filter(
        F.isnotnull("order_date")
        & F.isnotnull(economics.REVENUE)
        & F.isnotnull(economics.COST)
    )
    daily_sales = valid_lines.groupBy(
        "category", F.lower("sku").alias("sku"), "order_date"
    ).agg(
        F.count("*").alias("lines"),
        total(economics.REVENUE).alias("revenue"),
        total(economics.gross_profit()).alias("gp"),
    )
    # Safe to broadcast: at most one row per calendar day.
    as_of_dates = F.broadcast(
        _as_of_snapshot_dates(margin_lines.select("order_date"), liquidation)
    )
    listings = _distinct_listings(liquidation).withColumn("listed", F.lit(True))
    status = first_match(
        {"unknown": F.isnull("report_date"), "on": F.col("listed")}, "off"
    )
    return (
        daily_sales.join(as_of_dates, "order_date")
        .join(listings, ["sku", "report_date"], "left")
        .groupBy("category", status.alias("clearance"))
        .agg(
            F.sum("lines").alias("lines"),
            *(total(m).alias(m) for m in ("revenue", "gp")),
        )
        .withColumn("gp_pct", safe_ratio("gp", "revenue"))
    )


def _snapshot_days(liquidation: DataFrame) -> DataFrame:
    return (
        liquidation.select("report_date").filter(F.isnotnull("report_date")).distinct()
    )


def _distinct_listings(liquidation: DataFrame) -> DataFrame:
    return (
        liquidation.select(F.lower("sku").alias("sku"), "report_date")
        .dropna()
        .distinct()
    )


def _as_of_snapshot_dates(order_dates: DataFrame, liquidation: DataFrame) -> DataFrame:
    """Map each `order_date` to the `report_date` of the latest snapshot on or before it."""
    snapshot_dates = liquidation.select(
        F.col("report_date").alias("order_date"), "report_date"
    )
    dates = (
        union_all([order_dates, snapshot_dates])
        .groupBy("order_date")
        .agg(F.max("report_date").alias("report_date"))
    )
    return dates.withColumn(
        "report_date", F.max("report_date").over(global_window("order_date"))
    )
