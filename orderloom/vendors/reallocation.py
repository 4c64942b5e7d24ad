"""Suggest alternative vendors for overdue lines. SKUs match case-insensitively, without trimming."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.functions.dates import age_in_days
from orderloom.operators.joins import flag_matches, salted_join
from orderloom.operators.ranking import top_k_per_group
from orderloom.periods import trailing_days
from orderloom.sources.scratch import materialize
from orderloom.vendors.performance import allocated, is_overdue

_SHIP_SPEED_COLUMNS = ("vendor_code", "shipments", "mean_days")


def is_recent_shipment(run_date: date) -> Column:
    """Return a predicate for lines shipped in the last 32 days, on or after their order date."""
    return trailing_days(run_date).covers("shipped_date") & F.isnotnull(
        rules.days_to_ship()
    )


def suggest_reallocations(current_lines: DataFrame, run_date: date) -> DataFrame:
    """Find the fastest alternative vendor for the SKU of each overdue line in `current_lines`."""
    lines = materialize(
        allocated(current_lines).select(
            "line_id",
            F.lower("sku").alias("sku"),
            "vendor_code",
            F.when(is_overdue(run_date), age_in_days("order_date", run_date)).alias(
                "age_days"
            ),
            F.when(is_recent_shipment(run_date), rules.days_to_ship()).alias("days"),
        )
    )
    ship_stats = (
        lines.filter(F.isnotnull("sku") & F.isnotnull("days"))
        .groupBy("sku", "vendor_code")
        .agg(
            F.count("*").alias("shipments"),
            (F.sum("days") / F.count("*")).alias("mean_days"),
        )
    )
    overdue = lines.filter(F.isnotnull("age_days")).drop("days")
    return with_best_alternative(overdue, materialize(ship_stats))


def with_best_alternative(lines: DataFrame, ship_stats: DataFrame) -> DataFrame:
    """Add the number of alternative vendors in `ship_stats` for each line's SKU, and the best one.

    Vendors rank by lowest `mean_days`, then most `shipments`, then smallest code. The best
    alternative is always in the SKU's top two, so each line joins to one row with no fan-out.
    """
    sort_order = ["mean_days", F.desc("shipments"), "vendor_code"]
    top_vendors = (
        top_k_per_group(ship_stats, ["sku"], sort_order, 2, "place")
        .groupBy("sku")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", *_SHIP_SPEED_COLUMNS))).alias(
                "leaders"
            )
        )
        .join(ship_stats.groupBy("sku").agg(F.count("*").alias("vendors")), "sku")
    )
    join_key = F.concat("vendor_code", F.lit(" "), "sku").alias("offer")
    flagged = flag_matches(
        lines.select("*", join_key), ship_stats.select(join_key), "offer", "among_them"
    )

    fastest = F.get("leaders", 0)
    runner_up = F.get("leaders", 1)
    best = F.when(fastest.vendor_code == F.col("vendor_code"), runner_up).otherwise(
        fastest
    )
    return salted_join(flagged, top_vendors, "sku").select(
        *lines.columns,
        (F.zeroifnull("vendors") - F.col("among_them").cast("int")).alias(
            "alternatives"
        ),
        *(best[name].alias(f"best_{name}") for name in _SHIP_SPEED_COLUMNS),
    )
