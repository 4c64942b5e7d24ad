"""Fulfilment rates, as shares of booked value, for each operations owner ("spoc")."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.functions.conditions import first_match
from orderloom.functions.money import safe_ratio, total, sum_or_zero, rounded_percent
from orderloom.operators.aggregates import month_pivot
from orderloom.operators.joins import flag_matches, lookup_join

_OUTCOMES = ("booked", "shipped", "cancelled")


def with_email_key(df: DataFrame) -> DataFrame:
    """Add `email_key`, the case-insensitive join key for owner emails."""
    return df.withColumn("email_key", F.lower("ops_spoc_email"))


def with_owner_name(lines: DataFrame, ops_owners: DataFrame) -> DataFrame:
    """Add the owner's display name as `spoc`, dropping rows with no match in `ops_owners`."""
    owner_names = with_email_key(ops_owners).select("email_key", "spoc")
    return lookup_join(with_email_key(lines), owner_names, "email_key", "inner").drop(
        "email_key"
    )


def aggregate_unowned_value(lines: DataFrame, ops_owners: DataFrame) -> DataFrame:
    """Sum booked value per vendor and email for vendors with no listed owner, with a `reason`."""
    by_vendor = lines.groupBy(
        F.col("allocated_vendor_code").alias("vendor_code"), "ops_spoc_email"
    )
    totals = with_email_key(by_vendor.agg(total("b_gmv").alias("booked_gmv")))
    flagged = flag_matches(totals, with_email_key(ops_owners), "email_key", "listed")
    has_owner = F.bool_or("listed").over(Window.partitionBy("vendor_code"))
    unowned = flagged.withColumn("owned", has_owner).filter(~F.col("owned"))
    reason = first_match(
        {"no_vendor": F.isnull("vendor_code"), "no_owner": F.isnull("ops_spoc_email")},
        "unlisted_owner",
    )
    return unowned.select(
        "vendor_code", "ops_spoc_email", reason.alias("reason"), "booked_gmv"
    )


def aggregate_monthly_totals(
    lines: DataFrame, ops_owners: DataFrame, months: Mapping[str, int]
) -> DataFrame:
    """Pivot each owner's value into `<month>_booked`, `_shipped` and `_cancelled` columns.

    Months are matched by number, so each one combines all years.
    """
    outcomes = _aggregate_owner_outcomes(lines, ops_owners).withColumn(
        "month", F.month("order_month")
    )
    return outcomes.groupBy("spoc").agg(*month_pivot("month", months, _OUTCOMES))


def compute_monthly_rates(
    lines: DataFrame, ops_owners: DataFrame, months: Mapping[str, int]
) -> DataFrame:
    """Compute shipped, cancelled and pending percentages per owner for `months` (latest first).

    The output lists the current month first, then the closed months, oldest first. For a closed
    month the cancelled rate covers everything that did not ship, including pending lines.
    """
    current_month, *closed_months = months
    rates = []
    for month in (current_month, *reversed(closed_months)):
        booked, shipped, cancelled = (
            F.col(f"{month}_{outcome}") for outcome in _OUTCOMES
        )
        numerators = {
            "shipped": shipped,
            "cancelled": cancelled if month == current_month else booked - shipped,
            "pending": booked - shipped - cancelled,
        }
        rates += [
            rounded_percent(numerator, booked).alias(f"{month}_{name}_rate")
            for name, numerator in numerators.items()
        ]
    return aggregate_monthly_totals(lines, ops_owners, months).select("spoc", *rates)


def compute_rate_history(lines: DataFrame, ops_owners: DataFrame) -> DataFrame:
    """Compute shipped, cancelled and pending shares per owner and calendar month.

    The three shares sum to 1. Each row also includes the previous month's shipped share.
    """
    monthly = (
        _aggregate_owner_outcomes(lines.filter(F.isnotnull("order_date")), ops_owners)
        .groupBy("spoc", "order_month")
        .agg(*(sum_or_zero(outcome).alias(outcome) for outcome in _OUTCOMES))
    )
    booked, shipped, cancelled = (F.col(outcome) for outcome in _OUTCOMES)
    month_window = Window.partitionBy("spoc").orderBy("order_month")
    is_consecutive = F.lag("order_month").over(month_window) == F.add_months(
        "order_month", -1
    )
    previous_share = F.when(
        is_consecutive, F.lag(safe_ratio(shipped, booked)).over(month_window)
    )
    return monthly.select(
        "spoc",
        "order_month",
        booked.alias("booked_gmv"),
        safe_ratio(shipped, booked).alias("shipped_share"),
        safe_ratio(cancelled, booked).alias("cancelled_share"),
        safe_ratio(booked - shipped - cancelled, booked).alias("pending_share"),
        previous_share.alias("previous_shipped_share"),
    )


def _aggregate_owner_outcomes(lines: DataFrame, ops_owners: DataFrame) -> DataFrame:
    """Sum value by owner, month and status, and split it by outcome.

    Aggregating first means that emails and statuses are matched once per group, not per line.
    """
    month = F.trunc("order_date", "month").alias("order_month")
    totals = lines.groupBy("ops_spoc_email", month, "line_status").agg(
        total("b_gmv").alias("b_gmv")
    )
    return with_owner_name(totals, ops_owners).withColumns(rules.gmv_by_outcome())
