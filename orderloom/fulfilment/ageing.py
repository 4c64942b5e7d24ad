"""Ageing reports for open marketplace order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.fulfilment.owners import with_email_key
from orderloom.functions.dates import age_in_days
from orderloom.operators.aggregates import conditional_totals, total_row
from orderloom.operators.joins import lookup_join

# Minimum age in days for the oldest band. Also used elsewhere as the overdue threshold.
OVERDUE_DAYS = 12

# Column name -> inclusive (min, max) age in days. The names are the labels familiar to report
# users and do not match the actual bounds.
AGE_BANDS = {
    "1_2_days": (1, 3),
    "3_5_days": (4, 6),
    "6_8_days": (7, 9),
    "9_10_days": (10, 11),
    "above_10_days": (OVERDUE_DAYS, None),
}


def age_band_aggs(run_date: date) -> list[Column]:
    """Return a GMV sum per age band, plus `total_pending`, which includes lines in no band."""
    age = age_in_days("order_date", run_date)
    band_conditions = {
        name: age >= min_age if max_age is None else age.between(min_age, max_age)
        for name, (min_age, max_age) in AGE_BANDS.items()
    }
    return conditional_totals("b_gmv", {**band_conditions, "total_pending": None})


def aggregate_by_status(lines: DataFrame, run_date: date) -> DataFrame:
    """Compute `age_band_aggs` for each ageing status present in `lines`."""
    ageing_lines = lines.filter(rules.is_ageing())
    return ageing_lines.groupBy(rules.ageing_status().alias("status")).agg(
        *age_band_aggs(run_date)
    )


def append_total_row(status_totals: DataFrame) -> DataFrame:
    """Append a 'Total' row to `aggregate_by_status` output, reusing the same scan and shuffle."""
    return status_totals.unionByName(total_row(status_totals, "status"))


def aggregate_by_owner_and_vendor(
    lines: DataFrame, ops_owners: DataFrame, run_date: date
) -> DataFrame:
    """Compute `age_band_aggs` by owner and vendor, with a subtotal per owner.

    Each line is assigned to one owner, so the subtotals reconcile with the ageing report's total.
    Lines with no matching owner are grouped under a null `spoc`.
    """
    owners = (
        with_email_key(ops_owners).groupBy("email_key").agg(F.min("spoc").alias("spoc"))
    )
    ageing_lines = with_email_key(lines.filter(rules.is_ageing()))
    ageing_lines = ageing_lines.withColumnRenamed(
        "allocated_vendor_code", "vendor_code"
    )
    level = F.when(F.grouping("vendor_code") == 1, "owner").otherwise("vendor")
    totals = (
        lookup_join(ageing_lines, owners, "email_key")
        .groupingSets([["spoc", "vendor_code"], ["spoc"]], "spoc", "vendor_code")
        .agg(level.alias("level"), *age_band_aggs(run_date))
    )
    return totals.select("level", "spoc", "vendor_code", *AGE_BANDS, "total_pending")
