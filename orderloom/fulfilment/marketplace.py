"""Build the marketplace lines that all fulfilment reports are based on.

Lookup tables are not deduplicated before joining, so a duplicate vendor code or clearance row fans
out the lines it matches. `join_inflation_audit` measures the effect.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.functions.conditions import text_flag
from orderloom.functions.money import total
from orderloom.operators.joins import (
    materialize_if_large,
    flag_matches,
    lookup_join,
    find_duplicate_keys,
)
from orderloom.periods import day_before

SUBTOTAL_LABEL = "ALL"


def only_marketplace(order_lines: DataFrame) -> DataFrame:
    """Filter to lines fulfilled by a marketplace vendor and add their `mode`."""
    return order_lines.filter(rules.is_marketplace()).withColumn(
        "mode", rules.fulfilment_mode()
    )


def with_owner_email(lines: DataFrame, vendor_accounts: DataFrame) -> DataFrame:
    """Add `ops_spoc_email`, the owner of the line's vendor; null for an unknown vendor."""
    accounts = vendor_accounts.withColumnRenamed("vendor_code", "allocated_vendor_code")
    joined = lookup_join(lines, accounts, "allocated_vendor_code")
    return joined.select(*lines.columns, "ops_spoc_email")


def with_sku_key(df: DataFrame) -> DataFrame:
    """Add `sku_key`, the case-insensitive join key between lines and clearance rows."""
    return df.withColumn("sku_key", F.lower("sku"))


def get_clearance_snapshot(liquidation: DataFrame, run_date: date) -> DataFrame:
    """Return the snapshot for the day before the run, with no fallback to older snapshots."""
    return liquidation.filter(F.col("report_date") == day_before(run_date))


def with_liquidation_flag(
    lines: DataFrame, liquidation: DataFrame, run_date: date
) -> DataFrame:
    """Add `liquidation_flag`. A line fans out to one row per snapshot row matching its SKU."""
    clearance_skus = with_sku_key(get_clearance_snapshot(liquidation, run_date))
    clearance_skus = clearance_skus.select("sku_key", F.lit(True).alias("listed"))
    joined = lookup_join(with_sku_key(lines), clearance_skus, "sku_key")
    return joined.select(
        *lines.columns, text_flag(F.col("listed")).alias("liquidation_flag")
    )


def enrich_lines(
    order_lines: DataFrame,
    vendor_accounts: DataFrame,
    liquidation: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return marketplace lines with their mode, owner, clearance flag and payment type."""
    lines = with_owner_email(only_marketplace(order_lines), vendor_accounts)
    flagged = with_liquidation_flag(lines, liquidation, run_date)
    return flagged.withColumn("payment_type", rules.payment_type())


def build_report_lines(
    order_lines: DataFrame,
    vendor_accounts: DataFrame,
    liquidation: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return marketplace lines with their owner and the same `b_gmv` totals as `enrich_lines`."""
    return weighted_lines(order_lines, vendor_accounts, liquidation, run_date).drop(
        "copies"
    )


def weighted_lines(
    order_lines: DataFrame,
    vendor_accounts: DataFrame,
    liquidation: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return lines that each represent `copies` rows of `enrich_lines`, with their total `b_gmv`.

    No report shows the clearance flag, so only the snapshot's duplicate SKUs affect the results.
    That small set can still be broadcast when the full snapshot is far too large, and matching
    lines are weighted instead of duplicated.
    """
    duplicate_skus = find_duplicate_keys(
        with_sku_key(get_clearance_snapshot(liquidation, run_date)), "sku_key"
    )
    lines = with_owner_email(only_marketplace(order_lines), vendor_accounts)
    weighted_gmv = F.coalesce(F.col("b_gmv") * F.col("copies"), F.col("b_gmv"))
    joined = lookup_join(
        with_sku_key(lines), materialize_if_large(duplicate_skus), "sku_key"
    )
    copies = F.coalesce("copies", F.lit(1))
    return joined.withColumns({"b_gmv": weighted_gmv, "copies": copies}).drop("sku_key")


def compute_mode_mix(
    order_lines: DataFrame, liquidation: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate line count and value by mode, payment type and clearance flag, with all subtotals.

    All modes are included and each line counts once. Rolled-up dimensions are labelled 'ALL'.
    """
    snapshot = with_sku_key(get_clearance_snapshot(liquidation, run_date))
    lines = flag_matches(with_sku_key(order_lines), snapshot, "sku_key", "listed")
    dimensions = {
        "mode": F.lower(rules.fulfilment_mode()),
        "payment_type": rules.payment_type(),
        "liquidation_flag": text_flag(F.col("listed")),
    }
    # Pre-aggregate at the finest grain; a cube over the raw lines would expand each into 8 rows.
    pre_aggregated = (
        lines.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("lines"), total("b_gmv").alias("gmv"))
    )
    aggs = (F.zeroifnull(F.sum("lines")).alias("lines"), total("gmv").alias("gmv"))
    labels = [
        F.when(F.grouping(name) == 1, SUBTOTAL_LABEL)
        .otherwise(F.col(name))
        .alias(f"{name}_label")
        for name in dimensions
    ]
    grouping_sets = [
        list(subset) for size in (3, 2, 1) for subset in combinations(dimensions, size)
    ]
    subtotals = (
        pre_aggregated.groupingSets(grouping_sets, *dimensions)
        .agg(*labels, *aggs)
        .drop(*dimensions)
    )
    grand_total = pre_aggregated.agg(
        *(F.lit(SUBTOTAL_LABEL).alias(name) for name in dimensions), *aggs
    )
    return grand_total.union(subtotals)
