"""Row-level validation rules for order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conditions import all_matches
from orderloom.functions.money import sum_or_zero
from orderloom.operators.joins import flag_matches, lookup_join, find_duplicate_keys
from orderloom.sources.scratch import materialize

RULES = (
    "missing_order_date",
    "future_order_date",
    "bad_amount",
    "shipped_before_ordered",
    "shipped_and_cancelled",
    "unknown_vendor",
    "repeated_line",
)
CLEAN = "clean"


def with_broken_rules(
    order_lines: DataFrame, vendor_accounts: DataFrame, run_date: date
) -> DataFrame:
    """Add `broken_rules`, an array of the `RULES` each row violates (empty for a clean row)."""
    vendor_codes = vendor_accounts.select(
        F.col("vendor_code").alias("allocated_vendor_code")
    )
    lines = flag_matches(
        order_lines, vendor_codes, "allocated_vendor_code", "known_vendor"
    )
    lines = lookup_join(
        lines, materialize(find_duplicate_keys(order_lines, "line_id")), "line_id"
    )
    violations = {
        "missing_order_date": F.isnull("order_date"),
        "future_order_date": F.col("order_date") > run_date,
        "bad_amount": F.isnull("b_gmv") | (F.col("b_gmv") < 0),
        "shipped_before_ordered": F.col("shipped_date") < F.col("order_date"),
        "shipped_and_cancelled": F.isnotnull("shipped_date")
        & F.isnotnull("cancellation_date"),
        "unknown_vendor": F.isnotnull("allocated_vendor_code") & ~F.col("known_vendor"),
        "repeated_line": F.isnotnull("copies"),
    }
    return lines.select(
        *order_lines.columns, all_matches(violations).alias("broken_rules")
    )


def summarise_rules(validated_df: DataFrame) -> DataFrame:
    """Return the row count and GMV for each rule and for clean rows.

    A row is counted under every rule it violates.
    """
    conditions = {rule: F.array_contains("broken_rules", rule) for rule in RULES}
    conditions[CLEAN] = F.size("broken_rules") == 0
    summaries = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(condition).alias("row_count"),
            sum_or_zero("b_gmv", condition).alias("gmv"),
        )
        for rule, condition in conditions.items()
    )
    return validated_df.agg(F.array(*summaries).alias("rules")).select(
        F.inline("rules")
    )
