"""Deduplicate order line versions to their current state and aggregate lines into orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.functions.conditions import first_match
from orderloom.functions.money import total
from orderloom.operators.aggregates import latest_per_key
from orderloom.operators.joins import bloom_prefilter

OPEN_PERIOD = "open"


def current_versions(order_lines: DataFrame) -> DataFrame:
    """Return each line's full row from its latest load. Ties go to the row that sorts highest."""
    return latest_per_key(order_lines, ["line_id"], ["report_date"])


def get_current_states(order_lines: DataFrame) -> DataFrame:
    """Return `current_versions` without the vendor name.

    The name is the widest column and the last tie-breaker, so dropping it does not affect the
    other values and avoids reading and shuffling it.
    """
    return current_versions(order_lines.drop("allocated_vendor_name"))


def filter_current_states(order_lines: DataFrame, condition: Column) -> DataFrame:
    """Return the `get_current_states` rows that match a selective `condition`, such as being open.

    Only lines with at least one matching version can qualify. A Bloom filter on their ids prunes
    the history of other lines before the shuffle.
    """
    candidates = bloom_prefilter(order_lines, order_lines.filter(condition), "line_id")
    return get_current_states(candidates).filter(condition)


def storage_period() -> Column:
    """Return a line's partition: 'open' for open lines, which change often, else its order month."""
    month = F.trunc("order_date", "month").cast("string")
    return F.when(rules.is_open(), OPEN_PERIOD).otherwise(month)


def aggregate_open_lines(open_lines: DataFrame, key: str) -> DataFrame:
    """Return the count, value and earliest order date of `open_lines` per `key`."""
    return open_lines.groupBy(key).agg(
        F.count("*").alias("open_lines"),
        total("b_gmv").alias("open_gmv"),
        F.min("order_date").alias("oldest_order_date"),
    )


def compute_order_completion(current_lines: DataFrame) -> DataFrame:
    """Return one row per order with its fulfilment state, vendor count and days to complete."""
    is_shipped = rules.is_shipped()
    orders = (
        current_lines.filter(F.isnotnull("order_no"))
        .groupBy("order_no")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_shipped).alias("shipped"),
            F.count_if(rules.is_cancelled()).alias("cancelled"),
            F.count_distinct("allocated_vendor_code").alias("vendor_count"),
            total("b_gmv").alias("gmv"),
            F.min("order_date").alias("ordered"),
            F.max(F.when(is_shipped, F.col("shipped_date"))).alias("completed"),
        )
    )
    state = first_match(
        {
            "cancelled": F.col("cancelled") == F.col("lines"),
            "complete": F.col("shipped") + F.col("cancelled") == F.col("lines"),
            "partial": F.col("shipped") > 0,
        },
        "open",
    )
    return orders.select(
        "order_no",
        state.alias("order_state"),
        "lines",
        "vendor_count",
        "gmv",
        F.when(state == "complete", F.datediff("completed", "ordered")).alias(
            "days_to_complete"
        ),
    )
