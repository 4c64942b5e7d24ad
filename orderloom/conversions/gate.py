"""Validate restated conversions before upload."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.conversions.adjustments import (
    CONVERSION_KEY,
    clicked_orders,
    line_value,
    join_orders_with_clicks,
)
from orderloom.functions.conditions import first_match
from orderloom.functions.dates import to_naive_utc
from orderloom.margin.scoring import SCORE
from orderloom.operators.joins import flag_matches, find_duplicate_keys
from orderloom.sources.scratch import materialize

STATUS_OK = "ok"

_ADDITIVE_MEASURES = ("adjusted_value", "pairs", "unscored")


def build_conversion_diagnostics(
    scored_lines: DataFrame, order_clicks: DataFrame
) -> DataFrame:
    """Return each conversion's `adjusted_value`, `booked` time and diagnostic counts.

    `pairs` counts (scored row, click row) matches, `unscored` counts the pairs with a null score,
    and `lines` counts the distinct order lines involved.
    """
    sum_aggs = [F.sum(name).alias(name) for name in _ADDITIVE_MEASURES]
    unshared_line_count = F.sum(
        F.when(F.isnull("shared_line"), F.col("lines")).otherwise(0)
    )
    return (
        join_orders_with_clicks(
            _aggregate_order_lines(scored_lines), clicked_orders(order_clicks)
        )
        .groupBy(*CONVERSION_KEY, "order_no", "shared_line")
        .agg(
            *sum_aggs,
            F.max("lines").alias("lines"),
            F.min("order_booked_date").alias("booked"),
        )
        .groupBy(*CONVERSION_KEY)
        .agg(
            *sum_aggs,
            (unshared_line_count + F.count_distinct("shared_line")).alias("lines"),
            F.min("booked").alias("booked"),
        )
    )


def with_validation_status(
    diagnostics: DataFrame, run_time: datetime, has_model: bool
) -> DataFrame:
    """Add `status` to `build_conversion_diagnostics` output: the first failed check, or 'ok'."""
    # Conversion times are truncated to seconds, so the future starts at the second after the run.
    next_second = (to_naive_utc(run_time) + timedelta(seconds=1)).isoformat(
        " ", "seconds"
    )
    failure_conditions = {
        "no_model": F.lit(not has_model),
        "no_time": F.isnull("conversion_time"),
        "future_time": F.col("booked") >= F.lit(next_second).cast("timestamp_ntz"),
        "no_value": F.isnull("adjusted_value"),
        "partly_scored": F.col("unscored") > 0,
        "inflated": F.col("pairs") > F.col("lines"),
    }
    status = first_match(failure_conditions, STATUS_OK).alias("status")
    return diagnostics.select(
        *CONVERSION_KEY, "adjusted_value", "pairs", "lines", status
    )


def _aggregate_order_lines(scored_lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines by order and campaign to avoid fan-out in the join with clicks.

    A line listed under multiple orders could join to the same conversion through each of them. It
    stays in a separate row, with its id in `shared_line`, so it can be counted distinctly.
    """
    lines = materialize(
        scored_lines.filter(F.isnotnull("order_no"))
        .groupBy("order_no", F.col("utm_campaign").alias("conversion_name"), "line_id")
        .agg(
            F.sum(line_value(SCORE)).alias("adjusted_value"),
            F.count("*").alias("pairs"),
            F.count_if(F.isnull(SCORE)).alias("unscored"),
        )
    )
    shared_line = F.when(F.col("shared"), F.col("line_id")).alias("shared_line")
    return materialize(
        flag_matches(lines, find_duplicate_keys(lines, "line_id"), "line_id", "shared")
        .groupBy("order_no", "conversion_name", shared_line)
        .agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
            F.count("*").alias("lines"),
        )
    )
