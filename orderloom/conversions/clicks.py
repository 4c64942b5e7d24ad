"""Ad click analytics: match outcomes, conversion values and distinct click counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.conversions import adjustments
from orderloom.fulfilment.rules import is_cancelled
from orderloom.functions.conditions import first_match, is_true
from orderloom.functions.money import cast_to_total_type, total
from orderloom.functions.sketches import (
    estimate_distinct,
    distinct_sketch,
    merge_group,
    merge_sketches,
)
from orderloom.functions.text import parse_integer
from orderloom.margin.features import accepted
from orderloom.margin.scoring import SCORE
from orderloom.operators.joins import salted_join
from orderloom.periods import TRAILING_DAYS, DateRange


def count_match_outcomes(order_clicks: DataFrame, recent_lines: DataFrame) -> DataFrame:
    """Count orders and clicks by booking date and outcome ('matched' or the first failed check)."""
    scored_orders = (
        accepted(recent_lines)
        .select(
            parse_integer("order_no").alias("order_no"), F.lit(True).alias("scored")
        )
        .distinct()
    )
    orders = order_clicks.withColumn("order_no", parse_integer("order_no"))
    outcome = first_match(
        {
            "no_click": F.isnull("gclid"),
            "short_click": ~adjustments.has_valid_click_id(),
            "bad_order_no": F.isnull("order_no"),
            "no_feature_row": F.isnull("scored"),
        },
        "matched",
    )
    return (
        salted_join(orders, scored_orders, "order_no")
        .groupBy(_booked_date(), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("order_rows"),
            F.count_distinct("gclid").alias("click_count"),
        )
    )


def compare_campaign_values(
    scored_lines: DataFrame, order_clicks: DataFrame
) -> DataFrame:
    """Compare reported value with actual margin for each campaign.

    Only lines with both a score and an actual margin are included.
    """
    measures = {
        "pairs": F.count("*"),
        "raised_pairs": F.count_if(F.col(SCORE) < 1),
        "reported_value": F.sum(adjustments.line_value(SCORE)),
        "revenue": total("exact_revenue"),
        "earned_cm": total("exact_cm"),
    }
    comparable_lines = scored_lines.filter(F.isnotnull(SCORE) & F.isnotnull("exact_cm"))
    joined = adjustments.join_orders_with_clicks(
        adjustments.aggregate_order_totals(comparable_lines, measures),
        adjustments.clicked_orders(order_clicks),
    )
    campaign_totals = joined.groupBy("conversion_name").agg(
        F.sum("pairs").alias("pairs"),
        F.count_distinct("click_id").alias("click_count"),
        *(F.sum(name).alias(name) for name in ("raised_pairs", "reported_value")),
        *(total(name).alias(name) for name in ("revenue", "earned_cm")),
    )
    overstatement = F.col("reported_value") - F.col("earned_cm")
    return campaign_totals.withColumn(
        "overstatement", cast_to_total_type(overstatement)
    )


def compare_predicted_and_earned(
    scored_lines: DataFrame, order_clicks: DataFrame
) -> DataFrame:
    """Return each conversion's predicted `adjusted_value` and its actual `earned_value`.

    `earned_value` is null unless all of the conversion's lines have an actual margin.
    """
    measures = {
        "pairs": F.count("*"),
        "uncosted": F.count_if(F.isnull("exact_cm")),
        "earned_value": F.sum(adjustments.line_value("exact_cm").cast("long")),
        "adjusted_value": F.sum(adjustments.line_value(SCORE)),
    }
    joined = adjustments.join_orders_with_clicks(
        adjustments.aggregate_order_totals(scored_lines, measures),
        adjustments.clicked_orders(order_clicks),
    )
    sum_aggs = (F.sum(name).alias(name) for name in measures)
    conversions = joined.groupBy(*adjustments.CONVERSION_KEY).agg(*sum_aggs)
    earned_value = F.when(F.col("uncosted") == 0, F.col("earned_value"))
    return conversions.withColumn("earned_value", earned_value).drop("uncosted")


def find_cancelled_conversions(
    last_sent: DataFrame, order_clicks: DataFrame, current_lines: DataFrame
) -> DataFrame:
    """Return the conversions in `last_sent` whose known order lines are all cancelled.

    Conversions last sent with a null value are excluded, as they have no value to retract.
    """
    orders = current_lines.groupBy(parse_integer("order_no").alias("order_no")).agg(
        F.bool_and(is_true(is_cancelled())).alias("cancelled")
    )
    join_keys = ["click_id", "conversion_time"]
    cancelled_bookings = (
        adjustments.join_orders_with_clicks(
            orders, adjustments.clicked_orders(order_clicks)
        )
        .groupBy(F.struct(*join_keys).alias("booking"))
        .agg(F.bool_and("cancelled").alias("cancelled"))
        .filter("cancelled")
    )
    sent_with_value = last_sent.filter(F.isnotnull("adjusted_value"))
    # Joining on a struct makes the `conversion_time` comparison null-safe.
    return sent_with_value.join(
        cancelled_bookings, F.struct(*join_keys) == F.col("booking"), "left_semi"
    )


def build_daily_summaries(order_clicks: DataFrame) -> DataFrame:
    """Compute the ad order count and a bounded-size sketch of click ids per `booked_date`."""
    return (
        order_clicks.filter(
            adjustments.has_valid_click_id() & F.isnotnull("order_booked_date")
        )
        .withColumn("merge_group", merge_group())
        .groupBy(_booked_date(), "merge_group")
        .agg(F.count("*").alias("order_rows"), distinct_sketch("gclid").alias("clicks"))
        .groupBy("booked_date")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            merge_sketches("clicks").alias("clicks"),
        )
    )


def estimate_clicks_for_days(summaries: DataFrame, date_range: DateRange) -> DataFrame:
    """Merge the daily summaries in `date_range` into one row of order and distinct click counts."""
    return summaries.filter(date_range.covers("booked_date")).agg(
        *_summary_merge_aggs()
    )


def estimate_trailing_clicks(
    summaries: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute `estimate_clicks_for_days` over a trailing window ending on each summary date."""
    return (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("booked_date", "age").alias("booked_date"))
        .agg(*_summary_merge_aggs(), F.min("age").alias("youngest"))
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def _summary_merge_aggs() -> tuple[Column, Column]:
    return (
        F.zeroifnull(F.sum("order_rows")).alias("order_rows"),
        estimate_distinct(merge_sketches("clicks")).alias("approx_clicks"),
    )


def _booked_date() -> Column:
    return F.col("order_booked_date").cast("date").alias("booked_date")
