"""Restate each ad conversion's value as the predicted margin of its order lines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column
from orderloom.functions.dates import format_run_time, format_utc_timestamp
from orderloom.functions.text import INTEGER_PATTERN, has_min_length, parse_integer
from orderloom.margin.scoring import PREDICTION
from orderloom.operators.bloom import might_contain_sql
from orderloom.operators.joins import selective_join
from orderloom.sources.csv_files import write_csv

# The ad platform's composite key for a conversion. The time is nullable; comparisons are null-safe.
CONVERSION_KEY = ("click_id", "conversion_name", "conversion_time")

# Shorter click ids are placeholders or truncated values.
MIN_CLICK_ID_LENGTH = 6

ADJUSTMENT_TYPE = "RESTATE"
CURRENCY = "INR"

# Column name -> CSV header, in the order the ad platform's import expects.
UPLOAD_HEADERS = {
    "click_id": "Google_Click_ID",
    "conversion_name": "Conversion_Name",
    "conversion_time": "Conversion_Time",
    "adjustment_time": "Adjustment_Time",
    "adjustmenttype": "AdjustmentType",
    "adjusted_value": "Adjusted_Value",
    "adjusted_value_currency": "Adjusted_Value_Currency",
}


def has_valid_click_id() -> Column:
    """Check whether `gclid` has at least `MIN_CLICK_ID_LENGTH` characters."""
    return has_min_length("gclid", MIN_CLICK_ID_LENGTH)


def conversion_week() -> Column:
    """Truncate `conversion_time` to the Monday of its week, used to partition conversions."""
    return F.trunc(
        F.substring_index("conversion_time", " ", 1).try_cast("date"), "week"
    )


def line_value(margin: ColumnOrName) -> Column:
    """Return a line's conversion value: its floored margin, at least 1. Nulls are preserved."""
    margin = as_column(margin)
    return F.when(margin.isNotNull(), F.greatest(F.floor(margin), F.lit(1)))


def clicked_orders(order_clicks: DataFrame) -> DataFrame:
    """Return orders with a valid click id and an integer `order_no`."""
    clicks = order_clicks.filter(has_valid_click_id()).select(
        parse_integer("order_no").alias("order_no"),
        F.col("gclid").alias("click_id"),
        "order_booked_date",
    )
    return clicks.filter(F.isnotnull("order_no"))


def aggregate_order_totals(
    lines: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate `measures` by `order_no` and `conversion_name` (the campaign)."""
    return (
        lines.filter(F.isnotnull("order_no"))
        .groupBy("order_no", F.col("utm_campaign").alias("conversion_name"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def order_values(predictions: DataFrame) -> DataFrame:
    """Sum predicted line values into an `adjusted_value` per order and campaign."""
    return aggregate_order_totals(
        predictions, {"adjusted_value": F.sum(line_value(PREDICTION))}
    )


def join_orders_with_clicks(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Join `clicked_orders` to `aggregate_order_totals` output and complete the `CONVERSION_KEY`.

    Each click row is credited with every line of its order. Lines are pre-aggregated, so an order
    with m lines and n click rows costs m + n rows instead of m * n. Clicks with no matching order,
    which make up most of the history, are filtered out at the scan.
    """
    return with_conversion_time(selective_join(clicks, orders, "order_no"))


def with_conversion_time(clicks: DataFrame) -> DataFrame:
    """Add `conversion_time`, the order's booking time truncated to seconds."""
    return clicks.withColumn(
        "conversion_time", format_utc_timestamp("order_booked_date")
    )


def conversion_values(joined: DataFrame) -> DataFrame:
    """Sum `adjusted_value` per conversion; null if none of its lines has a score."""
    return joined.groupBy(*CONVERSION_KEY).agg(
        F.sum("adjusted_value").alias("adjusted_value")
    )


def format_adjustments(conversions: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run time and constant columns, and project to the log and upload schema."""
    constants = {
        "adjustment_time": format_run_time(run_time),
        "adjustmenttype": ADJUSTMENT_TYPE,
        "adjusted_value_currency": CURRENCY,
    }
    enriched = conversions.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    return enriched.select(*UPLOAD_HEADERS)


def build_adjustments(
    predictions: DataFrame, order_clicks: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a run's adjustments, one row per conversion with a line in `predictions`."""
    joined = join_orders_with_clicks(
        order_values(predictions), clicked_orders(order_clicks)
    )
    return format_adjustments(conversion_values(joined), run_time)


def build_adjustments_sql(
    predictions_table: str,
    order_clicks_table: str,
    run_time: datetime,
    estimated_rows: int = 0,
) -> str:
    """Return the Spark SQL equivalent of `build_adjustments`, for use as a catalog view.

    `estimated_rows` is the approximate row count of `predictions_table`. It sizes the Bloom filter
    that drops unmatched clicks at the scan and does not affect the result.
    """
    order_no = "try_cast(clicks.order_no AS BIGINT)"
    return f"""
        SELECT gclid AS click_id, conversion_name,
            date_format(order_booked_date, 'yyyy-MM-dd HH:mm:ss') || '+0000' AS conversion_time,
            '{format_run_time(run_time)}' AS adjustment_time, '{ADJUSTMENT_TYPE}' AS adjustmenttype,
            sum(order_value) AS adjusted_value, '{CURRENCY}' AS adjusted_value_currency
        FROM {order_clicks_table} clicks
        JOIN (
            SELECT order_no, utm_campaign AS conversion_name,
                sum(if({PREDICTION} < 1, 1, floor({PREDICTION}))) AS order_value
            FROM {predictions_table}
            GROUP BY ALL
        ) orders ON orders.order_no = {order_no}
        WHERE length(gclid) >= {MIN_CLICK_ID_LENGTH} AND clicks.order_no RLIKE r'{INTEGER_PATTERN}'
            AND {might_contain_sql(predictions_table, "bigint(order_no)", order_no, estimated_rows)}
        GROUP BY ALL
    """


def rename_to_upload_headers(adjustments: DataFrame) -> DataFrame:
    """Select the upload columns and rename them according to `UPLOAD_HEADERS`."""
    return adjustments.select(*UPLOAD_HEADERS).toDF(*UPLOAD_HEADERS.values())


def write_upload(adjustments: DataFrame, path: str) -> None:
    """Overwrite the CSV upload at `path`."""
    write_csv(rename_to_upload_headers(adjustments), path)
