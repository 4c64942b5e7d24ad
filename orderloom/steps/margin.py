"""Individual steps of the margin job, from raw lines and clicks to conversion values."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.conversions import adjustments, log
from orderloom.functions.dates import format_utc_timestamp, format_to_seconds
from orderloom.functions.display import format_percent
from orderloom.functions.money import rounded_percent
from orderloom.functions.text import is_yes, parse_integer, strict_integer
from orderloom.margin import economics, features, scoring
from orderloom.margin.economics import COST, REVENUE
from orderloom.margin.queries import read_recent_lines, read_recent_scores
from orderloom.periods import DEFAULT_RUN_DATE, DEFAULT_RUN_TIME
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table, write_parquet


def scoring_window_lines(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the margin lines in the scoring window for `run_date`."""
    return read_recent_lines(spark, data_dir, run_date).select(
        "line_id", "order_no", "order_date"
    )


def cost_covering_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to margin lines that have revenue and were not sold below cost."""
    lines = read_table(spark, data_dir, "margin_lines")
    return lines.filter(economics.covers_cost()).select("line_id", REVENUE, COST)


def line_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each margin line to every size and weight record for its SKU."""
    lines = read_table(spark, data_dir, "margin_lines").select("sku", "line_id")
    return features.with_dimensions(
        lines, read_table(spark, data_dir, "sku_dimensions")
    )


def imputed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features that have default values, after imputation."""
    lines = features.with_dimensions(
        read_table(spark, data_dir, "margin_lines"),
        read_table(spark, data_dir, "sku_dimensions"),
    )
    return lines.withColumns(features.imputed_columns()).select(
        "line_id", *features.DEFAULTS
    )


def cleaned_ad_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's ad tags, cleaned for use as model features."""
    lines = read_table(spark, data_dir, "margin_lines").withColumns(
        features.cleaned_tags()
    )
    return lines.select("line_id", *features.TAG_COLUMNS)


def tax_number_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line's buyer provided a tax number (GSTIN)."""
    flag = is_yes("order_check_gstin").alias("has_tax_number")
    return read_table(spark, data_dir, "margin_lines").select(
        "line_id", "order_check_gstin", flag
    )


def typed_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast all lines' numeric inputs to the model's types, using casts that fail on bad input.

    Rows with an unparseable integer are first quarantined, with all their columns, in
    `<output_dir>/uncastable_lines`.
    """
    lines = read_table(spark, data_dir, "margin_lines")
    is_invalid = features.has_bad_integer()
    output_dir = output_dir or new_scratch_path(spark, "typed-inputs")
    write_parquet(lines.filter(is_invalid), f"{output_dir}/uncastable_lines")
    typed_cols = features.typed_columns(lines, strict_integer)
    return (
        lines.filter(~is_invalid).withColumns(typed_cols).select("line_id", *typed_cols)
    )


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit and contribution margin for all lines, even those the model excludes."""
    margin_cols = features.margin_columns()
    lines = read_table(spark, data_dir, "margin_lines")
    return lines.withColumns(margin_cols).select("line_id", *margin_cols)


def cost_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's cost as a percentage of revenue, rounded to a whole number."""
    percent = rounded_percent(COST, REVENUE).alias("cost_percent")
    return read_table(spark, data_dir, "margin_lines").select("line_id", percent)


def displayed_freight_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's revenue as a percentage of freight, with and without digit grouping."""
    percent = rounded_percent(REVENUE, "freight_total")
    return read_table(spark, data_dir, "margin_lines").select(
        "line_id",
        format_percent(percent).alias("plain"),
        format_percent(percent, grouped=True).alias("grouped"),
    )


def scored_features(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the model's features and predictions with `line_id`, which stored scores omit."""
    scored = read_recent_scores(spark, data_dir, run_date)
    return scored.select(*features.FEATURE_COLUMNS, "line_id", scoring.PREDICTION)


def floored_scores(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each recent line's score rounded down, before clamping to a minimum of 1."""
    score_floor = F.floor(scoring.SCORE).alias("score_floor")
    return read_recent_scores(spark, data_dir, run_date).select("line_id", score_floor)


def click_id_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows by click ID length."""
    order_clicks = read_table(spark, data_dir, "order_clicks")
    by_length = order_clicks.groupBy(F.length("gclid").alias("characters"))
    return by_length.agg(F.count("*").alias("order_rows"))


def orders_with_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to orders whose click ID is long enough to be valid."""
    return read_table(spark, data_dir, "order_clicks").filter(
        adjustments.has_valid_click_id()
    )


def parsed_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order number and its integer join key, or null if it cannot be parsed."""
    order_number = parse_integer("order_no").alias("order_number")
    return read_table(spark, data_dir, "order_clicks").select("order_no", order_number)


def booking_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order's booking time, truncated to whole seconds."""
    booked_second = format_to_seconds("order_booked_date").alias("booked_second")
    return read_table(spark, data_dir, "order_clicks").select("order_no", booked_second)


def conversion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order's booking time for upload to the ad platform."""
    conversion_time = format_utc_timestamp("order_booked_date").alias("conversion_time")
    return read_table(spark, data_dir, "order_clicks").select(
        "order_no", conversion_time
    )


def matched_orders(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join click rows to their scored orders, returning each match's value per campaign."""
    predictions = scoring.predictions(read_recent_scores(spark, data_dir, run_date))
    clicks = adjustments.clicked_orders(read_table(spark, data_dir, "order_clicks"))
    matches = adjustments.join_orders_with_clicks(
        adjustments.order_values(predictions), clicks
    )
    return matches.select("order_no", *adjustments.CONVERSION_KEY, "adjusted_value")


def predicted_conversion_values(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Sum `matched_orders` per conversion without persisting the result."""
    return adjustments.conversion_values(matched_orders(spark, data_dir, run_date))


def restamped_conversions(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Format the most recently uploaded values as adjustments at `run_time`, for re-upload."""
    last_sent = log.last_sent(read_table(spark, data_dir, "adjustment_log"))
    return adjustments.format_adjustments(last_sent, run_time)


def log_in_upload_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustment log with columns renamed to the ad platform's upload headers."""
    return adjustments.rename_to_upload_headers(
        read_table(spark, data_dir, "adjustment_log")
    )
