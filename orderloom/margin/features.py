"""Validate raw margin lines and build features for the margin model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conditions import first_match, is_true
from orderloom.functions.money import safe_ratio
from orderloom.functions.text import (
    has_min_length,
    is_invalid_integer,
    is_yes,
    parse_integer,
)
from orderloom.margin import economics
from orderloom.margin.economics import COST, REVENUE
from orderloom.operators.joins import wide_lookup_join
from orderloom.periods import DateRange

# Model input columns, in the expected order. `state` is the line's status, not a region.
FEATURE_COLUMNS = (
    "length",
    "breadth",
    "height",
    "weight",
    "order_date",
    "booked_device",
    "order_quantity",
    "order_tax",
    "coupoun_discount",
    "total",
    "sku",
    "sku_type",
    "brand",
    "leaf_category",
    "category",
    "c1_category",
    "payment_mode",
    "state",
    "city",
    "utm_source",
    "shipping_charge",
    "cod_charge",
    "bulk_discount",
    "utm_campaign",
    "utm_medium",
    "pincode",
    "order_no",
    "allocated_vendor_code",
    "warehouse_code",
    "order_check_gstin",
    "b_gmv",
    REVENUE,
    COST,
    "user_aon",
    "gp_pct",
    "gp",
    "cm",
)

UNKNOWN = "unknown"

# Default values used to impute null features.
DEFAULTS = {
    "length": 0,
    "breadth": 0,
    "height": 0,
    "weight": 0,
    "booked_device": "android",
    "sku_type": "MarketPlace SKU",
    "brand": "lazer",
    "leaf_category": "Air Cooler",
    "category": "Appliances",
    "c1_category": "Furniture",
    "allocated_vendor_code": 0,
    "warehouse_code": UNKNOWN,
}

# UTM tags shorter than `MIN_TAG_LENGTH` are placeholders and, like nulls, become 'unknown'.
TAG_COLUMNS = ("utm_source", "utm_campaign", "utm_medium")
MIN_TAG_LENGTH = 4

# String columns that are parsed as integers for the model.
INTEGER_COLUMNS = ("order_no", "pincode")


def reject_reason() -> Column:
    """Return the name of the first validation rule a line fails, or null if it is valid."""
    return first_match(
        {
            "missing_date": F.isnull("order_date"),
            "missing_amount": F.isnull(REVENUE) | F.isnull(COST),
            "no_revenue": F.col(REVENUE) <= 0,
            "cost_above_revenue": F.col(COST) > F.col(REVENUE),
            **{f"bad_{name}": is_invalid_integer(name) for name in INTEGER_COLUMNS},
        }
    )


def has_bad_integer() -> Column:
    """Check whether any of the `INTEGER_COLUMNS` holds a string that is not a valid integer."""
    invalid_order_no, invalid_pincode = (
        is_invalid_integer(name) for name in INTEGER_COLUMNS
    )
    return invalid_order_no | invalid_pincode


def accepted(lines_df: DataFrame) -> DataFrame:
    """Return lines with no `reject_reason`, using filters that allow predicate pushdown."""
    return _filter_cost_covering_lines(lines_df).filter(~has_bad_integer())


def rejected(lines_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Return invalid lines in `date_range` or with a null date, adding a `reason` column."""
    recent_df = lines_df.filter(
        date_range.covers("order_date") | F.isnull("order_date")
    )
    return recent_df.withColumn("reason", reject_reason()).filter(F.isnotnull("reason"))


def malformed(lines_df: DataFrame) -> DataFrame:
    """Return lines rejected only for an unparseable integer, adding a `reason` column."""
    return (
        _filter_cost_covering_lines(lines_df)
        .filter(has_bad_integer())
        .withColumn("reason", reject_reason())
    )


def with_dimensions(lines_df: DataFrame, sku_dimensions_df: DataFrame) -> DataFrame:
    """Left join SKU size and weight. A SKU with several dimension rows yields one row per match."""
    return wide_lookup_join(lines_df, sku_dimensions_df, "sku")


def default_conditions() -> dict[str, Column]:
    """Map each feature with a default to the condition under which it is imputed."""
    return {
        **{name: F.isnull(name) for name in DEFAULTS},
        **{
            name: ~is_true(has_min_length(name, MIN_TAG_LENGTH)) for name in TAG_COLUMNS
        },
    }


def imputed_columns() -> dict[str, Column]:
    """Return expressions that fill nulls with `DEFAULTS`. Unlike `fillna`, they preserve NaN."""
    return {
        name: F.coalesce(name, F.lit(default)) for name, default in DEFAULTS.items()
    }


def cleaned_tags() -> dict[str, Column]:
    """Return expressions that replace null or too-short UTM tags with 'unknown'."""
    return {
        name: F.when(has_min_length(name, MIN_TAG_LENGTH), F.col(name)).otherwise(
            UNKNOWN
        )
        for name in TAG_COLUMNS
    }


def typed_columns(
    lines_df: DataFrame, to_integer: Callable[[str], Column] = parse_integer
) -> dict[str, Column]:
    """Return expressions that cast decimal columns to double and parse the `INTEGER_COLUMNS`."""
    decimal_cols = (
        name for name, data_type in lines_df.dtypes if data_type.startswith("decimal")
    )
    return {
        **{name: F.col(name).cast("double") for name in decimal_cols},
        **{name: to_integer(name) for name in INTEGER_COLUMNS},
    }


def margin_columns() -> dict[str, Column]:
    """Return gross margin ratio, gross profit and contribution margin expressions.

    Amounts are computed as exact decimals before conversion to double.
    """
    return {
        "gp_pct": safe_ratio(economics.gross_profit(), REVENUE),
        "gp": economics.gross_profit().cast("double"),
        "cm": economics.contribution_margin().cast("double"),
    }


def build_features(lines_df: DataFrame, sku_dimensions_df: DataFrame) -> DataFrame:
    """Build the `FEATURE_COLUMNS` for the valid rows of `lines_df`.

    The result also includes `line_id` and the decimal columns `exact_revenue`, `exact_gp` and
    `exact_cm` for report aggregations. Spark prunes these columns when they are unused.
    """
    features_df = with_dimensions(accepted(lines_df), sku_dimensions_df).withColumns(
        {
            **imputed_columns(),
            **cleaned_tags(),
            **typed_columns(lines_df),
            **margin_columns(),
            "state": F.col("line_status"),
            "order_check_gstin": is_yes("order_check_gstin"),
            "exact_revenue": F.col(REVENUE),
            "exact_gp": economics.gross_profit(),
            "exact_cm": economics.contribution_margin(),
        }
    )
    return features_df.select(
        *FEATURE_COLUMNS, "line_id", "exact_revenue", "exact_gp", "exact_cm"
    )


def _filter_cost_covering_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.isnotnull("order_date") & economics.covers_cost())
