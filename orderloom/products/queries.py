"""Product queries over the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.products import clearance, concentration, dimensions
from orderloom.sources.tables import read_table


def sku_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis to find the SKUs that make up the top 80% and 95% of booked GMV."""
    return concentration.classify_abc(read_table(spark, data_dir, "order_lines"))


def approx_backlog_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs with the most open order lines, with approximate line counts."""
    return concentration.find_heavy_hitter_skus(
        read_table(spark, data_dir, "order_lines")
    )


def liquidation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end date of each SKU's clearance periods, flagging current ones."""
    return clearance.listing_periods(read_table(spark, data_dir, "liquidation"))


def liquidation_margin_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's gross profit on and off clearance."""
    margin_lines = read_table(spark, data_dir, "margin_lines")
    return clearance.margin_effect(
        margin_lines, read_table(spark, data_dir, "liquidation")
    )
