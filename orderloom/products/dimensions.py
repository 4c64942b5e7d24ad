"""Dimensions and weight for each sold SKU, with missing values imputed from similar products.

SKUs are lowercased but not trimmed. Each of the four measures is imputed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import lower_medians
from orderloom.sources.scratch import materialize

MEASURES = ("length", "breadth", "height", "weight")


def sold_skus(margin_lines: DataFrame) -> DataFrame:
    """Return each sold `sku` with its most frequent `leaf_category` (the smallest on a tie)."""
    sort_key = F.when(
        F.isnotnull("leaf_category"), F.struct(-F.col("count"), "leaf_category")
    )
    return (
        margin_lines.filter(F.isnotnull("sku"))
        .groupBy(F.lower("sku").alias("sku"), "leaf_category")
        .count()
        .groupBy("sku")
        .agg(F.min(sort_key).leaf_category.alias("leaf_category"))
    )


def recorded_measures(sku_dimensions: DataFrame) -> DataFrame:
    """Return each measure's minimum positive, finite value per `sku`, plus `dimension_rows`."""

    def min_valid_value(name: str) -> Column:
        value = F.col(name)
        return F.min(F.when((value > 0) & (value < float("inf")), value)).alias(name)

    by_sku = sku_dimensions.groupBy(F.lower("sku").alias("sku"))
    return by_sku.agg(
        *map(min_valid_value, MEASURES), F.count("*").alias("dimension_rows")
    )


def median_measures(skus: DataFrame) -> DataFrame:
    """Compute each measure's median per `leaf_category` as `typical_<measure>`.

    The row with a null category holds the global medians.
    """
    grouping_keys = F.array_distinct(F.array("leaf_category", F.lit(None)))
    unpivoted_df = (
        skus.unpivot("leaf_category", list(MEASURES), "measure", "value")
        .filter(F.isnotnull("value"))
        .withColumn("leaf_category", F.explode(grouping_keys))
    )
    pivot_columns = (
        F.max(F.when(F.col("measure") == name, F.col("value"))).alias(f"typical_{name}")
        for name in MEASURES
    )
    medians = lower_medians(unpivoted_df, ["leaf_category", "measure"], "value")
    return medians.groupBy("leaf_category").agg(*pivot_columns)


def impute_dimensions(margin_lines: DataFrame, sku_dimensions: DataFrame) -> DataFrame:
    """Return each sold SKU's measures, falling back to the category median, then the global one."""
    recorded_df = recorded_measures(sku_dimensions)
    skus = materialize(sold_skus(margin_lines).join(recorded_df, "sku", "left"))
    medians = materialize(median_measures(skus))
    global_medians = medians.filter(F.isnull("leaf_category")).first()

    def impute(name: str) -> Column:
        median_col = f"typical_{name}"
        return F.coalesce(
            name,
            median_col,
            F.lit(global_medians[median_col] if global_medians else None),
        ).alias(name)

    return lookup_join(skus, medians, "leaf_category").select(
        "sku",
        "leaf_category",
        *map(impute, MEASURES),
        F.zeroifnull("dimension_rows").alias("dimension_rows"),
        sum(F.isnull(name).cast("int") for name in MEASURES).alias("missing_measures"),
    )
