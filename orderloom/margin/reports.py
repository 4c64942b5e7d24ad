"""Margin and freight reports by category, SKU and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conditions import first_match
from orderloom.functions.money import safe_ratio, total, sum_or_zero
from orderloom.margin import economics
from orderloom.margin.economics import COST, REVENUE
from orderloom.margin.features import UNKNOWN
from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import top_k_per_group

# Category hierarchy, from top level to leaf.
CATEGORY_LEVELS = ("c1_category", "category", "leaf_category")
TOP_LOSS_MAKING_SKUS = 10

# Inclusive upper bound of each band in kg; anything heavier is 'bulk'.
WEIGHT_BANDS = {"light": 1, "medium": 5, "heavy": 20}

MARGIN_QUANTILES = {"cm_p05": 0.05, "cm_p50": 0.5, "cm_p95": 0.95}
# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def category_rollup(features_df: DataFrame) -> DataFrame:
    """Roll up lines, orders, revenue and margins by category. `depth` 0 is the grand total."""
    depth = len(CATEGORY_LEVELS) - F.bit_count(F.grouping_id())
    amount_cols = ("revenue", "gp", "cm")
    # Count distinct orders by pre-aggregating to one row per category node and order. This avoids
    # skew by distributing even the grand total across all tasks.
    per_order_df = features_df.groupingSets(
        [
            [*CATEGORY_LEVELS[:level], "order_no"]
            for level in range(len(CATEGORY_LEVELS) + 1)
        ],
        *CATEGORY_LEVELS,
        "order_no",
    ).agg(
        depth.alias("depth"),
        F.count("*").alias("lines"),
        *(total(f"exact_{name}").alias(name) for name in amount_cols),
    )
    # This placeholder keeps the grand total row for empty input without affecting the aggregates.
    placeholder_df = features_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("depth")
    )
    rollup_df = (
        union_all([per_order_df, placeholder_df])
        .groupBy("depth", *CATEGORY_LEVELS)
        .agg(
            F.zeroifnull(F.sum("lines")).alias("lines"),
            F.count("order_no").alias("order_count"),
            *(total(name).alias(name) for name in amount_cols),
        )
    )
    return rollup_df.withColumn("gp_pct", safe_ratio("gp", "revenue"))


def margin_quantiles(features_df: DataFrame) -> DataFrame:
    """Estimate `MARGIN_QUANTILES` per top-level category using mergeable quantile sketches."""
    approx_quantiles = F.percentile_approx(
        "cm", list(MARGIN_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    per_category_df = (
        features_df.filter(F.isnotnull("cm"))
        .groupBy("c1_category")
        .agg(F.count("*").alias("lines"), approx_quantiles.alias("quantiles"))
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(MARGIN_QUANTILES)
    )
    return per_category_df.select("c1_category", "lines", *quantile_cols)


def top_loss_making_skus(
    lines_df: DataFrame, k: int = TOP_LOSS_MAKING_SKUS
) -> DataFrame:
    """Return the `k` SKUs with the most negative all-time margin in each top-level category."""
    loss_making_df = (
        lines_df.dropna(subset=["sku", REVENUE, COST, "freight_total"])
        .groupBy("c1_category", "sku")
        .agg(
            total(economics.contribution_margin()).alias("cm"),
            F.count("*").alias("lines"),
            F.count_if(F.col(COST) > F.col(REVENUE)).alias("below_cost_lines"),
            F.count_if(economics.is_returned()).alias("returned_lines"),
        )
        .filter(F.col("cm") < 0)
    )
    ranked_df = top_k_per_group(
        loss_making_df, ["c1_category"], ["cm", "sku"], k, "loss_rank"
    )
    return ranked_df.select("c1_category", "loss_rank", *loss_making_df.columns[1:])


def freight_by_band(lines_df: DataFrame, sku_dimensions_df: DataFrame) -> DataFrame:
    """Aggregate freight costs and shipping charges by warehouse and weight band.

    If a SKU has several weights, use the minimum, as larger values may have been entered in grams.
    """
    weight = F.col("weight")
    unit_weights_df = (
        sku_dimensions_df.filter((weight > 0) & (weight < float("inf")))
        .groupBy("sku")
        .agg(F.min(weight).alias("weight"))
    )
    quantity = F.col("order_quantity")
    kg = F.col("kg")
    joined_df = lookup_join(
        lines_df.filter(F.isnotnull("freight_total")), unit_weights_df, "sku"
    )
    joined_df = joined_df.withColumn(
        "kg", F.when(quantity > 0, F.round(weight * quantity, 3))
    )
    band_conditions = {name: kg <= max_kg for name, max_kg in WEIGHT_BANDS.items()}
    return joined_df.groupBy(
        F.coalesce("warehouse_code", F.lit(UNKNOWN)).alias("warehouse_code"),
        first_match({**band_conditions, "bulk": kg.isNotNull()}, UNKNOWN).alias(
            "weight_band"
        ),
    ).agg(
        F.count("*").alias("lines"),
        total("freight_total").alias("freight"),
        sum_or_zero("shipping_charge").alias("shipping_charged"),
        safe_ratio(total("freight_total"), F.sum(kg)).alias("freight_per_kg"),
    )
