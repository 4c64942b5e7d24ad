"""SKU concentration: ABC classification by GMV and heavy hitters in the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.functions.conditions import first_match
from orderloom.functions.money import cast_to_total_type, safe_ratio, total
from orderloom.functions.sketches import merge_group
from orderloom.operators.ranking import with_running_totals

# A SKU gets the first class whose threshold exceeds the cumulative GMV share of higher-ranked SKUs.
ABC_PERCENTS = {"A": 80, "B": 95}

# SKUs with at least 0.5% of open lines are always reported, and those under 0.4% never are. The
# threshold is the midpoint, because the error of a sketch this size is under 0.025% of all lines.
_HEAVY_HITTER_SHARE = 0.0045
_MAX_TRACKED_ITEMS = 10_000


def classify_abc(order_lines: DataFrame) -> DataFrame:
    """Rank SKUs with positive GMV and add their cumulative share and ABC class."""
    sku_gmv = (
        order_lines.filter(F.isnotnull("sku"))
        .groupBy(F.lower("sku").alias("sku"))
        .agg(total("b_gmv").alias("gmv"))
        .filter(F.col("gmv") > 0)
    )
    measures = {"sku_rank": F.lit(1), "cumulative": F.col("gmv")}
    ranked_df = with_running_totals(sku_gmv, [F.desc("gmv"), "sku"], measures)
    preceding_gmv = cast_to_total_type(F.col("cumulative") - F.col("gmv"))
    total_gmv = cast_to_total_type("cumulative_overall")
    conditions = {
        name: preceding_gmv * 100 < total_gmv * pct
        for name, pct in ABC_PERCENTS.items()
    }
    return ranked_df.select(
        "sku",
        "sku_rank",
        "gmv",
        safe_ratio("cumulative", total_gmv).alias("cumulative_share"),
        first_match(conditions, "C").alias("abc_class"),
    )


def find_heavy_hitter_skus(order_lines: DataFrame) -> DataFrame:
    """Return the SKUs that account for roughly 0.5% or more of open lines.

    Uses frequent-item sketches to find them in a single pass, without shuffling by SKU.
    """
    max_items = F.lit(_MAX_TRACKED_ITEMS)
    partial_sketches = (
        order_lines.filter(rules.is_open() & F.isnotnull("sku"))
        .withColumn("merge_group", merge_group())
        .groupBy("merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.lower("sku"), max_items).alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
        F.sum("lines").alias("open_lines"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    estimates = merged_sketch.select(
        F.inline(top_items).alias("sku", "approx_lines"), "open_lines"
    )
    return estimates.filter(
        F.col("approx_lines") >= F.col("open_lines") * _HEAVY_HITTER_SHARE
    )
