"""Estimate vendor effects on shipping time, controlling for product mix.

    days to ship = overall mean + vendor effect + SKU effect

is fitted by ridge regression. Given the vendor effects, each SKU effect is a shrunken mean, so the
SKU effects can be eliminated, leaving one equation per vendor. This system is solved with the
Chronopoulos and Gear (1989) variant of preconditioned conjugate gradients, which needs one pass
over the vendor-SKU aggregates per iteration. All vectors stay distributed; each iteration collects
only four scalars to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import cached, materialize, release
from orderloom.vendors.performance import allocated

RIDGE_PENALTY = 10.0

# Stop once every vendor's adjusted days are provably within this relative error of the exact fit.
TOLERANCE = 0.005
_NEGLIGIBLE_DAYS = 1e-9
_MAX_ITERATIONS = 500
_CELLS_PER_TASK = 2_000_000


def adjusted_ship_days(
    order_lines_df: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return each vendor's shipped line count and expected days to ship an average product."""
    vendor_sku_df = materialize(
        allocated(order_lines_df)
        .select(
            "vendor_code",
            F.lower("sku").alias("sku"),
            rules.days_to_ship().alias("days"),
        )
        .dropna()
        .groupBy("vendor_code", "sku")
        .agg(F.count("*").alias("lines"), F.sum("days").alias("days"))
    )
    num_rows, mean_days = vendor_sku_df.agg(
        F.count("*"), F.zeroifnull(F.sum("days") / F.sum("lines"))
    ).first()

    # Each SKU has one row per vendor regardless of its line count, which limits skew. Caching the
    # rows partitioned by SKU avoids further shuffles and sorts as long as the vendor vector can
    # be broadcast.
    num_partitions = max(
        vendor_sku_df.sparkSession.sparkContext.defaultParallelism,
        num_rows // _CELLS_PER_TASK,
    )
    sku_weight = _sum_over_sku(F.col("lines")) + penalty
    with cached(
        vendor_sku_df.repartition(num_partitions, "sku").withColumn(
            "sku_weight", sku_weight
        )
    ) as vendor_sku_df:
        effects_df = _solve_vendor_effects(
            vendor_sku_df,
            _build_vendor_equations(vendor_sku_df, mean_days, penalty),
            mean_days,
        )
    adjusted_days = (F.col("effect") + mean_days).alias("adjusted_days")
    return effects_df.select("vendor_code", "shipped_lines", adjusted_days)


def _sum_over_sku(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("sku"))


def _absorbed_by_sku(vendor_sku_total: Column) -> Column:
    """Return the portion of a vendor-SKU total explained by the SKU effect."""
    return F.col("lines") * _sum_over_sku(vendor_sku_total) / F.col("sku_weight")


def _build_vendor_equations(
    vendor_sku_df: DataFrame, mean_days: float, penalty: float
) -> DataFrame:
    """Build each vendor's equation: right-hand side (`residual`), `diagonal` and `row_sum`."""
    line_count = F.col("lines").cast("double")
    sku_weight = F.col("sku_weight")
    centred_days = F.col("days") - line_count * mean_days
    return materialize(
        vendor_sku_df.withColumn(
            "unexplained", centred_days - _absorbed_by_sku(centred_days)
        )
        .groupBy("vendor_code")
        .agg(
            F.sum("lines").alias("shipped_lines"),
            (F.sum(line_count) + penalty).alias("weight"),
            (F.sum(line_count - line_count * line_count / sku_weight) + penalty).alias(
                "diagonal"
            ),
            (F.sum(line_count * penalty / sku_weight) + penalty).alias("row_sum"),
            F.sum("unexplained").alias("residual"),
            *(
                F.lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ),
        )
    )


def _with_preconditioned_residual(
    vendor_sku_df: DataFrame, vendors_df: DataFrame
) -> DataFrame:
    """Add the preconditioned residual (`probe`) and its matrix-vector product (`probe_image`)."""
    vendors_df = vendors_df.withColumn("probe", F.col("residual") / F.col("diagonal"))
    joined_df = lookup_join(
        vendor_sku_df, vendors_df.select("vendor_code", "probe"), "vendor_code", "inner"
    )
    sku_term = -_absorbed_by_sku(F.col("lines") * F.col("probe"))
    term_dfs = [
        joined_df.select("vendor_code", sku_term.alias("probe_image")),
        vendors_df.withColumn("probe_image", F.col("weight") * F.col("probe")),
    ]
    # The union lets one shuffle both sum the SKU terms and merge in each vendor's solver state.
    unioned_df = union_all(term_dfs)
    sum_exprs = (
        F.sum(name).alias(name) for name in unioned_df.columns if name != "vendor_code"
    )
    return materialize(unioned_df.groupBy("vendor_code").agg(*sum_exprs))


def _solve_vendor_effects(
    vendor_sku_df: DataFrame, vendors_df: DataFrame, mean_days: float
) -> DataFrame:
    """Run conjugate gradient iterations until `effect` converges within tolerance.

    The matrix is diagonally dominant with non-positive off-diagonal entries, so the error in each
    effect is bounded by the maximum of abs(residual) / row_sum over all vendors.
    """
    prev_residual_norm_sq = prev_alpha = float("inf")
    prev_dfs = []
    for _ in range(_MAX_ITERATIONS):
        vendors_df = _with_preconditioned_residual(vendor_sku_df, vendors_df)
        release(*prev_dfs)
        prev_dfs = [vendors_df]
        residual_norm_sq, curvature, error_bound, min_days = vendors_df.agg(
            F.sum(F.col("residual") * F.col("probe")),
            F.sum(F.col("probe_image") * F.col("probe")),
            F.max(F.abs("residual") / F.col("row_sum")),
            F.min(F.abs(F.col("effect") + mean_days)),
        ).first()
        if not error_bound or error_bound <= max(
            TOLERANCE * min_days, _NEGLIGIBLE_DAYS
        ):
            return vendors_df

        beta = residual_norm_sq / prev_residual_norm_sq
        alpha = residual_norm_sq / (curvature - beta * residual_norm_sq / prev_alpha)
        direction = F.col("probe") + F.col("direction") * beta
        direction_matvec = F.col("probe_image") + F.col("direction_image") * beta
        vendors_df = vendors_df.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + direction * alpha,
                "residual": F.col("residual") - direction_matvec * alpha,
            }
        )
        prev_residual_norm_sq = residual_norm_sq
        prev_alpha = alpha
    raise RuntimeError(f"vendor effects did not converge in {_MAX_ITERATIONS} steps")
