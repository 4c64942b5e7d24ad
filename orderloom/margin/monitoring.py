"""Model monitoring: imputation rates, feature drift and prediction accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderloom.functions.money import sum_or_zero
from orderloom.margin.economics import REVENUE
from orderloom.margin.features import accepted, default_conditions, with_dimensions
from orderloom.margin.scoring import PREDICTION, SCORE, Scorer
from orderloom.operators.aggregates import union_all
from orderloom.sources.schemas import DOUBLE, LONG, TEXT, struct_of

DRIFT_FEATURES = (
    "booked_device",
    "category",
    "payment_mode",
    "state",
    "utm_source",
    "utm_campaign",
    "warehouse_code",
    "order_quantity",
)

_ACCURACY_SCHEMA = struct_of(
    model_name=TEXT,
    c1_category=TEXT,
    lines=LONG,
    compared_lines=LONG,
    mean_error=DOUBLE,
    mae=DOUBLE,
    rmse=DOUBLE,
)


def summarise_default_usage(
    lines_df: DataFrame, sku_dimensions_df: DataFrame
) -> DataFrame:
    """Return total rows, imputed rows and affected revenue for each feature with a default."""
    usage_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("feature_rows"),
            F.count_if(is_imputed).alias("defaulted_rows"),
            sum_or_zero(REVENUE, is_imputed).alias("defaulted_revenue"),
        )
        for name, is_imputed in default_conditions().items()
    )
    raw_df = with_dimensions(accepted(lines_df), sku_dimensions_df)
    return raw_df.agg(F.array(*usage_structs).alias("usage")).select(F.inline("usage"))


def compute_drift(
    features_df: DataFrame,
    is_current: Column,
    feature_names: Sequence[str] = DRIFT_FEATURES,
) -> DataFrame:
    """Compute each feature's population stability index (`psi`) between current and earlier rows.

    Each distinct value is a bin, with add-one smoothing in both periods. For bin counts c and e
    with totals C and E, psi = sum((c/C - e/E) * ln((c/C) / (e/E))). Since each period's proportions
    sum to 1, this equals sum(c * ln(c/e)) / C - sum(e * ln(c/e)) / E, which avoids a window
    function over the bins.
    """
    value_map = F.create_map(
        *(c for n in feature_names for c in (F.lit(n), F.col(n).cast("string")))
    )
    bins_df = (
        features_df.select(
            is_current.alias("is_current"), F.explode(value_map).alias("feature", "bin")
        )
        .groupBy("feature", "bin")
        .agg(
            (F.count_if("is_current") + 1).alias("current"),
            (F.count_if(~F.col("is_current")) + 1).alias("earlier"),
        )
    )
    current = F.col("current")
    earlier = F.col("earlier")
    log_ratio = F.ln(current / earlier)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        earlier * log_ratio
    ) / F.sum(earlier)
    # Ensure every feature appears in the result even when the input is empty.
    feature_names_df = features_df.sparkSession.tvf.explode(
        F.lit(list(feature_names))
    ).toDF("feature")
    return (
        union_all([bins_df, feature_names_df])
        .groupBy("feature")
        .agg(
            F.count(current).alias("bins"),
            F.count_if(earlier == 1).alias("new_values"),
            F.greatest(psi, F.lit(0.0)).alias("psi"),
        )
    )


def compute_accuracy(features_df: DataFrame, models: Mapping[str, Scorer]) -> DataFrame:
    """Compute bias, MAE and RMSE per model and top-level category.

    All models are evaluated in a single scan. Rows with a null score or actual margin are counted
    in `lines` but excluded from the error metrics.
    """
    scored_df, metric_structs = features_df, []
    for i, (name, model) in enumerate(models.items()):
        error_col = f"error_{i}"
        scored_df = (
            model(scored_df)
            .withColumn(error_col, F.col(SCORE) - F.col("cm"))
            .drop(PREDICTION)
        )
        metrics = F.struct(
            F.lit(name),
            "c1_category",
            F.count("*"),
            F.count(error_col),
            F.avg(error_col),
            F.avg(F.abs(error_col)),
            F.sqrt(F.avg(F.col(error_col) * F.col(error_col))),
        )
        metric_structs.append(metrics)
    metrics_by_model = (
        F.array(*metric_structs).cast(ArrayType(_ACCURACY_SCHEMA)).alias("models")
    )
    return (
        scored_df.groupBy("c1_category")
        .agg(metrics_by_model)
        .select(F.inline("models"))
    )
