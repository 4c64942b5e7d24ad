"""Margin queries over the tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.margin import features, monitoring, reports, scoring
from orderloom.margin.economics import COST, REVENUE
from orderloom.periods import DEFAULT_RUN_DATE, TRAILING_DAYS, trailing_days
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table, write_parquet


def read_recent_lines(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Read the margin lines in the scoring window for `run_date`."""
    in_window = trailing_days(run_date).covers("order_date")
    return read_table(spark, data_dir, "margin_lines").filter(in_window)


def read_features(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    """Read the margin lines matching `condition` and build their features."""
    lines_df = read_table(spark, data_dir, "margin_lines").filter(condition)
    return features.build_features(
        lines_df, read_table(spark, data_dir, "sku_dimensions")
    )


def read_recent_features(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Return the features in the scoring window for `run_date`."""
    return read_features(spark, data_dir, trailing_days(run_date).covers("order_date"))


def has_model(
    spark: SparkSession, data_dir: str, model_name: str = scoring.CURRENT_MODEL
) -> bool:
    """Check whether the `margin_model` table contains any terms for `model_name`."""
    terms_df = read_table(spark, data_dir, "margin_model")
    return not terms_df.filter(terms_df.model_name == model_name).isEmpty()


def read_model(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> scoring.Scorer:
    """Load a stored model, by default the current one. Raise `ValueError` for an unknown name."""
    if model_name and not has_model(spark, data_dir, model_name):
        raise ValueError(f"the table margin_model holds no model named {model_name!r}")
    terms_df = read_table(spark, data_dir, "margin_model")
    return scoring.build_stored_scorer(terms_df, model_name or scoring.CURRENT_MODEL)


def read_recent_scores(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Score the features in the scoring window for `run_date` with the current model."""
    return read_model(spark, data_dir)(read_recent_features(spark, data_dir, run_date))


def margin_line_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Quarantine recent lines that fail validation and return them with the rejection reason."""
    rejected_df = features.rejected(
        read_table(spark, data_dir, "margin_lines"), trailing_days(run_date)
    )
    written_df = write_parquet(
        rejected_df,
        f"{output_dir or new_scratch_path(spark, 'rejects')}/rejected_lines",
    )
    return written_df.select(
        "line_id", "order_no", "pincode", "order_date", REVENUE, COST, "reason"
    )


def margin_default_usage(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how often each feature is imputed with its default value."""
    lines_df = read_recent_lines(spark, data_dir, run_date)
    return monitoring.summarise_default_usage(
        lines_df, read_table(spark, data_dir, "sku_dimensions")
    )


def margin_feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure feature drift between the current and previous scoring windows."""
    in_either_window = trailing_days(run_date, 2 * TRAILING_DAYS).covers("order_date")
    is_current = trailing_days(run_date).covers("order_date")
    return monitoring.compute_drift(
        read_features(spark, data_dir, in_either_window), is_current
    )


def margin_model_accuracy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Evaluate each stored model against actual margins, for model selection."""
    terms_df = read_table(spark, data_dir, "margin_model")
    # Collects only one row per model, not one per term.
    model_names = (
        row.model_name for row in terms_df.select("model_name").distinct().collect()
    )
    models = {name: scoring.build_stored_scorer(terms_df, name) for name in model_names}
    return monitoring.compute_accuracy(
        read_recent_features(spark, data_dir, run_date), models
    )


def category_margin_rollup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up recent revenue and margins by category hierarchy, including a grand total."""
    return reports.category_rollup(read_recent_features(spark, data_dir, run_date))


def approx_margin_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the p5, median and p95 margin of recent lines per top-level category."""
    return reports.margin_quantiles(read_recent_features(spark, data_dir, run_date))


def loss_making_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top loss-making SKUs per top-level category, for repricing or delisting."""
    return reports.top_loss_making_skus(read_table(spark, data_dir, "margin_lines"))


def freight_by_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare freight costs with shipping charges by warehouse and weight band."""
    lines_df = read_table(spark, data_dir, "margin_lines")
    return reports.freight_by_band(
        lines_df, read_table(spark, data_dir, "sku_dimensions")
    )
