"""Shadow-run an external model against the current one without affecting the margin job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.conversions import adjustments
from orderloom.functions.dates import to_naive_utc
from orderloom.margin.features import FEATURE_COLUMNS
from orderloom.margin.queries import read_model, read_recent_features
from orderloom.margin.scoring import PREDICTION, SCORE, SCORE_DECIMALS, Scorer
from orderloom.models.saved import load_scorer, require_any_model_output
from orderloom.periods import DEFAULT_RUN_TIME
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table, write_parquet


def score_with_both(
    features: DataFrame, baseline: Scorer, candidate: Scorer
) -> DataFrame:
    """Add `current_cm` (baseline score), `outside_cm` (candidate score) and `outcome`.

    `outcome` is 'failed' if the candidate score is null and 'scored' otherwise. The candidate score
    is rounded like a stored model's, so identical models produce identical values.
    """
    baseline_df = (
        baseline(features).withColumn("current_cm", F.col(SCORE)).drop(PREDICTION)
    )
    candidate_columns = {
        "outside_cm": F.round(SCORE, SCORE_DECIMALS),
        "outcome": F.when(F.isnull(SCORE), "failed").otherwise("scored"),
    }
    return candidate(baseline_df).withColumns(candidate_columns).drop(PREDICTION)


def compare_conversion_values(
    scored_df: DataFrame, order_clicks: DataFrame
) -> DataFrame:
    """Compute each conversion's value under both models from the output of `score_with_both`."""
    measures = {
        "pairs": F.count("*"),
        "failed_pairs": F.count_if(F.isnull("outside_cm")),
        "current_value": F.sum(adjustments.line_value("current_cm")),
        "outside_value": F.sum(adjustments.line_value("outside_cm")),
    }
    order_totals = adjustments.aggregate_order_totals(scored_df, measures)
    return (
        adjustments.join_orders_with_clicks(
            order_totals, adjustments.clicked_orders(order_clicks)
        )
        .groupBy(*adjustments.CONVERSION_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("value_change", F.col("outside_value") - F.col("current_value"))
    )


def model_shadow_run(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    model_inputs: list[str] | None = None,
    model_output: str | None = None,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report how a saved model would change each ad conversion's value, without uploading.

    `model_inputs` lists the columns of an ONNX graph's input matrix in order: numeric features by
    name, and one-hot encoded string features as `feature=value`. All feature rows are written with
    both scores to `shadow_scores/outcome=scored` or `outcome=failed`. Individual scoring failures
    do not abort the run, but a model that is incompatible with its inputs does.
    """
    candidate = load_scorer(spark, model_path, model_inputs, model_output)
    features = read_recent_features(spark, data_dir, to_naive_utc(run_time).date())
    scored_df = score_with_both(
        features.select(*FEATURE_COLUMNS), read_model(spark, data_dir), candidate
    )
    path = f"{output_dir or new_scratch_path(spark, 'shadow-run')}/shadow_scores"
    written_df = write_parquet(scored_df, path, partition_by="outcome")
    require_any_model_output(written_df)
    return compare_conversion_values(
        written_df, read_table(spark, data_dir, "order_clicks")
    )
