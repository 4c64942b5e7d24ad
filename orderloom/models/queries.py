"""Model training and scoring jobs over the tables in `data_dir`.

Models are trained only on orders placed before the period they score. Persisted models are
written under `output_dir`, and scoring always uses the copy reloaded from there.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.chat.queries import read_session_versions
from orderloom.conversions import adjustments, clicks
from orderloom.fulfilment import rules
from orderloom.fulfilment.orders import get_current_states
from orderloom.functions.conditions import is_true
from orderloom.functions.dates import to_naive_utc
from orderloom.margin.features import FEATURE_COLUMNS
from orderloom.margin.queries import (
    read_features,
    read_recent_features,
    read_recent_scores,
)
from orderloom.margin.scoring import PREDICTION, SCORE, as_prediction
from orderloom.models import (
    calibration,
    delay_effects,
    forecast,
    margin_regression,
    risk,
    saved,
    segments,
)
from orderloom.models.margin_regression import MAX_DENSITY
from orderloom.periods import (
    DEFAULT_RUN_DATE,
    DEFAULT_RUN_TIME,
    DateRange,
    trailing_days,
)
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.tables import read_table, write_parquet


def margin_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    max_density: float = MAX_DENSITY,
) -> DataFrame:
    """Train and save the margin model; return predicted and actual margins for the last 32 days.

    A weight above `max_density` kilograms per litre of the SKU's volume is interpreted as grams.
    """
    output_dir = output_dir or new_scratch_path(spark, "model")
    scored_df = _train_and_score(spark, data_dir, output_dir, run_date, max_density)
    return scored_df.select(
        "line_id", "order_no", "gp", "cm", F.col(SCORE).alias(PREDICTION)
    )


def learned_conversion_adjustments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_density: float = MAX_DENSITY,
) -> DataFrame:
    """Write the conversion upload from a newly trained model and compare it with actual margins."""
    output_dir = output_dir or new_scratch_path(spark, "model")
    scored_df = _train_and_score(
        spark, data_dir, output_dir, to_naive_utc(run_time).date(), max_density
    )
    order_clicks = read_table(spark, data_dir, "order_clicks")
    comparison_df = materialize(
        clicks.compare_predicted_and_earned(scored_df, order_clicks)
    )
    upload_df = adjustments.format_adjustments(comparison_df, run_time)
    adjustments.write_upload(upload_df, f"{output_dir}/learned_upload")
    return comparison_df


def margin_model_backtest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    weeks: int = 4,
    max_density: float = MAX_DENSITY,
) -> DataFrame:
    """Backtest the margin model on each recent week against a mean baseline."""
    test_weeks = [
        trailing_days(run_date - timedelta(weeks=offset), 7)
        for offset in reversed(range(weeks))
    ]
    features = read_features(spark, data_dir, F.col("order_date") < run_date)
    return margin_regression.backtest(features, test_weeks, max_density)


def margin_model_explanations(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    max_density: float = MAX_DENSITY,
) -> DataFrame:
    """Train the margin model and return each recent line's per-factor contributions in rupees."""
    model = _train(spark, data_dir, run_date, max_density)
    return margin_regression.explain(
        model, read_recent_features(spark, data_dir, run_date)
    )


def margin_score_calibration(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Calibrate the current stored model's scores against recent actual margins."""
    return calibration.calibrate(read_recent_scores(spark, data_dir, run_date))


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    model_inputs: list[str] | None = None,
    model_output: str | None = None,
) -> DataFrame:
    """Score the last 32 days with an ONNX file or a Spark ML pipeline, and return the scored rows.

    Scored rows are written to the `scores/outcome=scored` partition, the rest to `outcome=failed`.
    `model_inputs` lists the columns for a graph with a single matrix input, and `model_output`
    selects the score when a model has several outputs. The job fails if every row fails to score.
    """
    features = read_recent_features(spark, data_dir, run_date).select(*FEATURE_COLUMNS)
    predictions_df = saved.load_scorer(spark, model_path, model_inputs, model_output)(
        features
    )
    outcome = F.when(F.isnull(SCORE), "failed").otherwise("scored")
    path = f"{output_dir or new_scratch_path(spark, 'scoring')}/scores"
    stored_df = write_parquet(
        predictions_df.withColumn("outcome", outcome), path, partition_by="outcome"
    )
    saved.require_any_score(stored_df)
    return stored_df.filter(F.col("outcome") == "scored").select(
        *FEATURE_COLUMNS, PREDICTION
    )


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict each line's return probability for the last 32 days, with its outcome to date."""
    lines = read_table(spark, data_dir, "margin_lines").withColumns(
        {**risk.return_inputs(), "returned": F.col("return_flag") != 0}
    )
    return _train_and_score_risk(
        lines, "returned", risk.RETURN_INPUTS, "return_risk", output_dir, run_date
    )


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict each line's cancellation probability at booking time for the last 32 days."""
    current_df = get_current_states(
        read_table(spark, data_dir, "order_lines")
    ).withColumns(
        {**risk.cancellation_inputs(), "cancelled": is_true(rules.is_cancelled())}
    )
    prior_stddevs = risk.CANCELLATION_INPUTS
    # Materialize so that training and scoring share the shuffle that selects the current versions.
    lines = materialize(
        current_df.select("line_id", "order_date", "cancelled", *prior_stddevs)
    )
    return _train_and_score_risk(
        lines, "cancelled", prior_stddevs, "cancellation_risk", output_dir, run_date
    )


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into four segments by shipping speed, cancellations and backlog."""
    profiles = segments.build_vendor_profiles(
        read_table(spark, data_dir, "order_lines")
    )
    return segments.with_segment(profiles)


def vendor_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's days to ship, adjusted for its product mix."""
    return delay_effects.adjusted_ship_days(read_table(spark, data_dir, "order_lines"))


def vendor_intake_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    first_date: date | None = None,
) -> DataFrame:
    """Forecast each active vendor's daily order lines for the two weeks from `first_date`.

    Defaults to the two weeks before `run_date`, for which actuals are available.
    """
    first_date = first_date or run_date - timedelta(forecast.HORIZON_DAYS)
    horizon = DateRange(first_date, first_date + timedelta(forecast.HORIZON_DAYS - 1))
    return forecast.forecast_intake(read_table(spark, data_dir, "order_lines"), horizon)


def _train(
    spark: SparkSession, data_dir: str, run_date: date, max_density: float
) -> PipelineModel:
    train_filter = F.col("order_date") < trailing_days(run_date).first
    return margin_regression.train(
        read_features(spark, data_dir, train_filter), max_density
    )


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    max_density: float,
) -> DataFrame:
    path = f"{output_dir}/margin_regression"
    _train(spark, data_dir, run_date, max_density).write().overwrite().save(path)
    features = read_recent_features(spark, data_dir, run_date)
    scored_df = PipelineModel.load(path).transform(features)
    return scored_df.select(
        *features.columns, as_prediction("prediction").alias(PREDICTION)
    )


def _train_and_score_risk(
    lines: DataFrame,
    label_col: str,
    prior_stddevs: Mapping[str, float],
    risk_col: str,
    output_dir: str | None,
    run_date: date,
) -> DataFrame:
    scoring_period = trailing_days(run_date)
    terms_df = risk.fit_scorecard(
        lines.filter(F.col("order_date") < scoring_period.first),
        label_col,
        prior_stddevs,
    )
    path = f"{output_dir or new_scratch_path(lines.sparkSession, 'model')}/{risk_col}_model"
    recent_df = lines.filter(scoring_period.covers("order_date"))
    scored_df = risk.with_risk_score(
        recent_df, write_parquet(terms_df, path), prior_stddevs, risk_col
    )
    return scored_df.select("line_id", label_col, risk_col)
