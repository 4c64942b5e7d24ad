"""Publish a margin run's tables and view for consumers that know only the storage location."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.margin import scoring
from orderloom.margin.queries import read_model
from orderloom.operators.aggregates import union_all
from orderloom.periods import DEFAULT_RUN_TIME
from orderloom.plans.margin_run import MarginRun
from orderloom.sources.catalog import Warehouse

FEATURES = "features"
PREDICTIONS = "predictions"
ADJUSTMENTS = "adjustments"

# Published table or view -> (campaign column, amount column summed for its control total).
_CONTROL_TOTALS = {
    FEATURES: ("utm_campaign", "gp"),
    PREDICTIONS: ("utm_campaign", scoring.PREDICTION),
    ADJUSTMENTS: ("conversion_name", "adjusted_value"),
}


def publish(run: MarginRun) -> None:
    """Replace the features, the predictions and the view, in that order, each one atomically.

    Errors propagate, and any object not yet replaced keeps its previously published version.
    """
    features = run.warehouse.replace_table(FEATURES, run.model_input())
    run.warehouse.replace_table(PREDICTIONS, scoring.predictions(run.score(features)))
    run.publish_adjustments(ADJUSTMENTS, over=PREDICTIONS)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and total gross profit, score or value by published object and campaign."""
    return union_all(
        warehouse.table(name)
        .groupBy(
            F.lit(name).alias("object_name"), F.col(campaign_col).alias("campaign")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum(amount_col).cast("double").alias("total"),
        )
        for name, (campaign_col, amount_col) in _CONTROL_TOTALS.items()
    )


def publish_margin_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    model_name: str | None = None,
) -> DataFrame:
    """Publish `features`, `predictions` and the `adjustments` view; return their control totals.

    Nothing is uploaded or logged. After a failure, rerun with the same `run_time`.
    """
    model = read_model(spark, data_dir, model_name)
    warehouse = Warehouse(spark, output_dir)
    publish(MarginRun(warehouse, data_dir, run_time, model))
    return control_totals(warehouse)


def published_margin_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the control totals of the margin run published at `location` by any session."""
    return control_totals(Warehouse.attach(spark, location))
