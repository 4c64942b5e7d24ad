"""Score feature rows with any model that implements the `Scorer` interface."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column
from orderloom.margin.features import FEATURE_COLUMNS
from orderloom.operators.additive import with_additive_score

# Adds a `predicted_cm` struct with the score in its `value` field, preserving all other columns.
Scorer = Callable[[DataFrame], DataFrame]

CURRENT_MODEL = "current"
PREDICTION = "predicted_cm"
SCORE = f"{PREDICTION}.value"

SCORE_DECIMALS = 6


def as_prediction(score: ColumnOrName) -> Column:
    """Wrap a score in a `predicted_cm` struct, replacing NaN and infinite values with null."""
    score = as_column(score)
    return F.struct(F.when(F.abs(score) < float("inf"), score).alias("value"))


def build_stored_scorer(
    margin_model_df: DataFrame, model_name: str = CURRENT_MODEL
) -> Scorer:
    """Build a scorer for the additive model stored in `margin_model_df` under `model_name`.

    Scores are rounded so that floating-point summation order cannot change the integer they are
    later truncated to.
    """
    terms_df = margin_model_df.filter(F.col("model_name") == model_name)

    def score(features_df: DataFrame) -> DataFrame:
        scored_df = with_additive_score(
            features_df, terms_df, FEATURE_COLUMNS, PREDICTION
        )
        rounded_df = scored_df.withColumn(
            PREDICTION, F.round(PREDICTION, SCORE_DECIMALS)
        )
        return rounded_df.withColumn(PREDICTION, as_prediction(PREDICTION))

    return score


def predictions(scored_df: DataFrame) -> DataFrame:
    """Select the columns needed for ad conversions: campaign, score and order number."""
    return scored_df.select("utm_campaign", F.col(SCORE).alias(PREDICTION), "order_no")
