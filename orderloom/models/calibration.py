"""Calibrate model scores against actual margins using isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import safe_ratio, total
from orderloom.margin.scoring import SCORE
from orderloom.sources.scratch import materialize


def calibrate(scored_df: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares margin estimate for each integer score bucket.

    Lines are pre-aggregated per bucket. This gives the same fit, while the training set size
    depends on the score range rather than the number of lines.
    """
    buckets_df = materialize(
        scored_df.filter(F.isnotnull(SCORE) & F.isnotnull("exact_cm"))
        .groupBy(F.floor(SCORE).alias("score_floor"))
        .agg(F.count("*").alias("lines"), total("exact_cm").alias("total_cm"))
    )
    training_df = buckets_df.withColumns(
        {
            "score": F.col("score_floor").cast("double"),
            "mean_cm": safe_ratio("total_cm", "lines"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="mean_cm",
        weightCol="lines",
        predictionCol="calibrated_cm",
    )
    return regression.fit(training_df).transform(training_df).drop("score", "mean_cm")
