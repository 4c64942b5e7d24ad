"""Scorecards for the risk that an order line is returned or cancelled.

Each feature value shifts the log-odds by its weight of evidence, shrunk towards zero for values
with few lines. Training is a single grouped count regardless of the number of vendors or cities,
and the model is a human-readable table of terms. Features are chosen not to overlap, because
evidence shared by correlated features would be counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.additive import INTERCEPT, with_additive_score
from orderloom.sources.scratch import materialize

# Feature -> prior standard deviation of its effect on the log-odds. A smaller one means stronger
# shrinkage, so a feature value needs more lines to affect the score.
RETURN_INPUTS = {"payment": 1.0, "category": 0.5, "city": 0.2, "vendor": 0.1}
CANCELLATION_INPUTS = {
    "payment": 1.0,
    "vendor": 0.8,
    "allocation": 0.3,
    "value_band": 0.3,
}


def return_inputs() -> dict[str, Column]:
    """Return the `RETURN_INPUTS` expressions for a margin line, all known at booking time."""
    return {
        **_common_inputs(),
        "category": F.lower("category"),
        "city": F.lower("city"),
    }


def cancellation_inputs() -> dict[str, Column]:
    """Return the `CANCELLATION_INPUTS` expressions for an order line, all known at booking time."""
    return {
        **_common_inputs(),
        "allocation": F.lower("allocation_mode"),
        "value_band": F.floor(F.log2("b_gmv")).cast("string"),
    }


def fit_scorecard(
    train_df: DataFrame, label_col: str, prior_stddevs: Mapping[str, float]
) -> DataFrame:
    """Fit scorecard terms for the boolean `label_col`, ignoring rows where it is null."""
    map_entries = [F.lit(INTERCEPT), F.lit("")]
    map_entries += [
        item for name in prior_stddevs for item in (F.lit(name), F.col(name))
    ]
    feature_values = F.explode(F.create_map(*map_entries)).alias(
        "feature", "feature_value"
    )
    counts_df = materialize(
        train_df.select(label_col, feature_values)
        .dropna()
        .groupBy("feature", "feature_value")
        .agg(F.count("*").alias("lines"), F.count_if(label_col).alias("events"))
    )
    is_intercept = F.col("feature") == INTERCEPT
    total_lines, total_events = counts_df.filter(is_intercept).select(
        "lines", "events"
    ).first() or (0, 0)
    base_rate = (total_events + 1) / (total_lines + 2)

    # Express the prior as a pseudo-count of lines at the base rate.
    stddev_map = F.create_map(
        *(F.lit(item) for entry in prior_stddevs.items() for item in entry)
    )
    pseudo_count = 1 / (
        F.try_element_at(stddev_map, "feature") ** 2 * base_rate * (1 - base_rate)
    )
    smoothed_rate = (F.col("events") + pseudo_count * base_rate) / (
        F.col("lines") + pseudo_count
    )
    base_log_odds = _log_odds(F.lit(base_rate))
    coefficient = F.when(is_intercept, base_log_odds).otherwise(
        _log_odds(smoothed_rate) - base_log_odds
    )
    return counts_df.withColumn("coefficient", coefficient)


def with_risk_score(
    df: DataFrame,
    terms_df: DataFrame,
    prior_stddevs: Mapping[str, float],
    output_col: str,
) -> DataFrame:
    """Add the probability as `output_col`. Null and unseen values do not shift the base rate."""
    scored_df = with_additive_score(df, terms_df, list(prior_stddevs), output_col)
    return scored_df.withColumn(output_col, 1 / (1 + F.exp(-F.col(output_col))))


def _common_inputs() -> dict[str, Column]:
    return {
        "payment": F.lower("payment_mode"),
        "vendor": F.col("allocated_vendor_code").cast("string"),
    }


def _log_odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))
