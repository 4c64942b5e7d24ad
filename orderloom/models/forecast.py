"""Forecast daily order line volume per vendor.

Most vendors have too little data to estimate their own trend or weekly seasonality, so the forecast
is top-down. Shop volume is forecast like for like, so that new vendors do not count as growth, then
allocated by each vendor's share of volume since its first line. The full history is used, with
exponentially decaying weights.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import age_in_days
from orderloom.periods import DateRange, day_before
from orderloom.sources.scratch import materialize
from orderloom.vendors.performance import allocated

HORIZON_DAYS = 14
# A vendor is active if it had an order line within this many days before the forecast starts.
ACTIVE_DAYS = 28

# Half-life of the exponential decay applied to past observations.
_HALF_LIFE_DAYS = 42


def forecast_intake(order_lines_df: DataFrame, horizon: DateRange) -> DataFrame:
    """Return forecast and actual-to-date line counts per active vendor and day of `horizon`.

    The forecast uses only orders before the horizon. One row per day is collected to the driver.
    """
    cutoff_date = day_before(horizon.first)
    age = F.col("age")
    line_count = F.col("lines")
    daily_df = materialize(
        allocated(order_lines_df.filter(F.col("order_date") <= horizon.last))
        .groupBy("vendor_code", age_in_days("order_date", cutoff_date).alias("age"))
        .agg(F.count("*").alias("lines"))
        .withColumn("first_age", F.max(age).over(Window.partitionBy("vendor_code")))
    )
    volume = _chain_linked_volume(daily_df.filter(age >= 0))

    # Exclude each vendor's first line: it exists by definition and would bias the estimated rate.
    adjusted_count = line_count - (age == F.col("first_age")).cast("int")
    actual_exprs = (
        F.sum(F.when(age == -1 - n, line_count).otherwise(0))
        for n in range(len(horizon))
    )
    vendors_df = daily_df.groupBy("vendor_code", "first_age").agg(
        F.bool_or(age.between(0, ACTIVE_DAYS - 1)).alias("is_active"),
        F.sum(F.when(age >= 0, adjusted_count * _recency_weight(age))).alias(
            "weighted_lines"
        ),
        F.array(*actual_exprs).alias("actual"),
    )
    ages = np.arange(len(volume))
    exposure_table = pa.table(
        {"first_age": ages, "seen": np.cumsum(volume[::-1] * _recency_weight(ages))}
    )
    vendor_share = F.zeroifnull(F.try_divide("weighted_lines", "seen"))
    forecast_structs = (
        F.struct(
            F.lit(horizon.first + timedelta(n)).alias("forecast_date"),
            F.col("actual")[n].alias("actual_lines"),
            (vendor_share * shop_forecast).alias("forecast_lines"),
        )
        for n, shop_forecast in enumerate(forecast_shop_volume(volume, len(horizon)))
    )
    exposure_df = F.broadcast(
        order_lines_df.sparkSession.createDataFrame(exposure_table)
    )
    active_vendors_df = vendors_df.filter("is_active").join(exposure_df, "first_age")
    return active_vendors_df.select("vendor_code", F.inline(F.array(*forecast_structs)))


def _chain_linked_volume(history_df: DataFrame) -> np.ndarray:
    """Return a daily shop volume index in arbitrary units, oldest first, padded to full weeks.

    Each week is chain-linked to the previous one using the vendors present for both weeks.
    """
    week_start_age = F.col("age") - F.col("age") % 7 + 6
    cohort_conditions = (
        F.col("first_age") >= week_start_age + offset for offset in (0, 7)
    )
    cohort_sums = (
        F.sum(F.when(in_cohort, F.col("lines")).otherwise(0))
        for in_cohort in cohort_conditions
    )
    rows = np.array(
        history_df.groupBy("age").agg(F.sum("lines"), *cohort_sums).collect(), int
    ).reshape(-1, 4)
    daily_counts = np.zeros((rows[:, 0].max(initial=0) // 7 * 7 + 7, 3))
    daily_counts[rows[:, 0]] = rows[:, 1:]
    all_counts, full_week_counts, two_week_counts = daily_counts[::-1].T.reshape(
        3, -1, 7
    )

    # If no vendor links two consecutive weeks, carry the previous scale factor forward.
    counts_by_week = np.where(
        full_week_counts.any(axis=1, keepdims=True), full_week_counts, all_counts
    )
    linked_totals = two_week_counts.sum(axis=1)
    weekly_totals = counts_by_week.sum(axis=1)
    scale_factors = np.cumprod(
        np.divide(
            linked_totals,
            weekly_totals,
            out=np.ones(len(counts_by_week)),
            where=linked_totals > 0,
        )
    )
    return (counts_by_week * scale_factors[:, None]).ravel()


def forecast_shop_volume(volume: np.ndarray, horizon_days: int) -> list[float]:
    """Forecast the next `horizon_days` days from a daily `volume` series covering full weeks.

    Weekly totals are fitted with an exponential trend and split by day-of-week seasonality.
    Weighted medians make the fit robust to outliers such as a sale day or an outage.
    """
    volume_by_week = volume.reshape(-1, 7)
    (week_indices,) = volume_by_week.sum(axis=1).nonzero()
    if not week_indices.size:
        return [0.0] * horizon_days
    # Drop a partial opening week, which would otherwise inflate the growth estimate.
    if week_indices.size > 1 and not volume_by_week[week_indices[0], 0]:
        week_indices = week_indices[1:]
    weekly_totals = volume_by_week[week_indices].sum(axis=1)
    weights = _recency_weight(7 * (week_indices[-1] - week_indices))
    log_totals = np.log(weekly_totals)

    earlier, later = np.triu_indices(week_indices.size, k=1)
    slopes = (log_totals[later] - log_totals[earlier]) / (
        week_indices[later] - week_indices[earlier]
    )
    growth_rate = (
        _weighted_median(slopes, weights[earlier] * weights[later])
        if slopes.size
        else 0.0
    )
    intercept = _weighted_median(log_totals - growth_rate * week_indices, weights**2)

    weekday_shares = volume_by_week[week_indices] / weekly_totals[:, None]
    seasonality = _weighted_median(weekday_shares, weights)
    seasonality = (
        seasonality / seasonality.sum()
        if seasonality.any()
        else weekday_shares.mean(axis=0)
    )
    week_offset, weekday = np.divmod(np.arange(horizon_days), 7)
    return (
        np.exp(intercept + growth_rate * (len(volume_by_week) + week_offset))
        * seasonality[weekday]
    ).tolist()


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.quantile(values, 0.5, axis=0, weights=weights, method="inverted_cdf")


def _recency_weight(age_days):
    return 0.5 ** (age_days / _HALF_LIFE_DAYS)
