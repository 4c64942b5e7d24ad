"""Vendor segmentation using k-means clustering."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.models import SEED
from orderloom.sources.scratch import materialize
from orderloom.vendors.performance import allocated

NUM_SEGMENTS = 4
# With fewer lines than this, a vendor's shares are mostly noise.
MIN_LINES = 20
MEASURES = ("mean_ship_days", "cancelled_share", "open_share")

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 3


def build_vendor_profiles(order_lines: DataFrame) -> DataFrame:
    """Compute `MEASURES` for each vendor with at least `MIN_LINES` lines and one shipped line."""
    line_count = F.count("*")
    profiles = (
        allocated(order_lines)
        .groupBy("vendor_code")
        .agg(
            line_count.alias("lines"),
            F.avg(rules.days_to_ship()).alias("mean_ship_days"),
            (F.count_if(rules.is_cancelled()) / line_count).alias("cancelled_share"),
            (F.count_if(rules.is_open()) / line_count).alias("open_share"),
        )
    )
    has_enough_history = (F.col("lines") >= MIN_LINES) & F.isnotnull("mean_ship_days")
    return profiles.filter(has_enough_history).drop("lines")


def with_segment(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the standardised profiles and add a zero-based `segment`, fastest shippers first."""
    profiles = materialize(profiles)
    moments = profiles.agg(
        *(F.array(F.avg(m), F.stddev_pop(m)) for m in MEASURES)
    ).first()
    if moments[0][0] is None:
        return profiles.withColumn("segment", F.lit(0))

    standardised_cols = (
        (F.col(measure) - mean) / (stddev or 1.0)
        for measure, (mean, stddev) in zip(MEASURES, moments, strict=True)
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised_cols))
    )
    candidate_models = (
        KMeans(k=num_segments, seed=SEED + seed_offset, maxIter=50, tol=0.01).fit(
            features_df
        )
        for seed_offset in range(_NUM_INITIALISATIONS)
    )
    best_model = min(candidate_models, key=lambda model: model.summary.trainingCost)

    centroid_ship_days = np.array(best_model.clusterCenters())[:, 0]
    cluster_ranks = F.lit(centroid_ship_days.argsort().argsort().tolist())
    segment = cluster_ranks[F.col("prediction")].alias("segment")
    return best_model.transform(features_df).select(*profiles.columns, segment)
