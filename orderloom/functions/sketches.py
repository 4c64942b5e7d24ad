"""Approximate distinct counts in bounded memory, using theta sketches.

Unlike Spark's HLL sketch, a theta sketch's estimate depends only on the set of values, not on
their order or duplicates, so results are deterministic across reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

# A sketch retains at most 2 ** 14 hashes (128 KiB). It is exact up to that many distinct values
# and has a standard error of 0.8% above that.
LG_CONFIG_K = 14

_MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges all of a group's sketches."""
    return F.spark_partition_id() % _MERGE_GROUPS


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into a sketch. Empty strings count as values."""
    value = as_column(value)
    return F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), LG_CONFIG_K)


def merge_sketches(sketch: ColumnOrName) -> Column:
    """Aggregate sketches into their union."""
    return F.theta_union_agg(sketch, LG_CONFIG_K)


def estimate_distinct(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in `sketch`."""
    return F.theta_sketch_estimate(sketch)
