"""Rankings and running totals that avoid sorting an unbounded table in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName
from orderloom.operators.aggregates import union_all
from orderloom.sources.scratch import materialize

_SLICE = "_slice"


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows by `order_by`, using a per-task top-k instead of a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000) Spark also applies the
    limit before the shuffle, so a group receives at most `k` rows from each task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def global_window(*order_by: ColumnOrName) -> WindowSpec:
    """Return an unpartitioned window, which Spark evaluates in a single task.

    Use only for DataFrames that do not grow with data volume: the result of `top_k`, or one row
    per hour, day or daily run. Otherwise use `with_running_totals`.
    """
    return Window.orderBy(*order_by)


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's cumulative sum by `order_by`, including the current row.

    A measure of `lit(1)` produces row numbers. Each measure's grand total is also added, as
    `<name>_overall`. `order_by` must have no ties, and measures must not be null.

    The rows are range partitioned and materialized, which keeps the boundaries stable even if an
    executor is lost. Each partition is then summed independently and offset by the totals of the
    preceding partitions. Only one row per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {**measures, _SLICE: F.spark_partition_id()}
        )
    )
    totals = partitioned.groupBy(_SLICE).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    totals_by_partition = {row[_SLICE]: row for row in totals.collect()}
    partition_ids = range(max(totals_by_partition, default=0) + 1)
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    columns = {}
    for name in measures:
        subtotals = (
            totals_by_partition[i][name] if i in totals_by_partition else 0
            for i in partition_ids
        )
        *offsets, grand_total = accumulate(subtotals, initial=0)
        running_total = F.sum(name).over(running_window) + F.lit(offsets)[F.col(_SLICE)]
        sum_type = totals.schema[name].dataType
        columns[name] = running_total.cast(sum_type)
        columns[f"{name}_overall"] = F.lit(grand_total).cast(sum_type)
    return (
        partitioned.repartitionById(len(partition_ids), _SLICE)
        .withColumns(columns)
        .drop(_SLICE)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers by `order_by`, starting at 1."""
    return with_running_totals(df, order_by, {output_col: F.lit(1)}).drop(
        f"{output_col}_overall"
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact median of non-null `value_col`, taking the lower middle value.

    No group is processed in a single task, regardless of its cardinality. All groups share one
    `with_running_totals` pass, in which each row adds 2. Sentinel rows subtract the group's size
    before its first value and again after its last, so the running total reaches 0 at the median
    and is back to 0 when the next group starts.
    """
    counts = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    increments = counts.select(
        *keys, value_col, (2 * F.col("count")).alias("step"), F.lit(0).alias("side")
    )
    sentinels = (
        counts.groupBy(*keys)
        .agg((-F.sum("count")).alias("step"))
        .withColumn("side", F.explode(F.lit([-1, 1])))
    )
    order_by = [*keys, "side", value_col]
    cumulative = with_running_totals(
        union_all([increments, sentinels]), order_by, {"balance": F.col("step")}
    )
    upper_half = cumulative.filter((F.col("side") == 0) & (F.col("balance") >= 0))
    return upper_half.groupBy(*keys).agg(F.min(value_col).alias(value_col))
