"""Aggregations that reduce on the map side, so no task has to hold all the rows of a group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conditional_totals(
    amount_col: str, conditions: Mapping[str, Column | None]
) -> list[Column]:
    """Return a named `total` of `amount_col` per condition, for one pass. None matches all rows."""
    return [
        total(amount_col, condition).alias(name)
        for name, condition in conditions.items()
    ]


def month_pivot(
    month_col: str, months: Mapping[str, int], measures: Sequence[str]
) -> list[Column]:
    """Return totals named `<label>_<measure>` for each of `months`; null if a month has no rows."""
    month = F.col(month_col)
    return [
        total(measure, month == target_month).alias(f"{label}_{measure}")
        for label, target_month in months.items()
        for measure in measures
    ]


def total_row(df: DataFrame, label_col: str, label: str = "Total") -> DataFrame:
    """Sum all columns but `label_col` into one row. Unlike a rollup, empty input yields a row."""
    sums = [total(name).alias(name) for name in df.columns if name != label_col]
    return df.agg(F.lit(label).alias(label_col), *sums)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `version_cols` (nulls sort lowest).

    Ties go to the greater row, comparing the remaining columns from left to right. The result is
    therefore independent of row order and duplicates, which makes merging loads idempotent.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *other_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `count`, the cumulative count `up_to` and `group_size` per group and distinct value.

    Intended for integer durations. The window runs over each group's distinct values, so its size
    depends on the range of `value_col` rather than on the row count.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_df = df.groupBy(*keys, value_col).count()
    return counts_df.withColumns(
        {
            "up_to": F.sum("count").over(running_window),
            "group_size": F.sum("count").over(group_window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile of `value_col`, aggregated over a `cumulative_histogram`."""
    return F.min(
        F.when(F.col("up_to") * 100 >= F.col("group_size") * percent, F.col(value_col))
    )
