"""Exact sums and rates. Money is summed as decimals, so totals do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

TOTAL_TYPE = "decimal(28,2)"


def cast_to_total_type(amount: ColumnOrName) -> Column:
    """Cast `amount` to the decimal type used for all reported monetary totals."""
    return as_column(amount).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` over the rows that satisfy `where`; null if there are no non-null values."""
    return cast_to_total_type(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` like `total`, but return 0 instead of null."""
    return F.coalesce(total(amount, where), F.lit(0))


def round_to_whole(amount: ColumnOrName) -> Column:
    """Round `amount` to an integer, with ties rounded away from zero."""
    return F.round(amount).cast("long")


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double; null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a whole percentage, ties away from zero; null if `denominator` is 0.

    Decimal division rounds its result, so double rounding could turn 49.4999...% into 49.5% and
    then 50%. Integer division in units of half a percent is exact for totals of any size.
    """
    half_percents = _integer_divide(
        as_column(numerator) * 200, F.nullif(as_column(denominator), F.lit(0))
    )
    return _integer_divide(
        half_percents + F.signum(half_percents).cast("long"), F.lit(2)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
