"""Monthly order cohorts, compared at equal age to avoid bias against incomplete months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.fulfilment.backlog import exit_dates
from orderloom.functions.dates import age_in_days
from orderloom.functions.money import cast_to_total_type, safe_ratio, sum_or_zero

_BOOKED_MEASURES = ("lines", "booked")
_EXIT_MEASURES = ("shipped", "cancelled")


def compute_cohort_curves(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Compute cumulative shipped and cancelled shares of value per `order_month` and age in days.

    `lines` is the output of `weighted_lines`. Each age includes only the lines that had reached
    it by `as_of_date`.

    To avoid exploding every line by age, lines are pre-aggregated by their dates. Each group emits
    a delta when it is ordered, when it exits the backlog and at the first age it has not yet
    reached. The curves are running totals of those deltas, so a window partition holds at most
    one row per day.
    """
    exits = exit_dates()
    exit_day = F.coalesce(*exits.values())
    exit_age = F.when(
        exit_day <= as_of_date, F.datediff(exit_day, "order_date")
    ).otherwise(0)
    pre_aggregated = (
        lines.filter(F.col("order_date") <= as_of_date)
        .groupBy("order_date", exit_age.alias("exit_age"))
        .agg(
            F.sum("copies").alias("lines"),
            sum_or_zero("b_gmv").alias("booked"),
            *(
                sum_or_zero("b_gmv", exits[outcome] <= as_of_date).alias(outcome)
                for outcome in _EXIT_MEASURES
            ),
        )
    )
    deltas = F.array(
        _ledger_entry(F.lit(0), _BOOKED_MEASURES, 1),
        _ledger_entry(F.col("exit_age"), _EXIT_MEASURES, 1),
        _ledger_entry(
            age_in_days("order_date", as_of_date) + 1,
            _BOOKED_MEASURES + _EXIT_MEASURES,
            -1,
        ),
    )
    deltas_by_age = (
        pre_aggregated.select(
            F.trunc("order_date", "month").alias("order_month"), F.inline(deltas)
        )
        .groupBy("order_month", "age")
        .agg(*(F.sum(name).alias(name) for name in _BOOKED_MEASURES + _EXIT_MEASURES))
    )
    age_window = Window.partitionBy("order_month").orderBy("age")
    running_totals = deltas_by_age.withColumns(
        {
            **{
                name: F.sum(name).over(age_window)
                for name in _BOOKED_MEASURES + _EXIT_MEASURES
            },
            "holds_until": F.lead("age").over(age_window) - 1,
        }
    )
    return running_totals.select(
        "order_month",
        F.explode(F.sequence("age", "holds_until")).alias("age_days"),
        "lines",
        cast_to_total_type("booked").alias("booked_gmv"),
        *(
            safe_ratio(outcome, "booked").alias(f"{outcome}_share")
            for outcome in _EXIT_MEASURES
        ),
    )


def _ledger_entry(age: Column, measures: tuple[str, ...], sign: int) -> Column:
    """Build a delta struct that adds or subtracts `measures` at `age` and is 0 for the others."""
    deltas = (
        (F.col(name) * (sign * (name in measures))).alias(name)
        for name in _BOOKED_MEASURES + _EXIT_MEASURES
    )
    return F.struct(age.alias("age"), *deltas)
