"""Backlog ("pendency") metrics: value received, shipped, cancelled and still open.

Empty sums are null rather than 0, to distinguish a day with no activity from a day that nets to
zero.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.fulfilment.marketplace import with_sku_key
from orderloom.functions.money import cast_to_total_type, total, sum_or_zero
from orderloom.operators.aggregates import conditional_totals, union_all
from orderloom.operators.joins import flag_matches, find_duplicate_keys
from orderloom.operators.ranking import global_window
from orderloom.periods import DateRange, day_before

# Date column for each movement type.
MOVEMENT_DATE_COLUMNS = {
    "received": "order_date",
    "shipped": "shipped_date",
    "cancelled": "cancellation_date",
}
# Summary column for each movement type. 'today' refers to the last complete day.
SUMMARY_COLUMNS = {
    "received": "order_received_today",
    "shipped": "shipped_today",
    "cancelled": "cancelled_today",
}


def affects_summary(run_dates: DateRange) -> Column:
    """Return whether the line is open or had a movement on the day before any of `run_dates`."""
    movement_days = DateRange(day_before(run_dates.first), day_before(run_dates.last))
    condition = rules.is_open()
    for column in MOVEMENT_DATE_COLUMNS.values():
        condition |= movement_days.covers(column)
    return condition


def aggregate_previous_day(lines: DataFrame, run_date: date) -> DataFrame:
    """Return one row with the previous day's movement totals and the value still open."""
    conditions = {
        SUMMARY_COLUMNS[movement]: F.col(column) == day_before(run_date)
        for movement, column in MOVEMENT_DATE_COLUMNS.items()
    }
    conditions["total_pending"] = (F.col("order_date") < run_date) & rules.is_open()
    return lines.agg(*conditional_totals("b_gmv", conditions))


def with_opening_balance(totals: DataFrame, *keys: str) -> DataFrame:
    """Derive the day's opening backlog from the output of `aggregate_previous_day`."""
    received, shipped, cancelled = (F.col(name) for name in SUMMARY_COLUMNS.values())
    opening = cast_to_total_type(
        F.col("total_pending") - received + shipped + cancelled
    )
    metric_cols = (received, shipped, cancelled, "total_pending")
    return totals.select(
        *keys, opening.alias("total_pendency_till_yesterday"), *metric_cols
    )


def summarise_backlog(lines: DataFrame, run_date: date) -> DataFrame:
    """Return the single-row backlog summary for `run_date`."""
    return with_opening_balance(aggregate_previous_day(lines, run_date))


def summarise_backlog_by_run(
    lines: DataFrame, liquidation: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Compute `summarise_backlog` for every `run_date` in a range with a single scan of the lines.

    `lines` are marketplace lines not yet joined to a clearance snapshot, since each run has its
    own snapshot. A run's totals cover all lines, plus the lines of each SKU duplicated in its
    snapshot, once per extra copy. To reproduce this join fan-out, daily totals are computed for
    all lines (under a null `sku_key`) and for each SKU duplicated in any snapshot, then combined
    as a weighted sum.
    """
    snapshots = with_sku_key(liquidation).withColumn(
        "run_date", F.date_add("report_date", 1)
    )
    snapshot_days = DateRange(day_before(run_dates.first), day_before(run_dates.last))
    snapshots = snapshots.filter(snapshot_days.covers("report_date"))
    duplicate_skus = find_duplicate_keys(snapshots, "sku_key", "run_date")
    weights = [
        run_dates.calendar(lines.sparkSession, "run_date").withColumn(
            "weight", F.lit(1)
        ),
        duplicate_skus.select(
            "sku_key", "run_date", (F.col("copies") - 1).alias("weight")
        ),
    ]

    # An open line is pending from the run after its order date, or from the first run if older.
    opened_date = F.when(
        rules.is_open() & F.isnotnull("order_date"),
        F.greatest("order_date", F.lit(snapshot_days.first)),
    )
    lines = flag_matches(with_sku_key(lines), duplicate_skus, "sku_key", "repeated")
    group_keys = F.slice(
        F.array(F.lit(None), "sku_key"), 1, F.col("repeated").cast("int") + 1
    )
    movements = (
        _explode_movements(
            lines,
            {**MOVEMENT_DATE_COLUMNS, "opened": opened_date},
            "sku_key",
            "repeated",
        )
        .filter(snapshot_days.covers("day"))
        .withColumn("run_date", F.date_add("day", 1))
        .withColumn("sku_key", F.explode(group_keys))
    )

    daily_totals = (
        union_all([movements, *weights])
        .groupBy("sku_key", "run_date")
        .agg(
            *_movement_aggs(*MOVEMENT_DATE_COLUMNS, "opened"),
            F.sum("weight").alias("weight"),
        )
    )
    pending = F.sum("opened").over(Window.partitionBy("sku_key").orderBy("run_date"))
    output_names = {**SUMMARY_COLUMNS, "pending": "total_pending"}
    totals = (
        daily_totals.withColumn("pending", cast_to_total_type(pending))
        .groupBy("run_date")
        .agg(
            *(
                total(F.col(old) * F.col("weight")).alias(new)
                for old, new in output_names.items()
            )
        )
    )
    return with_opening_balance(totals, "run_date")


def daily_movement(lines: DataFrame) -> DataFrame:
    """Sum the value received, shipped and cancelled per `movement_date`, regardless of status."""
    by_day = _explode_movements(lines, MOVEMENT_DATE_COLUMNS).groupBy(
        F.col("day").alias("movement_date")
    )
    return by_day.agg(*_movement_aggs(*MOVEMENT_DATE_COLUMNS))


def exit_dates() -> dict[str, Column]:
    """Return the date a line exits the backlog as `shipped` or `cancelled`, null if it does not.

    A line exits only once, on the earlier of its shipped and cancellation dates, but never before
    its order date. If the two dates are equal, it counts as shipped.
    """
    earliest_date = F.least("shipped_date", "cancellation_date")
    shipped_first = earliest_date.eqNullSafe(F.col("shipped_date"))
    exit_day = F.when(
        earliest_date.isNotNull(), F.greatest(earliest_date, "order_date")
    )
    return {
        "shipped": F.when(shipped_first, exit_day),
        "cancelled": F.when(~shipped_first, exit_day),
    }


def compute_daily_balances(lines: DataFrame, days: DateRange) -> DataFrame:
    """Compute the opening and closing backlog for each of `days` from dates alone, ignoring status.

    A line enters on its order date and exits according to `exit_dates`. Days with no movement
    show zeros here rather than nulls.
    """
    date_cols = {"received": "order_date", **exit_dates()}
    pre_aggregated = lines.groupBy(*MOVEMENT_DATE_COLUMNS.values()).agg(
        total("b_gmv").alias("b_gmv")
    )
    # Clamp earlier movements to the day before the range to get the first opening balance.
    movements = (
        _explode_movements(
            pre_aggregated.filter(F.col("order_date") <= days.last), date_cols
        )
        .filter(F.col("day") <= days.last)
        .withColumn("day", F.greatest("day", F.lit(day_before(days.first))))
    )
    daily_totals = (
        union_all([movements, days.calendar(lines.sparkSession, "day")])
        .groupBy("day")
        .agg(
            *(
                sum_or_zero("b_gmv", F.col("movement") == name).alias(name)
                for name in date_cols
            )
        )
    )
    net_change = F.col("received") - F.col("shipped") - F.col("cancelled")
    closing = F.sum(net_change).over(global_window("day"))
    balances = daily_totals.select(
        F.col("day").alias("backlog_date"),
        cast_to_total_type(closing - net_change).alias("opening"),
        *date_cols,
        cast_to_total_type(closing).alias("closing"),
    )
    return balances.filter(days.covers("backlog_date"))


def _explode_movements(
    lines: DataFrame, date_cols: dict[str, Column | str], *keep_cols: str
) -> DataFrame:
    """Explode each line into one row per `movement` with a non-null date, stored in `day`."""
    date_map = F.create_map(
        *(part for name, day in date_cols.items() for part in (F.lit(name), day))
    )
    exploded = lines.select(
        *keep_cols, "b_gmv", F.explode(date_map).alias("movement", "day")
    )
    return exploded.filter(F.isnotnull("day"))


def _movement_aggs(*movements: str) -> list[Column]:
    return conditional_totals(
        "b_gmv", {name: F.col("movement") == name for name in movements}
    )
