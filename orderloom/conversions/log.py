"""Query the append-only log of sent adjustments. Each `adjustment_time` identifies one run.

A run can contain duplicate conversions, possibly with different values; the maximum is used.
Rows are deduplicated by conversion and run before any window function is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.conversions.adjustments import CONVERSION_KEY
from orderloom.operators.aggregates import latest_per_key
from orderloom.operators.ranking import global_window

RUN_TIME_COLUMN = "adjustment_time"
VALUE_COLUMN = "adjusted_value"
LAST_SENT_COLUMNS = (*CONVERSION_KEY, RUN_TIME_COLUMN, VALUE_COLUMN)


def last_sent(log: DataFrame) -> DataFrame:
    """Return the latest run and value for each conversion, even if that value is null."""
    return latest_per_key(
        log.select(*LAST_SENT_COLUMNS), CONVERSION_KEY, [RUN_TIME_COLUMN]
    )


def changes(adjustments: DataFrame, sent: DataFrame) -> DataFrame:
    """Return non-null `adjustments` that are 'new' or 'changed' relative to `last_sent` output."""
    incoming = adjustments.filter(F.isnotnull(VALUE_COLUMN)).alias("fresh")
    sent = sent.alias("sent")
    join_condition = [
        F.equal_null(f"fresh.{key}", f"sent.{key}") for key in CONVERSION_KEY
    ]
    compared = incoming.join(sent, join_condition, "left").select(
        *(f"fresh.{key}" for key in CONVERSION_KEY),
        F.when(F.isnull(f"sent.{RUN_TIME_COLUMN}"), "new")
        .otherwise("changed")
        .alias("change"),
        F.col(f"sent.{VALUE_COLUMN}").alias("previous_value"),
        f"fresh.{VALUE_COLUMN}",
    )
    return compared.filter(~F.equal_null("previous_value", VALUE_COLUMN))


def aggregate_run_totals(log: DataFrame) -> DataFrame:
    """Compute the row count, null value count and total value for each run."""
    return log.groupBy(RUN_TIME_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(VALUE_COLUMN)).alias("null_values"),
        F.sum(VALUE_COLUMN).alias("total_value"),
    )


def build_value_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per conversion, with a new `version` for each value change."""
    window = _conversion_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = F.col("place")
    run_values = log.groupBy(*CONVERSION_KEY, RUN_TIME_COLUMN).agg(
        F.max(VALUE_COLUMN).alias(VALUE_COLUMN)
    )
    version_starts = run_values.withColumns(
        {
            "place": F.row_number().over(window),
            "last_place": F.count("*").over(unbounded_window),
            "previous": F.lag(VALUE_COLUMN).over(window),
        }
    ).filter((row_num == 1) | ~F.equal_null("previous", VALUE_COLUMN))
    next_start = F.coalesce(F.lead(row_num).over(window), F.col("last_place") + 1)
    return version_starts.select(
        *CONVERSION_KEY,
        F.row_number().over(window).alias("version"),
        F.col(RUN_TIME_COLUMN).alias("valid_from"),
        F.lead(RUN_TIME_COLUMN).over(window).alias("valid_to"),
        VALUE_COLUMN,
        (next_start - row_num).alias("runs"),
    )


def audit_runs(log: DataFrame) -> DataFrame:
    """Count each run's duplicate, conflicting, gained and lost conversions."""
    row_count = F.count("*")
    non_null_count = F.count(VALUE_COLUMN)
    has_conflict = (
        F.min(VALUE_COLUMN) != F.max(VALUE_COLUMN)
    ) | non_null_count.between(1, row_count - 1)
    conversion_runs = (
        log.groupBy(*CONVERSION_KEY, RUN_TIME_COLUMN)
        .agg(row_count.alias("rows"), has_conflict.alias("conflicts"))
        .withColumn("last_seen", F.lag(RUN_TIME_COLUMN).over(_conversion_window()))
    )
    count_aggs = {
        "row_count": F.sum("rows"),
        "conversions": F.count("*"),
        "repeated": F.count_if(F.col("rows") > 1),
        "conflicting": F.count_if("conflicts"),
    }
    # Group each run's conversions into cohorts by the run they were last seen in. Only the most
    # recent cohort can come from the immediately preceding run.
    run_stats = (
        conversion_runs.groupBy(RUN_TIME_COLUMN, "last_seen")
        .agg(*(expr.alias(name) for name, expr in count_aggs.items()))
        .groupBy(RUN_TIME_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            F.max(F.struct("last_seen", "conversions")).alias("cohort"),
        )
    )
    run_window = global_window(RUN_TIME_COLUMN)
    is_from_previous_run = F.col("cohort.last_seen") == F.lag(RUN_TIME_COLUMN).over(
        run_window
    )
    retained_count = F.when(
        is_from_previous_run, F.col("cohort.conversions")
    ).otherwise(0)
    return run_stats.select(
        RUN_TIME_COLUMN,
        *count_aggs,
        (F.col("conversions") - retained_count).alias("gained"),
        (F.lag("conversions", default=0).over(run_window) - retained_count).alias(
            "lost"
        ),
    )


def _conversion_window() -> WindowSpec:
    return Window.partitionBy(*CONVERSION_KEY).orderBy(RUN_TIME_COLUMN)
