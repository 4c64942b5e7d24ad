"""Table-level audits: freshness, join fan-out, status classification and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.fulfilment import rules
from orderloom.functions import ColumnOrName, as_column
from orderloom.functions.conditions import first_match, is_true
from orderloom.functions.dates import age_in_days
from orderloom.functions.money import cast_to_total_type, total, sum_or_zero
from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import bloom_prefilter, find_duplicate_keys
from orderloom.periods import DateRange


def audit_freshness(
    source: str, df: DataFrame, date_column: str, expected: DateRange
) -> DataFrame:
    """Return one row of freshness and completeness metrics over the `expected` date range."""
    day, row_count = F.col("day"), F.col("count")
    daily_counts = df.groupBy(F.col(date_column).cast("date").alias("day")).count()
    return daily_counts.agg(
        F.lit(source).alias("source"),
        F.max(day).alias("latest_date"),
        age_in_days(F.max(day), expected.last).alias("days_behind"),
        F.zeroifnull(F.sum(F.when(day == expected.last, row_count))).alias(
            "rows_yesterday"
        ),
        F.zeroifnull(F.sum(F.when(day.isNull(), row_count))).alias("undated_rows"),
        (len(expected) - F.count_if(expected.covers("day")))
        .cast("int")
        .alias("missing_days"),
    )


def audit_join_inflation(
    lookup_name: str,
    lines: DataFrame,
    line_key: ColumnOrName,
    lookup: DataFrame,
    key: ColumnOrName,
) -> DataFrame:
    """Return the duplicate join keys in `lookup`, with the extra lines and GMV their fan-out adds."""
    duplicates = find_duplicate_keys(lookup.select(as_column(key).alias("key")), "key")
    candidates = bloom_prefilter(
        lines.select(as_column(line_key).alias("key"), "b_gmv"), duplicates, "key"
    )
    key_totals = candidates.groupBy("key").agg(
        F.count("*").alias("lines"), sum_or_zero("b_gmv").alias("gmv")
    )
    extra_copies = F.col("copies") - 1
    return key_totals.join(duplicates, "key").select(
        F.lit(lookup_name).alias("lookup"),
        F.col("key").cast("string").alias("lookup_key"),
        "copies",
        "lines",
        (F.col("lines") * extra_copies).alias("extra_lines"),
        cast_to_total_type(F.col("gmv") * extra_copies).alias("extra_gmv"),
    )


def audit_status_classes(order_lines: DataFrame) -> DataFrame:
    """Return each line status with its reporting classes, line count and GMV."""
    statuses = (
        order_lines.groupBy(F.col("line_status").alias("spelling"))
        .agg(F.count("*").alias("lines"), total("b_gmv").alias("gmv"))
        .groupBy(F.lower("spelling").alias("line_status"))
        .agg(
            F.count("spelling").alias("spellings"),
            F.sum("lines").alias("lines"),
            total("gmv").alias("gmv"),
        )
    )
    return statuses.select(
        F.col("line_status").alias("status"),
        is_true(rules.is_ageing()).alias("in_ageing"),
        is_true(rules.is_open()).alias("is_open"),
        is_true(rules.is_shipped()).alias("is_shipped"),
        is_true(rules.is_cancelled()).alias("is_cancelled"),
        "spellings",
        "lines",
        "gmv",
    )


def reconcile_lines(
    order_lines: DataFrame, margin_lines: DataFrame, dates: DateRange
) -> DataFrame:
    """Return lines ordered in `dates` that either table lacks or duplicates, or whose GMV differs."""
    tables = {"fulfilment": order_lines, "margin": margin_lines}
    combined_df = union_all(
        df.filter(dates.covers("order_date")).select(
            "line_id", "b_gmv", F.lit(side).alias("side")
        )
        for side, df in tables.items()
    )
    line_totals = combined_df.groupBy("line_id").agg(
        *(F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in tables),
        *(
            total("b_gmv", F.col("side") == side).alias(f"{side}_gmv")
            for side in tables
        ),
    )
    finding = first_match(
        {
            "only_fulfilment": F.col("margin_rows") == 0,
            "only_margin": F.col("fulfilment_rows") == 0,
            "repeated": F.greatest("fulfilment_rows", "margin_rows") > 1,
            "gmv_differs": ~F.equal_null("fulfilment_gmv", "margin_gmv"),
        }
    )
    findings = line_totals.select(
        "line_id", finding.alias("finding"), *line_totals.columns[1:]
    )
    return findings.filter(F.isnotnull("finding"))
