"""Format the daily reports as display cells for emails and dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.display import format_currency, format_percent
from orderloom.operators.aggregates import union_all
from orderloom.periods import report_months

# Row key column for each report. The summary has a single row, keyed 'all'.
ROW_KEYS = {
    "pendency_summary": None,
    "pendency_ageing": "status",
    "owner_monthly_rates": "spoc",
    "top_vendor_scorecard": "vendor_name",
}
_RANK_COLUMN = "top_seller"


def get_latest_report_date(order_lines: DataFrame) -> DataFrame:
    """Return one row with the latest load date of all order lines, to indicate data freshness."""
    return order_lines.agg(F.max("report_date").alias("report_date"))


def display_cells(
    reports: Mapping[str, DataFrame], run_date: date, report_date: date | None
) -> DataFrame:
    """Unpivot `reports`, keyed like `ROW_KEYS`, into one formatted row per money or rate cell."""
    cells = union_all(_unpivot_report(name, report) for name, report in reports.items())
    return cells.select(
        "report",
        "row_key",
        "metric",
        _RANK_COLUMN,
        _format_display_value(run_date).alias("display_value"),
        F.lit(report_date).cast("date").alias("report_date"),
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    key_col = ROW_KEYS[name]
    id_cols = {
        "report": F.lit(name),
        "row_key": F.col(key_col) if key_col else F.lit("all"),
        _RANK_COLUMN: (
            F.col(_RANK_COLUMN)
            if _RANK_COLUMN in report.columns
            else F.lit(None).cast("int")
        ),
    }
    metric_cols = [
        column for column in report.columns if column not in (key_col, _RANK_COLUMN)
    ]
    return report.withColumns(id_cols).unpivot(
        list(id_cols), metric_cols, "metric", "value"
    )


def _format_display_value(run_date: date) -> Column:
    """Format `value` as a percentage or as currency, depending on the metric.

    Among rates, only fulfilment rates and the current month's shipped rate use thousands
    separators.
    """
    metric = F.col("metric")
    current_month = next(iter(report_months(run_date)))
    use_separators = metric.startswith("ff_rate_") | (
        metric == f"{current_month}_shipped_rate"
    )
    return (
        F.when(use_separators, format_percent("value", grouped=True))
        .when(metric.endswith("_rate"), format_percent("value"))
        .otherwise(format_currency("value"))
    )
