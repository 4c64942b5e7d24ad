"""Data-quality queries over the tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.fulfilment.marketplace import get_clearance_snapshot
from orderloom.operators.aggregates import union_all
from orderloom.periods import DEFAULT_RUN_DATE, trailing_days
from orderloom.quality import audits, validation
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table, write_parquet

# The date column used to measure each table's freshness.
DATE_COLUMNS = {
    "order_lines": "report_date",
    "liquidation": "report_date",
    "margin_lines": "order_date",
    "order_clicks": "order_booked_date",
}


def order_line_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Split order lines into clean and quarantined rows, and report row count and GMV per rule.

    A single write produces the `order_lines/verdict=clean` and `order_lines/verdict=quarantine`
    partitions, so their union always equals the input.
    """
    validated_df = validation.with_broken_rules(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "vendor_accounts"),
        run_date,
    )
    verdict = F.when(F.size("broken_rules") == 0, validation.CLEAN).otherwise(
        "quarantine"
    )
    path = f"{output_dir or new_scratch_path(spark, 'validation')}/order_lines"
    written_df = write_parquet(
        validated_df.withColumn("verdict", verdict), path, partition_by="verdict"
    )
    return validation.summarise_rules(written_df)


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each dated input's lag behind the day before the run, and its missing day count."""
    expected_dates = trailing_days(run_date)
    return union_all(
        audits.audit_freshness(
            name, read_table(spark, data_dir, name), column, expected_dates
        )
        for name, column in DATE_COLUMNS.items()
    )


def join_inflation_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the lookup keys to deduplicate, with the GMV that each causes reports to overcount."""
    order_lines = read_table(spark, data_dir, "order_lines")
    margin_lines = read_table(spark, data_dir, "margin_lines")
    accounts = read_table(spark, data_dir, "vendor_accounts")
    snapshot = get_clearance_snapshot(
        read_table(spark, data_dir, "liquidation"), run_date
    )
    dimensions = read_table(spark, data_dir, "sku_dimensions")
    join_specs = [
        (
            "vendor_accounts",
            order_lines,
            "allocated_vendor_code",
            accounts,
            "vendor_code",
        ),
        ("liquidation", order_lines, F.lower("sku"), snapshot, F.lower("sku")),
        ("sku_dimensions", margin_lines, "sku", dimensions, "sku"),
    ]
    return union_all(audits.audit_join_inflation(*spec) for spec in join_specs)


def status_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which statuses count as open, shipped or cancelled, exposing overlaps and gaps."""
    return audits.audit_status_classes(read_table(spark, data_dir, "order_lines"))


def line_table_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return recent order lines that differ between the fulfilment and margin tables."""
    return audits.reconcile_lines(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "margin_lines"),
        trailing_days(run_date),
    )
