"""Individual read and write steps. Steps that write data read it back and return the result."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.conversions.adjustments import clicked_orders
from orderloom.fulfilment import marketplace
from orderloom.periods import DEFAULT_RUN_DATE, DEFAULT_RUN_TIME
from orderloom.plans.margin_run import LOG_TABLE, MarginRun, open_warehouse
from orderloom.sources.catalog import Warehouse
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table


def declared_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines with their declared schema, exactly as the jobs do."""
    return read_table(spark, data_dir, "order_lines")


def order_lines_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the order lines through CSV. Only the empty string vs null distinction is lost."""
    lines = read_table(spark, data_dir, "order_lines")
    path = f"{output_dir or new_scratch_path(spark, 'export')}/order_lines_csv"
    write_csv(lines, path)
    return read_csv(spark, path, lines.schema)


def clearance_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Overwrite the `clearance` table with the snapshot used for `run_date`."""
    snapshot = marketplace.get_clearance_snapshot(
        read_table(spark, data_dir, "liquidation"), run_date
    )
    return Warehouse(spark, output_dir).replace_table("clearance", snapshot)


def clicked_orders_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace the `clicked_orders` view of orders eligible to become conversions."""
    orders = clicked_orders(read_table(spark, data_dir, "order_clicks"))
    return Warehouse(spark, output_dir).replace_view("clicked_orders", orders)


def marketplace_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of marketplace lines and modes, and read it by name as a SQL client would."""
    lines = marketplace.only_marketplace(read_table(spark, data_dir, "order_lines"))
    warehouse = Warehouse(spark)
    warehouse.replace_view("marketplace", lines.select("line_id", "mode", "b_gmv"))
    return warehouse.view("marketplace")


def extended_adjustment_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append one run's adjustments and return the full log, including history and duplicates."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    run = MarginRun(warehouse, data_dir, run_time)
    run.store_predictions(run.score(run.model_input()))
    warehouse.append_batch(LOG_TABLE, run.run_id, run.define_adjustments())
    return warehouse.appended(LOG_TABLE)
