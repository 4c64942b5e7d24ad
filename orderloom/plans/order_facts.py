"""Order-level fact table combining fulfilment, margin, ad click and chat data.

Order numbers are compared as integers, so '007' is order 7. The four sources are unioned and
aggregated instead of joined, which avoids join fan-out and lets large orders be partially
aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.chat.activity import mentioned_orders, sessions_per_order
from orderloom.chat.queries import read_session_versions
from orderloom.conversions.adjustments import has_valid_click_id
from orderloom.fulfilment import rules
from orderloom.fulfilment.orders import get_current_states, current_versions
from orderloom.functions.money import total
from orderloom.functions.text import parse_integer
from orderloom.margin.economics import contribution_margin
from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import deduplicate_rows, bloom_prefilter
from orderloom.plans.concurrency import write_concurrently
from orderloom.sources.catalog import Warehouse
from orderloom.sources.tables import read_table

FACT_TABLE = "order_facts"
QUARANTINE_TABLE = "rows_without_order"


def order_facts(
    order_lines: DataFrame,
    margin_lines: DataFrame,
    order_clicks: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return one row per order found in the current order lines, margin lines or clicks.

    Exact duplicate margin lines count once. Each order gets its earliest valid click, with null
    dates sorted last. Orders that are only mentioned in chat are excluded.
    """
    fulfilment_df = get_current_states(order_lines).select(
        _order_number(),
        F.lit(True).alias("fulfilled"),
        "order_date",
        "b_gmv",
        rules.is_cancelled().alias("cancelled"),
    )
    margin_df = deduplicate_rows(margin_lines, "line_id").select(
        _order_number(), F.lit(True).alias("costed"), contribution_margin().alias("cm")
    )
    click = F.struct(
        F.isnull("order_booked_date").alias("undated"), "order_booked_date", "gclid"
    )
    clicks_df = order_clicks.select(
        _order_number(), F.when(has_valid_click_id(), click).alias("click")
    )
    chat_df = sessions_per_order(
        sessions, F.transform(mentioned_orders(), parse_integer)
    )
    return (
        union_all([fulfilment_df, margin_df, clicks_df, chat_df])
        .filter(F.isnotnull("order_no"))
        .groupBy("order_no")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("fulfilled").alias("lines"),
            total("b_gmv").alias("gmv"),
            total("b_gmv", F.col("cancelled")).alias("cancelled_gmv"),
            F.count("costed").alias("costed_lines"),
            total("cm").alias("cm"),
            F.min("click").gclid.alias("click_id"),
            F.zeroifnull(F.sum("sessions")).alias("chat_sessions"),
            F.every(F.isnotnull("sessions")).alias("only_in_chat"),
        )
        .filter(~F.col("only_in_chat"))
        .drop("only_in_chat")
    )


def rows_without_order(
    order_lines: DataFrame, margin_lines: DataFrame, order_clicks: DataFrame
) -> DataFrame:
    """Return the full source rows with no valid order number, tagged with their `source_table`."""
    has_invalid_order_no = F.isnull(parse_integer("order_no"))
    candidate_lines = bloom_prefilter(
        order_lines, order_lines.filter(has_invalid_order_no), "line_id"
    )
    sources = {
        "order_lines": current_versions(candidate_lines),
        "margin_lines": margin_lines,
        "order_clicks": order_clicks,
    }
    return union_all(
        df.filter(has_invalid_order_no).select(F.lit(name).alias("source_table"), "*")
        for name, df in sources.items()
    )


def order_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the order fact table and its quarantine table, and return the fact table."""
    table_names = ("order_lines", "margin_lines", "order_clicks")
    sources = [read_table(spark, data_dir, name) for name in table_names]
    tables = {
        FACT_TABLE: order_facts(*sources, read_session_versions(spark, data_dir)),
        QUARANTINE_TABLE: rows_without_order(*sources),
    }
    return write_concurrently(tables, Warehouse(spark, output_dir).replace_table)[
        FACT_TABLE
    ]


def _order_number() -> Column:
    return parse_integer("order_no").alias("order_no")
