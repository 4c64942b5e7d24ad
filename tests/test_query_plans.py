"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from orderloom.chat.queries import read_session_versions
from orderloom.plans.order_facts import order_facts
from orderloom.sources.tables import read_table
from tests.support import get_executed_plan


def test_order_facts_plan_has_no_joins_and_scans_chat_exports_once(
    spark, small_shop, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    table_names = ("order_lines", "margin_lines", "order_clicks")
    source_dfs = (read_table(spark, small_shop, name) for name in table_names)
    plan = get_executed_plan(
        order_facts(*source_dfs, read_session_versions(spark, small_shop))
    )
    assert not re.search("Join|Cartesian|Python", plan)
    assert plan.count("/chat_exports.parquet") == 1
