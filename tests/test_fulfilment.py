"""Tests for the fulfilment reports, using a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderloom.fulfilment import orders, queries, rules
from orderloom.functions.conditions import is_true
from orderloom.plans.backfill import pendency_backfill
from orderloom.plans.daily_report import build_reports, fulfilment_daily_report
from orderloom.vendors.queries import top_vendor_scorecard
from tests.support import append_rows, make_table_df, sorted_rows, write_shop

FIELDS = ("order_date", "line_status", "shipped_date", "cancellation_date", "b_gmv")
LINES = [
    (1, "2000-12-14", "Confirmed", None, None, 100),
    (1, "2000-12-12", "Packed", None, None, 200),
    (1, "2000-12-11", "packed", None, None, 300),
    (2, "2000-12-04", "awaiting procurement", None, None, 400),
    (2, "2000-12-03", "awaiting procurement", None, None, 500),
    (1, "2000-12-15", "Confirmed", None, None, 50),
    (2, "2000-12-10", "picked", None, None, 600),
    (1, "2000-12-10", "shipped", "2000-12-14", None, 700),
    (1, "2000-12-09", "cancelled", None, "2000-12-14", 250),
    (1, "2000-11-20", "delivered", "2000-11-22", None, 600),
    (1, "2000-11-21", "cancelled", None, "2000-11-22", 100),
    (1, "2000-11-22", "allocated", None, None, 100),
    (2, "2000-09-01", "returned", "2000-09-03", None, 1000),
    (2, "1999-10-05", "delivered", "1999-10-07", None, 80),
]


def line(number, vendor, *values):
    return {
        "line_id": number,
        "sku": f"SKU-{number}",
        "report_date": "2000-12-14",
        "sku_type": "MarketPlace SKU",
        "allocated_vendor_code": vendor,
        "allocated_vendor_name": f"V{vendor}",
        **dict(zip(FIELDS, values, strict=True)),
    }


def build_shop(data_dir, lines=LINES, liquidation=()):
    # The email addresses are synthetic.
    emails = {code: f"owner{code}@example.com" for code in (1, 2)}
    return write_shop(
        data_dir,
        order_lines=[line(line_id, *values) for line_id, values in enumerate(lines, 1)],
        vendor_accounts=[
            {"vendor_code": code, "ops_spoc_email": email}
            for code, email in emails.items()
        ],
        ops_owners=[
            {"ops_spoc_email": email, "spoc": f"Owner {code}"}
            for code, email in emails.items()
        ],
        liquidation=liquidation,
    )


@pytest.fixture
def tiny_shop(tmp_path):
    return build_shop(tmp_path / "shop")


@pytest.mark.parametrize(
    ("source", "sku_type", "allocation", "mode"),
    [
        ("Dealer", None, "MP", "MarketPlace SKU -Dealer"),
        ("DEALER", "marketplace sku", "jit", "JIT/OEM -Dealer"),
        ("Dealer", "service sku", "JIT", "service sku -Dealer"),
        ("Dealer", None, "NONE", None),
        ("Dealer ", "Service SKU", "MP", "Service SKU"),
        (None, "MarketPlace SKU", "JIT", "JIT/OEM"),
        (None, "MARKETPLACE SKU", "MP", "MARKETPLACE SKU"),
        (None, "Planned Inventory SKU", "MP", "MarketPlace SKU"),
        ("search", "Private Label SKU", "mp", "MarketPlace SKU"),
        ("search", "Private Label SKU", None, "Private Label SKU"),
    ],
)
def test_fulfilment_mode(spark, source, sku_type, allocation, mode):
    row = {"utm_source": source, "sku_type": sku_type, "allocation_mode": allocation}
    assert (
        make_table_df(spark, "order_lines", row)
        .select(rules.fulfilment_mode())
        .first()[0]
        == mode
    )


def test_marketplace_filter_matches_fulfilment_mode_for_all_combinations(spark):
    modes = ("marketplace sku", "marketplace sku -dealer")
    sku_types = (*modes, *rules.OWN_STOCK_TYPES, "Service SKU", "", None)
    combinations = product(
        ("Dealer", "sms", None), sku_types, ("MP", "jit", "NONE", "MP ", None)
    )
    rows = (
        {"utm_source": u, "sku_type": s, "allocation_mode": a}
        for u, s, a in combinations
    )
    has_marketplace_mode = is_true(F.lower(rules.fulfilment_mode()).isin(*modes))
    lines_df = make_table_df(spark, "order_lines", *rows)
    assert (
        sorted_rows(
            lines_df.filter(has_marketplace_mode != is_true(rules.is_marketplace()))
        )
        == []
    )


def test_pendency_summary(spark, tiny_shop):
    assert sorted_rows(queries.pendency_summary(spark, tiny_shop)) == [
        (3050, 100, 700, 250, 2200)
    ]


def test_opening_balance_is_null_on_day_without_cancellations(spark, tmp_path):
    shop = build_shop(tmp_path, LINES[:8] + LINES[9:])
    assert sorted_rows(queries.pendency_summary(spark, shop)) == [
        (None, 100, 700, None, 2200)
    ]


def test_liquidation_join_fans_out_only_on_previous_day_snapshot(spark, tmp_path):
    listings = [
        ("sku-1", "2000-12-14"),
        ("SKU-1", "2000-12-14"),
        *[("SKU-2", "2000-12-13")] * 2,
    ]
    shop = build_shop(
        tmp_path, liquidation=[{"sku": s, "report_date": d} for s, d in listings]
    )
    flagged_df = queries.marketplace_lines(spark, shop).filter(
        "liquidation_flag = 'True'"
    )
    assert sorted_rows(flagged_df.select("line_id")) == [(1,), (1,)]
    assert sorted_rows(queries.pendency_summary(spark, shop)) == [
        (3050, 200, 700, 250, 2300)
    ]


def test_pendency_ageing(spark, tiny_shop):
    assert sorted_rows(queries.pendency_ageing(spark, tiny_shop)) == [
        ("Confirmed", 100, None, None, None, None, 150),
        ("Packed", 200, 300, None, None, None, 500),
        ("Total", 300, 300, None, 400, 500, 1550),
        ("awaiting procurement", None, None, None, 400, 500, 900),
    ]


def test_owner_monthly_rates(spark, tiny_shop):
    assert sorted_rows(queries.owner_monthly_rates(spark, tiny_shop)) == [
        ("Owner 1", 44, 16, 41, None, None, None, 75, 25, 13),
        ("Owner 2", 40, None, None, 100, 0, None, None, None, None),
    ]


def test_top_vendor_scorecard(spark, tiny_shop):
    assert sorted_rows(top_vendor_scorecard(spark, tiny_shop)) == [
        (1, "V2", 1500, 600, 40, 0, 0, 0, 0, 0, 0, 2500, 1600),
        (2, "V1", 1600, 700, 44, 800, 600, 75, 0, 0, 0, 2400, 1300),
    ]


def test_scorecard_selects_top_n_by_exact_value_but_ranks_by_rounded_value(
    spark, tmp_path
):
    gmv_by_vendor = {1: "99.90", 2: "100.10", 3: "100.40"}
    lines = [
        (vendor, "2000-12-01", None, None, None, gmv)
        for vendor, gmv in gmv_by_vendor.items()
    ]
    scorecard_df = top_vendor_scorecard(spark, build_shop(tmp_path, lines), vendors=2)
    assert sorted_rows(scorecard_df.select("top_seller", "vendor_name")) == [
        (1, "V2"),
        (2, "V3"),
    ]


def test_report_column_names_depend_on_run_date(spark, tiny_shop):
    rates_df = queries.owner_monthly_rates(spark, tiny_shop, date(2001, 1, 3))
    assert rates_df.columns[1::3] == [
        "jan_shipped_rate",
        "nov_shipped_rate",
        "dec_shipped_rate",
    ]


def test_daily_history_carries_closing_balance_forward(spark, tiny_shop):
    history_df = queries.backlog_daily_history(
        spark, tiny_shop, first_date=date(2000, 12, 12)
    )
    assert sorted_rows(history_df) == [
        (date(2000, 12, 12), 2850, 200, 0, 0, 3050),
        (date(2000, 12, 13), 3050, 0, 0, 0, 3050),
        (date(2000, 12, 14), 3050, 100, 700, 250, 2200),
    ]


def test_order_states(spark):
    statuses = {
        "cancelled": ["cancelled", "CANCELLED"],
        "complete": ["cancelled", "RTO initiated"],
        "open": ["cancelled", "ready to dispatch"],
        "partial": ["dispatched", None],
    }
    dates = {"order_date": "2000-12-01", "shipped_date": "2000-12-04"}
    rows = (
        {"order_no": n, "line_status": s, **dates}
        for n in statuses
        for s in statuses[n]
    )
    states_df = orders.compute_order_completion(
        make_table_df(spark, "order_lines", *rows)
    )
    assert sorted_rows(
        states_df.select("order_no", "order_state", "days_to_complete")
    ) == [(state, state, 3 if state == "complete" else None) for state in statuses]


def test_days_to_complete_starts_at_earliest_line_even_if_cancelled(spark):
    rows = [
        {
            "line_status": "cancelled",
            "order_date": "2000-12-01",
            "shipped_date": "2000-12-09",
        },
        {
            "line_status": "shipped",
            "order_date": "2000-12-03",
            "shipped_date": "2000-12-05",
        },
    ]
    lines_df = make_table_df(
        spark, "order_lines", *({**row, "order_no": "1"} for row in rows)
    )
    assert orders.compute_order_completion(lines_df).first().days_to_complete == 4


def test_unowned_vendor_value_excludes_vendors_with_any_listed_owner(spark, tmp_path):
    # The email addresses are synthetic.
    accounts = [
        (1, "LISTED@shop.test"),
        (1, "gone@shop.test"),
        (2, "gone@shop.test"),
        (3, None),
    ]
    shop = write_shop(
        tmp_path,
        order_lines=[line(1, vendor, *LINES[0][1:]) for vendor in (1, 2, 3, None)],
        vendor_accounts=[
            {"vendor_code": code, "ops_spoc_email": email} for code, email in accounts
        ],
        ops_owners=[{"ops_spoc_email": "listed@shop.test", "spoc": "Listed"}],
    )
    assert sorted_rows(queries.unowned_vendor_value(spark, shop)) == [
        (None, None, "no_vendor", 100),
        (2, "gone@shop.test", "unlisted_owner", 100),
        (3, None, "no_owner", 100),
    ]


@pytest.mark.parametrize("lines", [LINES, []], ids=["some marketplace lines", "none"])
def test_report_date_is_derived_from_all_fulfilment_modes(
    spark, tmp_path, no_broadcast, lines
):
    shop = build_shop(tmp_path, lines)
    append_rows(
        shop, "order_lines", [{"sku_type": "Service SKU", "report_date": "2000-12-20"}]
    )
    assert build_reports(spark, shop, date(2000, 12, 15))[1] == date(2000, 12, 20)


def test_daily_report_rerun_overwrites_only_its_run_date_partition(
    spark, tiny_shop, tmp_path
):
    output_dir = str(tmp_path / "reports")
    fulfilment_daily_report(spark, tiny_shop, output_dir, date(2000, 12, 13))
    fulfilment_daily_report(spark, tiny_shop, output_dir)
    append_rows(
        tiny_shop,
        "order_lines",
        [line(15, 1, "2000-12-01", "Packed", None, None, "1000.50")],
    )
    cells_df = fulfilment_daily_report(spark, tiny_shop, output_dir)

    assert cells_df.count() == 5 + 6 * 4 + 9 * 2 + 11 * 2
    stored_df = spark.read.parquet(f"{output_dir}/display_cells")
    pending_df = stored_df.filter("row_key = 'all' AND metric = 'total_pending'")
    assert sorted_rows(
        pending_df.select("run_date", "display_value", "report_date")
    ) == [
        (date(2000, 12, 13), "₹2,100", date(2000, 12, 14)),
        (date(2000, 12, 15), "₹3,200", date(2000, 12, 14)),
    ]
    assert spark.read.parquet(f"{output_dir}/top_vendor_scorecard").count() == 4


def test_backfill_matches_summary_for_each_run_date(spark, tmp_path):
    listings = [("SKU-2", "2000-12-12")] * 3 + [("SKU-5", "2000-12-13")] * 2
    rows = [{"sku": sku, "report_date": day} for sku, day in listings]
    shop = build_shop(tmp_path, liquidation=rows)
    run_dates = [date(2000, 12, day) for day in (12, 13, 14, 15)]
    assert sorted_rows(pendency_backfill(spark, shop, first_run_date=run_dates[0])) == [
        (day, *queries.pendency_summary(spark, shop, day).first()) for day in run_dates
    ]


def test_backfill_resumes_missing_dates_and_reprocesses_single_dates(
    spark, tiny_shop, tmp_path
):
    def backfill_pending_totals(first_day, last_day, resume):
        date_bounds = (date(2000, 12, first_day), date(2000, 12, last_day))
        history_df = pendency_backfill(
            spark, tiny_shop, str(tmp_path / "history"), *date_bounds, resume
        )
        return [row[-1] for row in sorted_rows(history_df)]

    assert backfill_pending_totals(13, 14, resume=False) == [2100, 2100]
    append_rows(
        tiny_shop, "order_lines", [line(15, 1, "2000-12-01", "Packed", None, None, 1)]
    )
    assert backfill_pending_totals(12, 15, resume=True) == [1901, 2100, 2100, 2201]
    assert backfill_pending_totals(14, 14, resume=False) == [2101]
    assert backfill_pending_totals(12, 15, resume=True) == [1901, 2100, 2101, 2201]
