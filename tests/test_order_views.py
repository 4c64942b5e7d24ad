"""Tests with hand-computed results for cohort curves, reallocation, medians and deduplication."""

from __future__ import annotations

import random
from datetime import date
from statistics import median_low

from orderloom.fulfilment.queries import fulfilment_cohort_curves
from orderloom.margin.economics import COST, REVENUE
from orderloom.operators.joins import deduplicate_rows
from orderloom.operators.ranking import lower_medians
from orderloom.plans.order_facts import order_fact_table
from orderloom.vendors.queries import vendor_reallocation
from tests.support import assert_results_equal, export, make_df, sorted_rows, write_shop


def test_cohort_curves_count_lines_only_up_to_current_age(spark, tmp_path):
    def make_line(order_date, gmv, **overrides):
        defaults = {"line_id": gmv, "sku_type": "MarketPlace SKU"}
        return {**defaults, "order_date": order_date, "b_gmv": gmv, **overrides}

    shop = write_shop(
        tmp_path,
        order_lines=[
            make_line(
                "2000-12-11",
                50,
                shipped_date="2000-12-13",
                cancellation_date="2000-12-13",
            ),
            make_line("2000-12-13", 15, cancellation_date="2000-12-01", sku="twice"),
            make_line("2000-12-14", 20, shipped_date="2000-12-15"),
            make_line("2000-12-15", 999),
        ],
        liquidation=[{"sku": "twice", "report_date": "2000-12-14"}] * 2,
    )
    cohort_month = date(2000, 12, 1)
    assert sorted_rows(fulfilment_cohort_curves(spark, shop)) == [
        (cohort_month, 0, 4, 100, 0.0, 0.3),
        (cohort_month, 1, 3, 80, 0.0, 0.375),
        (cohort_month, 2, 1, 50, 1.0, 0.0),
        (cohort_month, 3, 1, 50, 1.0, 0.0),
    ]


def test_reallocation_excludes_current_vendor(spark, tmp_path):
    def make_shipped_line(vendor, day, sku="a"):
        dates = {"order_date": "2000-12-01", "shipped_date": f"2000-12-{day:02}"}
        return {"sku": sku, "allocated_vendor_code": vendor, **dates}

    def make_overdue_line(vendor, sku):
        state = {"order_date": "2000-12-03", "line_status": "packed"}
        return {"sku": sku, "allocated_vendor_code": vendor, **state}

    lines = [
        make_overdue_line(1, "A"),
        make_overdue_line(9, "a"),
        make_overdue_line(1, "b"),
        make_overdue_line(1, None),
        make_overdue_line(1, "a "),
    ]
    lines += [
        make_shipped_line(1, 2),
        make_shipped_line(2, 4),
        make_shipped_line(3, 3),
        make_shipped_line(3, 5),
        make_shipped_line(4, 15),
    ]
    lines += [make_shipped_line(1, 2, "b"), make_shipped_line(2, 2, None)]
    shop = write_shop(
        tmp_path, order_lines=[{"line_id": n, **row} for n, row in enumerate(lines)]
    )
    assert sorted_rows(vendor_reallocation(spark, shop)) == [
        (0, "a", 1, 12, 2, 3, 2, 3.0),
        (1, "a", 9, 12, 3, 1, 1, 1.0),
        (2, "b", 1, 12, 0, None, None, None),
        (3, None, 1, 12, 0, None, None, None),
        (4, "a ", 1, 12, 0, None, None, None),
    ]


def test_medians_are_exact_when_group_spans_partitions(spark, no_broadcast):
    rng = random.Random(3)
    group_sizes = {"hot": 3000, None: 10, "one": 1, "two": 2, "odd": 501}
    groups = {
        key: [rng.randrange(900) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = lower_medians(
        make_df(spark, "key string, value long", rows), ["key"], "value"
    )
    assert dict(sorted_rows(medians_df)) == {
        key: median_low(values) for key, values in groups.items()
    }


def test_deduplicate_rows_keeps_distinct_rows_with_same_key(spark):
    duplicate_key_rows = [
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "a"),
        (2, None),
        (2, None),
    ]
    df = make_df(
        spark,
        "id long, text string",
        [(n, "a") for n in range(500)] + duplicate_key_rows,
    )
    assert_results_equal(deduplicate_rows(df, "id"), df.distinct())
