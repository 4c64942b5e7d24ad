"""Test vendor, product and data quality queries: exports, approximations and worked examples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from orderloom.products import clearance, concentration
from orderloom.products.queries import approx_backlog_heavy_skus
from orderloom.quality.queries import order_line_validation
from orderloom.sources.tables import read_table
from orderloom.statements import load_statement
from orderloom.vendors import identity, queries
from tests.support import (
    assert_results_equal,
    read_csv_records,
    make_table_df,
    run_sql,
    sorted_rows,
    write_shop,
)


def test_monthly_export_is_sorted_across_files(
    spark, small_shop, tmp_path, no_broadcast
):
    queries.vendor_monthly_export(spark, small_shop, str(tmp_path), date(2000, 6, 1))
    result_rows = sorted_rows(
        queries.vendor_monthly_export(spark, small_shop, str(tmp_path))
    )

    header, records = read_csv_records(tmp_path / "vendor_months")
    assert len(list((tmp_path / "vendor_months").glob("*.csv"))) > 1
    assert header == [
        "position",
        "vendor_name",
        "order_month",
        "booked_gmv",
        "shipped_gmv",
    ]
    assert [(int(record[0]), record[1]) for record in records] == [
        row[:2] for row in result_rows
    ]


def test_chase_list_excludes_superseded_open_versions(spark, tmp_path):
    versions = [
        (1, "2000-12-01", "Packed"),
        (1, "2000-12-02", "shipped"),
        (2, None, "picked"),
    ]
    defaults = {"order_date": "2000-12-03", "allocated_vendor_code": 5}
    rows = [
        {"line_id": i, "report_date": d, "line_status": s, **defaults}
        for i, d, s in versions
    ]
    chase_list_df = queries.vendor_chase_list(
        spark, write_shop(tmp_path, order_lines=rows)
    )
    assert sorted_rows(chase_list_df) == [(5, 1, 2, None, 12, None, 1)]


def test_links_vendor_codes_transitively_by_shared_names(spark):
    pairs = [
        (3, "A"),
        (2, " a "),
        (2, "B"),
        (1, "b"),
        (4, " "),
        (5, ""),
        (6, None),
        (None, "A"),
    ]
    rows = (
        {"allocated_vendor_code": code, "allocated_vendor_name": name}
        for code, name in pairs
    )
    assert sorted_rows(
        identity.build_identity_groups(make_table_df(spark, "order_lines", *rows))
    ) == [
        *((code, 1, 3, 2) for code in (1, 2, 3)),
        *((code, code, 1, 0) for code in (4, 5, 6)),
    ]


def test_approx_vendor_reach_is_within_tolerance(spark, large_shop):
    exact_counts = run_sql(
        large_shop,
        """SELECT allocated_vendor_code, count(*), count(DISTINCT order_no),
            count(DISTINCT lower(sku))
        FROM order_lines WHERE allocated_vendor_code IS NOT NULL GROUP BY 1""",
    )
    approx_df = queries.approx_vendor_reach(spark, large_shop)
    for actual, expected in zip(
        sorted_rows(approx_df), sorted_rows(exact_counts), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - e) <= 0.05 * e
            for a, e in zip(actual[2:], expected[2:], strict=True)
        )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, shop):
    sql = f"""SELECT lower(sku), count(*) FROM ({load_statement("open_lines")})
        WHERE sku IS NOT NULL GROUP BY 1"""
    counts = dict(sorted_rows(run_sql(shop, sql)))
    total_lines = sum(counts.values())
    heavy_hitters = sorted_rows(approx_backlog_heavy_skus(spark, shop))

    assert {sku for sku, n in counts.items() if n >= 0.005 * total_lines} <= {
        r[0] for r in heavy_hitters
    }
    for sku, estimate, open_lines in heavy_hitters:
        assert counts[sku] >= 0.004 * total_lines
        assert abs(estimate - counts[sku]) <= 0.001 * total_lines
        assert open_lines == total_lines


def test_finds_heavy_hitters_when_sku_cardinality_exceeds_sketch_size(spark):
    bucket = F.col("id") % 10_000
    sku = F.when(bucket < 50, "HEAVY").when(bucket < 89, "light").otherwise(F.hex("id"))
    lines_df = spark.range(400_000).select(
        sku.alias("sku"), F.lit("Packed").alias("line_status")
    )
    ((heavy_sku, estimate, open_lines),) = sorted_rows(
        concentration.find_heavy_hitter_skus(lines_df)
    )
    assert (heavy_sku, open_lines) == ("heavy", 400_000)
    assert abs(estimate - 2000) <= 400


def test_abc_classification_at_exact_thresholds(spark):
    gmv_by_sku = {"a": 50, "A": 30, "b": 15, "c": 5, "refunded": -9, None: 7}
    lines_df = make_table_df(
        spark, "order_lines", *({"sku": s, "b_gmv": v} for s, v in gmv_by_sku.items())
    )
    assert sorted_rows(concentration.classify_abc(lines_df)) == [
        ("a", 1, 80, 0.8, "A"),
        ("b", 2, 15, 0.95, "B"),
        ("c", 3, 5, 1.0, "C"),
    ]


def test_listing_period_ends_only_when_sku_is_missing_from_snapshot(spark):
    listings = [("A", 1), ("a", 1), ("a", 3), (None, 4), ("a", 5)]
    rows = ({"sku": sku, "report_date": date(2000, 12, day)} for sku, day in listings)
    assert sorted_rows(
        clearance.listing_periods(
            make_table_df(spark, "liquidation", *rows, {"sku": "b"})
        )
    ) == [
        ("a", date(2000, 12, 1), date(2000, 12, 3), 2, False),
        ("a", date(2000, 12, 5), date(2000, 12, 5), 1, True),
    ]


def test_union_of_clean_and_quarantined_lines_equals_input(spark, small_shop, tmp_path):
    summary_df = order_line_validation(spark, small_shop, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/order_lines/verdict=clean")
    quarantine_df = spark.read.parquet(f"{tmp_path}/order_lines/verdict=quarantine")

    combined_df = clean_df.union(quarantine_df).drop("broken_rules")
    assert_results_equal(combined_df, read_table(spark, small_shop, "order_lines"))
    assert quarantine_df.filter(F.size("broken_rules") == 0).isEmpty()
    assert clean_df.count() == summary_df.filter("rule = 'clean'").first().row_count
