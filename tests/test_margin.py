"""Tests for margin features, scoring, conversion adjustments and the end-to-end margin job."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderloom.conversions import adjustments, clicks, log
from orderloom.conversions.queries import (
    adjustment_change_export,
    approx_trailing_clicks,
)
from orderloom.functions.text import strict_integer
from orderloom.margin import features, scoring
from orderloom.margin.economics import COST, REVENUE
from orderloom.margin.queries import approx_margin_quantiles
from orderloom.periods import DEFAULT_RUN_DATE, DateRange, trailing_days
from orderloom.plans import margin_run
from orderloom.plans.margin_run import LOG_TABLE, MarginRun, open_warehouse
from orderloom.sources.files import Folder
from orderloom.statements import load_statement
from orderloom.steps.margin import typed_inputs
from orderloom.steps.storage import extended_adjustment_log
from tests.support import (
    read_csv_records,
    append_rows,
    make_table_df,
    load,
    make_df,
    run_sql,
    sorted_rows,
    write_shop,
)

NEXT_RUN_TIME = datetime(2000, 12, 16, 6)
TODAY = "2000-12-15 06:00:00+0000"
TOMORROW = "2000-12-16 06:00:00+0000"


def line(**overrides):
    defaults = {
        "order_no": "7",
        "order_date": "2000-12-14",
        "utm_campaign": "sale",
        "return_flag": 0,
    }
    return {
        "line_id": 1,
        REVENUE: 200,
        COST: 150,
        "freight_total": 20,
        **defaults,
        **overrides,
    }


def make_coefficient_row(feature, coefficient, model="current"):
    return {"model_name": model, "feature": feature, "coefficient": coefficient}


def logged(adjustment_time, value, click_id="click-1"):
    columns = ("click_id", "conversion_name", "adjustment_time", "adjusted_value")
    return dict(zip(columns, (click_id, "sale", adjustment_time, value), strict=True))


def make_features_df(spark, *lines):
    rows = ({**row, "line_id": line_id} for line_id, row in enumerate(lines))
    lines_df = make_table_df(spark, "margin_lines", *rows)
    return features.build_features(
        lines_df, make_table_df(spark, "sku_dimensions")
    ).orderBy("line_id")


@pytest.fixture
def tiny_shop(tmp_path):
    """Write a dataset with one order that has a line in each run's window. The click ID is synthetic."""
    return write_shop(
        tmp_path / "shop",
        margin_lines=[
            line(order_date="2000-11-13"),
            line(order_date="2000-12-15", **{COST: 170}),
            line(pincode="none"),
        ],
        margin_model=[
            make_coefficient_row("gp", 1.0),
            make_coefficient_row("gp", 2.0, "candidate"),
        ],
        order_clicks=[{"order_no": "007", "gclid": "click-1"}],
        adjustment_log=[logged("2000-12-14", 9)] * 2,
    )


def test_computes_gross_profit_and_contribution_margin(spark):
    lines = [
        line(),
        line(return_flag=1),
        line(return_flag=None),
        line(freight_total=None),
    ]
    features_df = make_features_df(
        spark, *lines, line(**{REVENUE: "0.30", COST: "0.10", "freight_total": "0.20"})
    )
    assert [tuple(row) for row in features_df.select("gp", "cm").collect()] == [
        (50, 30),
        (50, -20),
        (50, -20),
        (50, None),
        (0.2, 0),
    ]
    assert features_df.first().gp_pct == 0.25


def test_null_or_short_utm_tags_default_to_unknown(spark):
    features_df = make_features_df(
        spark, *(line(utm_medium=tag) for tag in (None, "", "cpc", "cpc "))
    )
    assert [row.utm_medium for row in features_df.collect()] == ["unknown"] * 3 + [
        "cpc "
    ]


def test_every_line_in_window_is_either_accepted_or_rejected(spark):
    valid_lines = [
        line(**{COST: 200}),
        line(order_date="2000-11-13"),
        line(order_no=None, pincode=" 01"),
    ]
    invalid_by_reason = {
        "bad_order_no": line(order_no="", pincode="x"),
        "bad_pincode": line(pincode="1.0"),
        "cost_above_revenue": line(order_no="x", **{COST: 201}),
        "missing_amount": line(**{COST: None}),
        "missing_date": line(order_date=None),
        "no_revenue": line(**{REVENUE: 0, COST: 0}),
    }
    out_of_window = [
        line(order_date=day, pincode="x") for day in ("2000-11-12", "2000-12-15")
    ]
    lines_df = make_table_df(
        spark, "margin_lines", *valid_lines, *invalid_by_reason.values(), *out_of_window
    )

    rejected_df = features.rejected(lines_df, trailing_days(DEFAULT_RUN_DATE))
    assert sorted_rows(rejected_df.select("reason")) == [
        (reason,) for reason in invalid_by_reason
    ]
    assert features.accepted(lines_df).count() == len(valid_lines)


def test_non_finite_score_is_null_in_prediction_struct(spark):
    features_df = make_features_df(
        spark, line(user_aon=0), line(user_aon=10), line(user_aon=None)
    )
    model_df = make_table_df(
        spark,
        "margin_model",
        make_coefficient_row("user_aon", 1e308),
        make_coefficient_row("gp", 1 / 3),
    )
    scores = [
        row.predicted_cm
        for row in scoring.build_stored_scorer(model_df)(features_df).collect()
    ]
    assert scores == [(16.666667,), (None,), (None,)]


def test_line_scores_are_floored_and_clamped_to_minimum_before_summing(spark):
    scores = [("sale", score, 7) for score in (-5.0, 1.0, 1.9, 7.8, None)] + [
        ("sale", None, 8)
    ]
    predictions_df = make_df(
        spark, "utm_campaign string, predicted_cm double, order_no long", scores
    )
    # The click IDs are synthetic.
    orders = [("007", "abcdef"), ("X7", "letter"), ("7", "abcde"), ("8", "no-score")]
    orders += [("7", "logged-twice")] * 2
    defaults = {"order_booked_date": "2000-12-14 10:00:00.987"}
    rows = (
        {"order_no": order_no, "gclid": click_id, **defaults}
        for order_no, click_id in orders
    )

    adjustments_df = adjustments.build_adjustments(
        predictions_df, make_table_df(spark, "order_clicks", *rows), NEXT_RUN_TIME
    )
    assert sorted_rows(adjustments_df) == [
        (
            click_id,
            "sale",
            "2000-12-14 10:00:00+0000",
            TOMORROW,
            "RESTATE",
            value,
            "INR",
        )
        for click_id, value in (
            ("abcdef", 10),
            ("logged-twice", 20),
            ("no-score", None),
        )
    ]


def test_appending_to_log_preserves_history_and_earlier_runs(
    spark, tiny_shop, tmp_path
):
    extended_adjustment_log(spark, tiny_shop, str(tmp_path))
    log_df = extended_adjustment_log(spark, tiny_shop, str(tmp_path), NEXT_RUN_TIME)
    expected = [("2000-12-14", 2, 0, 18), (TODAY, 1, 0, 50), (TOMORROW, 1, 0, 30)]
    assert sorted_rows(log.aggregate_run_totals(log_df)) == expected


def test_typed_inputs_quarantines_uncastable_lines_and_strict_cast_raises(
    spark, tmp_path
):
    lines = [
        line(order_no=" +07 "),
        line(pincode="1.5"),
        line(order_no=None, **{COST: 999}),
    ]
    typed_df = typed_inputs(
        spark, write_shop(tmp_path / "shop", margin_lines=lines), str(tmp_path)
    )
    assert sorted_rows(typed_df.select("order_no", COST)) == [(None, 999), (7, 150)]
    uncastable_df = spark.read.parquet(f"{tmp_path}/uncastable_lines")
    assert sorted_rows(uncastable_df.select("pincode")) == [("1.5",)]
    with pytest.raises(SparkRuntimeException, match="'1.5' is not a 64-bit integer"):
        uncastable_df.select(strict_integer("pincode")).collect()


def test_excludes_cancelled_conversion_with_null_latest_value(spark):
    # The click IDs are synthetic.
    entries = [
        logged("1", 5, "valued"),
        logged("1", 5, "cleared"),
        logged("2", None, "cleared"),
    ]
    orders = [
        {"order_no": "7", "gclid": click_id} for click_id in ("valued", "cleared")
    ]
    cancelled_df = clicks.find_cancelled_conversions(
        log.last_sent(make_table_df(spark, "adjustment_log", *entries)),
        make_table_df(spark, "order_clicks", *orders),
        make_table_df(
            spark, "order_lines", {"order_no": "7", "line_status": "cancelled"}
        ),
    )
    assert sorted_rows(cancelled_df.select("click_id", "adjusted_value")) == [
        ("valued", 5)
    ]


def test_unknown_model_name_raises_before_upload(spark, tiny_shop, tmp_path):
    with pytest.raises(ValueError, match="no model named 'canidate'"):
        margin_run.conversion_adjustment_run(
            spark, tiny_shop, str(tmp_path), model_name="canidate"
        )
    assert not (tmp_path / "upload").exists()


def test_restart_logs_exported_values_despite_later_changes(spark, tiny_shop, tmp_path):
    warehouse = open_warehouse(spark, tiny_shop, str(tmp_path))
    MarginRun(warehouse, tiny_shop).export()
    append_rows(tiny_shop, "margin_lines", [line()])
    MarginRun(warehouse, tiny_shop, NEXT_RUN_TIME).finish()
    MarginRun(warehouse, tiny_shop).finish()

    totals = sorted_rows(log.aggregate_run_totals(warehouse.appended(LOG_TABLE)))
    assert totals[1:] == [(TODAY, 1, 0, 50), (TOMORROW, 1, 0, 80)]
    assert read_csv_records(tmp_path / "upload")[1][0][3:6] == [TODAY, "RESTATE", "50"]


@pytest.mark.parametrize("marker", ["history_imported", "computed", "_RUN", "logged"])
def test_retry_is_idempotent_after_failure_before_any_marker(
    spark, tiny_shop, tmp_path, monkeypatch, marker
):
    original_publish = Folder.publish

    def fail_at_marker(folder, name, text=""):
        if name == marker:
            raise InterruptedError
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", fail_at_marker)
        margin_run.conversion_adjustment_run(spark, tiny_shop, str(tmp_path))
    log_df = margin_run.conversion_adjustment_run(spark, tiny_shop, str(tmp_path))

    assert sorted_rows(log.aggregate_run_totals(log_df)) == [
        ("2000-12-14", 2, 0, 18),
        (TODAY, 1, 0, 50),
    ]
    assert len(read_csv_records(tmp_path / "upload")[1]) == 1


def test_change_export_includes_only_unlogged_changes(spark, tiny_shop, tmp_path):
    def export_changes(log_dir=None):
        changes_df = adjustment_change_export(
            spark, tiny_shop, str(tmp_path), log_dir=log_dir
        )
        return sorted_rows(changes_df), read_csv_records(tmp_path / "changed_upload")[1]

    assert export_changes() == (
        [("click-1", "sale", None, "changed", 9, 50)],
        [["click-1", "sale", "", TODAY, "RESTATE", "50", "INR"]],
    )
    margin_run.conversion_adjustment_run(spark, tiny_shop, str(tmp_path / "job"))
    assert export_changes(log_dir=str(tmp_path / "job")) == ([], [])
    append_rows(tiny_shop, "adjustment_log", [logged(TODAY, 50)])
    assert export_changes() == ([], [])


def test_value_history_and_audit_handle_log_gaps_and_conflicts(spark):
    entries = [("1", 5), ("1", None), ("3", 5), ("4", None), ("4", None), ("5", 5)]
    log_df = make_table_df(
        spark,
        "adjustment_log",
        *(logged(*e) for e in entries),
        logged("2", 1, "click-2"),
    )
    history_df = log.build_value_history(log_df).filter("click_id = 'click-1'")
    assert [row[3:] for row in sorted_rows(history_df)] == [
        (1, "1", "4", 5, 2),
        (2, "4", "5", None, 1),
        (3, "5", None, 5, 1),
    ]
    assert sorted_rows(log.audit_runs(log_df)) == [
        ("1", 2, 1, 1, 1, 1, 0),
        ("2", 1, 1, 0, 0, 1, 1),
        ("3", 1, 1, 0, 0, 1, 1),
        ("4", 2, 1, 1, 0, 0, 0),
        ("5", 1, 1, 0, 0, 0, 0),
    ]


def test_margin_quantiles_are_within_one_percent_rank_error(spark, large_shop):
    sql = f"""SELECT c1_category, list(cm ORDER BY cm) FROM ({load_statement("margin_features")})
        WHERE cm IS NOT NULL GROUP BY 1"""
    margins = dict(sorted_rows(run_sql(large_shop, sql)))
    approx_rows = sorted_rows(approx_margin_quantiles(spark, large_shop))

    assert [row[:2] for row in approx_rows] == [
        (name, len(values)) for name, values in margins.items()
    ]
    for category, line_count, *estimates in approx_rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert (
                bisect_left(margins[category], estimate)
                <= (quantile + 0.01) * line_count + 1
            )
            assert (
                bisect_right(margins[category], estimate)
                >= (quantile - 0.01) * line_count - 1
            )


def test_stored_daily_sketches_estimate_distinct_clicks_for_any_date_range(
    spark, shop, tmp_path
):
    sql = """SELECT DISTINCT day, count(*) OVER recent, count(DISTINCT gclid) OVER recent
        FROM (SELECT order_booked_date::DATE AS day, gclid FROM order_clicks)
        WHERE len(gclid) > 5 AND day IS NOT NULL
        WINDOW recent AS (ORDER BY day RANGE INTERVAL 31 DAYS PRECEDING)"""
    approx_rows = sorted_rows(approx_trailing_clicks(spark, shop, str(tmp_path)))
    for actual, expected in zip(
        approx_rows, sorted_rows(run_sql(shop, sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= 0.05 * expected[2]

    sketches_df = spark.read.parquet(f"{tmp_path}/daily_clicks")
    date_range = DateRange(date(2000, 11, 14), date(2000, 12, 15))
    assert (
        date_range.last,
        *clicks.estimate_clicks_for_days(sketches_df, date_range).first(),
    ) == approx_rows[-1]
    assert sketches_df.agg(F.max(F.length("clicks"))).first()[0] < 140_000
