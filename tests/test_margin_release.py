"""Tests for the margin release steps: shadow run, upload validation and publication."""

from __future__ import annotations

import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from orderloom.conversions.adjustments import UPLOAD_HEADERS
from orderloom.conversions.queries import conversion_upload_gate
from orderloom.margin.economics import COST, REVENUE
from orderloom.margin.scoring import PREDICTION
from orderloom.plans.publication import (
    publish,
    publish_margin_run,
    published_margin_totals,
)
from orderloom.plans.shadow_run import model_shadow_run
from orderloom.sources.files import Folder
from tests import onnx_models
from tests.support import read_csv_records, append_rows, sorted_rows, write_shop

NEXT_RUN_TIME = datetime(2000, 12, 16, 6)
TEN_PER_UNIT_COEFFICIENTS = [
    {"model_name": "current", "feature": "order_quantity", "coefficient": 10.0}
]

READER_SCRIPT = """
import json, sys
from orderloom.plans.publication import published_margin_totals
from orderloom.session import build_session

spark = build_session("reader", "local[2]", {"spark.sql.warehouse.dir": sys.argv[2]})
totals = published_margin_totals(spark, sys.argv[1]).collect()
print(json.dumps({row.object_name: row.total for row in totals}))
"""


def line(line_id, order_no, quantity=1, **overrides):
    defaults = {
        "order_date": "2000-12-14",
        "utm_campaign": "sale",
        REVENUE: 200,
        COST: 150,
    }
    line_fields = {
        "line_id": line_id,
        "order_no": str(order_no),
        "order_quantity": quantity,
    }
    return {**defaults, **line_fields, **overrides}


def click(order_no, suffix, booked_at="2000-12-14 10:00:00"):
    """Build an `order_clicks` row with a synthetic click ID."""
    return {
        "order_no": str(order_no),
        "gclid": f"click-{suffix}",
        "order_booked_date": booked_at,
    }


def test_upload_gate_reports_first_failed_check_and_exports_only_valid_conversions(
    spark, tmp_path
):
    lines = [line(1, 1), line(2, 2, None), line(3, 3), line(4, 4, None), line(5, 5)]
    lines += [line(6, 5, None), line(7, 6), line(8, 7), line(8, 8), line(9, 9)]
    clicks = [click(order_no, "a", "2000-12-15 06:00:00.9") for order_no in (1, 9)]
    clicks += [click(2, "b", None), click(3, "c", "2000-12-15 06:00:01"), click(4, "d")]
    clicks += [
        click(5, "e"),
        click(6, "f"),
        click(6, "f"),
        click(7, "g"),
        click(8, "g"),
    ]
    tables = {"margin_lines": lines, "order_clicks": clicks}
    shop = write_shop(
        tmp_path / "shop", margin_model=TEN_PER_UNIT_COEFFICIENTS, **tables
    )
    output_dir = tmp_path / "output"

    checked_df = conversion_upload_gate(spark, shop, str(output_dir))
    assert sorted_rows(checked_df.drop("conversion_name", "conversion_time")) == [
        ("click-a", 20, 2, 2, "ok"),
        ("click-b", None, 1, 1, "no_time"),
        ("click-c", 10, 1, 1, "future_time"),
        ("click-d", None, 1, 1, "no_value"),
        ("click-e", 10, 2, 2, "partly_scored"),
        ("click-f", 20, 2, 1, "inflated"),
        ("click-g", 20, 2, 1, "inflated"),
    ]
    timestamp = "2000-12-15 06:00:00+0000"
    valid_rows = [["click-a", "sale", timestamp, timestamp, "RESTATE", "20", "INR"]]
    assert read_csv_records(output_dir / "checked_upload") == (
        list(UPLOAD_HEADERS.values()),
        valid_rows,
    )
    assert (
        sorted_rows(spark.read.parquet(f"{output_dir}/held_conversions"))
        == sorted_rows(checked_df)[1:]
    )

    conversion_upload_gate(
        spark, write_shop(tmp_path / "no-model", **tables), str(output_dir)
    )
    assert read_csv_records(output_dir / "checked_upload")[1] == []
    held_df = spark.read.parquet(f"{output_dir}/held_conversions")
    assert sorted_rows(held_df.select("status")) == [("no_model",)] * 7


@pytest.fixture
def shadow_run(spark, tmp_path):
    """Return a function that shadow-runs a model on lines of orders 1 and 2 (one click each)."""
    pytest.importorskip("onnxruntime")

    def run(model_bytes, inputs, *lines):
        tables = {
            "margin_model": TEN_PER_UNIT_COEFFICIENTS,
            "order_clicks": [click(1, "a"), click(2, "b")],
        }
        shop = write_shop(tmp_path / "shop", margin_lines=lines, **tables)
        model_path = tmp_path / "model.onnx"
        model_path.write_bytes(model_bytes)
        changes_df = model_shadow_run(
            spark, shop, str(model_path), inputs, output_dir=f"{tmp_path}/output"
        )
        return sorted_rows(changes_df.drop("conversion_name", "conversion_time"))

    return run


def test_shadow_run_compares_values_and_writes_only_shadow_scores(
    spark, tmp_path, shadow_run
):
    lines = [line(1, 1, 8, city="St. `A`=1"), line(2, 1, 8, city="st. `a`=1")]
    lines += [line(3, 1, 8), line(4, 1, None), line(5, 2, None)]
    inputs = ["order_quantity", "city=St. `A`=1", "city=ST. `A`=1"]
    assert shadow_run(onnx_models.row_mean_model(3), inputs, *lines) == [
        ("click-a", 4, 1, 240, 3 + 2 + 2, -233),
        ("click-b", 1, 1, None, None, None),
    ]
    assert [path.name for path in (tmp_path / "output").iterdir()] == ["shadow_scores"]
    scores_df = spark.read.parquet(f"{tmp_path}/output/shadow_scores")
    assert sorted_rows(scores_df.groupBy("outcome", "gp").count()) == [
        ("failed", 50, 2),
        ("scored", 50, 3),
    ]


def test_shadow_run_completes_when_every_row_has_null_input(shadow_run):
    changes = shadow_run(
        onnx_models.row_mean_model(1), ["order_quantity"], line(1, 1, None)
    )
    assert changes == [("click-a", 1, 1, None, None, None)]


@pytest.mark.parametrize(
    ("model", "inputs", "message"),
    [
        (onnx_models.row_mean_model(3), ["gp", "weight"], "takes 3 columns"),
        (onnx_models.row_mean_model(1), ["city"], "numeric feature column 'city'"),
        (onnx_models.row_mean_model(1), ["gp=50"], "text feature column 'gp'"),
        (
            onnx_models.identity_model(1, onnx_models.INT64),
            ["gp"],
            "whole-number feature column",
        ),
        (onnx_models.profit_per_city_number_model(), ["gp"], "not one matrix"),
        (onnx_models.profit_per_city_number_model(), None, "accepted no row"),
    ],
    ids=["width", "text", "indicator", "fraction", "two inputs", "always raises"],
)
def test_shadow_run_raises_for_incompatible_model(shadow_run, model, inputs, message):
    with pytest.raises(ValueError, match=message):
        shadow_run(model, inputs, line(1, 1, city="Pune"))


@pytest.fixture
def published(spark, tmp_path):
    """Publish the first run of a dataset with one line per run window; return the input and output paths."""
    lines = [line(1, 1, order_date="2000-11-13")]
    lines += [line(2, 1, 2, order_date="2000-12-15", **{COST: 170})]
    tables = {"margin_lines": lines, "order_clicks": [click(1, "a")]}
    shop = write_shop(
        tmp_path / "shop", margin_model=TEN_PER_UNIT_COEFFICIENTS, **tables
    )
    publish_margin_run(spark, shop, f"{tmp_path}/published")
    return shop, f"{tmp_path}/published"


def totals(spark, location):
    rows = published_margin_totals(spark.newSession(), location).collect()
    return {row.object_name: row.total for row in rows}


def test_failure_between_swap_renames_preserves_old_table(
    spark, published, monkeypatch
):
    def fail_on_new_table_move(folder, name, new_name, original_move=Folder.move):
        if name.endswith("/new"):
            raise OSError("stopped")
        original_move(folder, name, new_name)

    shop, location = published
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_on_new_table_move)
        publish_margin_run(spark, shop, location, NEXT_RUN_TIME)
    assert totals(spark, location) == {
        "features": 50,
        "predictions": 10,
        "adjustments": 10,
    }

    publish_margin_run(spark, shop, location, NEXT_RUN_TIME)
    assert totals(spark, location) == {
        "features": 30,
        "predictions": 20,
        "adjustments": 20,
    }


def test_published_view_reflects_current_orders_in_separate_process(
    published, tmp_path
):
    shop, location = published
    append_rows(shop, "order_clicks", [click(1, "late")])
    command = [
        sys.executable,
        "-c",
        READER_SCRIPT,
        location,
        str(tmp_path / "own-catalog"),
    ]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=300
    )
    actual_totals = json.loads(stdout.splitlines()[-1])
    assert actual_totals == {"features": 50, "predictions": 10, "adjustments": 20}
