"""Tests for trained models (against holdout data and reference results) and saved-model scoring."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from orderloom.chat import flatten
from orderloom.conversions.adjustments import CONVERSION_KEY
from orderloom.margin.economics import COST, REVENUE
from orderloom.margin.features import FEATURE_COLUMNS
from orderloom.margin.queries import read_features
from orderloom.models import (
    delay_effects,
    forecast,
    margin_regression,
    queries,
    saved,
    segments,
)
from orderloom.periods import DateRange, trailing_days
from orderloom.plans.margin_run import conversion_adjustment_run
from orderloom.sources.schemas import SCHEMAS
from orderloom.statements import load_statement
from tests import onnx_models
from tests.support import (
    read_csv_records,
    export,
    make_table_df,
    load,
    make_df,
    run_sql,
    sorted_rows,
    write_shop,
)

WINDOW_START = date(2000, 11, 13)


def run_reference_sql(shop, name):
    return run_sql(shop, load_statement(name)).to_pandas()


def roc_auc(labels, scores):
    ranks, num_positives = scores.rank(), labels.sum()
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def make_modified_shop(output_dir, source_shop, table, overrides, since=WINDOW_START):
    """Copy a shop dataset, applying `overrides` to `table` rows ordered on or after `since`."""
    tables = {name: load(source_shop, name).to_pylist() for name in SCHEMAS}
    for row in tables[table]:
        if row["order_date"] and row["order_date"] >= since:
            row.update(overrides)
    return write_shop(output_dir, **tables)


def test_margin_model_beats_mean_baseline_on_holdout(spark, shop):
    features = run_reference_sql(shop, "feature_rows")
    scored = queries.margin_model_training(spark, shop).toPandas()
    assert len(scored) == features.is_recent.sum()
    assert np.isfinite(scored.predicted_cm).all()

    labeled = scored.dropna(subset="cm")
    error = labeled.predicted_cm - labeled.cm
    baseline_error = features.cm[features.order_date < WINDOW_START].mean() - labeled.cm
    assert error.abs().mean() < 0.2 * baseline_error.abs().mean()
    assert abs(error.mean()) < 0.05 * labeled.cm.abs().mean()


def test_predictions_are_finite_for_invalid_and_unseen_inputs(
    spark, small_shop, tmp_path
):
    tables = {name: load(small_shop, name).to_pylist() for name in SCHEMAS}
    invalid_values = [float("nan"), float("inf"), float("-inf"), -3.0, None]
    for i, row in enumerate(tables["sku_dimensions"]):
        row[("weight", "length")[i % 2]] = invalid_values[i % len(invalid_values)]
    for row in tables["margin_lines"][-50:]:
        row.update(
            category="never seen",
            line_status=None,
            order_quantity=None,
            payment_mode=None,
        )
    scored = queries.margin_model_training(
        spark, write_shop(tmp_path, **tables)
    ).toPandas()
    assert len(scored) > 0
    assert np.isfinite(scored.predicted_cm).all()


def test_margin_model_extrapolates_to_heavy_parcels_and_is_robust_to_data_entry_errors(
    spark, tmp_path
):
    dimensions = {"length": 10.0, "breadth": 10.0, "height": 10.0}
    skus = [
        {"sku": f"{kg} kg", "weight": float(kg)} for kg in (*range(1, 40), 150, 10**7)
    ]
    skus.append({"sku": "in grams", "weight": 2000.0, **dimensions})
    defaults = {"order_date": "2000-11-01", REVENUE: 900, COST: 400, "return_flag": 0}
    lines = [
        {**defaults, "sku": f"{kg} kg", "freight_total": 3 * kg} for kg in range(1, 40)
    ] * 20
    lines.append({**defaults, "sku": "10000000 kg", "freight_total": 3})
    lines += [
        {**defaults, "sku": "150 kg", "order_quantity": 20},
        {**defaults, "sku": "in grams"},
    ]
    shop = write_shop(tmp_path, margin_lines=lines, sku_dimensions=skus)
    features_df = read_features(spark, shop, F.lit(True))

    def train_and_predict(**options):
        scored_df = margin_regression.train(features_df, **options).transform(
            features_df.where("cm IS NULL")
        )
        return [
            score for _, score in sorted_rows(scored_df.select("sku", "prediction"))
        ]

    assert train_and_predict() == pytest.approx([500 - 3 * 3000, 500 - 3 * 2], rel=0.1)
    assert train_and_predict(max_density=float("inf"))[1] == pytest.approx(
        500 - 3 * 2000, rel=0.1
    )


@pytest.mark.parametrize(
    ("query", "table", "outcome"),
    [
        (
            queries.margin_model_training,
            "margin_lines",
            {"return_flag": 1, "freight_total": 999},
        ),
        (
            queries.return_risk_model,
            "margin_lines",
            {"return_flag": 1, "line_status": "returned"},
        ),
        (queries.cancellation_risk_model, "order_lines", {"line_status": "cancelled"}),
    ],
    ids=["margin", "return", "cancellation"],
)
def test_no_label_leakage_from_scoring_window(
    spark, small_shop, tmp_path, query, table, outcome
):
    shops = (small_shop, make_modified_shop(tmp_path, small_shop, table, outcome))
    before, after = (
        sorted(row[-1] for row in sorted_rows(query(spark, shop))) for shop in shops
    )
    assert after == pytest.approx(before)


def test_backtest_trains_on_history_and_evaluates_each_week(spark, shop):
    labeled = run_reference_sql(shop, "feature_rows").dropna(subset="cm")
    folds = sorted_rows(queries.margin_model_backtest(spark, shop))
    assert [str(fold[0])[5:] for fold in folds] == ["11-17", "11-24", "12-01", "12-08"]
    for week_start, train_rows, test_rows, baseline_mae, model_mae in folds:
        day_offset = (
            pd.to_datetime(labeled.order_date) - pd.Timestamp(week_start)
        ).dt.days
        y_train = labeled.cm[day_offset < 0]
        y_test = labeled.cm[day_offset.between(0, 6)]
        assert (train_rows, test_rows) == (len(y_train), len(y_test))
        assert baseline_mae == pytest.approx((y_test - y_train.mean()).abs().mean())
        assert model_mae < 0.2 * baseline_mae


def test_feature_effects_sum_to_predictions(spark, small_shop):
    explanations = queries.margin_model_explanations(spark, small_shop).toPandas()
    scored = queries.margin_model_training(spark, small_shop).toPandas()
    effects = explanations.filter(like="_effect")

    reconstructed = explanations.average_cm + effects.sum(axis=1)
    assert sorted(reconstructed) == pytest.approx(sorted(scored.predicted_cm))
    assert effects.mean().tolist() == pytest.approx([0] * effects.shape[1], abs=1e-6)
    assert (effects.abs().idxmax(axis=1) == explanations.main_factor + "_effect").all()


def test_trained_model_adjusts_same_conversions_and_can_be_reloaded(
    spark, shop, tmp_path
):
    adjustments_df = queries.learned_conversion_adjustments(spark, shop, str(tmp_path))
    reference = run_sql(shop, load_statement("conversion_adjustments"))
    assert sorted_rows(adjustments_df.select(*CONVERSION_KEY)) == sorted_rows(
        reference.select(CONVERSION_KEY)
    )
    assert len(read_csv_records(tmp_path / "learned_upload")[1]) == reference.num_rows

    sql = f"""SELECT click_id, conversion_name, conversion_time, count(*),
            if(count(exact_cm) = count(*), sum(greatest(floor(exact_cm), 1)), NULL)
        FROM ({load_statement("scored_pairs")}) GROUP BY ALL"""
    assert sorted_rows(adjustments_df.drop("adjusted_value")) == sorted_rows(
        run_sql(shop, sql)
    )
    values = adjustments_df.toPandas()
    assert (values.adjusted_value >= values.pairs).all()
    assert (
        values.adjusted_value - values.earned_value
    ).abs().sum() < values.earned_value.sum() / 5

    model_path = f"{tmp_path}/margin_regression"
    log = conversion_adjustment_run(spark, shop, model_path=model_path).toPandas()
    current_run = log[log.adjustment_time > "2000-12-15"]
    assert current_run.adjusted_value.sum() == values.adjusted_value.sum()


def test_calibration_matches_isotonic_regression(spark, shop, no_broadcast):
    sql = f"""SELECT floor(score)::BIGINT, count(*), sum(exact_cm)
        FROM ({load_statement("recent_scores")}) WHERE score + cm IS NOT NULL GROUP BY 1"""
    score_bins = sorted_rows(run_sql(shop, sql))
    pools = []
    for _, line_count, total in score_bins:
        pools.append(np.array([float(total), line_count, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    expected = [
        total / line_count
        for total, line_count, num_bins in pools
        for _ in range(int(num_bins))
    ]

    calibrated = sorted_rows(queries.margin_score_calibration(spark, shop))
    assert [row[:3] for row in calibrated] == score_bins
    assert [row[3] for row in calibrated] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "outcomes"),
    [
        (
            queries.return_risk_model,
            "SELECT line_id, return_flag <> 0 FROM margin_lines",
        ),
        (
            queries.cancellation_risk_model,
            f"SELECT line_id, is_cancelled FROM ({load_statement('current_lines')})",
        ),
    ],
    ids=["return", "cancellation"],
)
def test_risk_models_exceed_auc_threshold_on_holdout(spark, shop, query, outcomes):
    result_df = query(spark, shop).toDF("line_id", "outcome", "risk")
    holdout_sql = f"{outcomes} WHERE order_date BETWEEN '2000-11-13' AND '2000-12-14'"
    assert sorted_rows(result_df.drop("risk")) == sorted_rows(
        run_sql(shop, holdout_sql)
    )
    scored = result_df.toPandas()
    assert scored.risk.between(0, 1).all()
    labeled = scored.dropna(subset="outcome")
    assert roc_auc(labeled.outcome.astype(bool), labeled.risk) > 0.65


def test_vendor_segments_form_compact_clusters(spark, shop):
    vendors = queries.vendor_segments(spark, shop).toPandas().sort_values("vendor_code")
    sql = f"""SELECT allocated_vendor_code,
            avg(shipped_date - order_date) FILTER (shipped_date >= order_date) AS days,
            avg(is_cancelled::INT), avg(is_open::INT)
        FROM ({load_statement("classified_lines")}) WHERE allocated_vendor_code IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 20 AND days IS NOT NULL"""
    assert vendors.iloc[:, :4].to_numpy() == pytest.approx(
        np.array(sorted_rows(run_sql(shop, sql)))
    )

    features = vendors[list(segments.MEASURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(vendors.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_ship_days.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == vendors.segment).mean() >= 0.95
    assert (
        squared_distances.min(axis=1).sum() <= 0.5 * (standardized**2).to_numpy().sum()
    )


def test_vendor_effects_match_closed_form_ridge_regression(spark):
    rng = random.Random(6)
    vendors = [rng.choice([0, 0, rng.randrange(30)]) for _ in range(6000)]
    lines = [(v, s, v % 5 + s // 2) for v in vendors for s in [v + rng.randrange(3)]]
    rows = [
        {
            "allocated_vendor_code": vendor,
            "sku": rng.choice("sS") + str(sku),
            "order_date": date(2000, 1, 1),
            "shipped_date": date(2000, 1, 1 + days),
        }
        for vendor, sku, days in lines
    ]
    invalid_rows = [
        {**rows[0], "sku": None},
        {**rows[0], "shipped_date": "1999-01-01"},
        {},
    ]
    fitted_df = delay_effects.adjusted_ship_days(
        make_table_df(spark, "order_lines", *rows, *invalid_rows)
    )

    vendor, sku, days = np.array(lines).T
    design = np.hstack([np.eye(30)[vendor], np.eye(32)[sku]])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(62), design.T @ (days - days.mean())
    )
    vendor_codes, counts, adjusted_days = zip(*sorted_rows(fitted_df), strict=True)
    assert (vendor_codes, counts) == (tuple(range(30)), tuple(np.bincount(vendor)))
    assert adjusted_days == pytest.approx(
        days.mean() + effects[:30], rel=delay_effects.TOLERANCE
    )


def test_forecast_error_is_close_to_poisson_noise(spark, large_shop):
    forecasts = queries.vendor_intake_forecast(spark, large_shop).toPandas()
    sql = """SELECT allocated_vendor_code, count(*) FILTER (order_date >= '2000-12-01')
        FROM order_lines WHERE order_date BETWEEN '2000-11-03' AND '2000-12-14'
        GROUP BY 1 HAVING min(order_date) < '2000-12-01' AND allocated_vendor_code IS NOT NULL"""
    by_vendor = forecasts.groupby("vendor_code")
    assert by_vendor.actual_lines.sum().to_dict() == dict(
        sorted_rows(run_sql(large_shop, sql))
    )
    assert (by_vendor.forecast_date.nunique() == 14).all()

    assert (forecasts.forecast_lines >= 0).all()
    max_squared_error = (
        2 * forecasts.actual_lines.sum() + 0.04 * (forecasts.actual_lines**2).sum()
    )
    assert (
        (forecasts.forecast_lines - forecasts.actual_lines) ** 2
    ).sum() <= max_squared_error


def test_forecast_has_no_lookahead_bias(spark, small_shop, tmp_path):
    overrides = {"allocated_vendor_code": 1}
    modified_shop = make_modified_shop(
        tmp_path, small_shop, "order_lines", overrides, date(2000, 12, 1)
    )
    results = (
        queries.vendor_intake_forecast(spark, shop)
        for shop in (small_shop, modified_shop)
    )
    before, after = ([row[-1] for row in sorted_rows(result)] for result in results)
    assert after == pytest.approx(before)


def test_forecast_is_robust_to_single_day_spike():
    history = trailing_days(date(2000, 12, 4), 7 * 8)
    daily_totals = {day: 20 if day.weekday() == 6 else 100 for day in history}
    daily_totals[date(2000, 11, 28)] = 50_000
    volume = np.array([*daily_totals.values()])
    assert forecast.forecast_shop_volume(volume, 7) == pytest.approx([100] * 6 + [20])


@pytest.mark.parametrize(
    "vendors",
    [
        [lambda day: round(300 * 1.2 ** (day / 7))],
        [lambda day: round(300 * 0.85 ** (day / 7))],
        [lambda day: 100 * (day >= -21), lambda day: 100],
        [lambda day: 100 * (day >= -4), lambda day: 10],
        [lambda day: 100 * (day >= -10)],
    ],
    ids=["fast growth", "decline", "new vendor", "very new vendor", "new shop"],
)
def test_forecast_handles_trends_and_new_vendors(spark, vendors):
    horizon = DateRange(date(2000, 12, 1), date(2000, 12, 14))
    counts = [
        (n, day, volume_fn(day))
        for n, volume_fn in enumerate(vendors)
        for day in range(-150, 14)
    ]
    order_lines_df = make_df(
        spark, "allocated_vendor_code long, day int, lines int", counts
    ).select(
        "allocated_vendor_code",
        F.explode(F.array_repeat(F.lit(horizon.first) + F.col("day"), "lines")).alias(
            "order_date"
        ),
    )
    forecasts = forecast.forecast_intake(order_lines_df, horizon).toPandas()
    assert len(forecasts) == 14 * len(vendors)
    assert list(forecasts.forecast_lines) == pytest.approx(
        list(forecasts.actual_lines), rel=0.03
    )


def test_onnx_scoring_quarantines_failed_rows(spark, tmp_path):
    cities = ["2", "text", "4", "0", "5", None, "8"]
    defaults = {"order_date": "2000-12-01", REVENUE: 100, COST: 60}
    shop = write_shop(
        tmp_path / "shop", margin_lines=[{"city": c, **defaults} for c in cities]
    )
    model_path = tmp_path / "margin.onnx"
    model_path.write_bytes(onnx_models.profit_per_city_number_model())

    scored_df = queries.saved_model_scoring(spark, shop, str(model_path), str(tmp_path))
    assert scored_df.columns == [*FEATURE_COLUMNS, "predicted_cm"]
    assert sorted_rows(scored_df.select("city", "predicted_cm")) == [
        (c, 40 / int(c)) for c in "2458"
    ]
    failed_df = spark.read.parquet(f"{tmp_path}/scores/outcome=failed")
    assert sorted_rows(failed_df.select("city", F.isnotnull(saved.SCORING_ERROR))) == [
        (None, True),
        ("0", True),
        ("text", True),
    ]


def test_onnx_scorer_supports_matrix_input(spark, tmp_path):
    model_path = tmp_path / "mean.onnx"
    model_path.write_bytes(onnx_models.row_mean_model(2))
    df = make_df(spark, "a long, b double", [(1, 2.0), (None, 2.0)])
    scored_df = saved.load_onnx_scorer(spark, str(model_path), columns=["a", "b"])(df)
    assert sorted_rows(scored_df.select("a", "predicted_cm")) == [
        (None, None),
        (1, 1.5),
    ]


@pytest.fixture
def outside_shop(tmp_path):
    """Write a shop with a valid line, a null feature, an unseen city and a synthetic click."""
    defaults = {"order_no": "7", "order_date": "2000-12-01", REVENUE: 100, COST: 60}
    variants = [
        {"user_aon": 2, "city": "old"},
        {"city": "old"},
        {"user_aon": 4, "city": "new"},
    ]
    clicks = [{"order_no": "7", "gclid": "click-1"}]
    lines = [defaults | overrides for overrides in variants]
    return write_shop(tmp_path / "shop", margin_lines=lines, order_clicks=clicks)


def test_scoring_and_adjustment_jobs_support_matrix_input(
    spark, outside_shop, tmp_path
):
    model_path = tmp_path / "mean.onnx"
    inputs = ["gp", "user_aon"]
    model_path.write_bytes(onnx_models.row_mean_model(2))
    scored_df = queries.saved_model_scoring(
        spark, outside_shop, str(model_path), model_inputs=inputs
    )
    assert sorted_rows(scored_df.select("predicted_cm")) == [(21,), (22,)]
    log_df = conversion_adjustment_run(
        spark, outside_shop, model_path=str(model_path), model_inputs=inputs
    )
    assert sorted_rows(log_df.select("adjusted_value")) == [(43,)]


@pytest.mark.parametrize("on_invalid", ["skip", "error"])
def test_pipeline_scoring_preserves_all_rows_regardless_of_handle_invalid(
    spark, outside_shop, tmp_path, on_invalid
):
    examples = [
        ("old", 1, 10.5),
        ("other", 2, 20.5),
        ("old", 3, 30.5),
        ("other", 5, 50.5),
    ]
    stages = [
        StringIndexer(inputCol="city", outputCol="place", handleInvalid=on_invalid),
        VectorAssembler(
            inputCols=["place", "user_aon"], outputCol="x", handleInvalid=on_invalid
        ),
        LinearRegression(featuresCol="x", predictionCol="margin"),
    ]
    train_df = make_df(spark, "city string, user_aon long, label double", examples)
    model = Pipeline(stages=stages).fit(train_df)
    options = {"model_path": f"{tmp_path}/model", "model_output": "margin"}
    model.save(options["model_path"])

    queries.saved_model_scoring(
        spark, outside_shop, output_dir=str(tmp_path), **options
    )
    output_df = spark.read.parquet(f"{tmp_path}/scores").select("user_aon", "outcome")
    assert sorted_rows(output_df) == [(None, "failed"), (2, "scored"), (4, "failed")]
    log_df = conversion_adjustment_run(spark, outside_shop, **options)
    assert sorted_rows(log_df.select("adjusted_value")) == [(20,)]


@pytest.mark.parametrize(
    ("graph", "inputs", "complaint"),
    [
        (onnx_models.row_mean_model(2), None, "takes 2 columns"),
        (onnx_models.row_mean_model(3), ["gp", "weight"], "takes 3 columns"),
        (
            onnx_models.row_mean_model(2),
            ["gp", "city"],
            "numeric feature column 'city'",
        ),
        (onnx_models.identity_model(2), ["gp", "weight"], "6 scores for 3 rows"),
        (onnx_models.profit_per_city_number_model(), None, "scored no row"),
    ],
    ids=["no columns", "too few", "wrong type", "wide output", "fails on all"],
)
def test_incompatible_model_fails_job(
    spark, outside_shop, tmp_path, graph, inputs, complaint
):
    model_path = tmp_path / "margin.onnx"
    model_path.write_bytes(graph)
    with pytest.raises((ValueError, PythonException), match=complaint):
        conversion_adjustment_run(
            spark, outside_shop, model_path=str(model_path), model_inputs=inputs
        )


def test_backtest_without_training_data_returns_null_metrics(spark, tmp_path):
    line = {"order_date": "2000-12-09", REVENUE: 100, COST: 60, "freight_total": 5}
    backtest_df = queries.margin_model_backtest(
        spark, write_shop(tmp_path, margin_lines=[line]), weeks=1
    )
    assert sorted_rows(backtest_df) == [(date(2000, 12, 8), 0, 1, None, None)]
