"""A linear contribution margin model for shops that do not supply their own.

Margin is gross profit (lost if the line is returned) minus freight, which depends on the parcel's
billable weight. With features of that form, a linear model is sufficient. It is fitted with the
normal equation solver, which needs one pass over the data instead of one per optimizer iteration.

The model reads known returns from the line's status. It does not predict them; see `risk`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.periods import DateRange
from orderloom.sources.scratch import materialize

# Density of lead in kg per litre. A weight that implies a higher density for the item's dimensions
# is assumed to have been entered in grams. Pass infinity as `max_density` to disable the correction.
MAX_DENSITY = 11.3

# Derived model features. None of them uses freight, the return flag or the actual margin.
FACTORS = (
    "gross_profit",
    "known_return",
    "cash_on_delivery",
    "parcel_weight",
    "unweighed_units",
)

# Parcels above this many kilograms or units are down-weighted in training, so that a single
# data-entry error cannot skew the fit. Scoring is unaffected.
_TYPICAL_PARCEL_SIZE = 100
_RIDGE_PENALTY = 0.01


def train(features: DataFrame, max_density: float = MAX_DENSITY) -> PipelineModel:
    """Fit the model on rows with a non-null `cm`. The returned pipeline takes raw feature rows."""
    transformer = _build_factor_transformer(max_density)
    return PipelineModel(
        [
            transformer,
            _build_assembler(),
            _fit_regression(_prepare_training_data(features, transformer)),
        ]
    )


def backtest(
    features: DataFrame, weeks: Sequence[DateRange], max_density: float = MAX_DENSITY
) -> DataFrame:
    """Return the mean absolute error for each of `weeks`, using a model trained on all prior data.

    `baseline_mae` is the error of always predicting the mean of the same training rows.
    """
    labeled_df = _prepare_training_data(
        features, _build_factor_transformer(max_density)
    )
    cm = F.col("cm")
    train_filters = [F.col("order_date") < week.first for week in weeks]
    train_means = labeled_df.agg(
        *(F.avg(F.when(is_train, cm)) for is_train in train_filters)
    ).first()

    # Evaluate all weeks in a single pass.
    weekly_metrics = []
    for week, is_train, train_mean in zip(
        weeks, train_filters, train_means, strict=True
    ):
        regression = _fit_regression(labeled_df.filter(is_train))
        prediction = sum(
            _regression_terms(regression).values(), F.lit(regression.intercept)
        )
        is_test = week.covers("order_date") & F.lit(train_mean is not None)
        metrics = F.struct(
            F.lit(week.first).alias("week_start"),
            F.count_if(is_train).alias("train_rows"),
            F.count_if(week.covers("order_date")).alias("test_rows"),
            F.avg(F.when(is_test, F.abs(cm - train_mean))).alias("baseline_mae"),
            F.avg(F.when(is_test, F.abs(cm - prediction))).alias("model_mae"),
        )
        weekly_metrics.append(metrics)
    return labeled_df.agg(F.array(*weekly_metrics).alias("weeks")).select(
        F.inline("weeks")
    )


def explain(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Decompose each line's score into the `average_cm` of all input lines and per-factor effects.

    The model is linear, so the decomposition is exact and sums to the score. `main_factor` is the
    factor with the largest absolute effect.
    """
    transformer, _, regression = model.stages
    terms_df = transformer.transform(features).withColumns(
        _regression_terms(regression)
    )
    terms_df = materialize(terms_df.select("line_id", "order_no", *FACTORS))

    means = terms_df.agg(
        *(F.zeroifnull(F.avg(factor)).alias(factor) for factor in FACTORS)
    ).first()
    effects = {factor: F.col(factor) - means[factor] for factor in FACTORS}
    average_cm = F.lit(regression.intercept + sum(means))
    effect_magnitudes = (
        F.struct(F.abs(effect).alias("size"), F.lit(factor).alias("factor"))
        for factor, effect in effects.items()
    )
    return terms_df.select(
        "line_id",
        "order_no",
        sum(effects.values(), average_cm).alias("predicted_cm"),
        average_cm.alias("average_cm"),
        *(effect.alias(f"{factor}_effect") for factor, effect in effects.items()),
        F.greatest(*effect_magnitudes).factor.alias("main_factor"),
    )


def _build_factor_transformer(max_density: float) -> SQLTransformer:
    """Build a transformer that adds finite `FACTORS`, treating invalid sizes as unknown."""

    def positive_or_zero(expr: str) -> str:
        return f"if({expr} > 0 AND float({expr}) < float('inf'), {expr}, 0)"

    litres = positive_or_zero("length * breadth * height / 1000")
    weight = positive_or_zero("weight")
    is_in_grams = f"{litres} > 0 AND {weight} > {litres} * double('{max_density}')"
    # Carriers bill at least the volumetric weight of one kilogram per five litres.
    unit_kg = f"greatest({weight} / if({is_in_grams}, 1000, 1), {litres} / 5)"
    units = "double(greatest(order_quantity, 1))"
    factor_exprs = {
        "gross_profit": "gp",
        "known_return": "if(lower(state) RLIKE 'rto|return', gp, 0)",
        "cash_on_delivery": "double(lower(payment_mode) <=> 'cod')",
        "parcel_weight": f"{unit_kg} * {units}",
        "unweighed_units": f"if({unit_kg} > 0, 0, {units})",
    }
    select_list = ", ".join(f"{factor_exprs[factor]} AS {factor}" for factor in FACTORS)
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FACTORS), outputCol="features")


def _regression_terms(regression: LinearRegressionModel) -> dict[str, Column]:
    coefficients = zip(FACTORS, regression.coefficients.toArray().tolist(), strict=True)
    return {factor: F.col(factor) * coefficient for factor, coefficient in coefficients}


def _prepare_training_data(
    features: DataFrame, transformer: SQLTransformer
) -> DataFrame:
    labeled_df = transformer.transform(features.filter(F.isnotnull("cm")))
    return materialize(labeled_df.select("order_date", "cm", *FACTORS))


def _fit_regression(train_df: DataFrame) -> LinearRegressionModel:
    # Add one all-zero row as a prior, so the fit is defined even when there is no training data.
    zero_cols = (F.lit(0.0).alias(name) for name in ("cm", *FACTORS))
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(*zero_cols)
    assembled_df = _build_assembler().transform(
        train_df.drop("order_date").unionByName(prior_df)
    )
    parcel_size = F.greatest(
        "parcel_weight", "unweighed_units", F.lit(_TYPICAL_PARCEL_SIZE)
    )
    regression = LinearRegression(
        labelCol="cm", weightCol="say", solver="normal", regParam=_RIDGE_PENALTY
    )
    return regression.fit(
        assembled_df.withColumn("say", (_TYPICAL_PARCEL_SIZE / parcel_size) ** 2)
    )
