"""Loading and scoring of saved margin models: Spark ML pipelines and external ONNX graphs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    Bucketizer,
    FeatureHasher,
    ImputerModel,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexerModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from orderloom.margin.scoring import PREDICTION, SCORE, Scorer, as_prediction
from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import selective_join
from orderloom.sources.scratch import materialize

SCORING_ERROR = "scoring_error"

_NON_FINITE_SCORE_ERROR = "the model gave no finite score"
_INVALID_INPUT_ERROR = "the model does not accept this row's inputs"
_ROW_COLUMN = "_row"
_SKIP_INVALID_STAGES = (
    Bucketizer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexerModel,
)

# Limit the model size because every Python worker holds a copy.
MAX_ONNX_BYTES = 512 * 1024**2

_TENSOR_TYPES = {
    "tensor(float)": "float32",
    "tensor(double)": "float64",
    "tensor(int32)": "int32",
    "tensor(int64)": "int64",
    "tensor(bool)": "bool",
    "tensor(string)": "object",
}

# NumPy dtype kind -> (label for error messages, compatible Spark column types).
_COMPATIBLE_COLUMN_TYPES = {
    "f": ("numeric", NumericType | BooleanType),
    "i": ("whole-number", IntegralType | BooleanType),
    "b": ("boolean", BooleanType),
    "O": ("text", StringType),
}


def load_scorer(
    spark: SparkSession,
    path: str,
    input_cols: Sequence[str] | None = None,
    output_name: str | None = None,
) -> Scorer:
    """Load a scorer from `path`: an ONNX file if it ends in `.onnx`, else a Spark ML pipeline.

    `input_cols` lists the columns for an ONNX graph with a single matrix input. `output_name` is
    the graph output (default: the first) or pipeline column (default: `prediction`) with the score.

    The scorer returns every input row. Rows that the model rejects or gives no finite score get a
    null score, with the reason in an extra `scoring_error` column. A model that is incompatible
    with the feature schema raises an error instead.
    """
    if path.endswith(".onnx"):
        return load_onnx_scorer(spark, path, input_cols, output_name)
    if input_cols:
        raise ValueError("a Spark ML pipeline names its own inputs")
    return load_pipeline_scorer(path, output_name or "prediction")


def require_any_score(scored_df: DataFrame) -> None:
    """Raise if a saved model failed on every row of the persisted `scored_df`."""
    if (
        SCORING_ERROR in scored_df.columns
        and scored_df.where(F.isnotnull(SCORE)).isEmpty()
    ):
        if error_row := scored_df.select(SCORING_ERROR).first():
            raise ValueError(f"the model scored no row: {error_row[0]}")


def require_any_model_output(scored_df: DataFrame) -> None:
    """Like `require_any_score`, but also accept a non-finite output as proof that the model ran."""
    has_output = F.isnull(SCORING_ERROR) | (
        F.col(SCORING_ERROR) == _NON_FINITE_SCORE_ERROR
    )
    if scored_df.where(has_output).isEmpty() and (
        error_row := scored_df.select(SCORING_ERROR).first()
    ):
        raise ValueError(f"the model accepted no row: {error_row[0]}")


def load_pipeline_scorer(path: str, prediction_col: str = "prediction") -> Scorer:
    """Load a scorer from a saved `PipelineModel` that takes the feature columns.

    Stages are configured to skip invalid rows instead of failing. Dropped rows are then identified
    by an anti join on the row ID and added back with a null score.
    """
    model = PipelineModel.load(path)

    def score(features: DataFrame) -> DataFrame:
        indexed_df = materialize(
            features.withColumn(_ROW_COLUMN, F.monotonically_increasing_id())
        )
        prediction = as_prediction(F.col(prediction_col).cast("double")).alias(
            PREDICTION
        )
        scored_df = materialize(
            _transform_skipping_invalid(model, indexed_df).select(
                *indexed_df.columns, prediction
            )
        )
        skipped_ids_df = materialize(
            indexed_df.select(_ROW_COLUMN).join(scored_df, _ROW_COLUMN, "left_anti")
        )
        result_dfs = [
            scored_df.withColumn(
                SCORING_ERROR, F.when(F.isnull(SCORE), _NON_FINITE_SCORE_ERROR)
            ),
            selective_join(indexed_df, skipped_ids_df, _ROW_COLUMN)
            .withColumn(PREDICTION, as_prediction(F.lit(None).cast("double")))
            .withColumn(SCORING_ERROR, F.lit(_INVALID_INPUT_ERROR)),
        ]
        return union_all(result_dfs).drop(_ROW_COLUMN)

    return score


def _transform_skipping_invalid(stage: Transformer, df: DataFrame) -> DataFrame:
    """Apply `stage` to `df`, dropping rows with null or invalid inputs that it cannot handle."""
    if isinstance(stage, PipelineModel):
        for nested_stage in stage.stages:
            df = _transform_skipping_invalid(nested_stage, df)
        return df
    params = {param.name: value for param, value in stage.extractParamMap().items()}
    if params.get("handleInvalid") == "keep" or isinstance(
        stage, ImputerModel | FeatureHasher
    ):
        return stage.transform(df)
    required_cols = {*params.get("inputCols", ()), params.get("inputCol")}.intersection(
        df.columns
    )
    non_null_df = df.dropna(subset=sorted(required_cols)) if required_cols else df
    param_overrides = (
        {stage.handleInvalid: "skip"} if isinstance(stage, _SKIP_INVALID_STAGES) else {}
    )
    return stage.transform(non_null_df, param_overrides)


def load_onnx_scorer(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    output_name: str | None = None,
) -> Scorer:
    """Load an ONNX regression model to run on executors in Arrow batches. Requires `onnxruntime`.

    The graph must have either one input per feature column, with matching names, or a single
    matrix input built from `columns`. A name such as `payment_mode=cod` is a one-hot indicator:
    1 where that string feature has exactly that value, and 0 elsewhere. Only the input columns are
    transferred out of the JVM. Nulls are passed as NaN or an empty string.
    """
    import onnxruntime

    model_bytes = _read_model_bytes(spark, path)
    driver_session = onnxruntime.InferenceSession(model_bytes)
    if columns and len(driver_session.get_inputs()) != 1:
        raise ValueError(
            f"the model takes {len(driver_session.get_inputs())} inputs, not one matrix"
        )
    input_specs = [
        _resolve_input_spec(tensor, columns) for tensor in driver_session.get_inputs()
    ]
    source_dtypes = {
        source: dtype for _, sources, dtype, _ in input_specs for source in sources
    }
    output_names = [tensor.name for tensor in driver_session.get_outputs()]
    output_name = output_name or output_names[0]
    if output_name not in output_names:
        raise ValueError(
            f"the model has no output {output_name!r}, only {', '.join(output_names)}"
        )
    broadcast_model = spark.sparkContext.broadcast(model_bytes)

    # The UDF and its helpers do not depend on this package, so executors need not install it.
    def build_input_tensors(batch: pd.DataFrame) -> Iterator[tuple[str, np.ndarray]]:
        for name, sources, dtype, rank in input_specs:
            values = batch[sources].fillna("") if dtype == "object" else batch[sources]
            matrix = values.astype(dtype).to_numpy()
            yield name, matrix.ravel() if rank == 1 else matrix

    def predict_batch(
        session: onnxruntime.InferenceSession, batch: pd.DataFrame
    ) -> pd.DataFrame:
        try:
            (raw_scores,) = session.run([output_name], dict(build_input_tensors(batch)))
        except Exception as error:
            # ONNX Runtime errors have no common base class. Bisect to isolate the failing rows.
            if len(batch) <= 1:
                return pd.DataFrame(
                    {"value": np.nan, "error": str(error)}, index=range(len(batch))
                )
            halves = (batch.iloc[: len(batch) // 2], batch.iloc[len(batch) // 2 :])
            return pd.concat(
                [predict_batch(session, half) for half in halves], ignore_index=True
            )
        scores = np.asarray(raw_scores, "float64").ravel()
        if len(scores) != len(batch):
            raise ValueError(
                f"the model gave {len(scores)} scores for {len(batch)} rows"
            )
        errors = np.where(np.isfinite(scores), None, _NON_FINITE_SCORE_ERROR)
        return pd.DataFrame({"value": scores, "error": errors})

    @F.pandas_udf("value double, error string")
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(broadcast_model.value, options)
        for batch in batches:
            yield predict_batch(
                session, batch.set_axis(list(source_dtypes), axis="columns")
            )

    def score(features: DataFrame) -> DataFrame:
        # Name fields by position: indicator values may differ only in case, but Spark names cannot.
        fields = (
            _input_column(features, source, dtype).alias(f"input_{position}")
            for position, (source, dtype) in enumerate(source_dtypes.items())
        )
        scored_df = features.withColumn("answer", predict_udf(F.struct(*fields)))
        return scored_df.select(
            *features.columns,
            as_prediction("answer.value").alias(PREDICTION),
            F.col("answer.error").alias(SCORING_ERROR),
        )

    return score


def _resolve_input_spec(
    tensor, columns: Sequence[str] | None
) -> tuple[str, list[str], str, int]:
    """Validate a graph input and return its name, source columns, NumPy dtype and rank."""
    sources = list(columns or [tensor.name])
    shape = tensor.shape
    if (
        tensor.type not in _TENSOR_TYPES
        or len(shape) not in (1, 2)
        or isinstance(shape[0], int)
    ):
        raise ValueError(
            f"the input {tensor.name!r}, {tensor.type} {shape}, is no batch of rows"
        )
    width = shape[1] if len(shape) == 2 else 1
    if isinstance(width, int) and width != len(sources):
        raise ValueError(
            f"the input {tensor.name!r} takes {width} columns, not {sources}"
        )
    return tensor.name, sources, _TENSOR_TYPES[tensor.type], len(shape)


def _input_column(features: DataFrame, source: str, dtype: str) -> Column:
    """Return the column for `source` (a feature or `feature=value`), validated against `dtype`."""
    column, is_indicator, value = source.partition("=")
    if not is_indicator:
        _require_column(features, column, dtype)
        return F.col(column)
    if dtype == "object":
        raise ValueError(f"the model takes text, but {source!r} is 0 or 1")
    _require_column(features, column, "object")
    return F.col(column).eqNullSafe(value)


def _require_column(features: DataFrame, column: str, dtype: str) -> None:
    type_label, allowed_types = _COMPATIBLE_COLUMN_TYPES[np.dtype(dtype).kind]
    if column not in features.columns or not isinstance(
        features.schema[column].dataType, allowed_types
    ):
        raise ValueError(f"the model needs a {type_label} feature column {column!r}")


def _read_model_bytes(spark: SparkSession, path: str) -> bytes:
    files_df = spark.read.format("binaryFile").load(path)
    file_row = (
        files_df.where(F.col("length") <= MAX_ONNX_BYTES).select("content").first()
    )
    if file_row is None:
        raise ValueError(f"{path} is empty or larger than {MAX_ONNX_BYTES} bytes")
    return bytes(file_row.content)
