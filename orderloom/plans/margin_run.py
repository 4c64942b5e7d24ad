"""The daily margin job: features, scores, predictions, conversion upload and log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.conversions import adjustments, log
from orderloom.functions.dates import to_naive_utc
from orderloom.margin import features, scoring
from orderloom.margin.queries import read_model, read_recent_features, read_recent_lines
from orderloom.margin.scoring import Scorer
from orderloom.models.saved import load_scorer, require_any_score
from orderloom.periods import DEFAULT_RUN_TIME
from orderloom.plans.concurrency import write_concurrently
from orderloom.sources.catalog import OWN_DATABASE, Warehouse
from orderloom.sources.files import Folder
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.tables import read_table, table_sql_reference, write_parquet

FEATURE_TABLE = "margin_features"
QUARANTINE_TABLE = "malformed_margin_lines"
SCORE_TABLE = "margin_scores"
PREDICTION_TABLE = "margin_predictions"
ADJUSTMENT_VIEW = "conversion_adjustments"
LOG_TABLE = "adjustment_log"


class MarginRun:
    """A single run of the job, identified by its run time. Every method is safe to retry.

    The tables, view and upload are shared across runs and hold the latest output. Per-run state
    is stored in `runs/<run id>`: the adjustments, which feed both the upload and the log to keep
    them consistent, and the `computed` and `logged` marker files used to resume after a restart.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_time: datetime = DEFAULT_RUN_TIME,
        model: Scorer | None = None,
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.run_time = to_naive_utc(run_time)
        self.model = model
        self.run_id = f"{self.run_time:%Y%m%dT%H%M%S}"
        self.upload_path = f"{warehouse.location}/upload"
        self._path = f"{warehouse.location}/runs/{self.run_id}"
        self._progress = Folder(self.spark, self._path)

    def model_input(self) -> DataFrame:
        """Return the feature rows for the 32 days before the run."""
        recent_features = read_recent_features(
            self.spark, self.data_dir, self.run_time.date()
        )
        return recent_features.select(*features.FEATURE_COLUMNS)

    def score(self, model_input: DataFrame) -> DataFrame:
        """Apply the run's model, by default the current one in the `margin_model` table."""
        return (self.model or read_model(self.spark, self.data_dir))(model_input)

    def store_features(self) -> DataFrame:
        """Overwrite the feature table and the quarantine table of lines with malformed numbers."""
        lines = read_recent_lines(self.spark, self.data_dir, self.run_time.date())
        tables = {
            FEATURE_TABLE: self.model_input(),
            QUARANTINE_TABLE: features.malformed(lines),
        }
        return write_concurrently(tables, self.warehouse.replace_table)[FEATURE_TABLE]

    def store_scores(self, model_input: DataFrame) -> DataFrame:
        """Overwrite the table of scored features. Raises if a saved model fails on every row."""
        scored = self.warehouse.replace_table(SCORE_TABLE, self.score(model_input))
        require_any_score(scored)
        return scored

    def store_predictions(self, scored: DataFrame) -> DataFrame:
        """Overwrite the narrow prediction table."""
        return self.warehouse.replace_table(
            PREDICTION_TABLE, scoring.predictions(scored)
        )

    def define_adjustments(self) -> DataFrame:
        """Create or replace the adjustments view over the stored predictions and the orders."""
        order_clicks = read_table(self.spark, self.data_dir, "order_clicks")
        predictions = self.warehouse.table(PREDICTION_TABLE)
        adjustments_df = adjustments.build_adjustments(
            predictions, order_clicks, self.run_time
        )
        return self.warehouse.replace_view(ADJUSTMENT_VIEW, adjustments_df)

    def publish_adjustments(self, view_name: str, over: str) -> None:
        """Publish the adjustments as a persistent view on the prediction table named by `over`."""
        order_clicks = table_sql_reference(self.spark, self.data_dir, "order_clicks")
        prediction_table = f"{OWN_DATABASE}.{over}"
        row_count = self.warehouse.table(over).count()
        query = adjustments.build_adjustments_sql(
            prediction_table, order_clicks, self.run_time, row_count
        )
        self.warehouse.publish_view(view_name, query)

    def export(self) -> DataFrame:
        """Run any incomplete steps through the CSV upload, and return the run's adjustments."""
        path = f"{self._path}/adjustments"
        if not self._progress.has_file("computed"):
            # Recompute every step, since another run may have overwritten the shared tables.
            self.store_predictions(self.store_scores(self.store_features()))
            write_parquet(self.define_adjustments(), path)
            self.publish_adjustments(ADJUSTMENT_VIEW, over=PREDICTION_TABLE)
            self._progress.publish("computed")
        adjustments_df = self.spark.read.schema(SCHEMAS["adjustment_log"]).parquet(path)

        upload_folder = Folder(self.spark, self.upload_path)
        if upload_folder.read("_RUN") != self.run_id:
            adjustments.write_upload(adjustments_df, self.upload_path)
            upload_folder.publish("_RUN", self.run_id)
        return adjustments_df

    def finish(self) -> None:
        """Run any incomplete steps through the log append. A no-op for a completed run."""
        if not self._progress.has_file("logged"):
            self.warehouse.append_batch(LOG_TABLE, self.run_id, self.export())
            self._progress.publish("logged")


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open the job's warehouse, seeding its log from the `adjustment_log` input on first use."""
    warehouse = Warehouse(spark, output_dir)
    runs_folder = Folder(spark, f"{warehouse.location}/runs")
    if not runs_folder.has_file("history_imported"):
        warehouse.append_batch(
            LOG_TABLE, "history", read_table(spark, data_dir, "adjustment_log")
        )
        runs_folder.publish("history_imported")
    return warehouse


def conversion_adjustment_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    model_name: str | None = None,
    model_path: str | None = None,
    model_inputs: list[str] | None = None,
    model_output: str | None = None,
) -> DataFrame:
    """Run the full margin job, or resume an interrupted run, and return the log.

    Uses the current model in the `margin_model` table, unless `model_name` selects another or
    `model_path` points to an ONNX file or a saved Spark ML pipeline, with `model_inputs` and
    `model_output` as in `saved_model_scoring`. To resume a run, pass the same `run_time` again.
    """
    if model_path:
        model = load_scorer(spark, model_path, model_inputs, model_output)
    else:
        model = read_model(spark, data_dir, model_name)
    warehouse = open_warehouse(spark, data_dir, output_dir)
    MarginRun(warehouse, data_dir, run_time, model).finish()
    return warehouse.appended(LOG_TABLE)


def conversion_adjustment_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Simulate margin job recovery in a scratch warehouse, and return the log totals per run.

    A run is interrupted after its upload, resumed, triggered again by mistake, and then followed
    by the next day's run. Both runs must appear in the log exactly once.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir=None)
    MarginRun(warehouse, data_dir, run_time).export()
    for start_time in (run_time, run_time, run_time + timedelta(days=1)):
        MarginRun(warehouse, data_dir, start_time).finish()
    return log.aggregate_run_totals(warehouse.appended(LOG_TABLE))


def margin_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite the feature table with the last 32 days of model input, and return it."""
    return MarginRun(Warehouse(spark, output_dir), data_dir, run_time).store_features()


def margin_batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    model_name: str | None = None,
) -> DataFrame:
    """Score the last 32 days with a stored model, and return the written rows."""
    model = read_model(spark, data_dir, model_name)
    run = MarginRun(Warehouse(spark, output_dir), data_dir, run_time, model)
    return run.store_scores(run.model_input())


def margin_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite and return the prediction table, without writing the feature and score tables."""
    run = MarginRun(Warehouse(spark, output_dir), data_dir, run_time)
    return run.store_predictions(run.score(run.model_input()))


def conversion_adjustments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the view of ad conversions valued at their predicted margin, without uploading."""
    run = MarginRun(Warehouse(spark, output_dir), data_dir, run_time)
    run.store_predictions(run.score(run.model_input()))
    return run.define_adjustments()
