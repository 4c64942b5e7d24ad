"""Streaming jobs that update margin scores and conversion values from order lines and clicks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.conversions import adjustments
from orderloom.conversions.adjustments import CONVERSION_KEY
from orderloom.functions.dates import to_naive_utc, format_run_time
from orderloom.margin import features, scoring
from orderloom.margin.queries import read_model
from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import bloom_prefilter, salted_join, selective_join
from orderloom.periods import DEFAULT_RUN_TIME, trailing_days
from orderloom.sources.files import Folder
from orderloom.sources.merge_table import MergeTable
from orderloom.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from orderloom.sources.scratch import cached, materialize, new_scratch_path, release
from orderloom.sources.tables import read_table, stream_table, write_parquet
from orderloom.streaming.runner import FILES_PER_BATCH, run_streams

_PREDICTIONS_SCHEMA = struct_of(
    line_id=LONG, order_date=DATE, order_no=LONG, utm_campaign=TEXT, predicted_cm=DOUBLE
)
_RANGE_BITS = 8


def stream_margin_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Score each margin line once, including late arrivals, and append it to a prediction table.

    Lines with a malformed order number or postal code go to `<output_dir>/malformed_lines`.
    """
    output_dir = output_dir or new_scratch_path(spark, "margin-scoring")
    table = MergeTable(
        spark, f"{output_dir}/line_predictions", _PREDICTIONS_SCHEMA, ["line_id"]
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            quarantine_path = f"{output_dir}/malformed_lines/batch={batch_id}"
            write_parquet(features.malformed(lines), quarantine_path)
            scored = _score(lines, data_dir)
            table.append(
                scored.withColumn(scoring.PREDICTION, F.col(scoring.SCORE)), batch_id
            )

    stream = stream_table(spark, data_dir, "margin_lines", files_per_batch)
    run_streams(
        output_dir,
        interval,
        line_predictions=stream.writeStream.foreachBatch(process_batch),
    )
    return table.read()


def stream_conversion_adjustments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update one run's conversion values as its lines and clicks arrive.

    Resume with the same `run_time`, since it determines the order date window.
    """
    output_dir = output_dir or new_scratch_path(spark, "conversion-values")
    in_window = trailing_days(to_naive_utc(run_time).date()).covers("order_date")
    lines = stream_table(spark, data_dir, "margin_lines", files_per_batch).filter(
        in_window
    )
    order_clicks = stream_table(spark, data_dir, "order_clicks", files_per_batch)
    conversions = ConversionValues(spark, output_dir, run_time)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_rows = {
                side: batch.filter(F.isnotnull(side)).select(f"{side}.*")
                for side in streams
            }
            predictions = scoring.predictions(_score(new_rows["line"], data_dir))
            conversions.add_batch(predictions, new_rows["click"], batch_id)

    # Union both streams into one query so that they share a checkpoint.
    streams = {"line": lines, "click": adjustments.clicked_orders(order_clicks)}
    combined = union_all(
        df.select(F.struct("*").alias(side)) for side, df in streams.items()
    )
    run_streams(
        output_dir,
        interval,
        conversion_values=combined.writeStream.foreachBatch(process_batch),
    )
    return conversions.table.read()


class ConversionValues:
    """An incremental join of line predictions with clicks, aggregated per conversion.

    A stream-stream join without a watermark would keep every row in the state store and join all
    rows of a hot order in a single task. Instead, both sides are appended to Parquet, with lines
    pre-aggregated per order, and each batch adds only the value of its newly matched pairs. Both
    sides are range-partitioned by order number, so a batch reads only the partitions it needs.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, run_time: datetime
    ) -> None:
        folder = Folder(spark, output_dir)
        stored_run_time = folder.read("_RUN_TIME")
        if stored_run_time is None:
            folder.publish("_RUN_TIME", format_run_time(run_time))
        elif stored_run_time != format_run_time(run_time):
            raise ValueError(
                f"{output_dir} holds the conversions of the run at {stored_run_time}"
            )
        self.output_dir = output_dir
        self.run_time = run_time
        self.table = MergeTable(
            spark,
            f"{output_dir}/conversion_values",
            SCHEMAS["adjustment_log"],
            CONVERSION_KEY,
            adjustments.conversion_week(),
        )
        self._orders = self._side(
            spark, "order_values", conversion_name=TEXT, adjusted_value=LONG
        )
        self._clicks = self._side(
            spark, "clicks", click_id=TEXT, order_booked_date=TIMESTAMP
        )

    def add_batch(
        self, predictions: DataFrame, clicks: DataFrame, batch_id: int
    ) -> None:
        """Merge the join delta: new lines with all clicks, and earlier lines with new clicks.

        Idempotent: replaying a batch has no effect.
        """
        orders = materialize(adjustments.order_values(predictions))
        clicks = materialize(clicks)
        for table, df in ((self._orders, orders), (self._clicks, clicks)):
            table.append(df.withColumn("batch", F.lit(batch_id).cast(LONG)), batch_id)

        all_clicks = self._clicks.read(self._clicks.periods_of(orders))
        joined_dfs = [selective_join(all_clicks, orders, "order_no")]
        if batch_id > 0:
            all_orders = self._orders.read(self._orders.periods_of(clicks))
            prior_orders = bloom_prefilter(
                all_orders.filter(F.col("batch") < batch_id), clicks, "order_no"
            )
            joined_dfs.append(salted_join(clicks, prior_orders, "order_no", "inner"))
        delta = materialize(
            self._summed(adjustments.with_conversion_time(union_all(joined_dfs)))
        )
        self.table.merge(
            delta, self._summed, batch_id, within=self.table.periods_of(delta)
        )
        release(orders, clicks, delta)

    def _summed(self, values: DataFrame) -> DataFrame:
        return adjustments.format_adjustments(
            adjustments.conversion_values(values), self.run_time
        )

    def _side(self, spark: SparkSession, table_name: str, **column_types) -> MergeTable:
        schema = struct_of(order_no=LONG, batch=LONG, **column_types)
        return MergeTable(
            spark,
            f"{self.output_dir}/{table_name}",
            schema,
            ["order_no"],
            _order_bucket(),
        )


def _order_bucket() -> Column:
    """Bucket the order number by zeroing all but its `_RANGE_BITS` most significant bits.

    Each bucket spans under 1% of the order numbers issued so far, and outliers add few buckets.
    """
    shift_bits = F.greatest(F.length(F.bin("order_no")) - _RANGE_BITS, F.lit(0))
    high_bits = F.call_function("shiftright", F.col("order_no"), shift_bits)
    return F.call_function("shiftleft", high_bits, shift_bits)


def _score(lines: DataFrame, data_dir: str) -> DataFrame:
    spark = lines.sparkSession
    features_df = features.build_features(
        lines, read_table(spark, data_dir, "sku_dimensions")
    )
    return read_model(spark, data_dir)(features_df)
