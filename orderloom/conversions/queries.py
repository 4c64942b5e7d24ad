"""Ad-conversion queries over the tables in `data_dir`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.conversions import adjustments, clicks, gate, log
from orderloom.fulfilment.orders import get_current_states
from orderloom.functions.dates import to_naive_utc
from orderloom.margin import scoring
from orderloom.margin.queries import has_model, read_recent_lines, read_recent_scores
from orderloom.periods import DEFAULT_RUN_DATE, DEFAULT_RUN_TIME
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.tables import read_table, write_parquet


def adjustment_change_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    log_dir: str | None = None,
) -> DataFrame:
    """Write an incremental upload containing only conversions with a new or changed value.

    To compare against the margin job's log, pass that job's output directory as `log_dir`.
    """
    predictions = scoring.predictions(
        read_recent_scores(spark, data_dir, to_naive_utc(run_time).date())
    )
    incoming = adjustments.build_adjustments(
        predictions, read_table(spark, data_dir, "order_clicks"), run_time
    )
    sent = log.last_sent(read_table(spark, log_dir or data_dir, "adjustment_log"))
    changed = materialize(log.changes(incoming, sent))
    upload_path = f"{output_dir or new_scratch_path(spark, 'changes')}/changed_upload"
    adjustments.write_upload(
        adjustments.format_adjustments(changed, run_time), upload_path
    )
    return changed


def conversion_upload_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate restated conversions, export the valid ones and quarantine the rest.

    Valid rows are written as CSV to `checked_upload`; invalid rows go to `held_conversions` with
    their status. Each run overwrites both. Without a current model, all rows are quarantined.
    """
    scored_lines = read_recent_scores(spark, data_dir, to_naive_utc(run_time).date())
    diagnostics = gate.build_conversion_diagnostics(
        scored_lines, read_table(spark, data_dir, "order_clicks")
    )
    validated = materialize(
        gate.with_validation_status(diagnostics, run_time, has_model(spark, data_dir))
    )
    is_valid = validated.status == gate.STATUS_OK
    output_dir = output_dir or new_scratch_path(spark, "upload-gate")
    write_parquet(validated.filter(~is_valid), f"{output_dir}/held_conversions")
    upload = adjustments.format_adjustments(validated.filter(is_valid), run_time)
    adjustments.write_upload(upload, f"{output_dir}/checked_upload")
    return validated


def adjustment_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of values sent for each conversion, with their validity periods."""
    return log.build_value_history(read_table(spark, data_dir, "adjustment_log"))


def adjustment_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each logged run for duplicate rows, conflicting values and missing conversions."""
    return log.audit_runs(read_table(spark, data_dir, "adjustment_log"))


def campaign_value_vs_margin(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how much each campaign's reported value overstates its actual margin."""
    scored_lines = read_recent_scores(spark, data_dir, run_date)
    return clicks.compare_campaign_values(
        scored_lines, read_table(spark, data_dir, "order_clicks")
    )


def click_match_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report daily order drop-off at each matching step before the conversion upload."""
    order_clicks = read_table(spark, data_dir, "order_clicks")
    return clicks.count_match_outcomes(
        order_clicks, read_recent_lines(spark, data_dir, run_date)
    )


def cancelled_order_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions to retract: those last sent with a value whose orders were cancelled."""
    return clicks.find_cancelled_conversions(
        log.last_sent(read_table(spark, data_dir, "adjustment_log")),
        read_table(spark, data_dir, "order_clicks"),
        get_current_states(read_table(spark, data_dir, "order_lines")),
    )


def approx_trailing_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily click summaries and use them to estimate trailing 32-day distinct clicks."""
    summaries = clicks.build_daily_summaries(
        read_table(spark, data_dir, "order_clicks")
    )
    path = f"{output_dir or new_scratch_path(spark, 'clicks')}/daily_clicks"
    return clicks.estimate_trailing_clicks(write_parquet(summaries, path))
