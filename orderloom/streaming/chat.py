"""Streaming jobs that incrementally update the chat tables from chat exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderloom.chat import activity, flatten
from orderloom.chat.parsing import MESSAGE_FIELDS
from orderloom.functions import dates
from orderloom.sources.merge_table import KeyIndex, MergeTable
from orderloom.sources.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, struct_of
from orderloom.sources.scratch import cached, materialize, new_scratch_path, release
from orderloom.sources.tables import stream_table, write_parquet
from orderloom.streaming.runner import FILES_PER_BATCH, run_streams

_MESSAGES_SCHEMA = struct_of(
    session_id=TEXT,
    position=INT,
    **dict.fromkeys(MESSAGE_FIELDS, TEXT),
    digest=BinaryType(),
)
_HOURLY_COUNTS_SCHEMA = struct_of(
    session_id=TEXT,
    exported_at=TIMESTAMP,
    export_id=LONG,
    hour=INT,
    msg_type=TEXT,
    messages=LONG,
)
_VOLUME_SCHEMA = struct_of(
    chat_date=DATE, chat_hour=INT, msg_type=TEXT, messages=LONG, sessions=LONG
)


def stream_chat_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming chat messages to a table, deduplicating redelivered messages.

    Duplicates share a timestamp, so each micro-batch is compared only with the weekly partitions
    its messages fall in. The comparison uses a stored SHA-256 `digest` to avoid rereading message
    text. Unparseable files are quarantined in `<output_dir>/unreadable`.
    """
    output_dir = output_dir or new_scratch_path(spark, "chat-messages")
    week = _week_start(
        dates.epoch_seconds_to_date(dates.parse_epoch_seconds("createdAt"))
    )
    table = MergeTable(
        spark, f"{output_dir}/distinct_messages", _MESSAGES_SCHEMA, ["digest"], week
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(flatten.parse_files(batch_df)) as parsed_df:
            malformed_df = parsed_df.filter(F.isnull("sessions")).drop("sessions")
            write_parquet(malformed_df, f"{output_dir}/unreadable/batch={batch_id}")
            sessions = flatten.explode_sessions(parsed_df, "sessions")
            messages = flatten.explode_messages(sessions, "session_id")
            digest = F.unhex(F.sha2(F.to_json(F.struct(*messages.columns)), 256))
            table.insert_new(messages.withColumn("digest", digest))

    stream_df = stream_table(spark, data_dir, "chat_exports", files_per_batch)
    run_streams(
        output_dir,
        interval,
        distinct_messages=stream_df.writeStream.foreachBatch(process_batch),
    )
    return table.read().drop("digest")


def stream_chat_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the message and session counts per hour and message type.

    Hourly counts are stored per session so that a newer session version can retract them. Only
    the weekly partitions changed by a micro-batch are recomputed.
    """
    output_dir = output_dir or new_scratch_path(spark, "chat-volume")
    counts_week = _week_start(dates.epoch_hour_to_date("hour"))
    volume_week = _week_start(F.col("chat_date"))
    counts_table = MergeTable(
        spark,
        f"{output_dir}/session_hours",
        _HOURLY_COUNTS_SCHEMA,
        ["session_id"],
        counts_week,
    )
    volume_keys = ["chat_date", "chat_hour", "msg_type"]
    volume_table = MergeTable(
        spark, f"{output_dir}/hourly_volume", _VOLUME_SCHEMA, volume_keys, volume_week
    )
    partition_index = KeyIndex(counts_table)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_counts = materialize(_count_session_messages(batch_df))
        counts_table.merge(
            batch_counts,
            _keep_latest_version_counts,
            within=partition_index.admit(batch_counts),
        )
        release(batch_counts)
        volume_table.refresh_from(counts_table, activity.hourly_volume)

    stream_df = stream_table(spark, data_dir, "chat_exports", files_per_batch)
    run_streams(
        output_dir,
        interval,
        hourly_volume=stream_df.writeStream.foreachBatch(process_batch),
    )
    return volume_table.read()


def _count_session_messages(exports: DataFrame) -> DataFrame:
    """Count messages by session, hour and type, using each session's latest version.

    A version with no messages keeps one row with a null hour.
    """
    sessions = flatten.extract_session_versions(exports)
    latest_df = flatten.get_latest_versions(
        sessions, activity.message_slots().alias("slots")
    )
    exploded_df = latest_df.select(
        "session_id", *flatten.VERSION_COLUMNS, F.inline_outer("slots")
    )
    return exploded_df.groupBy(*exploded_df.columns).agg(
        F.count("hour").alias("messages")
    )


def _keep_latest_version_counts(slots: DataFrame) -> DataFrame:
    """Return the deduplicated hourly counts for each session's latest version.

    Each window partition holds at most two versions: the stored one and the incoming one.
    """
    latest_version = F.max(F.struct(*flatten.VERSION_COLUMNS)).over(
        Window.partitionBy("session_id")
    )
    flagged_df = slots.withColumn(
        "is_newest", F.struct(*flatten.VERSION_COLUMNS) == latest_version
    )
    return flagged_df.filter("is_newest").drop("is_newest").distinct()


def _week_start(date_col: Column) -> Column:
    return F.trunc(date_col, "week")
