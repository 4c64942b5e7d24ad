"""Chat queries over the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.chat import flatten
from orderloom.chat.parsing import SESSION_TIME_FIELDS
from orderloom.fulfilment.orders import filter_current_states
from orderloom.fulfilment.rules import is_open
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import read_table, write_parquet


def read_session_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored exports and flatten them with `extract_session_versions`."""
    return flatten.extract_session_versions(read_table(spark, data_dir, "chat_exports"))


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions from parseable exports, with their three raw timestamp fields."""
    return read_session_versions(spark, data_dir).select(
        "export_id", "session_id", *SESSION_TIME_FIELDS
    )


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from parseable exports, with their session id and position."""
    sessions = read_session_versions(spark, data_dir)
    return flatten.explode_messages(sessions, "export_id", "session_id")


def chat_export_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the structure of each export and quarantine invalid ones with their raw `body`.

    Invalid exports are written to the `chat_exports/verdict=quarantine` partition. Valid exports
    are written to `verdict=ok` with a null `body`.
    """
    validated = flatten.with_validation_status(
        read_table(spark, data_dir, "chat_exports")
    )
    is_invalid = F.col("status") != flatten.STATUS_OK
    classified = validated.withColumns(
        {
            "body": F.when(is_invalid, F.col("body")),
            "verdict": F.when(is_invalid, "quarantine").otherwise(flatten.STATUS_OK),
        }
    )
    path = f"{output_dir or new_scratch_path(spark, 'chat-validation')}/chat_exports"
    stored = write_parquet(classified, path, partition_by="verdict")
    return stored.select(
        "export_id", "status", "sessions", "messages", "missing_members"
    )
