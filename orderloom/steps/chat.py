"""Individual steps for flattening chat exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.chat.flatten import explode_messages
from orderloom.chat.parsing import MESSAGE_FIELDS
from orderloom.chat.queries import read_session_versions


def session_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export ID and export timestamp of each session version."""
    return read_session_versions(spark, data_dir).select(
        "export_id", "exported_at", "session_id"
    )


def message_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position in its conversation and sender type, without the text."""
    messages = explode_messages(
        read_session_versions(spark, data_dir), "export_id", "session_id"
    )
    return messages.select("export_id", "session_id", "position", "msgType")


def opening_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each session's first message, or nulls if it has no messages."""
    first_message = F.get("conversation", 0)
    message_cols = (first_message[name].alias(name) for name in MESSAGE_FIELDS)
    return read_session_versions(spark, data_dir).select(
        "export_id", "session_id", *message_cols
    )
