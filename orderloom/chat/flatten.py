"""Flatten exports into session and message rows, without a shuffle and preserving file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.chat.parsing import (
    MESSAGE_FIELDS,
    count_messages_and_missing_fields,
    is_valid_json,
    parse_sessions,
)
from orderloom.functions import ColumnOrName
from orderloom.functions.conditions import first_match
from orderloom.functions.nested import array_sum, let
from orderloom.operators.aggregates import latest_per_key

# A session can be exported more than once. Ordering by these columns identifies the latest export.
VERSION_COLUMNS = ("exported_at", "export_id")
STATUS_OK = "ok"


def parse_files(files: DataFrame) -> DataFrame:
    """Add the parsed `sessions` (null if unparseable), keeping `body` only for unparseable files.

    Intended for jobs that write or cache the result to build several outputs from a single parse.
    """
    parsed = files.withColumn("sessions", parse_sessions(F.col("body")))
    return parsed.withColumn("body", F.when(F.isnull("sessions"), F.col("body")))


def explode_sessions(
    files: DataFrame, sessions: ColumnOrName, *keep_cols: str
) -> DataFrame:
    """Return one row per session with `keep_cols`, `session_id`, timestamps and `conversation`."""
    entries = files.select(*keep_cols, F.inline(sessions))
    return entries.select(*keep_cols, F.col("key").alias("session_id"), "value.*")


def extract_session_versions(exports: DataFrame) -> DataFrame:
    """Return one row per session per parseable file, with all file columns except `body`."""
    file_columns = [name for name in exports.columns if name != "body"]
    return explode_sessions(exports, parse_sessions(F.col("body")), *file_columns)


def explode_messages(sessions: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per message with `keep_cols`, its zero-based `position` and its fields."""
    exploded = sessions.select(
        *keep_cols, F.posexplode("conversation").alias("position", "message")
    )
    fields = (F.col("message")[name].alias(name) for name in MESSAGE_FIELDS)
    return exploded.select(*keep_cols, "position", *fields)


def get_latest_versions(sessions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `VERSION_COLUMNS` and `columns` from the latest export of each `session_id`.

    `columns` are projected first, so derived metrics are shuffled without the full conversation.
    """
    versions = sessions.select("session_id", *VERSION_COLUMNS, *columns)
    return latest_per_key(versions, ["session_id"], VERSION_COLUMNS)


def with_validation_status(exports: DataFrame) -> DataFrame:
    """Add each file's `status` and its `sessions`, `messages` and `missing_members` counts.

    The status is 'malformed' (invalid JSON), 'no_chat_data', 'incomplete' (a required field is
    missing) or 'ok'. The counts are null for the first two.
    """
    body = F.col("body")

    def build_validation_result(session_counts: Column) -> Column:
        unparseable_status = F.when(is_valid_json(body), "no_chat_data").otherwise(
            "malformed"
        )
        parsed_status = first_match(
            {"incomplete": array_sum(session_counts.missing) > 0}, STATUS_OK
        )
        return F.struct(
            F.when(session_counts.isNull(), unparseable_status)
            .otherwise(parsed_status)
            .alias("status"),
            F.array_size(session_counts).cast("long").alias("sessions"),
            array_sum(session_counts.messages).alias("messages"),
            array_sum(session_counts.missing).alias("missing_members"),
        )

    return exports.select(
        "*",
        F.inline(
            F.array(
                let(count_messages_and_missing_fields(body), build_validation_result)
            )
        ),
    )
