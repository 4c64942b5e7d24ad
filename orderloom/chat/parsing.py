"""Chat export schema and the column expressions that parse it.

    {"chatData": {"<session id>": {"createdAt", "sessionStartTime", "sessionEndTime",
                                   "conversation": [{"msgText", "msgType", "createdAt"}]}}}

A file is parseable if it is a single valid JSON object whose `chatData` is an object. Values are
kept as raw strings. Missing fields are null and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.nested import array_sum, deduplicate_map_entries, let
from orderloom.functions.strict_json import (
    may_be_reformatted_number,
    parse_json_strict,
    parse_json_document,
    tag_values,
    untag_value,
)

SESSION_TIME_FIELDS = ("createdAt", "sessionStartTime", "sessionEndTime")
MESSAGE_FIELDS = ("msgText", "msgType", "createdAt")


def _string_fields_ddl(field_names: Sequence[str]) -> str:
    return ", ".join(f"{name}: string" for name in field_names)


_MESSAGE_SCHEMA = f"struct<{_string_fields_ddl(MESSAGE_FIELDS)}>"
_SESSION_SCHEMA = f"struct<{_string_fields_ddl(SESSION_TIME_FIELDS)}, conversation: array<{_MESSAGE_SCHEMA}>>"
_SHALLOW_SESSION_SCHEMA = (
    f"struct<{_string_fields_ddl(SESSION_TIME_FIELDS)}, conversation: string>"
)
EXPORT_SCHEMA = f"struct<chatData: map<string, {_SESSION_SCHEMA}>>"

# A null conversation counts as missing either way. It is excluded only to avoid the slow path.
_NULL_FIELD_PATTERN = r'("(?<!"conversation")\s*+:\s*+)null'


def parse_sessions(body: Column) -> Column:
    """Parse a file into an array of (`key`, `value`) sessions, or null if it is unparseable.

    Nearly all files match `EXPORT_SCHEMA` and are parsed once. The slow path parses one nesting
    level at a time. It recovers the rest of a file with a type mismatch (e.g. a string in place of
    a message) and preserves the original formatting of numbers such as 1.50 or -0.
    """
    fast_path = let(
        parse_json_document(body, EXPORT_SCHEMA)[0].chatData,
        _null_if_numbers_reformatted,
    )
    document = parse_json_document(tag_values(body), "struct<chatData: string>")[0]
    raw_sessions = parse_json_strict(document.chatData, "map<string, string>")
    slow_path = F.transform_values(
        raw_sessions, lambda _, session_json: _parse_session_lenient(session_json)
    )
    return deduplicate_map_entries(F.coalesce(fast_path, slow_path))


def is_valid_json(body: Column) -> Column:
    """Check whether the file contains exactly one valid JSON value."""
    return parse_json_document(body, "string").isNotNull()


def count_messages_and_missing_fields(body: Column) -> Column:
    """Count `messages` and `missing` required fields per session; null if the file is unparseable.

    An explicit null counts as present, except for `conversation`, which must be an array. Missing
    fields also parse to null, so explicit nulls are first replaced with a numeric placeholder.
    """

    def count_missing(parent: Column, field_names: Sequence[str]) -> Column:
        return sum(parent[name].isNull().cast("int") for name in field_names)

    def build_session_counts(session: Column) -> Column:
        messages = F.coalesce(session.value.conversation, F.array())
        missing_in_messages = array_sum(
            F.transform(messages, lambda m: count_missing(m, MESSAGE_FIELDS))
        )
        missing = (
            count_missing(session.value, (*SESSION_TIME_FIELDS, "conversation"))
            + missing_in_messages
        )
        return F.struct(F.size(messages).alias("messages"), missing.alias("missing"))

    filled_body = F.regexp_replace(body, _NULL_FIELD_PATTERN, "$1 1 ")
    return F.transform(let(filled_body, parse_sessions), build_session_counts)


def _null_if_numbers_reformatted(sessions: Column) -> Column:
    def has_affected_field(parent: Column, field_names: Sequence[str]) -> Column:
        return reduce(
            or_, (may_be_reformatted_number(parent[name]) for name in field_names)
        )

    def is_affected_session(session: Column) -> Column:
        has_affected_message = F.exists(
            session.conversation, lambda m: has_affected_field(m, MESSAGE_FIELDS)
        )
        return has_affected_field(session, SESSION_TIME_FIELDS) | has_affected_message

    return F.when(
        F.exists(F.map_values(sessions), is_affected_session), None
    ).otherwise(sessions)


def _parse_session_lenient(session_json: Column) -> Column:
    def untag_fields(parsed: Column, field_names: Sequence[str]) -> list[Column]:
        return [untag_value(parsed[name]).alias(name) for name in field_names]

    def parse_message(message_json: Column) -> Column:
        return let(
            parse_json_strict(message_json, _MESSAGE_SCHEMA),
            lambda m: F.struct(*untag_fields(m, MESSAGE_FIELDS)),
        )

    def build_session_struct(parsed: Column) -> Column:
        conversation = F.transform(
            parse_json_strict(parsed.conversation, "array<string>"), parse_message
        )
        return F.struct(
            *untag_fields(parsed, SESSION_TIME_FIELDS),
            conversation.alias("conversation"),
        )

    return let(
        parse_json_strict(session_json, _SHALLOW_SESSION_SCHEMA), build_session_struct
    )
