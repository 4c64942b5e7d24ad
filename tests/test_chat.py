"""Tests for chat parsing, export and metrics. All chat content is synthetic."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderloom.chat import flatten, queries
from orderloom.chat.parsing import MESSAGE_FIELDS, SESSION_TIME_FIELDS
from orderloom.plans.chat_export import chat_files_to_csv
from tests.support import (
    read_csv_records,
    export,
    make_table_df,
    sorted_rows,
    write_shop,
)

EDGE_CASE_TEXTS = [
    ' say "hi",\nplease ',
    "two\r\nlines\r",
    'back\\slash\\"',
    "\ttab",
    "NA",
    "null",
    "#1 👍 ठीक",
    "long " * 20_000,
]

# Deliberately malformed or unusual files.
EDGE_CASE_FILES = [
    "",
    " ",
    "<html></html>",
    "null",
    "[]",
    '[{"chatData": {}}]',
    json.dumps('{"chatData": {"s": {}}}'),
    '{"chatData": {}}',
    '\n {"chatData": {"s": {}}} \r\n',
    '{"chatData": {"s": {}}} trailing',
    '{"chatData": {"s": {}}}{"chatData": {}}',
    '{"chatData": {"s": {}}}, {}',
    '{"chatData": {"s": {}}}]}}',
    '{"chatData": {"s": {}}}], "x": [{}',
    '{"chatData": {"s": {}},}',
    '{"chatData": {"s": {"createdAt": NaN}}}',
    '{"chatData": {"s": {"createdAt": null5}}}',
    '{"chatData": {"s": {"createdAt": 01.5}}}',
    '{"chatData": {"s": {"createdAt": 1.5, "x": 1.}}}',
    '{"chatData": {1.5: {"createdAt": 1.5}}}',
    '{"chatData": {"s": {"conversation": [{"msgText": "cut',
    "{'chatData': {}}",
    '{"chatdata": {"s": {}}}',
    '{"chatData": null}',
    '{"chatData": []}',
    '{"chatData": "{}"}',
    '{"chatData": 1, "chatData": {"s": {"createdAt": 1, "createdAt": null}}}',
    '{"chatData": {"s": {}}, "chatData": 1}',
    '{"chatData": {"s": {"createdAt": 1}, "t": {}, "\\u0073": {"createdAt": 2}}}',
    '{"chatData": {"s": {"\\u0063reatedAt" : null, "CreatedAt": 1, "conversation": null}}}',
    '{"chatData": {"s": {"createdAt": 1, "\\u0063onversation": null}}}',
    '{"chatData": {":null": 1, ": null": {}, "": {"conversation": {"msgText": "x"}}}}',
]

SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('ab é"\\:,{}[]\n', max_size=6),
    st.sampled_from(
        ['{"createdAt": 1}', '{"msgText": "x"}', "[{}]", '":null', "s", "#1.5,"]
    ),
)
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=2) | st.dictionaries(st.just("s"), SCALARS)
)
MESSAGES = st.fixed_dictionaries(
    {}, optional=dict.fromkeys((*MESSAGE_FIELDS, "meta"), VALUES)
)
CONVERSATIONS = (
    st.lists(MESSAGES, max_size=3) | st.lists(MESSAGES | VALUES, max_size=3) | VALUES
)
SESSIONS = st.fixed_dictionaries(
    {},
    optional={
        **dict.fromkeys(SESSION_TIME_FIELDS, VALUES),
        "conversation": CONVERSATIONS,
    },
)
SESSION_IDS = st.text('s1":', max_size=2)
FILES = st.builds(
    lambda sessions, indent, ensure_ascii: json.dumps(
        {"chatData": sessions}, indent=indent, ensure_ascii=ensure_ascii
    ),
    st.dictionaries(SESSION_IDS, SESSIONS, max_size=3)
    | st.dictionaries(SESSION_IDS, SESSIONS | VALUES, max_size=3),
    st.sampled_from([None, 1]),
    st.booleans(),
)


def parse_with_python(body):
    """Return a file's validation result, sessions and messages using Python's JSON parser."""

    def extract_fields(value, names):
        values = [
            value.get(name) if isinstance(value, dict) else None for name in names
        ]
        options = {"separators": (",", ":"), "ensure_ascii": False}
        return [
            v if v is None or isinstance(v, str) else json.dumps(v, **options)
            for v in values
        ]

    def count_missing_fields(value, names):
        return sum(not isinstance(value, dict) or name not in value for name in names)

    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return ("malformed", None, None, None), [], []
    if not isinstance(document, dict) or not isinstance(document.get("chatData"), dict):
        return ("no_chat_data", None, None, None), [], []

    sessions, messages, missing_count = [], [], 0
    for session_id, session in document["chatData"].items():
        turns = session.get("conversation") if isinstance(session, dict) else None
        sessions.append((session_id, *extract_fields(session, SESSION_TIME_FIELDS)))
        missing_count += count_missing_fields(session, SESSION_TIME_FIELDS) + (
            not isinstance(turns, list)
        )
        for position, turn in enumerate(turns if isinstance(turns, list) else []):
            messages.append(
                (session_id, position, *extract_fields(turn, MESSAGE_FIELDS))
            )
            missing_count += count_missing_fields(turn, MESSAGE_FIELDS)
    validation = (
        "incomplete" if missing_count else "ok",
        len(sessions),
        len(messages),
        missing_count,
    )
    return validation, sessions, messages


def assert_matches_python_parser(spark, bodies):
    exports_df = make_table_df(
        spark, "chat_exports", *(export(i, body) for i, body in enumerate(bodies))
    )
    sessions_df = flatten.extract_session_versions(exports_df)
    actual_tables = [
        sorted_rows(
            flatten.with_validation_status(exports_df).drop("exported_at", "body")
        ),
        sorted_rows(
            sessions_df.select("export_id", "session_id", *SESSION_TIME_FIELDS)
        ),
        sorted_rows(flatten.explode_messages(sessions_df, "export_id", "session_id")),
    ]
    for export_id, body in enumerate(bodies):
        expected_validation, *expected_tables = parse_with_python(body)
        actual = [
            [row[1:] for row in rows if row[0] == export_id] for rows in actual_tables
        ]
        assert actual == [[expected_validation], *map(sorted, expected_tables)], body


def say(sender, created_at, text="hello"):
    return {"msgText": text, "msgType": sender, "createdAt": created_at}


def make_session_versions(spark, *bodies):
    rows = (export(export_id, body) for export_id, body in enumerate(bodies))
    return flatten.extract_session_versions(make_table_df(spark, "chat_exports", *rows))


def test_edge_case_files_match_python_parser(spark):
    assert_matches_python_parser(spark, EDGE_CASE_FILES)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(FILES, min_size=60, max_size=60))
def test_generated_files_match_python_parser(spark, bodies):
    assert_matches_python_parser(spark, bodies)


def test_preserves_numeric_literals(spark):
    body = '{"chatData": {"s": {"createdAt": 976000000.50, "sessionEndTime": [ 1e3, "2" ]}}}'
    times_df = make_session_versions(spark, body).select(*SESSION_TIME_FIELDS)
    assert sorted_rows(times_df) == [("976000000.50", None, '[1e3,"2"]')]


@pytest.mark.parametrize(
    "number", ["-0", "0", "1e400", "-1E400", "[-0]", '{"a":1e400}']
)
def test_preserves_signed_zero_and_overflowing_literals(spark, number):
    session_body = '{"chatData": {"s": {"createdAt": %s}}}' % number
    message_body = '{"chatData": {"s": {"conversation": [{"msgText": %s}]}}}' % number
    sessions_df = make_session_versions(spark, session_body, message_body)
    assert sorted_rows(sessions_df.select("createdAt")) == [(None,), (number,)]
    assert sorted_rows(flatten.explode_messages(sessions_df).select("msgText")) == [
        (number,)
    ]


def test_invalid_exports_are_quarantined_with_raw_body(spark, tmp_path):
    bodies = ['{"chatData": {}}', "cut {", '{"chatData": {"s": {}}}']
    shop = write_shop(
        tmp_path / "shop", chat_exports=[export(*args) for args in enumerate(bodies)]
    )
    queries.chat_export_validation(spark, shop, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/chat_exports/verdict=quarantine")
    assert sorted_rows(quarantine_df.select("status", "body")) == [
        ("incomplete", bodies[2]),
        ("malformed", bodies[1]),
    ]


def test_csv_export_preserves_message_text_and_order(spark, tmp_path, caplog):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    texts = [*EDGE_CASE_TEXTS, "", None]
    turns = [say("user", 99 - position, text) for position, text in enumerate(texts)]
    document = json.dumps(
        {"chatData": {"s2": {"conversation": turns}, "s1": {}}}, indent=2
    )
    (input_dir / "good one.json").write_text(document)
    (input_dir / "cut.json").write_text(document[:50])
    (input_dir / "empty.json").write_text("")
    (input_dir / "latin.json").write_bytes('{"chatData": {"é": {}}}'.encode("latin-1"))

    chat_files_to_csv(spark, str(input_dir), str(output_dir))
    result_df = chat_files_to_csv(spark, str(input_dir), str(output_dir))

    expected = [
        ["s2", text or "", "user", str(99 - position)]
        for position, text in enumerate(texts)
    ]
    assert read_csv_records(output_dir / "messages") == (
        ["session_id", *MESSAGE_FIELDS],
        expected,
    )
    assert [row.msgText for row in result_df.collect()] == [
        text or None for text in texts
    ]
    unreadable = sorted_rows(spark.read.parquet(f"{output_dir}/unreadable"))
    assert [Path(path).name for path, _ in unreadable] == [
        "cut.json",
        "empty.json",
        "latin.json",
    ]
    assert "3 unreadable" in caplog.text
