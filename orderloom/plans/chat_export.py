"""Convert a directory of chat exports to CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.chat import flatten
from orderloom.operators.aggregates import union_all
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.json_files import JsonFileSource
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import write_parquet

_log = logging.getLogger(__name__)


def chat_files_to_csv(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the messages from all JSON files in `input_dir` as CSV, overwriting earlier output.

    The CSV is written to `<output_dir>/messages`. There is no shuffle, so each conversation stays
    contiguous and in order. Unreadable files are logged and quarantined in the table
    `<output_dir>/unreadable`. Returns the messages read back from the CSV.
    """
    source = JsonFileSource(spark, input_dir)
    # Opening many small files is the bottleneck, so materialize once for both outputs.
    parsed_files = materialize(flatten.parse_files(source.texts()))

    sessions = flatten.explode_sessions(parsed_files, "sessions")
    messages = flatten.explode_messages(sessions, "session_id").drop("position")
    write_csv(messages, f"{output_dir}/messages")

    malformed_files = parsed_files.filter(F.isnull("sessions")).select("path", "body")
    empty_files = source.empty_files()
    unreadable_files = write_parquet(
        union_all([malformed_files, empty_files]), f"{output_dir}/unreadable"
    )
    if count := unreadable_files.count():
        _log.warning(
            "%d unreadable chat files are listed in %s/unreadable", count, output_dir
        )

    return read_csv(spark, f"{output_dir}/messages", messages.schema)
