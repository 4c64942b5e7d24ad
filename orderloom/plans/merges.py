"""Current-state tables maintained by upserting batches.

Each table uses a deterministic ordering to select the latest version of a row. Merges are
therefore idempotent: batches can arrive out of order or twice, and an interrupted merge can
simply be retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.chat import flatten
from orderloom.chat.parsing import MESSAGE_FIELDS, SESSION_TIME_FIELDS
from orderloom.conversions import log
from orderloom.conversions.adjustments import CONVERSION_KEY, conversion_week
from orderloom.fulfilment.orders import current_versions, storage_period
from orderloom.functions.conditions import is_true
from orderloom.periods import DEFAULT_RUN_DATE
from orderloom.sources.merge_table import KeyIndex, MergeTable
from orderloom.sources.schemas import INT, LONG, SCHEMAS, TEXT, TIMESTAMP, struct_of
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.tables import read_table

# Age thresholds in days, used to split rows into settled, intermediate and recent batches when
# a table is built from history.
SETTLED_DAYS = 14
RECENT_DAYS = 5


class CurrentOrderLines:
    """Table of the current version of each order line."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = MergeTable(
            spark,
            f"{output_dir}/current_order_lines",
            SCHEMAS["order_lines"],
            keys=["line_id"],
            period=storage_period(),
        )

    def merge(self, order_lines: DataFrame) -> None:
        """Upsert order lines, keeping the stored version if it is newer."""
        self.table.merge(order_lines, current_versions)


class CurrentConversions:
    """Table of the last value sent for each ad conversion."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = struct_of(
            **dict.fromkeys((*CONVERSION_KEY, log.RUN_TIME_COLUMN), TEXT),
            adjusted_value=LONG,
        )
        path = f"{output_dir}/current_conversions"
        self.table = MergeTable(spark, path, schema, CONVERSION_KEY, conversion_week())

    def merge(self, logged_runs: DataFrame) -> None:
        """Upsert conversions, keeping the stored value if it comes from a later run."""
        batch = logged_runs.select(*log.LAST_SENT_COLUMNS)
        # The conversion time is part of the key, so a row never moves between weekly partitions.
        self.table.merge(batch, log.last_sent, within=self.table.periods_of(batch))


class CurrentChats:
    """Tables of the latest version of each chat session and only that version's messages."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        def build_table(name: str, **columns) -> MergeTable:
            schema = struct_of(
                session_id=TEXT, exported_at=TIMESTAMP, export_id=LONG, **columns
            )
            week = F.trunc(F.col("exported_at").cast("date"), "week")
            return MergeTable(
                spark, f"{output_dir}/{name}", schema, ["session_id"], week
            )

        self.sessions = build_table(
            "sessions", **dict.fromkeys(SESSION_TIME_FIELDS, TEXT)
        )
        self.messages = build_table(
            "messages", position=INT, **dict.fromkeys(MESSAGE_FIELDS, TEXT)
        )
        # Messages are partitioned by their session's week, so both tables share one index.
        self._weeks = KeyIndex(self.sessions)

    def merge(self, exports: DataFrame) -> None:
        """Upsert the sessions in `exports`, then replace messages for those that are current.

        Current versions are determined from the stored sessions, so retrying a batch that failed
        between the two table writes selects the same versions.
        """
        version_key = ["session_id", *flatten.VERSION_COLUMNS]
        sessions = flatten.extract_session_versions(exports)
        batch = materialize(
            flatten.get_latest_versions(sessions, *SESSION_TIME_FIELDS, "conversation")
        )
        affected_weeks = self._weeks.admit(batch)
        self.sessions.merge(
            batch.drop("conversation"),
            lambda combined: flatten.get_latest_versions(
                combined, *SESSION_TIME_FIELDS
            ),
            within=affected_weeks,
        )
        stored_sessions = self.sessions.read(self.sessions.periods_of(batch))
        upserted = batch.join(stored_sessions, version_key, "left_semi")
        self.messages.replace_keys(
            upserted, flatten.explode_messages(upserted, *version_key), affected_weeks
        )

    def overview(self) -> DataFrame:
        """Return each stored session with its export ID, timestamps and stored message count."""
        counts = self.messages.read().groupBy("session_id").count()
        sessions = self.sessions.read().join(counts, "session_id", "left")
        message_count = F.zeroifnull("count").alias("messages")
        return sessions.select(
            "session_id", "export_id", *SESSION_TIME_FIELDS, message_count
        )


def order_lines_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert all order lines into the current-state table, and return that table.

    Settled history is merged first, then the most recent days, which consumers are waiting for,
    and finally the days in between.
    """
    target = CurrentOrderLines(
        spark, output_dir or new_scratch_path(spark, "order-lines")
    )
    cutoffs = [run_date - timedelta(SETTLED_DAYS), run_date - timedelta(RECENT_DAYS)]
    order_lines = read_table(spark, data_dir, "order_lines")
    settled, intermediate, recent = split_into_batches(
        order_lines, F.col("report_date"), cutoffs
    )
    for batch in (settled, recent, intermediate):
        target.merge(batch)
    return target.table.read()


def adjustment_current_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert older and then recent logged runs, and return each conversion's latest value."""
    target = CurrentConversions(
        spark, output_dir or new_scratch_path(spark, "conversions")
    )
    cutoff = (run_date - timedelta(RECENT_DAYS)).isoformat()
    for batch in split_into_batches(
        read_table(spark, data_dir, "adjustment_log"),
        F.col(log.RUN_TIME_COLUMN),
        [cutoff],
    ):
        target.merge(batch)
    return target.table.read()


def chat_session_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert settled and then newer chat exports, and return the current sessions."""
    target = CurrentChats(spark, output_dir or new_scratch_path(spark, "chats"))
    exports = read_table(spark, data_dir, "chat_exports")
    for batch in split_into_batches(
        exports, F.col("exported_at"), [run_date - timedelta(SETTLED_DAYS)]
    ):
        target.merge(batch)
    return target.overview()


def split_into_batches(
    df: DataFrame, arrival_time: Column, cutoffs: Sequence[date | str]
) -> list[DataFrame]:
    """Split `df` by `arrival_time` at the ascending `cutoffs`. Nulls go into the first batch."""
    bound_conditions = [
        F.lit(True),
        *(arrival_time >= cutoff for cutoff in cutoffs),
        F.lit(False),
    ]
    return [
        df.filter(start & ~is_true(end)) for start, end in pairwise(bound_conditions)
    ]
