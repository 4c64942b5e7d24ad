"""A versioned Parquet table that supports upserts with concurrent readers.

Plain Parquet has no MERGE, and overwriting in place loses data if the job fails midway. Merges are
therefore copy-on-write: the affected partitions (periods) are written to a new directory, then
committed by publishing a small version manifest that lists the active directories:

    <path>/data/<write id>/period=<period>/part-*.parquet
    <path>/versions/<number>.json

Readers see the previous version until the manifest exists. Only one job may write at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from orderloom.operators.bloom import might_contain
from orderloom.operators.joins import estimated_bytes, selective_join
from orderloom.sources.files import Folder
from orderloom.sources.schemas import LONG, TEXT, struct_of

Reducer = Callable[[DataFrame], DataFrame]

# Rewritten partitions up to this size are compacted. Larger ones keep their layout, unshuffled.
SMALL_PERIOD_BYTES = 64 * 1024**2

_KEY_HASH = "key_hash"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the write IDs in each partition, and the last source batch or version read."""

    schema: dict
    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    progress: int | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, number: int | None = None
    ) -> TableVersion | None:
        """Load version `number` (default: latest) of the table at `path`, or None if absent."""
        versions_dir = Folder(spark, f"{path}/versions")
        if number is None:
            number = max(
                (int(name.split(".")[0]) for name in versions_dir.names()), default=0
            )
        manifest = versions_dir.read(f"{number}.json")
        return cls(**json.loads(manifest)) if manifest else None

    def includes(self, batch_id: int | None) -> bool:
        """Return whether `batch_id` has already been committed."""
        return None not in (batch_id, self.progress) and batch_id <= self.progress

    def folders(self, path: str, periods: Collection[str] | None = None) -> list[str]:
        """Return this version's data directories, optionally limited to `periods`."""
        return [
            f"{path}/data/{write_id}/period={period}"
            for period, write_ids in self.writes.items()
            if periods is None or period in periods
            for write_id in write_ids
        ]

    def read(
        self, spark: SparkSession, path: str, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read this version's rows, optionally limited to `periods`."""
        schema = StructType.fromJson(self.schema)
        if folders := self.folders(path, periods):
            return spark.read.schema(schema).parquet(*folders)
        return spark.createDataFrame([], schema).limit(0)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the `MergeTable` at `path`."""
    return _read_latest_version(spark, path).read(spark, path)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data directories that the latest version of the `MergeTable` does not reference.

    A retention job may delete them, provided no job is writing to the table.
    """
    active_dirs = set(_read_latest_version(spark, path).folders(path))
    write_dirs = (
        f"{path}/data/{write_id}" for write_id in Folder(spark, f"{path}/data").names()
    )
    folders = (
        f"{parent}/{name}"
        for parent in write_dirs
        for name in Folder(spark, parent).names()
    )
    return [folder for folder in folders if folder not in active_dirs]


def _read_latest_version(spark: SparkSession, path: str) -> TableVersion:
    if version := TableVersion.load(spark, path):
        return version
    raise FileNotFoundError(f"nothing has been merged into {path}")


class MergeTable:
    """A table keyed by `keys` and partitioned by `period`, a coarse date or a short plain label.

    A merge rewrites only the partitions that contain the incoming keys, and shuffles only the
    matching rows. It finds those partitions by scanning the key columns. Callers that know the
    candidate partitions, from the keys themselves or a `KeyIndex`, can pass them as `within` to
    prune all others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        period: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        period = F.lit("all") if period is None else period
        self._period = F.coalesce(period.cast("string"), F.lit("none")).alias("period")

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to `periods`."""
        return self._read(self._version(), periods)

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the partitions `df` would be written to. Periods are few, so collecting is safe."""
        return {row.period for row in df.select(self._period).distinct().collect()}

    def merge(
        self,
        updates: DataFrame,
        reducer: Reducer,
        batch_id: int | None = None,
        within: Collection[str] | None = None,
    ) -> None:
        """Upsert `updates`, applying `reducer` to the union of existing and incoming rows.

        `reducer` returns the rows to keep, and must not change rows whose key is not in `updates`.
        Additive reducers are not idempotent: pass increasing `batch_id`s so that batches that were
        already merged are skipped.
        """
        base_version = self._version()
        if base_version.includes(batch_id):
            return
        periods = self._periods_holding(base_version, updates, within)
        candidates, untouched = self._split(base_version, periods, updates)
        self._commit(
            base_version,
            periods,
            reducer(candidates.unionByName(updates)),
            batch_id,
            untouched,
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` unchanged, unless `batch_id` has already been committed."""
        base_version = self._version()
        if not base_version.includes(batch_id):
            self._commit(base_version, (), df, batch_id)

    def insert_new(self, df: DataFrame) -> None:
        """Insert one row for each key not yet in the table. A row's key must determine its period.

        Only the key columns of the target partitions are read, and nothing is rewritten.
        """
        base_version = self._version()
        new_df = df.dropDuplicates(self.keys)
        if base_version.writes:
            existing_df, _ = self._split(base_version, self.periods_of(df), df)
            new_df = new_df.join(existing_df.select(*self.keys), self.keys, "left_anti")
        self._commit(base_version, (), new_df)

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, within: Collection[str] | None = None
    ) -> None:
        """Delete every existing row that matches a non-null key in `keys`, and insert `df`."""
        base_version = self._version()
        periods = self._periods_holding(base_version, keys, within)
        candidates, untouched = self._split(base_version, periods, keys)
        retained_df = candidates.join(keys.select(*self.keys), self.keys, "left_anti")
        self._commit(
            base_version, periods, retained_df.unionByName(df), untouched=untouched
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        base_version = self._version()
        self._commit(base_version, base_version.writes, df)

    def refresh_from(self, source: MergeTable, aggregate: Reducer) -> None:
        """Incrementally refresh this summary table from `source`, which has the same partitioning.

        Only partitions that changed since the last refresh are recomputed, however many versions
        ago that was, so a failure between the two tables' commits loses no data.
        """
        base_version = self._version()
        source_version = source._version()
        synced_writes = source._version(base_version.progress or 0).writes
        changed_periods = {
            p
            for p in {*synced_writes, *source_version.writes}
            if synced_writes.get(p) != source_version.writes.get(p)
        }
        if changed_periods:
            self._commit(
                base_version,
                changed_periods,
                aggregate(source._read(source_version, changed_periods)),
                source_version.number,
            )

    def _version(self, number: int | None = None) -> TableVersion:
        return TableVersion.load(self.spark, self.path, number) or TableVersion(
            self.schema.jsonValue()
        )

    def _read(
        self, version: TableVersion, periods: Collection[str] | None = None
    ) -> DataFrame:
        return version.read(self.spark, self.path, periods)

    def _hashed(self, df: DataFrame) -> DataFrame:
        """Add a key hash column. Matching on it is null-safe, and collisions only add extra work."""
        typed_keys = (F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        return df.withColumn(_KEY_HASH, F.xxhash64(*typed_keys))

    def _periods_holding(
        self, version: TableVersion, df: DataFrame, within: Collection[str] | None
    ) -> set[str]:
        if not version.folders(self.path, within):
            return set()
        existing_df = self._hashed(self._read(version, within))
        first_key_field = self.schema[self.keys[0]]
        if within is None and isinstance(first_key_field.dataType, IntegralType):
            # IDs tend to increase over time, so a range filter lets the scan skip older files.
            key = F.col(first_key_field.name)
            min_key, max_key = df.agg(F.min(key), F.max(key)).first()
            existing_df = existing_df.filter(
                key.between(min_key, max_key) | key.isNull()
            )
        return _find_matching_periods(
            existing_df.select(_KEY_HASH, self._period), self._hashed(df)
        )

    def _split(
        self, version: TableVersion, periods: Collection[str], df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows in `periods` by Bloom filter into possible key matches and non-matches."""
        existing_df = self._read(version, periods)
        if not version.folders(self.path, periods):
            return existing_df, existing_df
        hashed_df = self._hashed(existing_df)
        may_match = might_contain(self._hashed(df), _KEY_HASH)
        return hashed_df.filter(may_match).drop(_KEY_HASH), hashed_df.filter(
            ~may_match
        ).drop(_KEY_HASH)

    def _commit(
        self,
        base_version: TableVersion,
        replaced_periods: Collection[str],
        df: DataFrame,
        progress: int | None = None,
        untouched: DataFrame | None = None,
    ) -> None:
        """Write `df` and the `untouched` rows, and commit them in place of `replaced_periods`."""
        new_df = df.select(*self.schema.names, self._period)
        copied_df = (
            new_df.limit(0)
            if untouched is None
            else untouched.select("*", self._period)
        )
        # Rebalancing avoids small files regardless of the task count, and splits large partitions.
        if estimated_bytes(copied_df) <= SMALL_PERIOD_BYTES * max(
            len(replaced_periods), 1
        ):
            output_df = new_df.unionByName(copied_df).hint("rebalance", "period")
        else:
            output_df = new_df.hint("rebalance", "period").unionByName(copied_df)

        write_id = uuid4().hex[:12]
        write_dir = f"{self.path}/data/{write_id}"
        output_df.write.parquet(write_dir, partitionBy="period")
        writes = {
            period: ids
            for period, ids in base_version.writes.items()
            if period not in replaced_periods
        }
        for name in Folder(self.spark, write_dir).names():
            period = name.removeprefix("period=")
            writes[period] = [*writes.get(period, []), write_id]

        progress = base_version.progress if progress is None else progress
        version = TableVersion(
            self.schema.jsonValue(), base_version.number + 1, writes, progress
        )
        versions_dir = Folder(self.spark, f"{self.path}/versions")
        versions_dir.publish(f"{version.number}.json", json.dumps(asdict(version)))


class KeyIndex:
    """An index from each key of `table` to every partition it has been written to.

    Use it when the partition cannot be derived from the key. It stores eight bytes per key and
    partition, so lookups are far cheaper than scanning the table. The index is append-only and is
    written before the data, so a job failure cannot leave a row unindexed.
    """

    def __init__(self, table: MergeTable) -> None:
        self._table = table
        schema = struct_of(**{_KEY_HASH: LONG}, place=TEXT)
        self._entries = MergeTable(
            table.spark, f"{table.path}/key_index", schema, [_KEY_HASH]
        )

    def admit(self, updates: DataFrame) -> set[str]:
        """Index `updates` and return the partitions that may already contain its keys."""
        hashed_df = self._table._hashed(updates)
        periods = set()
        if self._entries._version().writes:
            index_df = self._entries.read().withColumnRenamed("place", "period")
            periods = _find_matching_periods(index_df, hashed_df)
        elif self._table._version().writes:
            # The table was populated without an index, so backfill it first.
            self._add(self._table.read())
            return self.admit(updates)
        self._add(updates)
        return periods

    def _add(self, df: DataFrame) -> None:
        entries = self._table._hashed(df).select(
            _KEY_HASH, self._table._period.alias("place")
        )
        self._entries.append(entries.distinct())


def _find_matching_periods(existing_df: DataFrame, keys_df: DataFrame) -> set[str]:
    matches = selective_join(
        existing_df, keys_df.select(_KEY_HASH).distinct(), _KEY_HASH
    )
    return {row.period for row in matches.select("period").distinct().collect()}
