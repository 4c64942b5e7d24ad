"""Exact deduplication by a tree-merge of sorted digest runs.

Each partition sorts the SHA-256 digests of its texts into a run, with one entry per distinct text.
The runs are then shuffled in binomial rounds. A `team` is a group of partitions that share the
digest range, and each round combines `fan_in` teams into one. Each member owns one `part` of the
range and merges the runs it receives. Ranges shrink as teams grow, so a task handles about one
partition's worth of entries per round and no task holds the full dataset. Duplicates cause no skew:
a text with a billion copies is one entry per run from the first level on.

Equality is verified twice. At every level, entries merge only if both the digest and an independent
64-bit hash match. At the end, the texts of all merged entries are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import pack, find_run_boundaries, unpack_binary_column
from orderloom.llm.corpus import document_key, filter_by_decisions, text_or_empty
from orderloom.operators.joins import bloom_prefilter, salted_join
from orderloom.shipping import ship_package
from orderloom.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

# Numbers are big-endian, so that a bytewise sort orders by content and puts the row to keep first.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("text_hash", ">i8"),
        ("lacks_id", "?"),
        ("priority", ">u8"),
        ("row", ">i8"),
        ("count", ">i8"),
    ]
)
# XORing a signed id with its mask gives an unsigned priority that is lowest for the id to keep.
_PRIORITY_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}
_RUNS_SCHEMA = "team long, part long, run binary"
_GROUPS_SCHEMA = (
    "digest binary, text_hash long, keep_id long, keep_row long, group_size long"
)


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digests, so neither is dropped as a duplicate."""


def find_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = 4
) -> DataFrame:
    """Group identical texts and choose the row with the smallest or largest id in each group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and the `document` key for every
    row. Full texts are compared without normalisation, and null equals empty. A row with a null id
    is kept only if no row in its group has an id. Duplicate rows of one document also count as
    duplicates, and only one is marked `kept`.

    `fan_in` runs are merged at a time. The default covers two levels of the binomial tree in each
    round, which halves the number of shuffles.
    """
    if keep not in _PRIORITY_MASKS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    ship_package(documents.sparkSession)
    hashed_df = materialize(
        documents.select(
            document_key().alias("document"),
            _content().alias("content"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups_df = materialize(_tree_merge(hashed_df, _PRIORITY_MASKS[keep], fan_in))
    _check_digest_collisions(documents, groups_df)

    keyed_groups_df = groups_df.withColumn("content", F.struct("digest", "text_hash"))
    doc_id = F.col("document.doc_id")
    is_unique = F.isnull("group_size")
    return salted_join(
        hashed_df, keyed_groups_df.drop("digest", "text_hash"), "content"
    ).select(
        doc_id,
        F.when(is_unique, doc_id).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("content.digest")).alias("text_sha256"),
        "document",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return one row per distinct text, as chosen by `find_exact_duplicates`, with all columns."""
    return filter_by_decisions(documents, find_exact_duplicates(documents, keep))


def _content() -> Column:
    text = text_or_empty()
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("text_hash")
    )


def _tree_merge(
    hashed_df: DataFrame, priority_mask: np.uint64, fan_in: int
) -> DataFrame:
    """Merge the runs of all partitions and return one row for each duplicated text."""
    partition_id = F.spark_partition_id().alias("leaf")
    leaves_df = hashed_df.select("content.*", "document.doc_id", "row", partition_id)
    first_fan_in, *remaining_fan_ins = _plan_merge_fan_ins(
        leaves_df.rdd.getNumPartitions(), fan_in
    )

    def sort_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [
            (batch["leaf"][0].as_py(), _entries(batch, priority_mask))
            for batch in batches
        ]
        if runs:
            yield _partition_run(
                _merge_sorted_runs([run for _, run in runs]),
                runs[0][0] // first_fan_in,
                first_fan_in,
            )

    def merge_round(runs_df: DataFrame, round_fan_in: int, parts: int) -> DataFrame:
        def merge_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            run = _merge_sorted_runs(
                [unpack_binary_column(table["run"], _ENTRY_DTYPE)[0]]
            )
            return pa.Table.from_batches(
                [_partition_run(run, key[0].as_py() // round_fan_in, parts)]
            )

        return runs_df.groupBy("team", "part").applyInArrow(merge_group, _RUNS_SCHEMA)

    def merge_root(table: pa.Table) -> pa.Table:
        run = _merge_sorted_runs([unpack_binary_column(table["run"], _ENTRY_DTYPE)[0]])
        return _build_groups_table(run[run["count"] > 1], priority_mask)

    runs_df, parts = leaves_df.mapInArrow(sort_leaf, _RUNS_SCHEMA), first_fan_in
    for round_fan_in in remaining_fan_ins:
        parts *= round_fan_in
        runs_df = merge_round(runs_df, round_fan_in, parts)
    return runs_df.groupBy("part").applyInArrow(merge_root, _GROUPS_SCHEMA)


def _plan_merge_fan_ins(partitions: int, fan_in: int) -> list[int]:
    """Return the fan-in of each round needed to merge all partitions into one group."""
    fan_ins = []
    while partitions > fan_in:
        fan_ins.append(fan_in)
        partitions = -(-partitions // fan_in)
    return [*fan_ins, max(partitions, 1)]


def _entries(batch: pa.RecordBatch, priority_mask: np.uint64) -> np.ndarray:
    """Convert one batch to a sorted, deduplicated run."""
    entries = np.empty(batch.num_rows, _ENTRY_DTYPE)
    entries["digest"] = unpack_binary_column(batch["digest"], _ENTRY_DTYPE["digest"])[0]
    entries["text_hash"] = batch["text_hash"]
    entries["lacks_id"] = batch["doc_id"].is_null()
    entries["priority"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ priority_mask
    )
    entries["row"] = batch["row"]
    entries["count"] = 1
    return _merge_sorted_runs([entries])


def _merge_sorted_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted runs, keeping the first entry for each text and summing its counts.

    NumPy's stable sort is a natural merge sort: it detects the sorted runs and merges them.
    """
    raw_entries = np.concatenate(
        [run.view(f"S{_ENTRY_DTYPE.itemsize}") for run in runs]
    )
    entries = np.sort(raw_entries, kind="stable").view(_ENTRY_DTYPE)
    group_starts = find_run_boundaries(entries["digest"], entries["text_hash"])[:-1]
    merged = entries[group_starts]
    merged["count"] = np.add.reduceat(entries["count"], group_starts)
    return merged


def _partition_run(run: np.ndarray, team: int, parts: int) -> pa.RecordBatch:
    """Range-partition a run by digest prefix into `parts` ranges, each tagged with `team`."""
    prefixes = run.view(np.uint8).reshape(len(run), -1)[:, :4].view(">u4").ravel()
    part_ids = (prefixes.astype(np.int64) * parts) >> 32
    bounds = find_run_boundaries(part_ids)
    team_ids = np.full(len(bounds) - 1, team)
    return pa.record_batch(
        {"team": team_ids, "part": part_ids[bounds[:-1]], "run": pack(run, bounds)}
    )


def _build_groups_table(run: np.ndarray, priority_mask: np.uint64) -> pa.Table:
    keep_ids = (run["priority"] ^ priority_mask).view(np.int64)
    return pa.table(
        {
            "digest": pack(run["digest"], np.arange(len(run) + 1)),
            "text_hash": run["text_hash"].astype(np.int64),
            "keep_id": pa.array(keep_ids, mask=run["lacks_id"].copy()),
            "keep_row": run["row"].astype(np.int64),
            "group_size": run["count"].astype(np.int64),
        }
    )


def _check_digest_collisions(documents: DataFrame, groups_df: DataFrame) -> None:
    """Raise if any duplicate group contains different texts. A task shuffles each text only once."""
    texts_df = documents.select(
        text_or_empty().alias("text"), _content()["text_hash"].alias("text_hash")
    )
    distinct_texts_df = (
        bloom_prefilter(texts_df, groups_df, "text_hash").select("text").distinct()
    )
    collision = (
        distinct_texts_df.groupBy(_content().alias("content"))
        .count()
        .filter("count > 1")
        .first()
    )
    if collision:
        raise DigestCollisionError(
            f"different texts have the digest {collision.content.digest.hex()}"
        )
