"""Range-partition records into shards of nearly equal size, using only DataFrame functions.

A size-weighted sample of the keys provides quantile split points for key ranges. The actual size of
each range is then computed. A range is oversized if it is too large for one task to sort, or if it
spans an ideal shard boundary and is too coarse to place that boundary accurately. Oversized ranges
are resampled and subdivided. A shard consists of consecutive ranges, so no task has to process an
entire shard.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import accumulate, count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from orderloom.llm.corpus import nested_literal, uniform, unique_column_name
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import materialize

_SAMPLES_PER_RANGE = 16
_SUBDIVISIONS = 24


class _RangeStats(NamedTuple):
    rows: int
    size: int
    largest: int


def assign_shards(
    records: DataFrame,
    key: Column,
    tiebreak: Column,
    size: Column,
    num_shards: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the consecutive position in the shard, in `key` order.

    Each shard boundary deviates from its ideal position by at most about `tolerance` of a shard,
    plus half a record. Records with the same key stay together unless that key is too large to meet
    the tolerance, in which case it is split by `tiebreak`. Null keys sort first. Sizes that are
    null or below 1 count as 1. Records with the same `key` and `tiebreak` get adjacent slots in one
    shard. Some shards may be empty if records are few or very large. Existing `shard` and `slot`
    columns are overwritten.

    Only a sample and a few aggregates per range are collected to the driver. The number of ranges
    scales with `num_shards` and the session's shuffle partitions, not with the record count.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    sort_key = F.struct(key.alias("key"), tiebreak.alias("tiebreak"))
    weight = F.greatest(size.cast("long"), F.lit(1))
    keys_df = materialize(records.select(sort_key.alias("place"), weight.alias("size")))
    splitters, ranges = _find_splitters(keys_df, num_shards, tolerance)

    total_size = sum(r.size for r in ranges)
    shard_row_counts = [0] * num_shards
    shard_by_range = []
    slot_offsets = []
    for stats, end_offset in zip(
        ranges, accumulate(r.size for r in ranges), strict=True
    ):
        shard = min(
            num_shards - 1,
            (2 * end_offset - stats.size) * num_shards // max(2 * total_size, 1),
        )
        shard_by_range.append(shard)
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += stats.rows

    range_col = unique_column_name(records, "range")
    bucketed_df = records.withColumn(
        range_col, _range_index(sort_key, splitters, keys_df.schema["place"].dataType)
    )
    position_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key)) - 1
    )
    return bucketed_df.withColumns(
        {
            "shard": nested_literal(shard_by_range, "array<int>")[F.col(range_col)],
            "slot": nested_literal(slot_offsets, "array<long>")[F.col(range_col)]
            + position_in_range,
        }
    ).drop(range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet to the new directory `path`, partitioned by shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_splitters(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[dict], list[_RangeStats]]:
    """Refine split points until no oversized range can be split; return them with range stats."""
    num_tasks = max(num_shards, shuffle_partitions(keys_df.sparkSession))
    splitters: list[dict] = []
    for iteration in count():
        range_index = _range_index(
            F.col("place"), splitters, keys_df.schema["place"].dataType
        )
        bucketed_df = keys_df.withColumn("range", range_index)
        ranges = _collect_range_stats(bucketed_df, len(splitters) + 1)
        split_counts = _compute_split_counts(ranges, num_shards, num_tasks, tolerance)
        new_splitters = (
            _subdivide_ranges(bucketed_df, splitters, ranges, split_counts, iteration)
            if any(split_counts)
            else splitters
        )
        if len(new_splitters) == len(splitters):
            break
        splitters = new_splitters
    return splitters, ranges


def _range_index(
    sort_key: Column, splitters: list[dict], sort_key_type: DataType
) -> Column:
    """Count the splitters less than or equal to `sort_key`, using binary search."""
    splitter_array = nested_literal(splitters, ArrayType(sort_key_type))
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(nested_literal(steps, "array<int>"), F.lit(0), advance)


def _collect_range_stats(bucketed_df: DataFrame, num_ranges: int) -> list[_RangeStats]:
    stats_df = bucketed_df.groupBy("range").agg(
        F.count("*"), F.sum("size"), F.max("size")
    )
    stats_by_range = {
        range_index: _RangeStats(*values) for range_index, *values in stats_df.collect()
    }
    return [
        stats_by_range.get(range_index, _RangeStats(0, 0, 0))
        for range_index in range(num_ranges)
    ]


def _compute_split_counts(
    ranges: list[_RangeStats], num_shards: int, num_tasks: int, tolerance: float
) -> list[int]:
    """Return the number of subranges to split each range into, or 0 if it is not oversized."""
    total_size = max(sum(stats.size for stats in ranges), 1)
    split_counts = []
    for stats, end_offset in zip(
        ranges, accumulate(r.size for r in ranges), strict=True
    ):
        spans_boundary = (end_offset - stats.size) * num_shards // total_size != (
            end_offset - 1
        ) * num_shards // total_size
        size_limit = min(
            total_size / num_tasks,
            tolerance * total_size / num_shards if spans_boundary else total_size,
        )
        is_oversized = stats.size - stats.largest > size_limit
        split_counts.append(
            max(_SUBDIVISIONS, 4 * num_tasks * stats.size // total_size)
            if is_oversized
            else 0
        )
    return split_counts


def _subdivide_ranges(
    bucketed_df: DataFrame,
    splitters: list[dict],
    ranges: list[_RangeStats],
    split_counts: list[int],
    seed: int,
) -> list[dict]:
    """Return `splitters` merged with quantiles of a size-weighted sample of oversized ranges."""
    sample_rates = [
        _SAMPLES_PER_RANGE * n / max(r.size, 1)
        for r, n in zip(ranges, split_counts, strict=True)
    ]
    expected_draws = (
        F.col("size") * nested_literal(sample_rates, "array<double>")[F.col("range")]
    )
    sample_df = bucketed_df.filter(uniform("place", seed=seed) < expected_draws)
    # A record large enough to always be sampled is weighted by its expected number of draws.
    weighted_df = sample_df.groupBy("range", "place").agg(
        F.sum(F.greatest(expected_draws, F.lit(1.0))).alias("n")
    )
    samples_by_range = defaultdict(list)
    for row in (
        weighted_df.orderBy("place").select("range", F.to_json("place"), "n").collect()
    ):
        samples_by_range[row[0]].append((json.loads(row[1]), row[2]))

    new_splitters: list[dict] = []
    for range_index in range(len(ranges)):
        accumulated_weight = 0.0
        for sort_key, weight in samples_by_range[range_index]:
            if accumulated_weight >= min(
                _SAMPLES_PER_RANGE, len(samples_by_range[range_index]) / 2
            ):
                new_splitters.append(
                    _next_split_point(
                        sort_key, new_splitters[-1] if new_splitters else None
                    )
                )
                accumulated_weight = 0.0
            accumulated_weight += weight
        new_splitters += splitters[range_index : range_index + 1]
    return [splitter for splitter, _ in groupby(new_splitters)]


def _next_split_point(sort_key: dict, previous_splitter: dict | None) -> dict:
    """Split at the start of the key, or at its tiebreak if the previous splitter has that key."""
    if previous_splitter is not None and previous_splitter.get("key") == sort_key.get(
        "key"
    ):
        return sort_key
    return {"key": sort_key.get("key")}
