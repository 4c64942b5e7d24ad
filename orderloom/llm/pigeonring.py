"""Links 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Based on Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
Arrange the m segments of a fingerprint in a ring. If two fingerprints differ in at most d bits, a
chain starts at some segment such that, for every n, its first n segments differ in at most
n * d / m bits. With m = d + 1 these thresholds are 0, 1, 2 and so on, and prune in three steps:

1. The first segment is equal. Spark shuffles each fingerprint to one bucket per segment.
2. The next two segments differ in at most two bits, so four of their six pieces are equal. Tasks
   sort their buckets by each combination of four pieces, and only matching rows become candidates.
3. Candidates are dropped at the first chain prefix that exceeds its threshold. Only the remaining
   ones get the full Hamming distance check.

Tasks skip candidates that are already connected, and emit a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    expand_ranges,
    find_run_boundaries,
    slice_by_weight,
    rebatch_by_key,
)
from orderloom.operators.joins import lookup_join
from orderloom.session import shuffle_partitions
from orderloom.shipping import ship_package
from orderloom.sources.scratch import materialize

FINGERPRINT_BITS = 64

_SORTED_SEGMENTS = 2
_PIECES_PER_SEGMENT = 3
_CANDIDATES_PER_BATCH = 1 << 20
# A heavily skewed bucket is split into up to this many blocks even if it would fit in memory.
_HOT_BUCKET_BLOCKS = 8


@dataclass(frozen=True)
class RingLayout:
    """Segment layout and chain thresholds for a Hamming distance of at most `max_distance`."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def chain_bits(self, start: int, length: int) -> np.ndarray:
        """Return the bit positions of `length` consecutive segments, beginning at `start`."""
        start_bit, end_bit = (
            FINGERPRINT_BITS * segment // self.segments
            for segment in (start, start + length)
        )
        return np.arange(start_bit, end_bit) % FINGERPRINT_BITS

    def sort_masks(self, start: int) -> list[np.uint64]:
        """Return masks such that any pair with a valid chain from `start` matches under one."""
        max_mismatches = min(_SORTED_SEGMENTS, self.max_distance)
        chain = self.chain_bits(start, 1 + max_mismatches)
        pieces = np.array_split(
            self.chain_bits(start + 1, max_mismatches),
            _PIECES_PER_SEGMENT * max_mismatches or 1,
        )
        return [
            _bit_mask(chain) & ~_bit_mask([bit for piece in ignored for bit in piece])
            for ignored in combinations(pieces, max_mismatches)
        ]

    def within_budgets(self, start: int, differences: np.ndarray) -> np.ndarray:
        """Return indices of the XORed pairs whose chain from `start` meets every threshold."""
        candidates = np.arange(len(differences))
        for length in range(1, self.segments):
            distances = np.bitwise_count(
                differences[candidates] & _bit_mask(self.chain_bits(start, length))
            )
            candidates = candidates[
                distances <= length * self.max_distance // self.segments
            ]
        return candidates


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 1_000_000
) -> DataFrame:
    """Return (`fingerprint`, `linked`) edges spanning the graph of pairs within `max_distance`.

    The edges have the same connected components as the full graph. `fingerprints` must have
    distinct 64-bit integers in the `fingerprint` column. Buckets that exceed twice `block_rows` or
    are heavily skewed are split into blocks, and every pair of blocks is compared in some task.
    This bounds task memory without losing any links.
    """
    ship_package(fingerprints.sparkSession)
    ring = RingLayout(max_distance)

    def find_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell"):
            cells, starts, values = (column.to_numpy() for column in table.columns)
            for start in np.unique(starts).tolist():
                members = values[starts == start]
                roots = _find_cell_components(
                    ring, start, cells[starts == start], members.view(np.uint64)
                )
                is_non_root = members != members[roots]
                yield pa.record_batch(
                    {
                        "fingerprint": members[is_non_root],
                        "linked": members[roots[is_non_root]],
                    }
                )

    # Sorting by fingerprint as well keeps the spanning forest deterministic across task retries.
    return (
        _assign_cells(fingerprints, ring, block_rows)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(find_cell_edges, "fingerprint long, linked long")
    )


def _assign_cells(
    fingerprints: DataFrame, ring: RingLayout, block_rows: int
) -> DataFrame:
    """Return `cell`, `start` and `fingerprint` rows. A cell is a bucket or a pair of its blocks."""
    masks = [
        int(_bit_mask(ring.chain_bits(start, 1)).view(np.int64))
        for start in range(ring.segments)
    ]
    segments = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = fingerprints.select(
        "fingerprint", F.posexplode(segments).alias("start", "segment")
    )
    entries = entries.select(
        "fingerprint", "start", F.xxhash64("start", "segment").alias("bucket")
    )

    num_fingerprints = fingerprints.count()
    rows_per_task = (
        num_fingerprints * ring.segments / shuffle_partitions(fingerprints.sparkSession)
    )
    skew_threshold = max(
        1000,
        rows_per_task,
        4 * num_fingerprints / 2 ** (FINGERPRINT_BITS // ring.segments),
    )
    skew_blocks = F.least(
        F.ceil(2 * F.count("*") / skew_threshold), F.lit(_HOT_BUCKET_BLOCKS)
    )
    required_blocks = F.greatest(skew_blocks, F.ceil(F.count("*") / block_rows))
    large_buckets = (
        entries.groupBy("bucket")
        .agg(required_blocks.alias("blocks"))
        .filter(F.col("blocks") > 2)
    )

    num_blocks = F.coalesce("blocks", F.lit(2))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block_ids = F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block_id)
    with_block_counts = lookup_join(entries, materialize(large_buckets), "bucket")
    block_pairs = with_block_counts.withColumn("other", F.explode(other_block_ids))
    cell = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return block_pairs.select(cell.alias("cell"), "start", "fingerprint")


def _find_cell_components(
    ring: RingLayout, start: int, cells: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the root index of each value's connected component within its cell."""
    roots = np.arange(len(values))
    # Linking adjacent rows first merges dense clusters, so the exhaustive pass can skip them.
    for max_candidates in (1, len(values)):
        for mask in ring.sort_masks(start):
            for left, right in _generate_candidate_pairs(
                cells, values, mask, roots, max_candidates
            ):
                differences = values[left] ^ values[right]
                candidates = ring.within_budgets(start, differences)
                matches = candidates[
                    np.bitwise_count(differences[candidates]) <= ring.max_distance
                ]
                _union_components(roots, left[matches], right[matches])
    return roots


def _generate_candidate_pairs(
    cells: np.ndarray,
    values: np.ndarray,
    mask: np.uint64,
    roots: np.ndarray,
    max_candidates: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with its cell's next `max_candidates` unlinked rows that match under `mask`."""
    keys = values & mask
    order = np.lexsort((roots, keys, cells))
    group_keys = cells[order], keys[order]
    group_ends, component_ends = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            find_run_boundaries(*group_keys),
            find_run_boundaries(*group_keys, roots[order]),
        )
    )
    pair_counts = np.minimum(group_ends - component_ends, max_candidates)
    for rows in slice_by_weight(pair_counts, _CANDIDATES_PER_BATCH):
        right = expand_ranges(component_ends[rows], pair_counts[rows])
        yield np.repeat(order[rows], pair_counts[rows]), order[right]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place, using union-find with full path compression."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _bit_mask(bits: np.ndarray | list[int]) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))
