"""Mixes sources to target weights by balanced sampling with the cube method.

Based on Deville and Tille, "Efficient balanced sampling: the cube method" (2004). All documents of
a source have the same expected number of copies, say 1.4. Each gets the integer part, and the
fractional part is its inclusion probability for one extra copy. The *flight phase* randomly moves
these probabilities to 0 or 1 within the null space of two balancing constraints, preserving the
source's expected word and document counts. That leaves at most two documents undecided. The
*landing phase* resolves those by relaxing first the document constraint, then the word constraint.

The flight phase runs on blocks of bounded size, and undecided documents are pooled into new blocks
for the next round. The landing phase runs once per source regardless of its size, so the source's
total deviates from the target by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import document_key, unique_column_name, text_or_empty
from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import salted_join
from orderloom.operators.ranking import number_rows, with_running_totals
from orderloom.shipping import ship_package
from orderloom.sources.scratch import materialize

MAX_REPEATS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, cycling `pattern` over sources by code point, nulls last."""
    sources = materialize(documents.select("source").distinct())
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weight = F.lit([float(value) for value in pattern])[
        (F.col("number") - 1) % len(pattern)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    total_fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    block_rows: int = 512,
) -> DataFrame:
    """Compute how many `copies` of each row to include in the mixture.

    `documents` requires a `source` column, and `weights` has `source` and `weight`. A budget of
    `total_fraction` of all words is allocated to the sources by weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed to the other sources.
    Null is treated as a regular source; sources without a positive weight get no copies.

    Returns one row per input row with `doc_id`, `size` in words, `source_size`, the source's
    `target`, `taken` words, `copies`, `source` and the `document` key. Null and blank texts have
    size 0 and are sampled normally. Duplicate rows are sampled separately. The result is
    deterministic for a given input and `seed`, regardless of partitioning.
    """
    if block_rows < 4 * _NUM_CONSTRAINTS or total_fraction < 0 or max_repeats < 0:
        raise ValueError(
            "block_rows must be at least 8, and no share or limit negative"
        )
    ship_package(documents.sparkSession)
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        documents.select(
            document_key().alias("document"), _stratum_key(), word_count.alias("size")
        )
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, total_fraction, max_repeats)
    )
    pool = salted_join(doc_sizes, targets, "stratum", "inner")

    decided = []
    max_pool_rows = targets.agg(F.max("pooled")).first()[0] or 0
    for iteration in count():
        pool = _sample_blocks(pool, block_rows, [seed, iteration])
        if max_pool_rows <= block_rows:
            break
        pool = materialize(pool)
        is_decided = F.col("copies") == F.floor("copies")
        decided.append(pool.filter(is_decided))
        max_undecided = _NUM_CONSTRAINTS * F.ceil(F.col("pooled") / block_rows)
        pool = pool.filter(~is_decided).withColumn("pooled", max_undecided)
        max_pool_rows = _NUM_CONSTRAINTS * -(-max_pool_rows // block_rows)

    copies = F.col("copies").cast("int")
    return union_all([*decided, pool]).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies).alias("taken"),
        copies,
        "stratum.source",
        "document",
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as planned by `plan_mixture`, preserving its id and all columns."""
    key_col = unique_column_name(documents, "document")
    copies_col = unique_column_name(documents, "copies")

    # Serializing the key to a string lets the join reuse the deduplication shuffle.
    def join_key(document: Column) -> Column:
        return F.to_json(F.struct(document.alias("document"), _stratum_key())).alias(
            key_col
        )

    copy_counts = plan.groupBy(join_key(F.col("document"))).agg(
        F.sum("copies").alias(copies_col)
    )
    deduplicated = documents.withColumn(
        key_col, join_key(document_key())
    ).dropDuplicates([key_col])
    selected = deduplicated.join(copy_counts.filter(F.col(copies_col) > 0), key_col)
    return selected.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move `probs` to 0 or 1 until no further step can preserve the totals `probs @ constraints`.

    Every step has zero mean, so each unit keeps its initial inclusion probability. At most one
    unit per column of `constraints` remains undecided. Earlier units are updated first, and later
    units compensate to preserve the totals.
    """
    probs = probs.copy()
    while True:
        is_decided = np.minimum(probs, 1 - probs) < _ROUNDING_TOLERANCE
        probs[is_decided] = np.round(probs[is_decided])
        undecided = np.flatnonzero(~is_decided)
        current = probs[undecided]
        direction = _null_space_direction(constraints[undecided], current)
        if direction is None:
            return probs
        max_forward = (
            1 / np.maximum(direction / (1 - current), -direction / current).max()
        )
        max_backward = (
            1 / np.maximum(direction / current, -direction / (1 - current)).max()
        )
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probs[undecided] = current + step * direction


def _null_space_direction(
    constraints: np.ndarray, probs: np.ndarray
) -> np.ndarray | None:
    """Project a step in the first movable unit onto the constraints' null space, or return None.

    Units near 0 or 1 have little slack, so the projection is weighted towards the others.
    """
    std_devs = np.sqrt(probs * (1 - probs))
    basis, singular_values, _ = np.linalg.svd(
        constraints * std_devs[:, None], full_matrices=False
    )
    basis = basis[:, singular_values > 1e-12 * singular_values.max(initial=0)]
    for unit in range(len(probs)):
        residual = -(basis @ basis[unit])
        residual[unit] += 1
        if residual[unit] > 1e-6:
            return residual * std_devs
    return None


def _stratum_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_fraction: float, max_repeats: int
) -> DataFrame:
    """Compute `source_size`, `target`, expected `copies` and the `pooled` row count per source.

    Uses water-filling: each target is the source's weight times a common scale factor, up to its
    cap. Sources reach their caps in ascending order of cap / weight. Assuming that all sources
    before a given one are capped yields a lower bound on the scale factor, and the largest such
    bound is its exact value.
    """
    source_sizes = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("pooled")
    )
    source_weights = weights.groupBy(_stratum_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_repeats * F.col("source_size")
    sources = materialize(
        source_sizes.join(source_weights, "stratum", "left").withColumn(
            "weight", weight
        )
    )
    word_budget = total_fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)

    order = [(cap / weight).desc(), "stratum"]
    cumulative = with_running_totals(
        sources.filter(weight > 0), order, {"caps": cap, "weights": weight}
    )
    lower_bound = (word_budget - (F.col("caps_overall") - F.col("caps"))) / F.col(
        "weights"
    )
    scale = cumulative.agg(F.max(lower_bound)).first()[0] or 0.0

    target = F.least(cap.cast("double"), scale * weight)
    copies = F.zeroifnull(F.try_divide(target, "source_size"))
    return sources.withColumns({"target": target, "copies": copies}).drop("weight")


def _sample_blocks(pool: DataFrame, block_rows: int, seeds: list[int]) -> DataFrame:
    """Run the flight phase on each block's `copies`, then landing for single-block sources."""

    def sample_block(block: pa.Table) -> pa.Table:
        # Decide the largest documents first so that small ones remain for the landing phase.
        block = block.sort_by(
            [(column, "descending") for column in ("size", "draw", "copies")]
        )
        rng = np.random.default_rng(block["draw"][0].as_py() % 2**64)
        probs, base_copies = np.modf(block["copies"].to_numpy())
        sizes = block["size"].to_numpy()
        constraints = np.column_stack([sizes / max(sizes[0], 1), np.ones(len(sizes))])
        probs = run_flight_phase(probs, constraints, rng)
        if block["pooled"][0].as_py() <= block_rows:
            for num_constraints in reversed(range(_NUM_CONSTRAINTS)):
                probs = run_flight_phase(probs, constraints[:, :num_constraints], rng)
        copies_index = block.column_names.index("copies")
        return block.set_column(
            copies_index, "copies", [base_copies + probs]
        ).drop_columns(["draw", "block"])

    row_hash = F.xxhash64(F.lit(seeds), "document", "stratum")
    block_id = F.pmod(row_hash, F.ceil(F.col("pooled") / block_rows))
    with_blocks = pool.withColumns({"draw": row_hash, "block": block_id})
    return with_blocks.groupBy("stratum", "block").applyInArrow(
        sample_block, pool.schema.toNullable()
    )
