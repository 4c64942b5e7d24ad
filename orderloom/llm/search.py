"""Exact top-k inner product search over a pivot-distance index.

Based on Jagadish et al., "iDistance" (2005). Each vector is keyed by its nearest pivot and the
distance to it. Vectors are sorted by that key and split into chunks, which form annuli around the
pivots.

By the triangle inequality, the distance from a query to any vector in an annulus is at least the
gap between the query's pivot distance and the annulus's distance range. Since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, this gives an upper bound on every score in the annulus. A search
first scores the innermost annuli of the queries' nearest pivots, which gives each query a threshold
(the `floor` column): a lower bound on its k-th best score. It then scans the other annuli, highest
upper bounds first, raising the thresholds and pruning annuli that cannot reach them.

Queries are shuffled in blocks of nearby vectors and are never broadcast. Scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import find_run_boundaries
from orderloom.llm.corpus import bounded_sample
from orderloom.operators.joins import salted_join
from orderloom.operators.ranking import number_rows, top_k_per_group
from orderloom.shipping import ship_package
from orderloom.sources.scratch import materialize

MAX_PIVOTS = 1024

_KMEANS_ITERATIONS = 8
# Bounds are computed in floating point, so they are widened by this fraction of the squared norms.
_FLOAT_TOLERANCE = 1e-6
_NO_THRESHOLD = np.iinfo(np.int64).min
_ANNULI_SCHEMA = (
    "pivot long, ring long, inner double, outer double, norm double, "
    "vec_ids binary, item_type string, vectors binary"
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """Index of `pivots` and materialized `annuli` numbered by `ring`, with the max squared norm."""

    pivots: np.ndarray
    annuli: DataFrame
    rings: int
    norm: float


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each component x of `embedding` to floor(`scale` * x); return `vec_id`, `vector`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return embeddings.filter(is_finite & F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("long"),
        F.transform(components, lambda x: F.floor(x * float(scale))).alias("vector"),
    )


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, annulus_rows: int = 512
) -> PivotIndex:
    """Build an index over `vectors`, as returned by `quantize`. Shorter vectors are zero-padded.

    The pivots are k-means centroids of at most `sample_rows` vectors. They affect how much a search
    can prune, not its results. An annulus holds at most `annulus_rows` vectors, even if all vectors
    are identical.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector")
    num_vectors, num_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = bounded_sample(
        vectors, vectors.columns, sample_rows, num_vectors
    ).toArrow()["vector"]
    num_pivots = min(MAX_PIVOTS, math.isqrt(num_vectors) // 8 + 1)
    pivots = _fit_kmeans(
        _to_padded_matrix(sample, num_dims or 1).astype(float), num_pivots
    )

    def build_annulus(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(members["vector"], pivots.shape[1])
        item_type = np.min_scalar_type(-1 - int(np.abs(matrix).max()))
        annulus = {
            "pivot": key[0].as_py(),
            "ring": key[1].as_py(),
            "inner": pc.min(members["distance"]).as_py(),
            "outer": pc.max(members["distance"]).as_py(),
            "norm": _squared_norms(matrix).max(),
            "vec_ids": members["vec_id"].to_numpy().tobytes(),
            "item_type": item_type.str,
            "vectors": matrix.astype(item_type).tobytes(),
        }
        return pa.Table.from_pylist([annulus])

    chunked_df = _chunk_by_pivot_distance(vectors, pivots, "ring", annulus_rows)
    annuli = materialize(
        chunked_df.groupBy("pivot", "ring").applyInArrow(build_annulus, _ANNULI_SCHEMA)
    )
    max_ring, max_squared_norm = annuli.agg(F.max("ring"), F.max("norm")).first()
    return PivotIndex(pivots, annuli, (max_ring or 0) + 1, max_squared_norm or 0.0)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    block_rows: int = 1024,
    lane_rings: int = 256,
) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `vector`. A query never matches its own id, and returns all
    candidates if there are fewer than `k`. Ties are broken by the smaller id. Duplicate indexed
    rows are separate candidates. Queries are deduplicated by id, keeping the greatest vector.
    Raises `OverflowError` if vector norms are so large that a score might exceed 64 bits.

    A task holds one block of `block_rows` queries and one lane (a group of `lane_rings` consecutive
    rings) at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    max_vector = F.slice(F.max("vector"), 1, index.pivots.shape[1]).alias("vector")
    deduplicated_df = queries.groupBy("vec_id").agg(max_vector)
    query_blocks_df = _chunk_by_pivot_distance(
        deduplicated_df, index.pivots, "block", block_rows
    )
    query_blocks_df = materialize(
        query_blocks_df.withColumnRenamed("vec_id", "query_id")
    )
    sort_keys = [F.desc("score"), "vec_id"]

    min_rings_df = index.annuli.groupBy("pivot").agg(F.min("ring").alias("ring"))
    innermost_df = index.annuli.join(
        F.broadcast(min_rings_df), ["pivot", "ring"], "left_semi"
    )
    seed_annuli_df = (
        query_blocks_df.select("block", "pivot").distinct().join(innermost_df, "pivot")
    )
    seed_queries_df = query_blocks_df.withColumns(
        {"floor": F.lit(_NO_THRESHOLD), "lane": F.col("pivot")}
    )
    seed_matches_df = _search_annuli(
        seed_queries_df, seed_annuli_df.withColumn("lane", F.col("pivot")), index, k
    )
    thresholds_df = top_k_per_group(
        seed_matches_df, ["query_id"], sort_keys, k, "rank"
    ).filter(F.col("rank") == k)
    bounded_queries_df = query_blocks_df.join(
        thresholds_df.select("query_id", "score"), "query_id", "left"
    )
    bounded_queries_df = materialize(
        bounded_queries_df.withColumn(
            "floor", F.coalesce("score", F.lit(_NO_THRESHOLD))
        )
    )

    num_lanes = -(-index.rings // lane_rings)
    search_ranges_df = materialize(_compute_search_ranges(bounded_queries_df, index))
    candidate_annuli_df = salted_join(
        index.annuli, search_ranges_df, "pivot", "inner"
    ).filter(
        (F.col("outer") >= F.col("nearest")) & (F.col("inner") <= F.col("farthest"))
    )
    matches_df = _search_annuli(
        bounded_queries_df.withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_lanes - 1)))
        ),
        candidate_annuli_df.withColumn(
            "lane", _integer_divide(F.col("ring"), lane_rings)
        ),
        index,
        k,
    )
    ranked_df = top_k_per_group(matches_df, ["query_id"], sort_keys, k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _chunk_by_pivot_distance(
    vectors: DataFrame, pivots: np.ndarray, chunk_col: str, chunk_rows: int
) -> DataFrame:
    """Add `pivot` and `distance`, then number chunks of `chunk_rows` rows in that sort order."""

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], pivots.shape[1])
            if _squared_norms(matrix).max() >= 2**62:
                raise OverflowError(
                    "inner products of these vectors may not fit in 64 bits"
                )
            distances = _pairwise_distances(matrix, pivots)
            with_pivot = batch.append_column("pivot", pa.array(distances.argmin(1)))
            yield with_pivot.append_column("distance", pa.array(distances.min(1)))

    schema = "vec_id long, vector array<long>, pivot long, distance double"
    keyed_df = materialize(vectors.mapInArrow(assign_pivots, schema))
    numbered_df = number_rows(keyed_df, ["pivot", "distance", "vec_id"], chunk_col)
    return numbered_df.withColumn(
        chunk_col, _integer_divide(F.col(chunk_col) - 1, chunk_rows)
    )


def _compute_search_ranges(queries: DataFrame, index: PivotIndex) -> DataFrame:
    """Compute, per block and pivot, the range of pivot distances that can still contain a match."""
    pivots = index.pivots
    max_squared_norm = index.norm

    def compute_block_ranges(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(block["vector"], pivots.shape[1])
        squared_radii = (_squared_norms(matrix) + max_squared_norm) * (
            1 + _FLOAT_TOLERANCE
        ) - 2.0 * block["floor"].to_numpy()
        radii = np.sqrt(np.maximum(squared_radii, 0))[:, None]
        distances = _pairwise_distances(matrix, pivots)
        return pa.table(
            {
                "block": np.full(len(pivots), key[0].as_py()),
                "pivot": np.arange(len(pivots)),
                "nearest": (distances - radii).min(0),
                "farthest": (distances + radii).max(0),
            }
        )

    schema = "block long, pivot long, nearest double, farthest double"
    return queries.groupBy("block").applyInArrow(compute_block_ranges, schema)


def _search_annuli(
    queries: DataFrame, annuli: DataFrame, index: PivotIndex, k: int
) -> DataFrame:
    """Return each query's top `k` matches that meet its threshold, per lane of its block."""
    pivots = index.pivots
    max_squared_norm = index.norm

    def search_block(block: pa.Table, lane: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(block["vector"], pivots.shape[1])
        query_ids = block["query_id"].to_numpy()
        thresholds = block["floor"].to_numpy().copy()
        upper_bounds = compute_score_upper_bounds(
            matrix, pivots, lane, max_squared_norm
        )
        top_matches = np.empty((3, 0), np.int64)
        for annulus_index in np.argsort(-upper_bounds.sum(0), kind="stable"):
            active_indices = np.flatnonzero(
                upper_bounds[:, annulus_index] >= thresholds
            )
            if len(active_indices):
                annulus = lane.slice(annulus_index, 1).to_pylist()[0]
                matches = _scan(
                    annulus,
                    matrix[active_indices],
                    query_ids[active_indices],
                    thresholds[active_indices],
                    k,
                )
                matches[0] = active_indices[matches[0]]
                top_matches = _keep_top_k(
                    np.hstack([top_matches, matches]), thresholds, k
                )
        return pa.table(
            {
                "query_id": query_ids[top_matches[0]],
                "vec_id": top_matches[1],
                "score": top_matches[2],
            }
        )

    grouped_queries = queries.select(
        "block", "lane", "query_id", "vector", "floor"
    ).groupBy("block", "lane")
    grouped_annuli = annuli.withColumnRenamed("block", "for_block").groupBy(
        "for_block", "lane"
    )
    return grouped_queries.cogroup(grouped_annuli).applyInArrow(
        search_block, _MATCHES_SCHEMA
    )


def compute_score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: pa.Table, max_squared_norm: float
) -> np.ndarray:
    """Return an upper bound on the score for each query and annulus."""
    pivot_ids, inner_radii, outer_radii, annulus_norms = (
        annuli[name].to_numpy() for name in ("pivot", "inner", "outer", "norm")
    )
    distances = _pairwise_distances(queries, pivots[pivot_ids])
    query_norms = _squared_norms(queries)[:, None]
    gaps = np.maximum(np.maximum(distances - outer_radii, inner_radii - distances), 0)
    return (query_norms + annulus_norms - gaps**2) / 2 + _FLOAT_TOLERANCE * (
        query_norms + max_squared_norm
    )


def _scan(
    annulus: dict,
    queries: np.ndarray,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the top `k` matches meeting each threshold, as rows of query indices, ids, scores."""
    vec_ids = np.frombuffer(annulus["vec_ids"], np.int64)
    vectors = np.frombuffer(annulus["vectors"], annulus["item_type"]).reshape(
        len(vec_ids), -1
    )
    # float64 multiplication is much faster, and is exact as long as no partial sum can reach 2^53.
    exact_dtype = (
        float if annulus["norm"] * _squared_norms(queries).max() < 2**104 else np.int64
    )
    scores = (queries.astype(exact_dtype) @ vectors.astype(exact_dtype).T).astype(
        np.int64
    )
    scores[query_ids[:, None] == vec_ids] = _NO_THRESHOLD
    thresholds = np.maximum(thresholds, _NO_THRESHOLD + 1)
    rows_over_k = np.flatnonzero((scores >= thresholds[:, None]).sum(1) > k)
    if len(rows_over_k):
        thresholds[rows_over_k] = np.partition(scores[rows_over_k], -k, axis=1)[:, -k]
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    return np.stack([rows, vec_ids[columns], scores[rows, columns]])


def _keep_top_k(matches: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep the top `k` matches per query, updating `thresholds` in place for queries with `k`."""
    query_indices, vec_ids, scores = matches
    matches = matches[:, np.lexsort((vec_ids, -scores, query_indices))]
    boundaries = find_run_boundaries(matches[0])
    ranks = np.arange(1, boundaries[-1] + 1) - np.repeat(
        boundaries[:-1], np.diff(boundaries)
    )
    thresholds[matches[0, ranks == k]] = matches[2, ranks == k]
    return matches[:, ranks <= k]


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialized from the first rows of a shuffled sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[:num_clusters], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _pairwise_distances(sample, centroids).argmin(1)
        centroids = np.array(
            [sample[labels == label].mean(0) for label in np.unique(labels)]
        )
    return centroids


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(1)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(vectors)[:, None]
        - 2 * (vectors @ pivots.T)
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
