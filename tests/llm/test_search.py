"""Test the pivot-distance index against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, search
from tests.support import load, make_df, sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query_ids, k, scale):
    vectors = [(n, [math.floor(scale * x) for x in embedding]) for n, embedding in rows]
    expected = []
    for query_id in sorted(query_ids):
        query = max(vector for n, vector in vectors if n == query_id)
        scored = (
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        )
        top_k = enumerate(sorted(scored)[:k], start=1)
        expected += [(query_id, rank, n, -score) for rank, (score, n) in top_k]
    return expected


def make_quantized_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("vector", "pivot", "distance", "score"), F.lit("extra")
    )
    return search.quantize(
        make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(conflicting_columns), 1
    )


@pytest.fixture(scope="module")
def clustered(spark):
    """Return well-separated clusters of vectors with varied norms (a third identical) and their index."""
    rng = np.random.default_rng(1)
    points = rng.normal(0, 100, (6, 5))[rng.integers(6, size=1500)]
    points += rng.normal(0, 8, points.shape)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    return rows, search.build_index(
        make_quantized_df(spark, rows), sample_rows=300, annulus_rows=32
    )


def test_sample_embeddings_match_brute_force(spark, large_shop):
    table = load(large_shop, "embeddings")
    rows = list(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    result_df = queries.nearest_embeddings(spark, large_shop)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted_rows(result_df) == brute_force_top_k(
        rows, [n for n, _ in rows if n % 20 == 0], 20, 64
    )


def test_skewed_vectors_across_many_blocks_and_lanes_match_brute_force(
    spark, clustered, no_broadcast
):
    rows, index = clustered
    result_df = search.search(
        index, make_quantized_df(spark, rows[::10]), 7, block_rows=16, lane_rings=10
    )
    assert sorted_rows(result_df) == brute_force_top_k(rows, range(0, 1500, 10), 7, 1)


def test_upper_bounds_hold_for_every_annulus_and_prune_most(clustered):
    rows, index = clustered
    annuli = index.annuli.toArrow()
    query_vectors = np.floor([embedding for _, embedding in rows[1::30]]).astype(
        np.int64
    )
    flat_arrays = (
        np.frombuffer(annulus["vectors"], annulus["item_type"])
        for annulus in annuli.to_pylist()
    )
    annulus_vectors = [components.reshape(-1, 5) for components in flat_arrays]
    max_scores = np.column_stack(
        [(query_vectors @ vectors.T).max(1) for vectors in annulus_vectors]
    )
    bounds = search.compute_score_upper_bounds(
        query_vectors, index.pivots, annuli, index.norm
    )
    assert sum(map(len, annulus_vectors)) == 1500
    assert max(map(len, annulus_vectors)) <= 32
    assert (bounds >= max_scores).all()
    assert (bounds < max_scores.max(1, keepdims=True)).mean() > 0.5


def test_handles_edge_case_and_invalid_vectors(spark):
    large = 2.0**30 + 1
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (2, [1, 2]),
        (3, [-0.5]),
        (4, []),
        (5, [large, large, 1]),
    ]
    valid_rows += [(6, [large, 1, 1]), (6, [0, 0, 0])]
    invalid_rows = [
        (7, None),
        (8, [1, None]),
        (9, [math.nan, 1]),
        (10, [-math.inf]),
        (None, [1, 1]),
    ]
    vectors_df = make_quantized_df(spark, valid_rows + invalid_rows)
    result_df = search.search(search.build_index(vectors_df), vectors_df, 20)
    assert sorted_rows(result_df) == brute_force_top_k(valid_rows, range(1, 7), 20, 1)


def test_empty_index_returns_no_results(spark):
    index = search.build_index(make_quantized_df(spark, []))
    assert search.search(index, make_quantized_df(spark, [(1, [1, 2])]), 3).isEmpty()


def test_empty_query_set_returns_no_results(spark, clustered):
    assert search.search(clustered[1], make_quantized_df(spark, []), 3).isEmpty()
