"""Test SimHash and the pigeonring filter against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from orderloom.llm import pigeonring, queries, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    random_text,
    load_texts,
)
from tests.support import make_df, sorted_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    distinct_values = {value for _, value in fingerprints}
    roots = connected_components(
        distinct_values, pairs_within_distance(distinct_values, 4)
    )
    min_id_by_root = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    return Counter(
        (n, f"{value:016x}", min_id_by_root.get(roots[value]))
        for n, value in fingerprints
    )


def test_sample_corpus_matches_brute_force(spark, shop):
    result_df = queries.near_copies(spark, shop).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert Counter(sorted_rows(result_df)) == brute_force_clusters(
        load_texts(shop).items()
    )


def test_edge_case_rows_and_large_near_duplicate_cluster_match_brute_force(
    spark, no_broadcast
):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{random_text(0, 300)} {random_text(n, 2)}") for n in range(150)
    ]
    result_df = simhash.find_near_duplicates(documents(spark, rows))
    expected = brute_force_clusters(rows)
    assert (
        Counter(sorted_rows(result_df.select("doc_id", "fingerprint", "component_id")))
        == expected
    )
    assert len({value for _, value, component in expected if component == 100}) > 20


@given(st.sets(st.integers(0, 63), max_size=8), st.integers(0, 3))
def test_every_pair_within_distance_has_a_chain_matched_by_a_sort_mask(
    differing_bits, slack
):
    ring = pigeonring.RingLayout(len(differing_bits) + slack)
    difference = np.array([sum(1 << bit for bit in differing_bits)], np.uint64)
    chain_starts = [
        n for n in range(ring.segments) if len(ring.within_budgets(n, difference))
    ]
    assert chain_starts
    assert all(
        any(not difference & mask for mask in ring.sort_masks(n)) for n in chain_starts
    )


def test_chain_filter_prunes_pairs_that_share_only_one_segment():
    differences = (
        np.random.default_rng(0).integers(2**51, size=10_000, dtype=np.uint64) << 13
    )
    assert len(pigeonring.RingLayout(4).within_budgets(0, differences)) == 0


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(4, 10**6), (4, 40), (1, 40), (7, 40)]
)
def test_spanning_edges_preserve_connected_components_across_blocks(
    spark, max_distance, block_rows
):
    rng = np.random.default_rng(max_distance)
    values = rng.integers(-(2**63), 2**63 - 1, 200).tolist()
    for n in range(700):
        flip_mask = np.bitwise_xor.reduce(
            1 << rng.integers(64, size=rng.integers(1, 7))
        )
        values.append(
            int(values[0 if n % 2 else rng.integers(len(values))] ^ flip_mask)
        )
    values = set(values)
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    edges = sorted_rows(
        pigeonring.find_spanning_edges(fingerprints_df, max_distance, block_rows)
    )
    assert connected_components(values, edges) == connected_components(
        values, pairs_within_distance(values, max_distance)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [None, -(2**63), 1, 3, 6, 7, 8, 9, 10, 10]
    assert [n for (n,) in sorted_rows(deduped_df.select("doc_id"))] == expected


def test_empty_input_returns_empty_result(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
