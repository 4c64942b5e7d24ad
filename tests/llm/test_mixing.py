"""Test source mixing against reference targets, and the invariants of the cube method."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from orderloom.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    count_text_shuffles,
)
from tests.support import load, make_df, sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def assert_meets_targets(plan, rows):
    """Assert that `plan` covers all `rows` and meets the 5:2:1 targets to within one document."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += words(text)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not over_cap:
            break
        capped |= over_cap

    actual = Counter((row.doc_id, row.size, row.source) for row in plan)
    assert actual == Counter(
        (doc_id, words(text), source) for doc_id, text, source in rows
    )
    for source, size in sizes.items():
        source_rows = [row for row in plan if row.source == source]
        target = capped.get(source, scale * weights[source])
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sample_corpus_meets_targets_within_tolerance(spark, shop):
    plan = queries.source_mixture(spark, shop).collect()
    assert_meets_targets(
        plan, sorted_rows(load(shop, "documents").select(["doc_id", "text", "source"]))
    )
    for source, target in {(row.source, row.target) for row in plan}:
        sampled_size = sum(row.taken for row in plan if row.source == source)
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_edge_case_rows_are_resampled_with_columns_preserved(spark, no_broadcast):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    plan_df = mixing.plan_mixture(
        docs_df, mixing.assign_cyclic_weights(docs_df, (5, 2, 1))
    )
    plan_rows = plan_df.collect()
    assert_meets_targets(plan_rows, EDGE_CASE_ROWS)
    mixed_df = mixing.apply_mixture(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert count_text_shuffles(mixed_df) == count_text_shuffles(docs_df) + 1
    expected = Counter(
        (r.doc_id, r.source, r.size) for r in plan_rows for _ in range(r.copies)
    )
    assert (
        Counter((r.doc_id, r.source, words(r.text)) for r in mixed_df.collect())
        == expected
    )


def test_skewed_source_across_blocks_meets_target_deterministically(
    spark, no_broadcast
):
    sources = ("hot", "hot", "rare", "unlisted")
    rows = [(n, random_text(n, 1 + n % 40), sources[n % 4]) for n in range(2400)]
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("rare", 2.0), ("absent", 9.0)]
    )
    plans = [
        mixing.plan_mixture(
            documents(spark, rows, num_partitions), weights_df, block_rows=32
        ).toArrow()
        for num_partitions in (2, 5)
    ]
    assert sorted_rows(plans[0]) == sorted_rows(plans[1])
    for source, group in plans[0].to_pandas().groupby("source"):
        target = group["target"].iloc[0]
        size = group["source_size"].iloc[0]
        assert target == pytest.approx(
            {"hot": 1, "rare": 2, "unlisted": 0}[source] * 49_200 / 3
        )
        assert abs(group["taken"].sum() - target) < 40
        assert abs(group["copies"].sum() - len(group) * target / size) < 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 10)
    balancing_matrix = np.column_stack(
        [[900, 50, 40, 7, 7, 7, 7, 3, 1, 0], np.ones(10)]
    )
    samples = np.array(
        [
            mixing.run_flight_phase(probabilities, balancing_matrix, rng)
            for _ in range(1500)
        ]
    )
    assert np.allclose(samples @ balancing_matrix, probabilities @ balancing_matrix)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_empty_input_returns_empty_result(spark):
    empty_df = documents(spark, [])
    plan_df = mixing.plan_mixture(
        empty_df, mixing.assign_cyclic_weights(empty_df, (1,))
    )
    assert mixing.apply_mixture(empty_df, plan_df).isEmpty()
