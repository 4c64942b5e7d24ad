"""Test exact deduplication against a brute-force reference that groups by text."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderloom.llm import exact_dedup, queries
from orderloom.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, count_text_shuffles, load_texts
from tests.support import sorted_rows


def brute_force_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = choose((n for n in ids if n is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        for index, n in enumerate(ids):
            expected[n, keep_id, len(ids), index == ids.index(keep_id), digest] += 1
    return expected


def force_hash_collisions(monkeypatch, secondary_hash):
    content_key = F.struct(
        F.lit(bytes(32)).alias("digest"), secondary_hash.alias("text_hash")
    )
    monkeypatch.setattr(exact_dedup, "_content", lambda: content_key)


def test_sample_corpus_keeps_largest_id_per_text(spark, shop):
    actual = Counter(sorted_rows(queries.exact_copies(spark, shop)))
    assert actual == brute_force_dedup(load_texts(shop).items(), max)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_cases_match_brute_force(spark, keep, choose):
    result = exact_dedup.find_exact_duplicates(
        documents(spark, EDGE_CASE_ROWS), keep
    ).drop("document")
    assert Counter(sorted_rows(result)) == brute_force_dedup(EDGE_CASE_ROWS, choose)


@pytest.mark.parametrize("fan_in", [2, 3])
def test_multi_round_dedup_handles_hot_key(spark, configure, no_broadcast, fan_in):
    configure({"spark.sql.files.minPartitionNum": "11"})
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 701}") for n in range(3000)]
    result = exact_dedup.find_exact_duplicates(
        documents(spark, rows, partitions=11), fan_in=fan_in
    )
    assert Counter(sorted_rows(result.drop("document"))) == brute_force_dedup(rows, min)


def test_drop_duplicates_keeps_one_full_row_per_text(spark, no_broadcast):
    df = materialize(documents(spark, EDGE_CASE_ROWS))
    deduplicated = exact_dedup.drop_exact_duplicates(df, "largest")
    assert deduplicated.columns == df.columns
    assert count_text_shuffles(deduplicated) == 1
    expected = Counter(
        n for n, _, _, is_kept, _ in brute_force_dedup(EDGE_CASE_ROWS, max) if is_kept
    )
    assert Counter(row.doc_id for row in deduplicated.collect()) == expected


def test_secondary_hash_resolves_digest_collisions(spark, monkeypatch):
    force_hash_collisions(monkeypatch, F.xxhash64("text"))
    result = exact_dedup.find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "b"), (3, "a")])
    )
    assert sorted_rows(result.select("doc_id", "keep_id")) == [(1, 1), (2, 2), (3, 1)]


def test_raises_when_both_hashes_collide(spark, monkeypatch):
    force_hash_collisions(monkeypatch, F.length("text").cast("long"))
    with pytest.raises(exact_dedup.DigestCollisionError):
        exact_dedup.find_exact_duplicates(documents(spark, [(1, "a"), (2, "b")]))


def test_empty_input_returns_empty_result(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()
