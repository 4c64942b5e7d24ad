"""Test each stage of the corpus pipeline on the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from orderloom.llm import simhash
from orderloom.llm.corpus import read_corpus_table
from orderloom.sources.tables import write_parquet
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import load, sorted_rows


def test_every_stage_transforms_sample_corpus(spark, shop, tmp_path, encode):
    results = [read_corpus_table(spark, shop, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_parquet(stage(spark, results[-1], shop), f"{tmp_path}/{name}")
        )
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, pieces = (
        result.collect() for result in results
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )

    labels = load(shop, "labels").to_pandas()
    retention_rate = (
        labels.doc_id.isin([row.doc_id for row in filtered])
        .groupby(labels.quality)
        .mean()
    )
    assert retention_rate[1] > 0.97
    assert retention_rate[0] < 0.1
    assert Counter(row.text for row in exact_deduped) == Counter(
        {row.text for row in filtered}
    )
    fingerprints = [
        simhash.fingerprint(row.text.encode()) % 2**64 for row in near_deduped
    ]
    assert all(
        (a ^ b).bit_count() > 4
        for n, a in enumerate(fingerprints)
        for b in fingerprints[:n]
    )
    assert max(Counter(mixed).values()) in (2, 3)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (mixed, near_deduped)
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.01)

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        row.doc_id: n * len(encode(row.text)) for row, n in Counter(mixed).items()
    }
    assert sorted_rows(corpus_pipeline.run(spark, shop)) == sorted_rows(results[-1])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_input(spark, small_shop, name, rows):
    input_df = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, small_shop)
    if name == "packing":
        assert result_df.where("start = 0").count() == len(rows)
    else:
        assert result_df.dtypes == input_df.dtypes
        assert set(result_df.collect()) <= set(input_df.collect())
