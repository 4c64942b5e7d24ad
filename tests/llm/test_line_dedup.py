"""Test the suffix array and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import os.path
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.llm import line_dedup, queries
from orderloom.llm.suffix_array import build_suffix_array, suffix_sort_key
from tests.llm.support import EDGE_CASE_ROWS, documents, load_texts
from tests.support import make_df, sorted_rows


def brute_force_line_dedup(texts, min_lines=3, min_line_length=50, min_doc_freq=3):
    seen_runs = set()
    expected = []
    doc_freq = Counter()
    for text in texts.values():
        doc_freq.update({line.strip(" \t\r\f\v") for line in text.split("\n")})
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(lines) if line.strip(" \t\r\f\v")]
        non_blank_lines = [lines[n].strip(" \t\r\f\v") for n in line_numbers]
        removed = set()
        for start, line in enumerate(non_blank_lines):
            is_long_or_common = (
                len(line) >= min_line_length or doc_freq[line] >= min_doc_freq
            )
            for length in {min_lines, 1 if is_long_or_common else min_lines}:
                run = tuple(non_blank_lines[start : start + length])
                if len(run) == length and run in seen_runs:
                    removed.update(
                        range(line_numbers[start], line_numbers[start + length - 1] + 1)
                    )
                elif len(run) == length:
                    seen_runs.add(run)
        remaining_lines = [line for n, line in enumerate(lines) if n not in removed]
        expected.append((doc_id, "\n".join(remaining_lines), len(removed)))
    return expected


def test_suffix_order_and_lcp_array_match_brute_force(spark):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(2) for _ in range(rng.randrange(1, 25))] for _ in range(30)
    ]
    sequences += [[1] * 40, [0, 1] * 20, [0, 1] * 19 + [1]]
    rows = [
        (n, pos, symbol)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    suffix_array = build_suffix_array(
        make_df(spark, "document int, position int, symbol long", rows), 3
    )

    sort_keys = suffix_array.suffixes.select(suffix_sort_key().alias("high"))
    window = Window.orderBy("high")
    pairs = sort_keys.withColumns(
        {"low": F.lag("high").over(window), "n": F.rank().over(window)}
    )
    result = suffix_array.with_lcp(pairs.dropna(), "n").collect()
    assert len(result) == len(rows) - 1
    for row in result:
        low, high = (
            sequences[suffix.document][suffix.position :]
            for suffix in (row.low, row.high)
        )
        assert low <= high
        assert row.lcp == len(os.path.commonprefix([low, high]))


def test_sample_corpus_matches_brute_force(spark, shop):
    result = queries.deduplicated_lines(spark, shop).drop("removed_runs")
    assert sorted_rows(result) == brute_force_line_dedup(load_texts(shop))


# With common_in=3 every line is common. With 151 none is, so short lines are removed only in runs.
@pytest.mark.parametrize("common_in", [3, 151])
@pytest.mark.parametrize("min_lines", [1, 3, 4])
def test_densely_overlapping_runs_match_brute_force(
    spark, no_broadcast, min_lines, common_in
):
    rng = random.Random(min_lines)
    lines = [
        "a",
        "a",
        "a",
        " a\r",
        "b",
        "c",
        "",
        *(f"a long line {n}" for n in range(5)),
    ]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randrange(12))) for n in range(150)}
    df = documents(spark, texts.items())
    result = line_dedup.remove_repeated_lines(df, min_lines, 10, common_in)
    expected = brute_force_line_dedup(texts, min_lines, 10, common_in)
    assert sorted_rows(result.select("doc_id", "text", "removed_lines")) == expected


def test_reports_maximal_runs_with_their_source(spark):
    rows = [
        (1, "a\nb\nc\nd\ne\nown"),
        (2, "top\na\nb\n\nc\nd\ne\nend\na\nb"),
        (3, "c\nd\ne"),
    ]
    result = (
        line_dedup.remove_repeated_lines(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, [tuple(run) for run in row.removed_runs]) for row in result] == [
        (rows[0][1], []),
        ("top\nend\na\nb", [(1, 5, 2, 1)]),
        ("", [(0, 3, 3, 1)]),
    ]


def test_removes_short_runs_only_when_common_across_documents(spark):
    rows = [
        (1, "Home\nShop\none\nShare\n1\nYes."),
        (2, "Home\nShop\ntwo\nYes.\n2\nYes.\nShare"),
        (2, "Home\nShop\ntwo\nYes.\n2\nYes.\nShare"),
        (3, "Share\nthree\nHome\nShop"),
    ]
    result = (
        line_dedup.remove_repeated_lines(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        rows[0][1],
        *["two\nYes.\n2\nYes."] * 2,
        "three",
    ]
    assert [tuple(run) for run in result[-1].removed_runs] == [
        (n, 1, 3, 1) for n in (0, 2, 3)
    ]


def test_keeps_first_occurrence_of_heavily_repeated_line(spark):
    result = line_dedup.remove_repeated_lines(
        documents(spark, [(1, "x\n" * 1500 + "end")])
    ).first()
    assert (result.text, result.removed_lines) == ("x\nend", 1499)


def test_edge_cases_preserve_all_rows_and_columns(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    result = line_dedup.remove_repeated_lines(df)
    assert result.columns == [*df.columns, "removed_lines", "removed_runs"]
    expected = Counter(
        (n, "" if n in (1, 2, 2**63 - 1) else text) for n, text, _ in EDGE_CASE_ROWS
    )
    assert Counter(sorted_rows(result.select("doc_id", "text"))) == expected


def test_empty_input_returns_empty_result(spark):
    assert line_dedup.remove_repeated_lines(documents(spark, [])).isEmpty()
