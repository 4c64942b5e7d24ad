"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from orderloom.operators import additive, aggregates, bloom, joins, ranking
from orderloom.operators.graph import connected_components
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    make_df,
    count_shuffled_rows,
    sorted_rows,
)


@pytest.fixture
def skewed_facts(spark):
    """Return facts where a third of the rows share one hot key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(24_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed_facts, no_broadcast, how):
    lookup_df = make_df(
        spark, "key long, name string", [(7, "a"), (7, "b"), (4, "c"), (None, "d")]
    )
    salted_df = joins.salted_join(skewed_facts, lookup_df, "key", how)
    assert_results_equal(salted_df, skewed_facts.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed_facts, no_broadcast
):
    joined_df = joins.lookup_join(skewed_facts, spark.range(1000).toDF("key"), "key")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < 24_000 / 4


def test_salted_join_rejects_full_outer_join(skewed_facts):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed_facts, skewed_facts, "key", "full")


@pytest.mark.parametrize("threshold", ["-1", "0", "4k", "40k", "10m"])
def test_wide_lookup_join_matches_plain_join(spark, skewed_facts, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    key = F.when(F.col("id") % 5 > 0, F.col("id") % 20_000).cast("int")
    lookup_df = spark.range(20_500).select(F.col("id").alias("value"), key.alias("key"))
    facts_df = skewed_facts.select(F.lit("wide").alias("text"), "key")
    for df in (facts_df, facts_df.filter("key IS NULL"), facts_df.filter("key < 0")):
        assert_results_equal(
            joins.wide_lookup_join(df, lookup_df, "key"),
            df.join(lookup_df, "key", "left"),
        )


def test_wide_lookup_join_respects_broadcast_threshold_for_uniform_keys(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "40k"})
    lookup_df = spark.range(20_000).withColumn("value", F.xxhash64("id", F.lit(1)))
    facts_df = spark.range(20_000).withColumn("text", F.hex("id"))
    unshuffled_count = 20_000 - count_shuffled_rows(
        joins.wide_lookup_join(facts_df, lookup_df, "id"), "text"
    )
    assert 2000 < unshuffled_count <= 40 * 1024 / 8


def test_fits_broadcast_measures_size_when_estimate_exceeds_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    large_df = spark.range(100_000)
    filtered_df = large_df.filter(F.col("id") % 1000 == 0)
    assert joins.fits_broadcast(filtered_df)
    assert not joins.fits_broadcast(large_df)
    assert not joins.fits_broadcast(
        filtered_df.withColumn("text", F.repeat(F.lit("x"), 500))
    )


def test_lookup_is_materialized_only_when_estimate_exceeds_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    small_df = spark.range(3)
    derived_df = spark.range(100_000).selectExpr("id % 3 AS id").distinct()
    assert joins.materialize_if_large(small_df) is small_df
    assert "Aggregate" not in get_executed_plan(joins.materialize_if_large(derived_df))


@pytest.mark.parametrize("wanted", [0, 10, 50_000])
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcast, wanted
):
    filtered_df = joins.bloom_prefilter(spark.range(100_000), spark.range(wanted), "id")
    assert filtered_df.filter(F.col("id") < wanted).count() == wanted
    assert filtered_df.count() - wanted < 0.02 * 100_000
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_bloom_prefilter_is_skipped_when_saturated(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 16)
    assert (
        joins.bloom_prefilter(spark.range(9000), spark.range(5000), "id").count()
        == 9000
    )


@pytest.mark.parametrize(
    ("wanted", "expected", "most_others"),
    [(0, 0, 0), (5000, 5000, 10_000), (5000, 0, 95_000)],
)
def test_sql_bloom_filter_has_no_false_negatives_at_any_size(
    spark, wanted, expected, most_others
):
    condition = bloom.might_contain_sql(f"range({wanted})", "id", "id", expected)
    filtered_df = spark.sql(f"SELECT id FROM range(100000) WHERE {condition}")
    assert filtered_df.filter(F.col("id") < wanted).count() == wanted
    assert filtered_df.count() - wanted <= most_others


def test_hot_key_detection_returns_only_keys_above_threshold(spark, skewed_facts):
    hot_key_hash = spark.range(7, 8).select(F.xxhash64("id")).first()[0]
    assert joins.find_hot_key_hashes(skewed_facts, "key") == [hot_key_hash]
    assert joins.find_hot_key_hashes(spark.range(50_000), "id") == []


def test_latest_per_key_keeps_latest_version_and_breaks_ties_by_greatest_value(spark):
    rows = [
        (1, None, "z"),
        (1, 1, "a"),
        (2, 5, None),
        (2, 5, "B"),
        (2, 5, "a"),
        (None, None, None),
    ]
    versions_df = make_df(spark, "key int, version int, value string", rows * 2)
    latest_df = aggregates.latest_per_key(versions_df, ["key"], ["version"])
    assert sorted_rows(latest_df) == [(None, None, None), (1, 1, "a"), (2, 5, "a")]


def test_histogram_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(30), k=size))
        for size in (1, 2, 10, 99, 100, 333)
    }
    df = make_df(
        spark, "g int, v int", [(g, v) for g, values in groups.items() for v in values]
    )
    percentiles = (50, 90, 99)
    result_df = (
        aggregates.cumulative_histogram(df, ["g"], "v")
        .groupBy("g")
        .agg(
            *(
                aggregates.histogram_percentile("v", percentile)
                for percentile in percentiles
            )
        )
    )
    assert sorted_rows(result_df) == [
        (
            size,
            *(
                values[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles
            ),
        )
        for size, values in groups.items()
    ]


def test_running_totals_accumulate_across_partitions(spark, no_broadcast):
    rng = random.Random(3)
    rows = [
        (rng.choice([5, 5, rng.randrange(-20, 99)]), row_id) for row_id in range(2000)
    ]
    measures = {"place": F.lit(1), "sum": F.col("v")}
    totals_df = ranking.with_running_totals(
        make_df(spark, "v int, id int", rows), [F.desc("v"), "id"], measures
    )

    rows.sort(key=lambda row: (-row[0], row[1]))
    running_sums = list(accumulate(value for value, _ in rows))
    expected = [
        (i + 1, row[1], running_sums[i], running_sums[-1]) for i, row in enumerate(rows)
    ]
    assert (
        sorted_rows(totals_df.select("place", "id", "sum", "sum_overall")) == expected
    )
    assert "SinglePartition" not in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: joins.salted_join(df, df.select("key").distinct(), "key"),
        lambda df: ranking.number_rows(df.distinct(), ["key"], "place"),
    ],
    ids=["salted_join", "number_rows"],
)
def test_results_are_deterministic_after_shuffle_output_loss(
    spark, skewed_facts, no_broadcast, operator
):
    result_df = operator(skewed_facts)
    before = Counter(result_df.collect())

    # Unregister the first map output of every shuffle to simulate executor loss.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        if status.numAvailableMapOutputs():
            status.removeMapOutput(0, shuffle_server_id)

    assert Counter(result_df.collect()) == before


def test_top_k_per_group_limits_before_shuffle(skewed_facts):
    df = skewed_facts.withColumn("value", F.xxhash64("key"))
    top_df = ranking.top_k_per_group(df, ["key"], ["value"], 2, "rank")
    assert sorted_rows(top_df.filter("key = 7").select("rank")) == [(1,), (2,)]
    assert "2, Partial" in get_executed_plan(top_df)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:380]
    cycle = nodes[380:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    roots_df = connected_components(make_df(spark, "a long, b long", edges))
    expected = [
        (n, min(group))
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert sorted_rows(roots_df) == sorted(expected)


@pytest.mark.parametrize("unused_terms", [0, additive.MAX_INLINE_TERMS])
def test_additive_scores_match_for_small_and_large_models(spark, unused_terms):
    terms = [
        ("intercept", None, 1.0),
        ("intercept", "ignored", 2.0),
        ("size", None, 10.0),
        ("size", "ignored", 10.0),
        ("colour", "red", 100.0),
        ("colour", "red", 200.0),
        ("colour", None, 5000.0),
        ("sold", "true", 5000.0),
        ("id", None, 5000.0),
        ("absent", None, 5000.0),
        *(("colour", f"shade {i}", 1.0) for i in range(unused_terms)),
    ]
    rows = [
        (1, 2, "red", True),
        (2, 0, "Red", True),
        (3, 1, None, True),
        (4, None, "red", True),
    ]
    scored_df = additive.with_additive_score(
        make_df(spark, "id int, size long, colour string, sold boolean", rows),
        make_df(
            spark, "feature string, feature_value string, coefficient double", terms
        ),
        ["size", "colour", "sold"],
        "score",
    )
    assert sorted_rows(scored_df) == [
        (*row, s) for row, s in zip(rows, (343, 3, 23, None), strict=True)
    ]
