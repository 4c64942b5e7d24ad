"""Test the compression-based quality classifier against held-out labels."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from orderloom.llm import quality, queries
from orderloom.llm.corpus import read_corpus_table
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import load, make_df, sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def low_quality_text(seed):
    return " ".join(f"{word.upper()}!!!" for word in random_text(seed).split())


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, random_text(n) if n % 2 else low_quality_text(n)) for n in range(100, 160)
    ]
    labels = [(n, n % 2) for n in range(100, 160)]
    edge_case_labels = [
        (None, 1),
        (3, 0),
        (4, None),
        (5, 7),
        (9, 0),
        (9, 1),
        (999, 1),
        (101, 1),
    ]
    return quality.fit_classifier(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


@pytest.mark.parametrize("folder", ["shop", "large_shop"])
def test_predicts_held_out_labels_with_calibrated_scores(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = queries.quality_scores(spark, data_dir).toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(
        load(data_dir, "documents")["doc_id"].to_pylist()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()

    holdout = scores[scores.held_out].merge(load(data_dir, "labels").to_pandas())
    assert (holdout.predicted == holdout.quality).mean() >= 0.95
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.04
    assert holdout.score.mean() == pytest.approx(holdout.quality.mean(), abs=0.05)


def test_training_on_few_negatives_rejects_only_low_quality_documents(
    spark, small_shop
):
    scores = queries.quality_scores(spark, small_shop).toArrow().to_pandas()
    holdout = scores[scores.held_out].merge(load(small_shop, "labels").to_pandas())
    acceptance_rate = holdout.groupby("quality").predicted.mean()
    assert acceptance_rate[0] < acceptance_rate[1] == 1


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, shop, tmp_path
):
    labels_df = read_corpus_table(spark, shop, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    repartitioned_df = read_corpus_table(spark, shop, "documents").repartition(5)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    models = [
        queries.fit_quality_classifier(spark, str(data_dir))
        for data_dir in (shop, tmp_path)
    ]
    assert models[0] == models[1]


def test_edge_case_rows_are_scored_by_text_only(spark, classifier):
    scored_df = quality.score_documents(documents(spark, EDGE_CASE_ROWS), classifier)
    rows = sorted_rows(scored_df.select(F.coalesce("text", F.lit("")), "score"))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in rows)
    assert len(set(rows)) == len({text for text, _ in rows})


def test_end_of_long_text_affects_score(classifier):
    clean_text = random_text(1, 30_000)
    noisy_suffix = " ".join(low_quality_text(n) for n in range(3000))
    clean_score, noisy_score = classifier.probabilities(
        [clean_text.encode(), f"{clean_text} {noisy_suffix}".encode()]
    )
    assert clean_score > 0.7 > noisy_score


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, classifier):
    docs_df = documents(
        spark, [(1, random_text(1)), (2, low_quality_text(2))]
    ).withColumn("score", F.lit("mine"))
    filtered_df = quality.drop_low_quality(docs_df, classifier)
    assert filtered_df.collect() == docs_df.where("doc_id = 1").collect()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(1, 1), (6, 1)], 1), ([(1, 0)], 0)]
)
def test_scores_fall_back_to_positive_rate_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = quality.fit_classifier(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert set(
        sorted_rows(quality.score_documents(docs_df, model).select("score"))
    ) == {(score,)}


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    model = quality.fit_classifier(
        empty_df, make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])
    )
    assert quality.score_documents(empty_df, model).isEmpty()
