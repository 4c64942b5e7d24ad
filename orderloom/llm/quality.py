"""Classifies text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and one on text labelled bad. A text's *margin* is
the difference between its two compressed sizes divided by its length, and logistic regression maps
the margin to the probability of the good label. The entire text is compressed in short, independent
windows, since a long text would otherwise act as its own dictionary and shrink the margin.

A dictionary compresses its training data far better than unseen text. The labelled sample is
therefore split into folds, with one dictionary pair per fold trained on the remaining folds. The
regression is fitted on out-of-fold margins, and scoring averages the margins of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import bounded_sample, doc_id, text_bytes, uniform
from orderloom.operators.ranking import top_k
from orderloom.shipping import ship_package
from orderloom.sources.scratch import materialize

ACCEPT_THRESHOLD = 0.7

_COMPRESSION_LEVEL = 3
_WINDOW_BYTES = 256
_CHUNK_BYTES = 512
_NEWTON_STEPS = 500
# Very short texts benefit from neither dictionary. To avoid classifying them as low quality, each
# margin is smoothed as if the text had this many extra bytes at the median margin.
_PRIOR_BYTES = 24


@dataclass(frozen=True)
class DictionaryPair:
    """Raw Zstandard dictionaries for the good and bad classes."""

    good: bytes
    bad: bytes

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per text by the good dictionary relative to the bad one."""
        return _compressed_sizes(texts, self.bad) - _compressed_sizes(texts, self.good)


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier. It is picklable and smaller than a megabyte."""

    pairs: tuple[DictionaryPair, ...]
    usual_margin: float
    slope: float
    intercept: float

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of the good label for each text."""
        savings = sum(pair.savings(texts) / len(self.pairs) for pair in self.pairs)
        margins = _smoothed_margins(
            savings, np.fromiter(map(len, texts), int), self.usual_margin
        )
        return _sigmoid(self.slope * margins + self.intercept)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    num_folds: int = 4,
    dictionary_bytes: int = 112_640,
    max_training_bytes: int = 8_000_000,
) -> CompressionClassifier:
    """Fit a classifier on `labels`, which has `doc_id` and `quality` (1 good, 0 bad).

    At most `sample_rows` labelled documents are used. Each class's dictionaries are trained on at
    most `max_training_bytes` of its text, and only that much is collected to the driver. Lines
    shared by several documents are excluded as boilerplate, which carries no quality signal.

    Labels are ignored if they are null, conflict or match no document, and texts are deduplicated.
    If there is too little labelled text to build dictionaries for both classes, every text is
    scored with the fraction of good labels, or 1 if there are no labels.
    """
    if num_folds < 2:
        raise ValueError("folds must be at least 2")
    ship_package(documents.sparkSession)
    sample = materialize(
        _sample_labelled_documents(documents, labels, sample_rows, num_folds)
    )
    pairs = _build_dictionary_pairs(
        sample, num_folds, dictionary_bytes, max_training_bytes
    )

    def compute_out_of_fold_savings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, pair in enumerate(pairs):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                savings = pa.array(pair.savings(held_out["text"].to_pylist()))
                yield held_out.select(["quality", "length"]).append_column(
                    "savings", savings
                )

    if not pairs:
        base_rate = sample.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
        with np.errstate(divide="ignore"):
            return CompressionClassifier(
                (), 0.0, 0.0, float(np.log(base_rate) - np.log(1 - base_rate))
            )
    with_lengths = sample.withColumn("length", F.length("text"))
    calibration_data = with_lengths.mapInArrow(
        compute_out_of_fold_savings, "quality int, length int, savings double"
    )
    qualities, lengths, savings = np.array(sorted(calibration_data.collect())).T
    median_margin = float(np.median(savings / np.maximum(lengths, 1)))
    coefficients = _fit_logistic(
        _smoothed_margins(savings, lengths, median_margin), qualities
    )
    return CompressionClassifier(pairs, median_margin, *coefficients)


def score_documents(
    documents: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 if the score is at least `threshold`.

    Existing columns with these names are replaced. Each row is scored independently on its full
    text, without a shuffle. A null or empty text has a margin of 0.
    """
    scored = documents.withColumn("score", _score_column(documents, classifier))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    return documents.filter(_score_column(documents, classifier) >= threshold)


def _score_column(documents: DataFrame, classifier: CompressionClassifier) -> Column:
    ship_package(documents.sparkSession)

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.probabilities(texts.to_pylist()))

    return quality_score(text_bytes())


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, num_folds: int
) -> DataFrame:
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
    )
    matched_labels = materialize(
        consistent_labels.join(
            documents.select(doc_id()).distinct(), "doc_id", "left_semi"
        )
    )
    sampled_labels = F.broadcast(
        bounded_sample(matched_labels, ["doc_id"], max_rows, matched_labels.count())
    )
    texts = documents.select(doc_id(), text_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(num_folds))
    return texts.select("text", "quality", fold.alias("fold")).distinct()


def _build_dictionary_pairs(
    sample: DataFrame, num_folds: int, dictionary_bytes: int, max_training_bytes: int
) -> tuple[DictionaryPair, ...]:
    """Build one pair per fold from the other folds, or no pairs if any dictionary is empty."""
    line = F.explode(F.array_distinct(F.split(F.col("text").cast("string"), "\n")))
    unique_lines = (
        sample.select("quality", "fold", line.alias("line"))
        .groupBy(F.concat("line", F.lit("\n")).cast("binary").alias("line"))
        .agg(
            *(F.min(name).alias(name) for name in ("quality", "fold")),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == 1)
    )
    starts = F.sequence(F.lit(1), F.length("line"), F.lit(_CHUNK_BYTES))
    line_chunks = F.transform(
        starts, lambda start: F.substring("line", start, _CHUNK_BYTES)
    )
    chunks = materialize(
        unique_lines.select("quality", "fold", F.explode(line_chunks).alias("chunk"))
    )

    def build_class_dictionaries(quality: int) -> list[bytes]:
        class_chunks = chunks.filter(F.col("quality") == quality)
        sampled_rows = top_k(
            class_chunks, [uniform("chunk"), "fold"], max_training_bytes // _CHUNK_BYTES
        ).collect()
        training_sets = (
            [bytes(row.chunk) for row in sampled_rows if row.fold != fold]
            for fold in range(num_folds)
        )
        return [
            _build_dictionary(training_set, dictionary_bytes)
            for training_set in training_sets
        ]

    good = build_class_dictionaries(1)
    bad = build_class_dictionaries(0)
    return tuple(map(DictionaryPair, good, bad)) if all(good + bad) else ()


def _build_dictionary(chunks: list[bytes], dictionary_bytes: int) -> bytes:
    """Use the concatenated chunks as a raw dictionary if they fit; otherwise train one on them."""
    if sum(map(len, chunks)) <= max(dictionary_bytes, 16 * _CHUNK_BYTES):
        return b"".join(chunks)
    return zstandard.train_dictionary(
        dictionary_bytes, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )

    def compressed_size(text: bytes) -> int:
        windows = (
            text[start : start + _WINDOW_BYTES]
            for start in range(0, len(text), _WINDOW_BYTES)
        )
        return sum(map(len, map(compressor.compress, windows)))

    return np.fromiter(map(compressed_size, texts), float)


def _smoothed_margins(
    savings: np.ndarray, lengths: np.ndarray, prior_margin: float
) -> np.ndarray:
    return (
        (lengths > 0)
        * (savings + _PRIOR_BYTES * prior_margin)
        / (lengths + _PRIOR_BYTES)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, whose label smoothing keeps both finite."""
    num_good = labels.sum()
    num_bad = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack([values, np.ones(len(values))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (targets - probs)
        step = np.linalg.pinv(features.T * (probs * (1 - probs)) @ features) @ gradient
        # Far from the optimum a full step can overshoot, so damp it by the Newton decrement.
        weights += step / (1 + np.sqrt(abs(gradient @ step)))
    return float(weights[0]), float(weights[1])
