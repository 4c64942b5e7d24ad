"""Scoring with an additive model that is stored as a table of terms."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from orderloom.operators.joins import lookup_join

INTERCEPT = "intercept"

# Models with up to this many terms are inlined as a single expression. Larger models use joins.
MAX_INLINE_TERMS = 256

_log = logging.getLogger(__name__)


def with_additive_score(
    df: DataFrame, terms_df: DataFrame, input_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, summing the terms in `terms_df` (`feature`, `feature_value`, `coefficient`).

    The 'intercept' adds its coefficient. A term on a numeric column adds coefficient times value,
    so a null value gives a null score. A term on a string column adds its coefficient where the
    value equals `feature_value`. Terms that match no such column in `input_cols` are ignored.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    numeric = [
        name for name in input_cols if isinstance(column_types[name], NumericType)
    ]
    text = [name for name in input_cols if isinstance(column_types[name], StringType)]
    feature = F.col("feature")
    terms_df = terms_df.select(feature, "feature_value", "coefficient")

    head_terms = terms_df.head(MAX_INLINE_TERMS + 1)
    if not head_terms:
        _log.warning("the model for %s has no terms, so every score is 0", output_col)
    if len(head_terms) <= MAX_INLINE_TERMS:
        return df.withColumn(
            output_col, _build_score_expression(head_terms, numeric, text)
        )

    # Collect at most one row per feature to the driver; categorical levels stay distributed.
    matched_terms_df = terms_df.filter(feature.isin(INTERCEPT, *numeric, *text))
    feature_totals = (
        matched_terms_df.groupBy(feature)
        .agg(F.sum("coefficient").alias("coefficient"))
        .collect()
    )
    scored_df = df.withColumn(
        output_col, _build_score_expression(feature_totals, numeric, text=())
    )
    for name in sorted({term.feature for term in feature_totals}.intersection(text)):
        level_effects_df = (
            terms_df.filter(feature == name)
            .groupBy(F.col("feature_value").alias(name))
            .agg(F.sum("coefficient").alias("_effect"))
        )
        scored_df = lookup_join(scored_df, level_effects_df, name)
        scored_df = scored_df.withColumn(
            output_col, F.col(output_col) + F.zeroifnull("_effect")
        ).drop("_effect")
    return scored_df.select(*df.columns, output_col)


def _build_score_expression(
    terms: Iterable[Row], numeric: Sequence[str], text: Sequence[str]
) -> Column:
    coefficients: dict[str, float] = defaultdict(float)
    level_effects: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for term in terms:
        if term.feature == INTERCEPT or term.feature in numeric:
            coefficients[term.feature] += term.coefficient
        elif term.feature in text and term.feature_value is not None:
            level_effects[term.feature][term.feature_value] += term.coefficient

    score = F.lit(coefficients.pop(INTERCEPT, 0.0))
    for name, coefficient in sorted(coefficients.items()):
        score += F.col(name) * coefficient
    for name, effects in sorted(level_effects.items()):
        effect_map = F.create_map(
            *(F.lit(item) for entry in effects.items() for item in entry)
        )
        score += F.zeroifnull(F.try_element_at(effect_map, name))
    return score
