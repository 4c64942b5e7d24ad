"""Tests that compare column expressions with expected values from plain Python."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions import dates, display, money, text
from orderloom.functions.conditions import all_matches, first_match
from orderloom.functions.sketches import estimate_distinct, distinct_sketch
from tests.support import make_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
AMOUNTS = st.decimals(-(10**12), 10**12, places=2)


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def exact_percent(numerator, denominator):
    if not denominator:
        return None
    percent = Fraction(numerator) / Fraction(denominator) * 100
    return math.floor(abs(percent) + Fraction(1, 2)) * (1 if percent > 0 else -1)


def test_parse_integer_allows_only_sign_leading_zeros_and_surrounding_spaces(spark):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        " -7  ": -7,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        None,
        "",
        " ",
        "X7",
        "7.0",
        "1e2",
        "0x1A",
        "\t7",
        "7\n",
        "+ 7",
        "७",
        str(2**63),
    ]
    parsed = evaluate(spark, text.parse_integer("a"), "a string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0123456789+- .\t", max_size=6), min_size=50))
def test_parse_integer_matches_python(spark, texts):
    expected = [int(t) if re.fullmatch(r" *[+-]?\d+ *", t) else None for t in texts]
    assert evaluate(spark, text.parse_integer("a"), "a string", texts) == expected


def test_is_invalid_integer_is_false_for_null(spark):
    flags = evaluate(spark, text.is_invalid_integer("a"), "a string", [None, "1", ""])
    assert flags == [False, False, True]


def test_is_yes_requires_exact_match(spark):
    flags = evaluate(spark, text.is_yes("a"), "a string", ["YES", "yes", "YES ", None])
    assert flags == [True, False, False, False]


def test_has_min_length_counts_code_points(spark):
    flags = evaluate(
        spark, text.has_min_length("a", 4), "a string", ["👍👍👍", "ab  ", None]
    )
    assert flags == [False, True, None]


def test_null_conditions_do_not_match(spark):
    rules = {"small": F.col("a") < 5, "positive": F.col("a") > 0}
    values = [1, 9, None]
    assert evaluate(spark, first_match(rules, "other"), "a int", values) == [
        *rules,
        "other",
    ]
    assert evaluate(spark, all_matches(rules), "a int", values) == [
        [*rules],
        ["positive"],
        [],
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20))
def test_rounded_percent_matches_exact_arithmetic(spark, pairs):
    just_under_half = (Decimal("494999999999999999999.99"), Decimal(10**23))
    edge_cases = [
        (Decimal(num), Decimal(denom))
        for num in (1, -1, 0)
        for denom in (8, -8, 200, 0)
    ]
    pairs = [*pairs, *edge_cases, just_under_half]
    percents = evaluate(
        spark,
        money.rounded_percent("a", "b"),
        "a decimal(28,2), b decimal(28,2)",
        pairs,
    )
    assert percents == [exact_percent(*pair) for pair in pairs]


def test_report_values_round_half_up_and_formatted_values_round_half_even(spark):
    amounts = [*map(Decimal, ("2.5", "3.5", "1234568.5", "-1234.5", "-0.4")), None]
    rounded = evaluate(spark, money.round_to_whole("a"), "a decimal(28,2)", amounts)
    formatted = evaluate(
        spark, display.format_currency("a"), "a decimal(28,2)", amounts
    )
    assert rounded == [3, 4, 1234569, -1235, 0, None]
    assert formatted == ["₹2", "₹4", "₹1,234,568", "₹-1,234", "₹0", None]


def test_format_percent_adds_thousands_separators_only_when_grouped(spark):
    formats = F.array(
        display.format_percent("a"), display.format_percent("a", grouped=True)
    )
    assert evaluate(spark, formats, "a long", [-1234, None]) == [
        ["-1234%", "-1,234%"],
        [None, None],
    ]


def test_format_utc_timestamp_truncates_to_seconds_and_ignores_session_timezone(spark):
    dst_gap_time = datetime(2000, 4, 2, 2, 30)
    timestamps = [datetime(2000, 12, 14, 10, 0, 0, 987000), dst_gap_time, None]
    formatted = evaluate(
        spark, dates.format_utc_timestamp("a"), "a timestamp_ntz", timestamps
    )
    assert formatted == ["2000-12-14 10:00:00+0000", "2000-04-02 02:30:00+0000", None]


def test_format_run_time_converts_timezone_aware_datetime_to_utc():
    india_tz = timezone(timedelta(hours=5, minutes=30))
    assert (
        dates.format_run_time(datetime(2000, 12, 15, 3, 0, 0, 5, india_tz))
        == "2000-12-14 21:30:00+0000"
    )


def test_parse_epoch_seconds_accepts_only_one_to_ten_digits(spark):
    raw_values = ["0", "9999999999", "976000000000", "", "n/a", "-5", " 5", "5\n", None]
    seconds = evaluate(spark, dates.parse_epoch_seconds("a"), "a string", raw_values)
    assert seconds == [0, 9999999999, *[None] * 7]


def test_distinct_estimate_is_within_tolerance_and_depends_only_on_distinct_values(
    spark,
):
    estimate = estimate_distinct(
        distinct_sketch((F.col("id") % 200_000).cast("string"))
    )
    without_duplicates = spark.range(200_000, numPartitions=1).agg(estimate).first()[0]
    with_duplicates = (
        spark.range(500_000, 0, -1, numPartitions=7).agg(estimate).first()[0]
    )
    assert without_duplicates == with_duplicates
    assert abs(without_duplicates - 200_000) < 0.03 * 200_000


def test_distinct_estimate_counts_empty_string_but_not_null(spark):
    estimate = estimate_distinct(distinct_sketch("a"))
    assert evaluate(spark, estimate, "a string", ["", "", "x", None]) == [2]
    assert evaluate(spark, estimate, "a string", [None]) == [0]
