"""Tests for date ranges derived from the run date."""

from __future__ import annotations

from datetime import date

import pytest

from orderloom.periods import DateRange, calendar_months, report_months, trailing_days


def test_trailing_window_defaults_to_32_days_before_run_date():
    window = trailing_days(date(2000, 12, 15))
    assert (window.first, window.last, len(window)) == (
        date(2000, 11, 13),
        date(2000, 12, 14),
        32,
    )


def test_calendar_months_handles_year_boundary_and_leap_day():
    assert calendar_months(date(2000, 2, 3)) == DateRange(
        date(1999, 11, 1), date(2000, 2, 29)
    )


def test_report_months_count_back_from_run_date():
    assert list(report_months(date(2001, 1, 31)).items()) == [
        ("jan", 1),
        ("dec", 12),
        ("nov", 11),
    ]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(date(2000, 1, 2), date(2000, 1, 1))
