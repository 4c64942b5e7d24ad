"""Run date defaults and date ranges derived from the run date.

The library never reads the system clock: each job takes its run date, so runs are reproducible.
Ranges are resolved to literal dates here, so their filters are pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default as-of time when the caller does not provide one. The CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2000, 12, 15, 6)
DEFAULT_RUN_DATE = DEFAULT_RUN_TIME.date()

# Lookback window for margin scoring and rolling metrics.
TRAILING_DAYS = 32

# Locale-independent month names used in report columns.
MONTH_LABELS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"date range ends on {self.last}, before it starts on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def covers(self, column: str) -> Column:
        """Return whether the date in `column` is in the range, or null for a null date."""
        return F.col(column).between(self.first, self.last)

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a DataFrame with one row per day in the range."""
        day = F.date_add(F.lit(self.first), F.col("id").cast("int"))
        return spark.range(len(self), numPartitions=1).select(day.alias(column))


def day_before(day: date) -> date:
    """Return the previous day, which is the last complete day for a job running on `day`."""
    return day - timedelta(1)


def trailing_days(run_date: date, days: int = TRAILING_DAYS) -> DateRange:
    """Return the range of `days` complete days before `run_date`."""
    return DateRange(run_date - timedelta(days), day_before(run_date))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def calendar_months(run_date: date, months_back: int = 3) -> DateRange:
    """Return the range covering the full month of `run_date` and `months_back` prior months."""
    return DateRange(
        month_start(run_date, -months_back), day_before(month_start(run_date, 1))
    )


def report_months(run_date: date, num_months: int = 3) -> dict[str, int]:
    """Map column labels to month numbers for the months in a report, latest first."""
    months = (month_start(run_date, -offset).month for offset in range(num_months))
    return {MONTH_LABELS[month - 1]: month for month in months}
