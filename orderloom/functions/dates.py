"""Date and time helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

# The ad platform's timestamp format: 'yyyy-MM-dd HH:mm:ss' followed by the UTC offset.
TIMESTAMP_LENGTH = 19
UTC_OFFSET = "+0000"

_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"


def age_in_days(day: ColumnOrName, run_date: date) -> Column:
    """Return the number of days from `day` to `run_date`; negative if `day` is later."""
    return F.datediff(F.lit(run_date), day)


def format_to_seconds(timestamp: ColumnOrName) -> Column:
    """Format a timezone-naive timestamp as a string, truncating fractional seconds."""
    return F.left(as_column(timestamp).cast("string"), F.lit(TIMESTAMP_LENGTH))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """A zone-less timestamp, taken to mean UTC, written like '2000-12-14 10:00:00+0000'."""
    return F.concat(format_to_seconds(timestamp), F.lit(UTC_OFFSET))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def format_run_time(run_time: datetime) -> str:
    """Format `run_time` in the same format as `format_utc_timestamp`."""
    return to_naive_utc(run_time).isoformat(" ", "seconds") + UTC_OFFSET


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse 1 to 10 ASCII digits as epoch seconds; null for malformed or millisecond values."""
    text = as_column(text)
    return F.when(text.rlike(_EPOCH_SECONDS_PATTERN), text.try_cast("long"))


def epoch_hour(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to whole hours since the epoch."""
    return F.floor(as_column(seconds) / SECONDS_PER_HOUR).cast("int")


def epoch_hour_to_date(hour: ColumnOrName) -> Column:
    """Convert an `epoch_hour` to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(hour) / HOURS_PER_DAY).cast("int"))


def hour_of_day(hour: ColumnOrName) -> Column:
    """Return the UTC hour of day (0 to 23) of an `epoch_hour`."""
    return as_column(hour) % HOURS_PER_DAY


def epoch_seconds_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_hour_to_date(epoch_hour(seconds))
