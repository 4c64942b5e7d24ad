"""Text matching, cleaning and parsing functions. Input is not trimmed unless documented."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_one_of(text: ColumnOrName, *values: str) -> Column:
    """Check whether `text` equals one of `values`, ignoring case."""
    return F.lower(text).isin([value.lower() for value in values])


def like_any(text: ColumnOrName, patterns: Iterable[str]) -> Column:
    """Check whether `text` matches one of the SQL LIKE `patterns`, ignoring case."""
    lowered = F.lower(text)
    return reduce(or_, (lowered.like(pattern.lower()) for pattern in patterns))


def has_min_length(text: ColumnOrName, min_length: int) -> Column:
    """Check whether `text` has at least `min_length` code points. Null input returns null."""
    return F.length(text) >= min_length


def is_yes(text: ColumnOrName) -> Column:
    """Return true for exactly 'YES' and false for everything else, including null."""
    return as_column(text).eqNullSafe("YES")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse `text` as a 64-bit integer, returning null if it is invalid.

    Accepts ASCII digits with an optional sign and leading or trailing spaces.
    """
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def strict_integer(text: ColumnOrName) -> Column:
    """Parse like `parse_integer`, but fail the query on invalid input. Null input returns null."""
    parse_error = F.raise_error(F.format_string("'%s' is not a 64-bit integer", text))
    return F.when(is_invalid_integer(text), parse_error).otherwise(parse_integer(text))


def is_invalid_integer(text: ColumnOrName) -> Column:
    """Check whether `text` is non-null but cannot be parsed by `parse_integer`."""
    text = as_column(text)
    return text.isNotNull() & parse_integer(text).isNull()
