"""Number formatting for reports. Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName

CURRENCY_SYMBOL = "₹"


def format_currency(amount: ColumnOrName, symbol: str = CURRENCY_SYMBOL) -> Column:
    """Format as whole units (half-even) with thousands separators: '₹1,234', '₹-1,234'."""
    return F.concat(F.lit(symbol), _format_integer(amount, grouped=True))


def format_percent(rate: ColumnOrName, grouped: bool = False) -> Column:
    """Format as a whole percentage: '1234%', or '1,234%' if `grouped`."""
    return F.concat(_format_integer(rate, grouped), F.lit("%"))


def _format_integer(number: ColumnOrName, grouped: bool) -> Column:
    rounded = F.bround(number).cast("decimal(38,0)")
    return F.format_number(rounded, 0) if grouped else rounded.cast("string")
