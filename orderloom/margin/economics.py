"""Column expressions for profit and margin on `margin_lines`, using exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue is net of tax and includes shipping and cash-on-delivery charges.
REVENUE = "tax_excl_incl_ship_cod"
COST = "total_cp_actual"


def gross_profit() -> Column:
    """Return revenue minus cost."""
    return F.col(REVENUE) - F.col(COST)


def is_returned() -> Column:
    """Return true unless `return_flag` is 0. A null flag counts as returned."""
    return ~F.col("return_flag").eqNullSafe(0)


def contribution_margin() -> Column:
    """Return gross profit minus freight. Returned lines earn no profit but still incur freight."""
    return F.when(is_returned(), 0).otherwise(gross_profit()) - F.col("freight_total")


def covers_cost() -> Column:
    """Check that revenue is positive and at least equal to cost. Null amounts never pass."""
    return (F.col(REVENUE) > 0) & (F.col(COST) <= F.col(REVENUE))
