"""Business rules for classifying order lines by status, SKU type and allocation.

All string comparisons are case-insensitive and do not trim whitespace, matching the order database.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.conditions import first_match, is_true
from orderloom.functions.text import is_one_of, like_any

# The status sets overlap and leave gaps: 'picked' is both open and shipped, 'undelivered' counts
# as shipped, and 'ready to dispatch' is in none. `status_class_audit` shows the effect.
AGEING_STATUSES = ("awaiting procurement", "Packed", "Confirmed")
OPEN_STATUSES = (*AGEING_STATUSES, "allocated", "picked")
SHIPPED_PATTERNS = ("%ship%", "%pick%", "%deliver%", "dispatch%", "%rto%", "%return%")
CANCELLED_STATUS = "cancelled"

# SKU types, and the fulfilment modes that are named after them.
MARKETPLACE = "MarketPlace SKU"
OWN_STOCK_TYPES = ("Planned Inventory SKU", "Private Label SKU")
JUST_IN_TIME = "JIT/OEM"
DEALER_SUFFIX = " -Dealer"


def is_open() -> Column:
    """Return whether the line is part of the backlog."""
    return is_one_of("line_status", *OPEN_STATUSES)


def is_ageing() -> Column:
    """Return whether the line has one of the open statuses tracked by the ageing report."""
    return is_one_of("line_status", *AGEING_STATUSES)


def is_shipped() -> Column:
    """Return whether the line has shipped, even if it was later returned."""
    return like_any("line_status", SHIPPED_PATTERNS)


def is_cancelled() -> Column:
    """Return whether the line is cancelled. Cancellation requests do not count."""
    return is_one_of("line_status", CANCELLED_STATUS)


def ageing_status() -> Column:
    """Normalise the line's status to its spelling in `AGEING_STATUSES`; null if it has no match."""
    return first_match(
        {status: is_one_of("line_status", status) for status in AGEING_STATUSES}
    )


def gmv_by_outcome() -> dict[str, Column]:
    """Return the line's value as `booked`, and as `shipped` or `cancelled` where applicable."""
    gmv = F.col("b_gmv")
    return {
        "booked": gmv,
        "shipped": F.when(is_shipped(), gmv),
        "cancelled": F.when(is_cancelled(), gmv),
    }


def days_to_ship() -> Column:
    """Return the days from order to shipment; null if a date is missing or they are out of order."""
    days = F.datediff("shipped_date", "order_date")
    return F.when(days >= 0, days)


def fulfilment_mode() -> Column:
    """Derive the line's fulfilment mode from its SKU type, unless its allocation overrides it.

    Own stock and dealer orders are classified as marketplace when allocated to a marketplace
    vendor ('MP'). A marketplace SKU with a 'JIT' allocation is classified as just-in-time. Dealer
    orders get `DEALER_SUFFIX` appended.
    """
    is_dealer_order = is_one_of("utm_source", "Dealer")
    is_mp_eligible = is_dealer_order | is_one_of("sku_type", *OWN_STOCK_TYPES)
    is_jit_override = is_one_of("allocation_mode", "JIT") & is_one_of(
        "sku_type", MARKETPLACE
    )
    base_mode = (
        F.when(is_one_of("allocation_mode", "MP") & is_mp_eligible, MARKETPLACE)
        .when(is_jit_override, JUST_IN_TIME)
        .otherwise(F.col("sku_type"))
    )
    return F.concat(base_mode, F.when(is_dealer_order, DEALER_SUFFIX).otherwise(""))


def is_marketplace() -> Column:
    """Return whether the line's `fulfilment_mode` is marketplace, with or without dealer suffix.

    Every report filters on this, and evaluating it without building the mode string is several
    times cheaper.
    """
    is_marketplace_sku = is_one_of("sku_type", MARKETPLACE)
    is_dealer_order = is_one_of("utm_source", "Dealer")
    is_mp_eligible = (
        is_one_of("sku_type", MARKETPLACE, *OWN_STOCK_TYPES) | is_dealer_order
    )
    matches_by_allocation = (
        F.when(is_one_of("allocation_mode", "MP"), is_mp_eligible)
        .when(is_one_of("allocation_mode", "JIT"), False)
        .otherwise(is_marketplace_sku)
    )
    is_already_suffixed = is_one_of("sku_type", MARKETPLACE + DEALER_SUFFIX) & ~is_true(
        is_dealer_order
    )
    return matches_by_allocation | is_already_suffixed


def payment_type() -> Column:
    """Return 'cod' for cash on delivery and 'prepaid' for everything else, including null."""
    return first_match({"cod": is_one_of("payment_mode", "cod")}, "prepaid")
