"""Helpers for arrays and maps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    Otherwise, an expression referenced inside a lambda is re-evaluated for every array element,
    and again wherever the optimizer inlines it into a filter.
    """
    return F.transform(F.array(value), body)[0]


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers; 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def deduplicate_map_entries(mapping: Column) -> Column:
    """Return a parsed JSON object's entries in order, keeping the last occurrence of each key."""

    def get_last_indices(sorted_keys: Column) -> Column:
        last_per_key = F.filter(
            sorted_keys, lambda x, i: ~x.key.eqNullSafe(F.get(sorted_keys, i + 1).key)
        )
        return F.sort_array(last_per_key.place)

    def deduplicate(entries: Column) -> Column:
        indexed_keys = F.transform(
            entries, lambda e, i: F.struct(e.key.alias("key"), i.alias("place"))
        )
        return F.transform(
            let(F.sort_array(indexed_keys), get_last_indices),
            lambda index: entries[index],
        )

    return let(F.map_entries(mapping), deduplicate)
