"""Conditional expressions for rule matching and boolean flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first matching rule, or `default`. Null conditions do not match."""
    (name, condition), *rest = rules.items()
    label = F.when(condition, name)
    for name, condition in rest:
        label = label.when(condition, name)
    return label.otherwise(default)


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, in rule order."""
    # Avoid `array_compact`, which disables code generation for the whole projection.
    names = (F.when(condition, name).otherwise("") for name, condition in rules.items())
    return F.array_remove(F.array(*names), "")


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def text_flag(condition: Column) -> Column:
    """Convert `condition` to 'True' or 'False', the flag format of the fulfilment tables."""
    return F.when(condition, "True").otherwise("False")
