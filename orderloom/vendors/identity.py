"""Entity resolution for vendor codes that share a trading name, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.graph import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize
from orderloom.vendors.performance import allocated


def build_identity_groups(order_lines: DataFrame) -> DataFrame:
    """Return each vendor code with its group's smallest code, code count and name count.

    Names are trimmed and compared case-insensitively. Null or empty names create no links.
    """
    normalized_name = F.nullif(F.lower(F.trim("allocated_vendor_name")), F.lit(""))
    code_names = materialize(
        allocated(order_lines)
        .select("vendor_code", normalized_name.alias("name"))
        .distinct()
    )

    # Link each code to the smallest code with the same name (the "holder"). This gives the same
    # components as linking all pairs, with only one edge per (code, name).
    named_codes = code_names.filter(F.isnotnull("name"))
    holders = named_codes.groupBy("name").agg(F.min("vendor_code").alias("holder"))
    edges = lookup_join(code_names, holders, "name").select("vendor_code", "holder")
    components = connected_components(edges.dropna()).withColumnRenamed(
        "node", "vendor_code"
    )

    # Count each name only for its holder to avoid double counting.
    is_holder = F.col("vendor_code") == F.col("holder")
    name_counts = edges.groupBy("vendor_code").agg(F.count_if(is_holder).alias("names"))
    members = materialize(
        name_counts.join(components, "vendor_code", "left").select(
            "vendor_code",
            "names",
            F.coalesce("root", "vendor_code").alias("group_code"),
        )
    )
    group_counts = members.groupBy("group_code").agg(
        F.count("*").alias("group_codes"), F.sum("names").alias("group_names")
    )
    joined = lookup_join(members, group_counts, "group_code", "inner")
    return joined.select("vendor_code", "group_code", "group_codes", "group_names")
