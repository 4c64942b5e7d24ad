"""Joins between a large table and a lookup whose size is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.bloom import might_contain
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import materialize

# Keys that account for more than this fraction of the rows are salted. Adaptive query execution
# (AQE) handles any milder skew.
HOT_KEY_SHARE = 0.01
_MAX_TRACKED_KEYS = 4000

# Spark applies the broadcast threshold to its internal row format, which uses one word per field
# plus one for the null bitmap.
_WORD_BYTES = 8
_SALT = "_salt"

_USE_COUNT = "_uses"
_RANK_ACCURACY = 10_000


def fits_broadcast(lookup: DataFrame) -> bool:
    """Whether a flat `lookup` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = _broadcast_threshold(lookup)
    return threshold >= 0 and _fits_size_limit(lookup, threshold)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to `lookup` if it fits the broadcast threshold."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize an expensive `lookup` if its size must be measured before the join."""
    needs_size_check = 0 <= _broadcast_threshold(lookup) < estimated_bytes(lookup)
    return materialize(lookup) if needs_size_check else lookup


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join on `key`, using a broadcast join for a small lookup and `salted_join` otherwise."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how)


def wide_lookup_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join wide `facts` to `lookup`, shuffling as few fact rows as possible.

    A lookup that is too large to broadcast is first joined to just the keys of `facts`. Its rows
    for the most frequent keys are then broadcast, up to the threshold, and only facts with less
    frequent keys go through `salted_join`. `facts` is scanned more than once.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, "left")
    if _broadcast_threshold(lookup) < 0:
        return salted_join(facts, lookup, key)
    lookup_with_counts = materialize(
        facts.groupBy(key).agg(F.count("*").alias(_USE_COUNT)).join(lookup, key)
    )
    matched_lookup = lookup_with_counts.drop(_USE_COUNT)
    if _estimate_fits_broadcast(lookup_with_counts):
        return facts.join(F.broadcast(matched_lookup), key, "left")

    # Both sides are split on the same predicate, so Bloom filter false positives still match.
    is_rare = might_contain(_broadcast_overflow_rows(lookup_with_counts, key), key)
    broadcast_joined = facts.filter(~is_rare).join(
        F.broadcast(matched_lookup.filter(~is_rare)), key, "left"
    )
    return broadcast_joined.unionByName(
        salted_join(facts.filter(is_rare), matched_lookup.filter(is_rare), key)
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Shuffle join with salting to spread the hot and null keys of `facts` across all tasks.

    The result matches a plain inner, left, left semi or left anti join. Only lookup rows with hot
    keys are replicated. The salt is the row's source partition ID, which spreads even identical
    rows and is stable across task retries. Spark cannot push filters below the salt, so filter
    `facts` before the join.

    Unlike `lookup_join`, this never evaluates the lookup just to measure its size, which suits
    lookups derived from a large table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    if _estimate_fits_broadcast(lookup):
        return facts.join(lookup, key, how)
    is_hot = F.xxhash64(_cast_to_fact_key_type(facts, key)).isin(
        find_hot_key_hashes(facts, key)
    )
    num_salts = shuffle_partitions(facts.sparkSession)
    salt = F.when(is_hot | F.isnull(key), F.spark_partition_id() % num_salts).otherwise(
        0
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn(_SALT, F.explode(salt_values))
    return (
        facts.withColumn(_SALT, salt).join(salted_lookup, [key, _SALT], how).drop(_SALT)
    )


def selective_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run an inner `salted_join` on a selective lookup, pruning `facts` before the shuffle."""
    candidates = (
        facts
        if _estimate_fits_broadcast(lookup)
        else bloom_prefilter(facts, lookup, key)
    )
    return salted_join(candidates, lookup, key, "inner")


def bloom_prefilter(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most `facts` whose `key` is not in `lookup`, without a shuffle.

    Use this only as an optimization before a step that would ignore those rows anyway: the
    size-bounded Bloom filter keeps every matching row plus some false positives.
    """
    return facts.filter(
        might_contain(lookup.select(_cast_to_fact_key_type(facts, key).alias(key)), key)
    )


def find_hot_key_hashes(facts: DataFrame, key: str) -> list[int]:
    """Return the `xxhash64` of each key above `HOT_KEY_SHARE`, using a single-pass sketch."""
    max_hot_keys = F.lit(round(1 / HOT_KEY_SHARE))
    top_keys = F.call_function(
        "approx_top_k", F.xxhash64(key), max_hot_keys, F.lit(_MAX_TRACKED_KEYS)
    )
    key_counts, row_count = (
        facts.filter(F.isnotnull(key)).agg(top_keys, F.count("*")).first()
    )
    return [
        key_hash
        for key_hash, count in key_counts
        if count > max(1, HOT_KEY_SHARE * row_count)
    ]


def flag_matches(
    facts: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose `key` is in `lookup`, without join fan-out."""
    lookup_keys = materialize_if_large(lookup.select(key).distinct()).withColumn(
        flag_col, F.lit(True)
    )
    return lookup_join(facts, lookup_keys, key).select(
        *facts.columns, F.isnotnull(flag_col).alias(flag_col)
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the non-null `keys` that occur more than once, with their count in `copies`."""
    key_counts = (
        df.select(*keys).dropna().groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    return key_counts.filter(F.col("copies") > 1)


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates like `df.distinct()`, optimized for wide rows with a near-unique `key`.

    Only rows whose key may be duplicated are shuffled in full; for the rest, only the key is.
    """
    maybe_duplicate = might_contain(find_duplicate_keys(df, key), key) | F.isnull(key)
    return df.filter(~maybe_duplicate).union(df.filter(maybe_duplicate).distinct())


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the file size for stored data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_overflow_rows(lookup_with_counts: DataFrame, key: str) -> DataFrame:
    """Return the rows to exclude from a materialized lookup so the rest can be broadcast."""
    broadcast_fraction = _broadcast_threshold(lookup_with_counts) / estimated_bytes(
        lookup_with_counts
    )
    # The hash fraction breaks ties between equally frequent keys, so that some of them can fill
    # the remaining capacity.
    rank = (
        F.col(_USE_COUNT) + F.pmod(F.hash(key), F.lit(_RANK_ACCURACY)) / _RANK_ACCURACY
    )
    overflow_fraction = min(1.0, 1 - broadcast_fraction + 1 / _RANK_ACCURACY)
    cutoff = lookup_with_counts.agg(
        F.percentile_approx(rank, overflow_fraction, _RANK_ACCURACY)
    ).first()[0]
    return lookup_with_counts.filter(rank <= F.lit(cutoff))


def _cast_to_fact_key_type(facts: DataFrame, key: str) -> Column:
    """Cast `key` to its type in `facts`, since equal keys only hash equally with the same type."""
    return F.col(key).try_cast(facts.schema.toNullable()[key].dataType)


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_fits_broadcast(lookup: DataFrame) -> bool:
    return estimated_bytes(lookup) <= _broadcast_threshold(lookup)


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` fits in `max_bytes`, measuring it only if Spark's estimate is too large.

    The estimate ignores filters and aggregations, so a lookup derived from a large table also
    looks large, and AQE only sees the actual size after the other side has been shuffled.
    """
    if estimated_bytes(df) <= max_bytes:
        return True
    row_bytes = F.lit(_WORD_BYTES * (len(df.columns) + 1))
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
