"""A Bloom filter as a column expression, to drop rows at the scan instead of shuffling them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter uses at most 16 MiB. Its false positive rate is about 1% for up to ten million keys
# and increases beyond that.
MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_MAX_FILL_RATIO = 0.8
_BIT_OFFSETS = (40, 46, 52)

# The SQL variant sorts the words as rows in a single task, so it is denser and capped at 8 MiB.
_MAX_SQL_WORDS = 1 << 20
_ROWS_PER_SQL_WORD = 16


def might_contain(keys_df: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate on column `key` that is true for every key in `keys_df`.

    It is false for most other values. Both columns must have the same type. `keys_df` is
    evaluated eagerly, once. If it has so many keys that the filter is saturated and would reject
    few rows, the predicate is always true.
    """
    word_index, mask = _word_index_and_mask(key, MAX_WORDS)
    nonzero_words = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )

    # Sizes are powers of two, so a sparse filter can be shrunk by OR-ing words modulo the new size.
    num_words = MAX_WORDS
    if nonzero_words.num_rows < MAX_WORDS // 2:
        num_words = 1 << (nonzero_words.num_rows // _KEYS_PER_WORD).bit_length()
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        words,
        nonzero_words["word"].to_numpy() % num_words,
        nonzero_words["bits"].to_numpy(),
    )
    if np.bitwise_count(words.view(np.uint64)).mean() > 64 * _MAX_FILL_RATIO:
        return F.lit(True)

    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    word_index, mask = _word_index_and_mask(key, num_words)
    return (
        keys_df.sparkSession.createDataFrame(filter_table)
        .scalar()[word_index]
        .bitwiseAND(mask)
        == mask
    )


def might_contain_sql(table: str, column: str, key: str, expected_rows: int) -> str:
    """Return `might_contain` as Spark SQL: true wherever expression `key` is in `table`.`column`.

    The filter is rebuilt each time the statement runs, so views stay correct when `table` changes.
    `expected_rows` only sizes the filter: underestimating it raises the false positive rate.
    """
    num_words = min(
        _MAX_SQL_WORDS, 1 << (expected_rows // _ROWS_PER_SQL_WORD).bit_length()
    )
    build_index, build_mask = _word_index_and_mask_sql(column, num_words)
    probe_index, probe_mask = _word_index_and_mask_sql(key, num_words)
    return f"""({probe_mask} & ~(
        SELECT sort_array(collect_list(struct(word, bits))).bits
        FROM (
            SELECT word, bit_or(bits) AS bits
            FROM (
                SELECT {build_index} AS word, {build_mask} AS bits FROM {table}
                UNION ALL
                SELECT int(id), 0L FROM range({num_words})
            )
            GROUP BY word
        )
    )[{probe_index}]) = 0"""


def _word_index_and_mask(key: str, words: int) -> tuple[Column, Column]:
    """Return the index of the word that `key` hashes to and the mask of its three bits."""
    key_hash = F.xxhash64(key)
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, offset).cast("int"),
        )
        for offset in _BIT_OFFSETS
    )
    return key_hash.bitwiseAND(words - 1).cast("int"), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)


def _word_index_and_mask_sql(key: str, words: int) -> tuple[str, str]:
    key_hash = f"xxhash64({key})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset})))"
        for offset in _BIT_OFFSETS
    )
    return f"int({key_hash} & {words - 1})", f"({mask})"
