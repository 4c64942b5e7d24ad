"""A suffix array over many symbol sequences, built by distributed prefix doubling.

Based on Manber and Myers, "Suffix arrays" (1993). Each suffix is initially ranked by its first
symbol. Each round pairs a suffix's rank with that of the suffix a fixed step ahead, globally sorts
the distinct pairs, and assigns new ranks in that order. Ranks within a round therefore compare like
prefixes of that round's width, and the width doubles. A sequence is excluded from later rounds once
the width covers it, so the working set shrinks quickly.

Each suffix stores its ranks (lexicographic names) from all rounds in the `names` column. Sorting by
that array sorts the suffixes, suffixes that share a rank form a longest-common-prefix (LCP)
interval, and the first rank at which two suffixes differ gives their LCP to within a factor of two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.aggregates import union_all
from orderloom.operators.joins import salted_join
from orderloom.sources.scratch import materialize, release

_END_SENTINEL = -1


@dataclass(frozen=True, eq=False)
class SuffixArray:
    """The `suffixes` with their per-round ranks (`names`), and the prefix width of each round."""

    suffixes: DataFrame
    widths: list[int]

    def interval(self, width: int) -> Column:
        """Return an id shared by exactly those suffixes whose first `width` symbols match.

        The id is null for shorter suffixes. `width` must be 1 or the array's `exact_width`.
        """
        if width > self.widths[-1]:
            return F.lit(None).cast("long")
        return F.when(
            F.col("remaining") >= width, F.col("names")[self.widths.index(width)]
        )

    def with_lcp(self, pairs: DataFrame, key: str) -> DataFrame:
        """Add the `lcp` of the suffixes `low` and `high`, both `suffix_sort_key()` structs.

        `key` must uniquely identify a row. Only the symbols between the widths of the last
        matching rank and the first differing rank are compared.
        """
        low = F.col("low")
        high = F.col("high")
        widths = F.lit(self.widths)
        rank_differs = F.zip_with(
            low["names"], high["names"], lambda left, right: left != right
        )
        mismatch_level = F.array_position(rank_differs, True).cast("int")
        min_length = F.least(low["remaining"], high["remaining"])
        max_lcp = F.when(
            mismatch_level > 0, F.least(min_length, widths[mismatch_level - 1] - 1)
        ).otherwise(min_length)
        min_lcp = F.when(mismatch_level > 1, widths[mismatch_level - 2]).otherwise(
            max_lcp
        )

        candidate_lcp = F.explode(F.sequence(min_lcp, max_lcp - 1)).alias("lcp")
        probes_df = pairs.filter(min_lcp < max_lcp).select(
            key, "low", "high", candidate_lcp
        )
        locations = [
            _location_struct(suffix["document"], suffix["position"] + F.col("lcp"))
            for suffix in (low, high)
        ]
        probes_df = probes_df.select(
            key, "lcp", F.explode(F.array(locations)).alias("place")
        )
        symbols_df = self.suffixes.select(
            _location_struct(F.col("document"), F.col("position")), "symbol"
        )
        grouped_symbols = probes_df.join(symbols_df, "place").groupBy(key, "lcp")
        comparisons_df = grouped_symbols.agg(
            (F.min("symbol") != F.max("symbol")).alias("differs")
        )
        first_mismatch_df = (
            comparisons_df.filter("differs").groupBy(key).agg(F.min("lcp").alias("lcp"))
        )
        return pairs.join(first_mismatch_df, key, "left").withColumn(
            "lcp", F.coalesce("lcp", max_lcp)
        )


def suffix_sort_key() -> Column:
    """Return a struct that sorts rows of `SuffixArray.suffixes` in suffix order."""
    return F.struct("names", "remaining", "document", "position")


def build_suffix_array(symbols: DataFrame, exact_width: int = 1) -> SuffixArray:
    """Build a suffix array over all sequences in `symbols`.

    `symbols` has one row per `document` and `position`, with a non-negative integer `symbol`. A
    sequence is a run of consecutive positions and ends at a gap. Other columns are passed through,
    and the length of each suffix is added as `remaining`. One round uses a prefix width of
    `exact_width`, so that intervals of that width can be looked up directly.
    """
    document_window = Window.partitionBy("document").orderBy("position")
    sequences_df = symbols.withColumn(
        "stretch", F.col("position") - F.row_number().over(document_window)
    )
    sequence_window = Window.partitionBy("document", "stretch")
    active_df = sequences_df.withColumns(
        {
            "remaining": F.max("position").over(sequence_window)
            - F.col("position")
            + 1,
            "stretch_length": F.count("*").over(sequence_window),
            "names": F.array(F.col("symbol").cast("long")),
        }
    ).drop("stretch")

    widths = [1]
    finished_dfs = []
    materialized_dfs = []
    max_length = None
    while True:
        width = widths[-1]
        step = min(width, exact_width - width) if width < exact_width else width
        rank = F.element_at("names", -1)
        lead_rank = F.when(
            F.col("remaining") > step, F.lead(rank, step).over(document_window)
        )
        rank_pair = F.struct(
            rank.alias("name"),
            F.coalesce(lead_rank, F.lit(_END_SENTINEL)).alias("ahead"),
        )
        paired_df = materialize(active_df.withColumn("pair", rank_pair))
        finished_dfs.append(paired_df.filter(F.col("stretch_length") <= width))
        max_length = (
            max_length or paired_df.agg(F.max("stretch_length")).first()[0] or 0
        )
        if width >= max_length:
            suffixes = materialize(
                union_all(finished_dfs).drop("pair", "stretch_length")
            )
            release(*materialized_dfs, paired_df)
            return SuffixArray(suffixes, widths)

        # Deduplicate the pairs before sorting. The new ranks increase in pair order.
        unfinished_df = paired_df.filter(F.col("stretch_length") > width)
        sorted_pairs_df = unfinished_df.select("pair").distinct().orderBy("pair")
        pair_ranks_df = materialize(
            sorted_pairs_df.withColumn("name", F.monotonically_increasing_id())
        )
        reranked_df = salted_join(unfinished_df, pair_ranks_df, "pair", "inner")
        active_df = reranked_df.withColumn(
            "names", F.array_append("names", F.col("name"))
        ).drop("name")
        materialized_dfs += [paired_df, pair_ranks_df]
        widths.append(width + step)


def _location_struct(document: Column, position: Column) -> Column:
    return F.struct(document.alias("document"), position.alias("position")).alias(
        "place"
    )
