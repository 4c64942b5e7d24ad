"""Deduplicate repeated runs of lines using a suffix array over line ids.

Each line that occurs more than once gets an id. A unique line cannot be part of a repeat, so it only
terminates a sequence, and most of the corpus never enters the suffix array. An LCP interval of the
array represents a run of lines and all its occurrences. The earliest occurrence is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import document_key, unique_column_name, text_or_empty
from orderloom.llm.suffix_array import SuffixArray, build_suffix_array, suffix_sort_key
from orderloom.operators.joins import salted_join
from orderloom.sources.scratch import materialize

MIN_RUN_LINES = 3
LONG_LINE_CHARS = 50
COMMON_LINE_MIN_DOCUMENTS = 3

_WHITESPACE_CHARS = " \t\r\f\v"
_DIGEST_BYTES = 16


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_RUN_LINES,
    long_line_chars: int = LONG_LINE_CHARS,
    min_documents: int = COMMON_LINE_MIN_DOCUMENTS,
) -> DataFrame:
    """Remove from `text` every run of lines that already occurred in the same or an earlier row.

    A run qualifies if it has at least `min_lines` lines. A single line qualifies if it has at least
    `long_line_chars` characters or appears in at least `min_documents` documents, so a shorter run
    shared by that many documents is removed line by line. A short, rare line is treated as a
    coincidental repeat and is removed only as part of a longer run. Lines are trimmed before
    comparison. Blank lines are ignored when matching and are removed only from within a run.
    The first occurrence of every line is kept, ordered by `doc_id` with nulls first.

    Every row is returned with all its columns, even if no text is left; null text stays null.
    Duplicate rows count as one document and get the same result. Two columns are added or replaced:
    `removed_lines`, and `removed_runs`, which lists each maximal run's 0-based `first_line`, its
    number of non-blank `lines`, its `occurrences` and the `source_id` of the retained copy.
    """
    suffix_array = build_suffix_array(
        _find_repeated_lines(documents, long_line_chars), min_lines
    )
    key_col, removals_col, lines_col = (
        unique_column_name(documents, name) for name in ("document", "cuts", "lines")
    )
    suffixes_df = _with_single_line_runs(
        _with_maximal_runs(suffix_array, min_lines), suffix_array, min_documents
    )
    removals_df = _cuts(suffixes_df).toDF(key_col, removals_col)
    joined_df = documents.withColumn(key_col, document_key()).join(
        materialize(removals_df), key_col, "left"
    )

    removed_indices = F.col(removals_col)["lines"]
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_indices
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
    )
    return (
        joined_df.withColumn(
            lines_col, F.when(removed_indices.isNotNull(), F.split("text", "\n"))
        )
        .withColumns(
            {
                "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                    deduped_text
                ),
                "removed_lines": F.zeroifnull(F.array_size(removed_indices)),
                "removed_runs": F.coalesce(F.col(removals_col)["runs"], F.array()),
            }
        )
        .drop(key_col, removals_col, lines_col)
    )


def _find_repeated_lines(documents: DataFrame, long_line_chars: int) -> DataFrame:
    """Return repeated lines with their `symbol`, `line` number and `position` among non-blank lines."""

    def build_line_struct(line: Column, number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("text"),
            number.alias("number"),
        )

    all_lines = F.transform(F.split(text_or_empty(), "\n"), build_line_struct)
    non_blank_lines = F.posexplode(F.filter(all_lines, lambda line: line["text"] != ""))
    exploded_df = documents.select(document_key().alias("document"), "text").select(
        "document", non_blank_lines.alias("position", "line")
    )
    lines_df = materialize(
        exploded_df.select(
            "document",
            "position",
            F.col("line.number").alias("line"),
            (F.length("line.text") >= long_line_chars).alias("is_long"),
            F.substring(F.unhex(F.sha2("line.text", 256)), 1, _DIGEST_BYTES).alias(
                "digest"
            ),
        )
    )
    repeated_digests_df = (
        lines_df.groupBy("digest").count().filter(F.col("count") > 1).drop("count")
    )
    symbols_df = materialize(
        repeated_digests_df.withColumn("symbol", F.monotonically_increasing_id())
    )
    return (
        salted_join(lines_df, symbols_df, "digest", "inner").drop("digest").distinct()
    )


def _with_maximal_runs(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """Return all suffixes, with the maximal `run` that starts at each one, if any."""
    interval = suffix_array.interval(min_lines)
    document_window = Window.partitionBy("document").orderBy("position")
    is_adjacent = F.lag("position").over(document_window) == F.col("position") - 1
    prev_interval = F.when(is_adjacent, F.lag(interval).over(document_window))
    suffixes_df = materialize(
        suffix_array.suffixes.withColumns(
            {"interval": interval, "before": prev_interval}
        )
    )

    has_same_predecessor = (F.count("before") == F.count("*")) & (
        F.min("before") == F.max("before")
    )
    intervals_df = materialize(
        suffixes_df.filter(F.isnotnull("interval"))
        .groupBy("interval")
        .agg(
            *_occurrence_aggs(),
            F.min(suffix_sort_key()).alias("low"),
            F.max(suffix_sort_key()).alias("high"),
            F.when(has_same_predecessor, F.min("before")).alias("before"),
        )
        .filter(F.col("occurrences") > 1)
    )
    # Drop non-maximal runs: one with another run's occurrences shifted by one line is its suffix.
    predecessors_df = intervals_df.select(
        F.col("interval").alias("before"), "occurrences"
    )
    maximal_df = materialize(
        intervals_df.join(predecessors_df, ["before", "occurrences"], "left_anti")
    )
    # The LCP of all suffixes in an interval equals the LCP of its first and last suffix.
    runs_df = suffix_array.with_lcp(maximal_df, "interval").select(
        "interval", _run_struct().alias("run")
    )
    positions_df = suffixes_df.select(
        "document", "position", "line", "symbol", "interval"
    )
    return materialize(salted_join(positions_df, materialize(runs_df), "interval"))


def _with_single_line_runs(
    suffixes_df: DataFrame, suffix_array: SuffixArray, min_documents: int
) -> DataFrame:
    """Add `single_line`, a run of only the suffix's first line, if that line is long or common."""
    document_count = F.count_distinct(F.when(~F.col("is_long"), F.col("document")))
    is_eligible = (F.bool_or("is_long") | (document_count >= min_documents)).alias(
        "counts"
    )
    line_stats_df = suffix_array.suffixes.groupBy("symbol").agg(
        F.lit(1).alias("lcp"), *_occurrence_aggs(), is_eligible
    )
    runs_df = line_stats_df.filter("counts").select(
        "symbol", _run_struct().alias("single_line")
    )
    return salted_join(suffixes_df, runs_df, "symbol")


def _occurrence_aggs() -> tuple[Column, Column]:
    earliest = F.min(F.struct("document", "position"))
    return F.count("*").alias("occurrences"), earliest.alias("earliest")


def _run_struct() -> Column:
    return F.struct("lcp", "occurrences", "earliest")


def _cuts(suffixes_df: DataFrame) -> DataFrame:
    """Return a struct of the line numbers and runs to remove for each document with duplicates."""
    document_window = Window.partitionBy("document").orderBy("position")
    location = F.struct("document", "position")
    candidates = (F.col("run"), F.col("single_line"))
    duplicate_run = F.coalesce(
        *(F.when(location > run["earliest"], run) for run in candidates)
    )
    run_end = F.col("position") + duplicate_run["lcp"]
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    annotated_df = suffixes_df.withColumns(
        {
            "end": run_end,
            "earlier_end": F.zeroifnull(F.max(run_end).over(preceding_window)),
            "next_line": F.lead("line").over(document_window),
        }
    )
    max_end = F.greatest("end", "earlier_end")
    run_continues = max_end > F.col("position") + 1
    last_line = F.when(run_continues, F.col("next_line") - 1).otherwise(F.col("line"))
    run = F.struct(
        F.col("line").alias("first_line"),
        duplicate_run["lcp"].alias("lines"),
        duplicate_run["occurrences"].alias("occurrences"),
        duplicate_run["earliest"]["document"]["doc_id"].alias("source_id"),
    )
    removed_lines = F.flatten(F.collect_list(F.sequence("line", last_line)))
    removed_runs = F.sort_array(
        F.collect_list(F.when(F.col("end") > F.col("earlier_end"), run))
    )
    duplicate_lines_df = annotated_df.filter(F.col("position") < max_end)
    return duplicate_lines_df.groupBy("document").agg(
        F.struct(removed_lines.alias("lines"), removed_runs.alias("runs"))
    )
