"""Detect known licence texts and notices by canonical digest, using only DataFrame functions.

Texts are canonicalised along the lines of the SPDX matching guidelines: they are lowercased,
copyright lines are removed, spelling variants are normalised, and only letters and digits are kept.
A digest is computed for the whole document, each line, each paragraph, and each run of paragraphs
whose prefix and length match a known licence. The digests are joined to those of the known texts.
Only full texts match: a sentence that merely mentions a licence, or a licence with a modified term,
does not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import nested_literal, document_key, text_or_empty
from orderloom.llm.license_catalog import load_known_licenses
from orderloom.operators.joins import lookup_join

# Maps spelling variants to their canonical form. Applied after whitespace has been removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# A copyright line must have the copyright symbol, a year or a year placeholder. This excludes licence
# terms that happen to start with "copyright". A following "All rights reserved" line is matched too.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?md)^{_LINE_PREFIX_PATTERN}(?:copyright[ \t:]*+(?:\(c\)|©|\d{{4}}|[\[<{{])|©|\(c\)[ \t]*+\d{{4}}).*+"
    rf"(?:(\n){_LINE_PREFIX_PATTERN}all rights reserved{_LINE_PREFIX_PATTERN}$)?"
)
_NON_WORD_PATTERN = r"[^a-z\p{L}\p{N}&\n]++"
_PARAGRAPH_END_PATTERN = r"\n(?=[ \t\r]*+\n)"
_PREFIX_CHARS = 16
_SPELLING_VARIANT_LETTERS = {
    letter
    for variant, replacement in EQUIVALENT_SPELLINGS.items()
    for letter in variant + replacement
    if variant.count(letter) != replacement.count(letter)
}


def scan_licenses(
    documents: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, the distinct `licenses` and the supporting `matches` for every row.

    `known_licenses` has `license_id` and `text`, and defaults to the built-in catalogue. A match has
    a `scope` (document, paragraph or line), the 0-based `number` of the first unit matched, and the
    `license_id`. If a whole document matches, its paragraph and line matches are omitted. Null,
    empty and unlicensed texts get empty lists, a text listed under several ids gets all of them, and
    duplicate rows get the same result.

    Only matches and one row per document are shuffled, unless `known_licenses` is too large to
    broadcast.
    """
    if known_licenses is None:
        known_licenses = load_known_licenses(documents.sparkSession)
    canonical_text = _remove_line_breaks(
        F.array_join(_canonical_paragraphs(text_or_empty()), "")
    )
    known_licenses = known_licenses.select(
        "license_id", canonical_text.alias("text")
    ).filter(F.col("text") != "")
    text = F.col("text")
    digests_df = (
        known_licenses.select("license_id", _canonical_digest(text).alias("digest"))
        .dropna()
        .distinct()
    )
    prefix_length = known_licenses.agg(
        F.least(F.min(F.length(_normalize_spelling(text))), F.lit(_PREFIX_CHARS))
    ).first()[0]
    lengths_by_prefix = dict(
        known_licenses.groupBy(_prefix_hash(text, prefix_length))
        .agg(F.collect_set(_spelling_invariant_length(text)))
        .collect()
    )

    joined_df = lookup_join(
        _build_match_candidates(documents, lengths_by_prefix, prefix_length),
        digests_df,
        "digest",
    )
    is_match = F.isnotnull("license_id")
    is_document_scope = F.col("scope") == "document"
    match = F.when(is_match, F.struct("scope", "number", "license_id"))
    matches_df = (
        joined_df.filter(is_match | is_document_scope)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(match)).alias("matches"),
            F.count_if(is_document_scope).alias("whole_rows"),
        )
    )
    document_matches = F.filter("matches", lambda x: x["scope"] == "document")
    matches = F.when(F.size(document_matches) > 0, document_matches).otherwise(
        F.col("matches")
    )
    # Undo the join fan-out: a text listed under several ids produces one document row per id.
    input_row_count = (
        F.col("whole_rows") / F.greatest(F.size(document_matches), F.lit(1))
    ).cast("int")
    return matches_df.select(
        F.explode(F.array_repeat("document.doc_id", input_row_count)).alias("doc_id"),
        F.array_sort(F.array_distinct(matches["license_id"])).alias("licenses"),
        matches.alias("matches"),
    )


def _canonical_paragraphs(text: Column) -> Column:
    """Split `text` into canonical paragraphs, preserving their spelling and line breaks."""

    def canonicalize(paragraph: Column) -> Column:
        terms = F.regexp_replace(F.lower(paragraph), _COPYRIGHT_LINE_PATTERN, "$1")
        return F.regexp_replace(terms, _NON_WORD_PATTERN, "")

    return F.transform(F.split(text, _PARAGRAPH_END_PATTERN), canonicalize)


def _canonical_digest(canonical: Column) -> Column:
    """Return the SHA-256 of a canonical text, ignoring line breaks, or null if it is empty."""
    return F.sha2(
        _normalize_spelling(F.nullif(_remove_line_breaks(canonical), F.lit(""))), 256
    )


def _remove_line_breaks(canonical: Column) -> Column:
    return F.replace(canonical, F.lit("\n"))


def _normalize_spelling(unwrapped: Column) -> Column:
    """Normalise spelling variants. Remove line breaks first, as a variant may span two lines."""

    def replace_variant(text: Column, variant: str) -> Column:
        return F.replace(text, F.lit(variant), F.lit(EQUIVALENT_SPELLINGS[variant]))

    return reduce(replace_variant, EQUIVALENT_SPELLINGS, unwrapped)


def _spelling_invariant_length(unwrapped: Column) -> Column:
    """Count the characters unaffected by spelling normalisation, which is additive over any split."""
    letters = "".join(sorted(_SPELLING_VARIANT_LETTERS))
    return F.length(F.regexp_replace(unwrapped, f"[{letters}]++", ""))


def _prefix_hash(unwrapped: Column, prefix_length: int) -> Column:
    """Hash a text's prefix to 16 bits, which bounds the number of keys collected to the driver."""
    prefix = _normalize_spelling(F.substring(unwrapped, 1, 2 * _PREFIX_CHARS))
    return F.pmod(F.hash(F.substring(prefix, 1, prefix_length)), F.lit(1 << 16))


def _matching_paragraph_counts(paragraphs: Column, target_lengths: Column) -> Column:
    """Return each count of two or more leading `paragraphs` whose total length is in `target_lengths`."""

    def build_state(count: Column, size: Column, counts: Column) -> Column:
        return F.struct(
            count.alias("count"), size.alias("size"), counts.alias("counts")
        )

    def collect_counts(acc: Column) -> Column:
        is_match = F.array_contains(target_lengths, acc["size"]) & (acc["count"] > 1)
        return F.when(is_match, F.array_append(acc["counts"], acc["count"])).otherwise(
            acc["counts"]
        )

    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        next_state = build_state(
            acc["count"] + 1,
            acc["size"] + _spelling_invariant_length(paragraph["text"]),
            collect_counts(acc),
        )
        return F.when(acc["size"] > F.array_max(target_lengths), acc).otherwise(
            next_state
        )

    initial_state = build_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(paragraphs, initial_state, add_paragraph, collect_counts)


def _build_match_candidates(
    documents: DataFrame, lengths_by_prefix: dict[int, list[int]], prefix_length: int
) -> DataFrame:
    """Return `document`, `scope`, `number` and `digest` for each candidate text to look up."""

    def build_candidate(scope: str, number: Column, text: Column) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"), number.alias("number"), text.alias("text")
        )

    def build_candidates(scope: str, texts: Column) -> Column:
        return F.transform(
            texts, lambda text, number: build_candidate(scope, number, text)
        )

    canonical_df = documents.select(
        document_key().alias("document"),
        _canonical_paragraphs(text_or_empty()).alias("paragraphs"),
    )
    unwrapped = build_candidates(
        "paragraph", F.transform("paragraphs", _remove_line_breaks)
    )
    canonical_df = canonical_df.withColumn(
        "filled", F.filter(unwrapped, lambda x: x["text"] != "")
    )
    full_text = F.array_join("paragraphs", "\n")
    # Skip paragraphs that are the whole text or a single line: document and line scope cover them.
    paragraphs = F.filter(
        build_candidates("paragraph", F.col("paragraphs")),
        lambda x: (F.size("paragraphs") > 1)
        & F.btrim(x["text"], F.lit("\n")).contains("\n"),
    )

    def concat_paragraphs(start: Column, count: Column | int) -> Column:
        return F.array_join(F.slice("filled", start + 1, count)["text"], "")

    def hash_prefix_at(paragraph: Column, start: Column) -> Column:
        text = paragraph["text"]
        min_length = 2 * _PREFIX_CHARS
        leading_text = F.when(
            F.length(text) < min_length, concat_paragraphs(start, min_length)
        ).otherwise(text)
        return _prefix_hash(leading_text, prefix_length)

    def find_paragraph_runs(prefix_hash: Column, start: Column) -> Column:
        target_lengths = nested_literal(lengths_by_prefix, "map<string, array<int>>")[
            prefix_hash.cast("string")
        ]
        counts = _matching_paragraph_counts(
            F.slice("filled", start + 1, F.size("filled")), target_lengths
        )
        number = F.col("filled")[start]["number"]
        candidates = F.transform(
            counts,
            lambda count: build_candidate(
                "paragraph", number, concat_paragraphs(start, count)
            ),
        )
        return F.when(prefix_hash.isin(list(lengths_by_prefix)), candidates).otherwise(
            F.array()
        )

    paragraph_runs = F.flatten(
        F.transform(F.transform("filled", hash_prefix_at), find_paragraph_runs)
    )
    lines = F.filter(
        build_candidates("line", F.split(full_text, "\n")), lambda x: x["text"] != ""
    )
    all_candidates = F.inline_outer(
        F.concat(
            build_candidates("document", F.array(full_text)),
            paragraphs,
            paragraph_runs,
            lines,
        )
    )
    candidates_df = canonical_df.select("document", all_candidates)
    return candidates_df.withColumn("digest", _canonical_digest(F.col("text"))).drop(
        "text"
    )
