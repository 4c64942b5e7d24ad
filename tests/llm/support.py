"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import struct
import zlib

from tests.support import load, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    *(
        "document",
        "_document",
        "_copies",
        "_cuts",
        "_lines",
        "_range",
        "Content",
        "row",
        "size",
    ),
    *(
        "fingerprint",
        "ids",
        "position",
        "line",
        "digest",
        "copies",
        "stratum",
        "kept",
        "a.b",
    ),
)


def random_text(seed, num_words=60, vocabulary=5000):
    """Generate a text of random words, deterministic for a given `seed`."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join("aeioubdklm"[int(digit)] for digit in str(n)) for n in word_ids
    )


EDGE_CASE_ROWS = [
    (1, random_text(1), "web"),
    (2, random_text(1), "books"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\r\n", "web"),
    (6, "One", "web"),
    (7, "Ünï cödé İx 漢字 🙂 J̌\x00 it's 3.50, <|endoftext|> ok.", "é"),
    (8, random_text(8, 70_000), "books"),
    (9, random_text(9), "web"),
    (9, random_text(9), "web"),
    (10, random_text(10), "web"),
    (10, random_text(11), None),
    (None, random_text(1), "web"),
    (None, random_text(12), "web"),
    (None, None, None),
    (-(2**63), random_text(13), "Web"),
    (2**63 - 1, random_text(13), "Web"),
]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from `(doc_id, text[, source])` tuples and add `CLASHING_COLUMNS`."""
    df = make_df(spark, DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in rows])
    extra_columns = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    return df.selectExpr("*", *extra_columns).repartition(partitions)


def load_texts(data_dir):
    """Load a sample dataset's texts, keyed by document ID."""
    table = load(data_dir, "documents")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def crc_of_ids(ids):
    """Return the CRC-32 of `ids` packed as little-endian 32-bit integers."""
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def count_text_shuffles(df):
    """Count the shuffles in the plan of `df` that carry `text`, directly or via `first()`."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(r"\) Exchange\nInput .*\b(?:text|first)#", plan))


def has_python_operator(df):
    """Return whether the physical plan of `df` passes rows to Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
