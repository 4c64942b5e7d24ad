"""Test licence detection against hand-written cases. All copyright holders are fictional."""

from __future__ import annotations

import textwrap
from collections import Counter
from importlib.resources import files

from orderloom.llm import licenses, queries
from orderloom.llm.license_catalog import load_known_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    has_python_operator,
    load_texts,
)
from tests.support import make_df, sorted_rows

MIT, BSD = (
    (files("orderloom.llm") / f"license_texts/{name}.txt").read_text()
    for name in ("MIT", "BSD-2-Clause")
)
NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}


def scan_licenses(spark, texts, catalog=None):
    result = licenses.scan_licenses(documents(spark, list(enumerate(texts))), catalog)
    return [
        [tuple(match) for match in row.matches]
        for row in result.orderBy("doc_id").collect()
    ]


def test_sample_corpus_licenses_match_notice_lines(spark, large_shop):
    result = queries.document_licenses(spark, large_shop)
    assert not has_python_operator(result)
    assert {row.doc_id: row.licenses for row in result.collect()} == {
        doc_id: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for doc_id, text in load_texts(large_shop).items()
    }


def test_ignores_case_punctuation_wrapping_copyright_and_spelling(spark):
    terms = BSD.replace("HOLDER OR", "OWNER OR")
    header = f"Copyright (c) 1999 Ada Example\nAll rights reserved.\n\n{terms}"
    commented_header = "\n".join(f"# {line}" for line in header.split("\n"))
    cases = {
        f"MIT Licence\r\n\r\n© 2020 Example Ltd\r\n\r\n{MIT.upper()}": [
            ("document", 0, "MIT")
        ],
        textwrap.fill(MIT.replace("sublicense", "sub-licence"), 16): [
            ("document", 0, "MIT")
        ],
        MIT.replace('"', "”").replace(" and ", " & "): [("document", 0, "MIT")],
        f"#!/bin/sh\n\n{commented_header}\n\necho hello": [
            ("paragraph", 1, "BSD-2-Clause")
        ],
        f"{random_text(1, 50_000)}\n\n * licenced under the MIT licence": [
            ("line", 2, "MIT")
        ],
        f"Notices\n\n{MIT}\nAnd also:\n\n{header}\nThe end": [
            ("paragraph", 1, "MIT"),
            ("paragraph", 6, "BSD-2-Clause"),
        ],
        "x\n// SPDX-License-Identifier: Apache-2.0": [("line", 1, "Apache-2.0")],
    }
    assert scan_licenses(spark, cases) == list(cases.values())


def test_detects_embedded_license_regardless_of_paragraph_count(spark):
    cases = {
        MIT.replace("\n", "\n\n"): "MIT",
        MIT.replace("\n\n", "\n" * 40): "MIT",
        BSD.replace("\n", "\n\n"): "BSD-2-Clause",
        "\n\n".join(BSD.replace("HOLDER OR", "OWNER OR").split()): "BSD-2-Clause",
    }
    actual = scan_licenses(spark, [f"Notices\n\n{text}\n\nThe end" for text in cases])
    assert actual == [[("paragraph", 1, license_id)] for license_id in cases.values()]


def test_detects_long_licenses_verbatim_rewrapped_and_embedded(spark):
    gnu_licenses = ("GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only")
    cases = {}
    for license_id in ("Apache-2.0", "CC0-1.0", "MPL-2.0", *gnu_licenses):
        text = (
            files("orderloom.llm") / f"license_texts/{license_id}.full.txt"
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        rewrapped = terms.replace(" owner", "\nowner").replace("\nmeans", " means")
        cases |= dict.fromkeys((text, terms, rewrapped), ("document", 0, license_id))
        double_spaced = text.strip().replace("\n", "\n\n")
        cases[f"Notices\n\n{double_spaced}\n\nThe end"] = ("paragraph", 1, license_id)
    assert [matches[:1] for matches in scan_licenses(spark, cases)] == [
        [expected] for expected in cases.values()
    ]


def test_modified_terms_and_incidental_mentions_do_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "Do no evil.",
        "This was not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Copyright 2020 Example Ltd",
    ]
    assert scan_licenses(spark, texts) == [[]] * len(texts)


def test_each_catalog_text_matches_only_its_own_license(spark):
    catalog = sorted_rows(load_known_licenses(spark))
    actual = scan_licenses(spark, [text for _, text in catalog])
    assert [{match[2] for match in matches} for matches in actual] == [
        {license_id} for license_id, _ in catalog
    ]


def test_edge_cases_with_custom_catalog_and_no_broadcast(spark, no_broadcast):
    catalog_rows = [
        ("A", random_text(9)),
        ("B", random_text(9).upper()),
        ("B", random_text(9)),
        ("blank", "?!"),
        ("C", None),
    ]
    catalog = make_df(spark, "license_id string, text string", catalog_rows)
    result = licenses.scan_licenses(documents(spark, EDGE_CASE_ROWS), catalog).collect()
    assert Counter((row.doc_id, *row.licenses) for row in result) == Counter(
        (9, "A", "B") if doc_id == 9 else (doc_id,) for doc_id, _, _ in EDGE_CASE_ROWS
    )


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(spark, []) == []
