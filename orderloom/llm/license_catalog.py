"""The default catalogue of licence texts and notices for `scan_licenses`, keyed by SPDX id."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.corpus import nested_literal

# Aliases and versions of each licence family.
_LICENSE_FAMILIES = {
    "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    "Apache": (("Apache License", "Apache"), ("2.0",)),
    "BSD-2-Clause": (("BSD 2-Clause",), ()),
    "BSD-3-Clause": (("BSD 3-Clause",), ()),
    "CC0": (("CC0",), ("1.0",)),
    "GPL": (("GNU General Public License", "GNU GPL", "GPL"), ("2.0", "3.0")),
    "ISC": (("ISC",), ()),
    "LGPL": (("GNU Lesser General Public License", "GNU LGPL", "LGPL"), ("2.1", "3.0")),
    "MIT": (("MIT",), ()),
    "MPL": (("Mozilla Public License", "MPL"), ("2.0",)),
}
# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("3.0", "4.0")

# Common prefixes of one-sentence notices.
_NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This work is licensed under",
)

# Notices that do not name a licence.
_STATEMENT_LICENSE_IDS = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "This work is in the public domain.": "LicenseRef-Public-Domain",
}

# Text after this marker only explains how to apply the licence, and copies often omit it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `text` for the files in `license_texts` and for one-line notices."""
    texts_by_id: dict[str, list[str]] = {}
    for license_id, text in (*_read_license_texts(), *_generate_notices()):
        texts_by_id.setdefault(license_id, []).append(text)
    entries = F.explode(
        nested_literal(texts_by_id, "map<string, array<string>>")
    ).alias("license_id", "texts")
    licenses_df = spark.range(0, 1, numPartitions=1).select(entries)
    return licenses_df.select("license_id", F.explode("texts").alias("text"))


def _read_license_texts() -> Iterator[tuple[str, str]]:
    """Yield short licences, long ones (`.full.txt`) and their file headers, titled and untitled."""
    for file in (files(__package__) / "license_texts").iterdir():
        license_id = file.name.removesuffix(".txt").removesuffix(".full")
        text = file.read_text(encoding="utf-8")
        yield license_id, text
        yield license_id, f"{license_id} License\n{text}"
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield license_id, terms + end_marker


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield from (
        (license_id, text) for text, license_id in _STATEMENT_LICENSE_IDS.items()
    )
    for license_id, aliases in _generate_license_aliases():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for prefix, alias in product(_NOTICE_PREFIXES, aliases):
            yield license_id, f"{prefix} the {alias}" + (
                "" if "License" in alias else " License"
            )
            if "License" not in alias:
                yield license_id, f"{prefix} {alias}"


def _generate_license_aliases() -> Iterator[tuple[str, list[str]]]:
    """Yield each licence id with its aliases."""
    for family, (titles, versions) in _LICENSE_FAMILIES.items():
        if not versions:
            yield family, list(titles)
        for version in versions:
            version_numbers = dict.fromkeys((version, version.removesuffix(".0")))
            variants = product(titles, ("", "v", "version "), version_numbers)
            suffix = "-only" if family.endswith("GPL") else ""
            yield f"{family}-{version}{suffix}", [
                f"{title} {prefix}{number}" for title, prefix, number in variants
            ]
    for code, version in product(_CC_LICENSES, _CC_VERSIONS):
        title = "Creative Commons " + "-".join(
            _CC_CONDITIONS[part] for part in code.split("-")
        )
        aliases = [
            f"CC {code} {version}",
            f"{title} {version}",
            f"{title} {version} International",
        ]
        yield f"CC-{code}-{version}", aliases
