"""Detect licenses by the digest of their canonical form.

Canonicalization removes differences that do not affect a license: case, punctuation, layout,
copyright lines and equivalent spellings. The digests of each full text and of its paragraphs and
lines are then hash-joined to those of known license texts and notices. Matching is deliberately
exact: a text that differs by a single word is a different license and does not match.
"""

import hashlib
import re
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.llm.documents import text_or_empty
from haulview.llm.tasks import apply_batch_udf
from haulview.llm.words import encode_utf8
from haulview.operators.broadcasting import broadcast_if_small
from haulview.operators.joins import join_many_to_one
from haulview.sources.scratch import materialize

# Maps spelling variants to a canonical form, using the SPDX matching guidelines' equivalences.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sub licence": "sublicense",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# License names used in one-line notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
}
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed", "released", "distributed")

RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

_PASSAGES_TYPE = "array<struct<scope: string, digest: binary>>"

# Matches a copyright symbol, or "copyright" or "(c)" followed by a symbol, year or placeholder.
# "Copyright notice" and "(c) You" do not match.
_COPYRIGHT_LINE = re.compile(
    r"^[^\w\n]*?(?:©|(?:copyright|\(c\))[ \t:]*(?:©|\(c\)|[<\[{]|\d{4})).*"
    r"(?:\n[^\w\n]*all rights reserved[^\w\n]*$)?",
    re.MULTILINE,
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "\n" else 32
    for byte in range(256)
)
_SPELLINGS = {
    variant.encode(): canonical.encode()
    for variant, canonical in EQUIVALENT_SPELLINGS.items()
}
_VARIANT_LAST_WORDS = {variant.split()[-1] for variant in _SPELLINGS}
_VARIANT = re.compile(
    rb"(?<!\S)(?:%b)(?!\S)" % b"|".join(_SPELLINGS).replace(b" ", rb"\s+")
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license, text`` catalog: short licenses, standard headers and notices.

    Each license text is also included with a title line for each of the license's names.
    """
    entries = [(RIGHTS_RESERVED, "All rights reserved.")]
    for identifier, names in LICENSE_NAMES.items():
        entries.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        aliases = [
            identifier,
            *(f"{article} {n}" for n in names for article in ("", "the", "a")),
        ]
        entries += [
            (identifier, f"{subject} {verb} under {alias}.")
            for subject in NOTICE_SUBJECTS
            for verb in NOTICE_VERBS
            for alias in aliases
        ]
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        identifier = file.name.removesuffix(".txt")
        titles = [
            f"{article} {n}"
            for n in LICENSE_NAMES[identifier]
            for article in ("", "The")
        ]
        titles += ["", *(f"{title} ({identifier})" for title in titles)]
        entries += [
            (identifier, f"{title}\n\n{file.read_text('utf-8')}") for title in titles
        ]
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), names=["license", "text"])
    )


def read_licenses(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read ``license, text`` from a directory with one file per license, named by identifier."""
    files_df = spark.read.text(license_dir, wholetext=True)
    identifier = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(identifier.alias("license"), F.col("value").alias("text"))


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect licenses, returning one row per input row with only ``doc_id`` and these columns.

    - ``licenses``: the sorted licenses that match the full text, a paragraph or a line.
    - ``entire_license``: the license that matches the full text, if any; the minimum if several do.
    - ``canonical_sha256``: the digest of the full text, for counting licenses not yet cataloged.

    ``catalog`` has columns ``license, text`` and defaults to ``known_licenses``. Entries with a
    null license or no words are ignored, so empty or null text never matches.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    digests_df = catalog.select("license", _passage_digests()[0].digest.alias("digest"))
    valid_df = digests_df.where(
        F.isnotnull("license") & (F.col("digest") != hashlib.sha256().digest())
    )
    lookup_df = materialize(valid_df.distinct())

    # Materialize the generated row ids so that a task retry cannot change them.
    hashed_df = docs.select("doc_id", _passage_digests().alias("passages"))
    passages_df = materialize(
        hashed_df.withColumn("row", F.monotonically_increasing_id())
    )
    joined_df = join_many_to_one(
        passages_df.select("doc_id", "row", F.inline("passages")),
        broadcast_if_small(lookup_df, lookup_df.count(), row_bytes=64),
        "digest",
    )
    is_full_text = F.col("scope") == "text"
    grouped = joined_df.where(is_full_text | F.isnotnull("license")).groupBy(
        "doc_id", "row"
    )
    return grouped.agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.min(F.when(is_full_text, F.col("license"))).alias("entire_license"),
        F.lower(F.hex(F.min(F.when(is_full_text, F.col("digest"))))).alias(
            "canonical_sha256"
        ),
    ).drop("row")


def canonical_lines(text: str) -> list[bytes]:
    """Canonicalize each line to single-spaced words. Lines with no words are kept as empty."""
    text = text.lower().replace("&", " and ")
    if "copyright" in text or "©" in text or "(c)" in text:
        text = _COPYRIGHT_LINE.sub("", text)
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(" ", text)
    normalized = text.encode().translate(_PUNCTUATION_TO_SPACE)
    lines = [line.split() for line in normalized.split(b"\n")]
    if not all(map(_VARIANT_LAST_WORDS.isdisjoint, lines)):
        normalized = _VARIANT.sub(
            lambda match: _SPELLINGS[b" ".join(match[0].split())], normalized
        )
        lines = [line.split() for line in normalized.split(b"\n")]
    return [b" ".join(words) for words in lines]


def _passage_digests() -> Column:
    """Return the full-text digest, followed by those of its other distinct paragraphs and lines."""
    return apply_batch_udf(_digest_batch, _PASSAGES_TYPE, text_or_empty())


def _digest_batch(texts: pa.Array) -> pa.ListArray:
    passages = [
        _hash_passages(text.decode(errors="replace")) for text in encode_utf8(texts)
    ]
    return pa.array(
        passages, pa.list_(pa.struct({"scope": pa.string(), "digest": pa.binary()}))
    )


def _hash_passages(text: str) -> list[tuple[str, bytes]]:
    lines = canonical_lines(text)
    paragraphs = (
        part.replace(b"\n", b" ").strip() for part in b"\n".join(lines).split(b"\n\n")
    )
    scopes = {b" ".join(filter(None, lines)): "text"}
    for scope, passages in (("paragraph", paragraphs), ("line", lines)):
        for passage in filter(None, passages):
            scopes.setdefault(passage, scope)
    return [
        (scope, hashlib.sha256(passage).digest()) for passage, scope in scopes.items()
    ]
