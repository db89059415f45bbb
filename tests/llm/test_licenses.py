"""Tests for license canonicalization and detection. The copyright holders are fictional."""

import textwrap
from importlib import resources

import pytest

from haulview.llm.documents import read_table
from haulview.llm.licenses import (
    RIGHTS_RESERVED,
    canonical_lines,
    read_licenses,
    scan_licenses,
)
from haulview.llm.queries import license_findings
from tests.llm.corpora import sorted_tuples, edge_case_documents


def text_of(license_id):
    return (
        resources.files("haulview.llm")
        .joinpath(f"license_texts/{license_id}.txt")
        .read_text()
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("  The “SOFTWARE” — as_is!\r", "the software as is"),
        ("Copyright (c) 2020 Acme\n * All rights reserved.\nkept", "kept"),
        ("// © Acme\n(C) 1999 Acme\nCopyright [yyyy] [name]", ""),
        ("copyright notice\n(c) You must", "copyright notice c you must"),
        ("Licence & sub-licence, licencee", "license and sublicense licencee"),
        ("the copyright\nowner at HTTPS://a.b", "the copyright holder at http a b"),
        ("ÜBER año", "über año"),
    ],
)
def test_canonical_form(text, expected):
    assert b" ".join(filter(None, canonical_lines(text))).decode() == expected


def test_detects_full_licenses_headers_and_notices_but_not_near_misses(documents):
    mit = text_of("MIT").replace("<year> <copyright holders>", "2024 Acme Ltd.")
    body = textwrap.fill(mit.split("\n", 1)[1].replace("sublicense", "sub-licence"), 31)
    header = textwrap.indent(text_of("MPL-2.0"), " * ")
    cases = [
        (f"The MIT License (MIT)\n\n{mit}", ["MIT"], "MIT"),
        (body.upper().replace('"', "”"), ["MIT"], "MIT"),
        (
            text_of("BSD-2-Clause").replace("HOLDER", "OWNER"),
            ["BSD-2-Clause"],
            "BSD-2-Clause",
        ),
        (text_of("BSD-3-Clause"), ["BSD-3-Clause"], "BSD-3-Clause"),
        (f"/*\n{header} */\nint main() {{}}", ["MPL-2.0"], None),
        (
            "a\nAll rights reserved.\nlicenced under cc-by-4.0",
            ["CC-BY-4.0", RIGHTS_RESERVED],
            None,
        ),
        (
            "x\n# SPDX-License-Identifier: ISC\nReleased under the ISC License.",
            ["ISC"],
            None,
        ),
        (mit.replace("free of charge", "for a fee"), [], None),
        (f"{mit}\nUse it for good only.", [], None),
        ("Not released under the MIT License.", [], None),
    ]
    rows = [(n, text) for n, (text, *_) in enumerate(cases)] + edge_case_documents()
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    expected += [(doc_id, [], None) for doc_id, _ in edge_case_documents()]
    actual = scan_licenses(documents(rows)).collect()
    assert sorted_tuples(row[:3] for row in actual) == sorted_tuples(expected)
    assert (
        len({row.canonical_sha256 for row in actual if row.doc_id in (901, 902, 903)})
        == 1
    )


def test_custom_catalog_allows_duplicate_and_blank_licenses(spark, documents, tmp_path):
    for name, text in {
        "B.txt": "Do as\nyou like.",
        "A": "do as you like",
        "C.txt": "?",
    }.items():
        (tmp_path / name).write_text(text)
    catalog = read_licenses(spark, str(tmp_path))
    actual = scan_licenses(
        documents([(1, "DO AS YOU LIKE"), (2, "")]), catalog
    ).collect()
    assert sorted_tuples(row[:3] for row in actual) == [
        (1, ["A", "B"], "A"),
        (2, [], None),
    ]
    assert scan_licenses(documents([]), catalog).count() == 0


def test_detects_notices_in_sample_dataset(spark, given_folder):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row.doc_id: [
            name for notice, name in notices.items() if notice in row.text.split("\n")
        ]
        for row in read_table(spark, given_folder, "documents").collect()
    }
    assert any(expected.values())
    actual_df = license_findings(spark, given_folder).select("doc_id", "licenses")
    assert dict(actual_df.collect()) == expected
