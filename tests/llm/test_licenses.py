"""Tests for license digests, covering which differences normalization ignores and which it must preserve."""

import textwrap

import pytest

from farelane.llm import licenses
from farelane.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS, known_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]

# The copyright holders in these test cases are fictional.
FULL_TEXT_CASES = {
    MIT.upper(): "MIT",
    f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019-2024 Example Makers\r\n{MIT}": "MIT",
    textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence").replace('"', "“"), 23),
        " * ",
    ): "MIT",
    f"© Somebody\nAll rights reserved.\n{BSD.replace('1.', '*').replace('2.', '(b)')}": "BSD-3-Clause",
    BSD.replace("COPYRIGHT HOLDER", "COPYRIGHT\n  OWNER").replace(
        " and ", " & "
    ): "BSD-3-Clause",
    f"Copyright [yyyy] [name]\n{FULL_TEXTS['Apache-2.0'].replace('http:', 'https:')}": "Apache-2.0",
    MIT.replace("without restriction", "with restriction"): None,
    f"{MIT}\nNot for commercial use.": None,
    MIT[:-40]: None,
}

SINGLE_LINE_CASES = {
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "// licenced under the Apache Licence v2.0": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [
        "CC-BY-SA-4.0"
    ],
    "# SPDX-License-Identifier: MIT\nAll rights reserved.\nReleased under MIT.": [
        ALL_RIGHTS_RESERVED,
        "MIT",
    ],
    "It was never released under the MIT License.": [],
}


@pytest.fixture(scope="module")
def known(spark):
    return licenses.build_license_catalog(licenses.built_in_texts(spark))


def run_license_scan(spark, catalog, texts):
    docs_df = create_documents_df(
        spark, enumerate(texts), ["digest", "license_id", "part"]
    )
    return sorted(licenses.scan_licenses(docs_df, catalog).collect())


def test_full_text_match_requires_same_wording(spark, known):
    assert [
        row.license_id for row in run_license_scan(spark, known, FULL_TEXT_CASES)
    ] == list(FULL_TEXT_CASES.values())


def test_detects_notices_on_any_line_of_long_text(spark, known):
    rows = run_license_scan(
        spark,
        known,
        [
            f"{generate_text(1, 20_000)}\n{line}\n{generate_text(2, 9)}"
            for line in SINGLE_LINE_CASES
        ],
    )
    assert [(row.license_id, row.notices, row.licenses) for row in rows] == [
        (None, ids, ids) for ids in SINGLE_LINE_CASES.values()
    ]


def test_known_licenses_have_unique_digests(spark, known):
    license_ids, texts = zip(*known_texts(), strict=True)
    assert (
        tuple(row.license_id for row in run_license_scan(spark, known, texts))
        == license_ids
    )


def test_handles_edge_case_and_duplicate_rows(spark, known):
    rows = run_license_scan(spark, known, EDGE_CASE_TEXTS)
    assert [row.digest is None for row in rows] == [True] * 3 + [False] * (
        len(EDGE_CASE_TEXTS) - 3
    )
    assert not any(row.licenses for row in rows)
    result_df = licenses.scan_licenses(
        create_documents_df(spark, [(None, MIT), (None, MIT)]), known
    )
    assert result_df.select("doc_id", "licenses").collect() == [(None, ["MIT"])]
    assert run_license_scan(spark, known, []) == []


def test_builds_catalog_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it kindly, whilst you may.")
    custom_catalog = licenses.build_license_catalog(
        licenses.read_license_files(spark, str(tmp_path))
    )
    assert [
        row.license_id
        for row in run_license_scan(
            spark, custom_catalog, ["USE IT KINDLY\nwhile you may", MIT]
        )
    ] == ["House-1.0", None]
