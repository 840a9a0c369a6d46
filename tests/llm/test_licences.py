"""Test that licence detection accepts layout and spelling variants but rejects changed wording."""

import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from chainsift.llm import queries
from chainsift.llm.known_licences import DIGESTS
from chainsift.llm.licences import build_digest_catalogue, scan_licences
from chainsift.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    stored,
)
from tests.support import collect_rows_by_key, collect_records

MIT, BSD = (
    files("chainsift.llm")
    .joinpath(f"licence_texts/{name}.txt")
    .read_text(encoding="utf-8")
    for name in ("MIT", "BSD-3-Clause")
)
CATALOGUE_SCHEMA = "licence string, terms string, text string"
SYSTEM_LICENCE_PATH = Path("/usr/share/common-licenses/Apache-2.0")


def test_matches_variants_but_not_changed_wording(spark):
    # The copyright holders are fictional.
    commented = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence"), 37), " * "
    )
    bulleted = (
        BSD.replace("1. ", "- ").replace("2. ", "(b) ").replace("HOLDER", "OWNER")
    )
    heading = "The MIT Licence\n\n * Copyright © 2031 Ada Example"
    two_notices = "SPDX-License-Identifier: ISC\nLicensed under CC BY-NC 4.0."
    expected_by_text = {
        f"{heading}\n{commented.upper()}": [("MIT", "text")],
        f"Copyright (c) 1999, Acme\r\n{bulleted}": [("BSD-3-Clause", "text")],
        MIT.replace("free of charge", "for a fee"): [],
        f"{generate_text(30, 1)}\n\n# Released under the\n# MIT License\n\nx = 1": [
            ("MIT", "paragraph")
        ],
        "This work is not licensed under the MIT License.": [],
        two_notices: [("CC-BY-NC-4.0", "line"), ("ISC", "line")],
    }
    rows = collect_records(
        scan_licences(
            make_documents_df(spark, [*enumerate(expected_by_text), *EDGE_CASE_ROWS])
        )
    )
    assert len(rows) == len(expected_by_text) + len(EDGE_CASE_ROWS)
    for row in rows:
        actual = [(match["licence"], match["scope"]) for match in row["licences"]]
        assert actual == expected_by_text.get(row["text"], [])
    assert [row["terms"] for row in rows if row["doc_id"] == 5] == ["restricted"]
    assert_extra_columns_preserved(rows)


def test_detects_licence_notices_in_corpus(spark, tables):
    markers = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "General Public",
    }
    markers |= {
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    findings = collect_rows_by_key(queries.licence_findings(spark, tables), "doc_id")
    for doc_id, text in stored(tables, "documents", "text").items():
        assert findings[doc_id]["licences"] == ",".join(
            licence for licence in markers if markers[licence] in text
        )


def test_supports_custom_catalogue(spark):
    custom_licences = [
        ("House", "restricted", "For our eyes only."),
        ("Blank", "permissive", "..."),
    ]
    catalogue_df = build_digest_catalogue(
        create_small_table(spark, custom_licences, CATALOGUE_SCHEMA)
    )
    result_df = scan_licences(
        make_documents_df(spark, [(1, "FOR OUR EYES\nONLY"), (2, "!")]), catalogue_df
    )
    assert sorted(result_df.select("doc_id", "terms").collect()) == [
        (1, "restricted"),
        (2, None),
    ]
    assert scan_licences(make_documents_df(spark, []), catalogue_df).isEmpty()


@pytest.mark.skipif(
    not SYSTEM_LICENCE_PATH.exists(), reason="this system has no copy of the licence"
)
def test_stored_digests_match_current_canonical_form(spark):
    licences_df = create_small_table(
        spark,
        [("", "", SYSTEM_LICENCE_PATH.read_text(encoding="utf-8"))],
        CATALOGUE_SCHEMA,
    )
    assert build_digest_catalogue(licences_df).first().digest == DIGESTS["Apache-2.0"]
