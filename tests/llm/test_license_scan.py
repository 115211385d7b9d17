"""Test the license classifier on wording not seen in training. All notices are synthetic."""

import pytest

from arrivalcast.llm.license_scan import LicenseScanner
from arrivalcast.llm.queries import document_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    "cc by-nc": "CC-BY-NC",
    "gnu general public license": "GPL",
    "apache license": "Apache",
    "mit license": "MIT",
    "all rights reserved": "proprietary",
}
PARAPHRASED_NOTICES = {
    "This library is made available to you under the MIT license, see the file beside it": "MIT",
    "/* Licensed to the foundation under the Apache License, Version 2.0 */": "Apache",
    "# covered by the GNU General Public License as published in 2007": "GPL",
    "You may link against it thanks to the GNU Lesser General Public License": "LGPL",
    "The server falls under the GNU Affero General Public License v3": "AGPL",
    "Photo by a reader, CC BY-SA 4.0, via an archive": "CC-BY-SA",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": "CC-BY-NC",
    "Figures are shared under CC BY 4.0": "CC-BY",
    "Redistribution and use in source and binary forms, with or without": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "© 2031 Nobody Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
UNKNOWN = [
    "Licensed under the Frobnitz Community License 7.",
    "Distributed under the terms of the Teapot Licence.",
]
NON_LICENSE_TEXTS = [
    "Er kommt mit dem Rad.",
    "The public library is free to use.",
    "We reserved a table and released the dog.",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenseScanner.fit(
        make_documents_df(
            spark, [*map(prose, range(80)), *EDGE_CASE_TEXTS, "All rights reserved."]
        )
    )


def scan_notices(scanner, spark, texts):
    return {
        row.text: row.notices
        for row in scanner.scan(make_documents_df(spark, texts)).collect()
    }


def test_paraphrased_notices_are_classified_and_confirmed(spark, scanner):
    notices_by_text = scan_notices(scanner, spark, PARAPHRASED_NOTICES)
    families = {
        text: [notice.family for notice in notices if notice.confirmed]
        for text, notices in notices_by_text.items()
    }
    assert families == {text: [family] for text, family in PARAPHRASED_NOTICES.items()}


def test_labels_unrecognized_licenses_unknown_and_ignores_non_license_text(
    spark, scanner
):
    notices_by_text = scan_notices(
        scanner, spark, [*UNKNOWN, *NON_LICENSE_TEXTS, *EDGE_CASE_TEXTS, prose(500)]
    )
    for text in UNKNOWN:
        (notice,) = notices_by_text.pop(text)
        assert (notice.family, notice.confirmed) == (
            "unknown",
            False,
        ) and 0.5 < notice.probability <= 1
    assert not any(notices_by_text.values())


def test_detects_notice_at_end_of_long_text_in_duplicate_rows(spark, scanner):
    text = "\n".join(
        [*(prose(seed, 30) for seed in range(3000)), "Released under the MIT License."]
    )
    docs = with_conflicting_columns(
        make_documents_df_with_ids(spark, [(None, text)] * 2), "notices"
    )
    scanned_df = scanner.scan(docs)
    assert scanned_df.columns == docs.columns
    assert_same_rows(
        scanned_df.selectExpr("notices.paragraph", "notices.family"),
        [([3000], ["MIT"])] * 2,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_detects_all_license_notices_in_corpus(spark, text_dirs, kind):
    actual = {
        row.doc_id: row.license
        for row in document_licenses(spark, text_dirs[kind]).collect()
    }
    texts = {
        row["doc_id"]: (row["text"] or "").lower()
        for row in read_table_rows(text_dirs[kind], "documents")
    }
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        if expected_families := [
            family for phrase, family in LICENSE_PHRASES.items() if phrase in text
        ]:
            assert actual[doc_id] in expected_families
        elif "licens" not in text and "reserved" not in text:
            assert actual[doc_id] == "none"
