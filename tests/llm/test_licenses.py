"""Test license scanning against a brute-force check of every template in every document."""

import re

import pytest

from tenorline.llm import licenses, queries
from tenorline.llm.license_templates import NOTICES
from tests.llm.samples import deduplicate_by_id, documents, edge_case_rows, prose
from tests.support import get_executed_plan


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def scan_licenses_by_id(spark, rows, **options):
    return {
        row.doc_id: row
        for row in licenses.scan_licenses(documents(spark, rows), **options).collect()
    }


def test_detects_every_notice_at_any_offset(spark):
    cases = [
        (license, notice, offset)
        for license, notice in NOTICES
        for offset in (0, 3, 14, 63)
    ]
    rows = [
        (n, f"{prose(n, offset)}\n{notice.upper()}. {prose(-n, 20)}")
        for n, (_, notice, offset) in enumerate(cases)
    ]
    actual = scan_licenses_by_id(spark, rows)
    for doc_id, (license, _, offset) in enumerate(cases):
        assert actual[doc_id].licenses == [license]
        assert (
            actual[doc_id].matches[0].containment,
            actual[doc_id].matches[0].first_word,
        ) == (1.0, offset)


def test_containment_is_exact_and_threshold_is_inclusive(spark):
    notice = " ".join(f"clause{n}" for n in range(52))
    words = notice.split()
    rows = [
        (n, " ".join([prose(n, n), *words[: 52 - n], prose(n, 5)])) for n in range(20)
    ]
    rows += [
        (50, notice.replace("clause20", "other words put in")),
        (51, f" {prose(1, 400)} ".join(words[::-1])),
    ]
    actual = scan_licenses_by_id(spark, rows, templates=[("Made-Up", notice)])
    for doc_id, text in rows:
        containment = len(shingles(text) & shingles(notice)) / 50
        assert [match.containment for match in actual[doc_id].matches] == [
            containment
        ] * (containment >= 0.8)
    assert actual[10].licenses == ["Made-Up"] and actual[11].licenses == []


def test_reports_both_versions_when_present_and_none_for_edge_case_rows(spark):
    gpl = "licensed under the GNU General Public License, version "
    rows = [
        (1, f"{gpl}2 {prose(1, 99)} {gpl}3"),
        (2, f"{prose(2, 30_000)} All rights reserved"),
        *edge_case_rows(),
    ]
    actual = {
        doc_id: row.licenses for doc_id, row in scan_licenses_by_id(spark, rows).items()
    }
    assert actual == dict.fromkeys(deduplicate_by_id(rows), []) | {
        1: ["GPL-2.0-only", "GPL-3.0-only"],
        2: [NOTICES[-1][0]],
    }


def test_license_match_requires_exact_version(spark):
    lgpl_notice = dict(NOTICES)["LGPL-3.0-or-later"]
    expected = {
        lgpl_notice.replace("version 3", "version 2.1"): ["LGPL-2.1-or-later"],
        lgpl_notice.replace("version 3", "version 7"): [],
        "It is licensed under the GNU General Public License, version 3 or later.": [
            "GPL-3.0-or-later"
        ],
        "// SPDX-License-Identifier: MIT": ["MIT"],
    }
    actual = scan_licenses_by_id(spark, list(enumerate(expected)))
    assert [actual[doc_id].licenses for doc_id in range(len(expected))] == list(
        expected.values()
    )


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_band_count_is_minimal_for_miss_probability_bound(rows_per_band):
    bands = licenses.required_band_count(80, rows_per_band, 1e-4)
    band_miss_probability = 1 - licenses.min_jaccard_similarity(80) ** rows_per_band
    assert band_miss_probability**bands <= 1e-4 < band_miss_probability ** (bands - 1)


def test_accepts_empty_table_and_rejects_empty_templates(no_documents):
    assert licenses.scan_licenses(no_documents).collect() == []
    with pytest.raises(ValueError):
        licenses.scan_licenses(no_documents, templates=[])


def test_corpus_scan_finds_all_licenses_without_python_udfs(spark, data_dir):
    scan = queries.document_licenses(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scan)
    )
    texts = deduplicate_by_id(
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: sorted(
            {name for name, notice in NOTICES if shingles(notice) <= doc_shingles}
        )
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text)) is not None
    }
    assert {row.doc_id: row.licenses for row in scan.collect()} == expected and any(
        expected.values()
    )
