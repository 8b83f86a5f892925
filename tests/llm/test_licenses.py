"""Tests for rule-based license detection and for resolving overlapping detections by priority and containment."""

import re

import pytest

from hoodscope.llm.licenses import default_rules, parse_rules, scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpora import ascii_lower, documents

# Synthetic notices mapped to their expected licenses.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Photo: CC BY, text: CC BY-ND": ["cc-by", "cc-by-nd"],
    "see https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "Creative Commons Namensnennung - Nicht kommerziell - Keine Bearbeitungen": [
        "cc-by-nc-nd"
    ],
    "Creative Commons Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    " * the GNU General Public License as published by\n * the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "GNU Lesser General Public License v2.1 or the GNU AGPLv3": [
        "agpl-3.0",
        "lgpl-2.1",
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Dual: Apache License, Version 2.0 or MIT License": ["apache-2.0", "mit"],
    "This is not licensed under the GNU General Public License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "It is compatible with the MIT License.": [],
    "under the 3-clause BSD license": ["bsd-3-clause"],
    "Mozilla Public License, v. 2.0": ["mpl-2.0"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Ich fahre mit dem Apache; permit license plates, cc bye": [],
}


def test_detects_expected_licenses_without_prefilter_false_negatives(spark):
    rules = default_rules()
    scanned_rows = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.licenses for row in scanned_rows} == NOTICES
    for row in scanned_rows:
        normalized_text = " ".join(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row.text))
        )
        unfiltered_labels = [
            rule.label
            for rule in rules
            for _ in re.finditer(f" (?:{rule.pattern})(?= )", f" {normalized_text} ")
        ]
        assert sorted(detection.label for detection in row.detections) == sorted(
            unfiltered_labels
        )


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    rules = parse_rules(
        "first name b a b\nsecond name b a b\ninner name b b\npartly name c b c\nweak hint d c d e\nstrong tag e e"
    )
    (row,) = scan_licenses(documents(spark, [(1, "x A b c d e")]), rules).collect()
    assert [
        (detection.label, detection.start, detection.stop)
        for detection in row.detections
        if not detection.suppressed
    ] == [
        ("first", 1, 3),
        ("partly", 2, 4),
        ("strong", 5, 6),
    ]
    assert (len(row.detections), row.score) == (6, 0.95)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "filler " * 300_000 + "MIT license"),
        *[(3, "cc by " * 5000)] * 2,
    ]
    scanned_df = scan_licenses(
        documents(spark, rows, "score", "licenses", "detections")
    )
    assert_same_rows(
        scanned_df.selectExpr(
            "doc_id", "n_words", "size(detections)", "licenses", "score"
        ),
        [(1, 0, 0, [], 0.0), (2, 0, 0, [], 0.0), (None, 300_002, 1, ["mit"], 0.5)]
        + [(3, 10_000, 5000, ["cc-by"], 0.5)] * 2,
    )


def test_rejects_unknown_rule_kind():
    with pytest.raises(ValueError, match="Unknown kind"):
        parse_rules("mit guess mit mit")
