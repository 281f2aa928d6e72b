"""Tests for license signature matching and suppression of overlapping detections."""

import random
import re

from hypothesis import HealthCheck, find, settings
from hypothesis import strategies as st

from postlake.llm.license_rules import SIGNATURES, Signature
from postlake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    physical_plan,
    generate_text,
)

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License,\nVersion 2.0 (the ...": ["apache-2.0"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of"
    " the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "AGPLv3 or MPL-2.0": ["agpl-3.0", "mpl-2.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "CC BY-NC-SA 4.0; see also CC BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NonCommercial 3.0 Unported": ["cc-by-nc-3.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "This is not licensed under the MIT License. Tous droits réservés.": [
        "all-rights-reserved"
    ],
    "Wir kommen mit Lizenz, permit license, mit licenses, mité license": [],
}


def test_assigns_most_specific_license_label(spark):
    rows = collect_sorted_by_id(scan_licenses(documents(spark, LICENSE_STATEMENTS)))
    assert [row.licenses for row in rows] == list(LICENSE_STATEMENTS.values())
    assert [rows[i].score for i in (0, 1, 5, -1)] == [0.6, 0.75, 1.0, 0.0]


def test_every_rule_passes_its_keyword_prefilter(spark):
    fast_settings = settings(
        database=None, phases=["generate"], suppress_health_check=list(HealthCheck)
    )
    patterns = (rule.pattern.replace("[^ ]+", "word") for rule in SIGNATURES)
    examples = [
        find(st.from_regex(p, fullmatch=True), bool, settings=fast_settings)
        for p in patterns
    ]

    for row in collect_sorted_by_id(scan_licenses(documents(spark, examples))):
        matched_rule_ids = [detection.rule for detection in row.detections]
        assert row.doc_id in matched_rule_ids, SIGNATURES[row.doc_id]
    assert len(SIGNATURES) > 500


def reference_scan(text, rules):
    detections = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()),
            rule_id,
            rule.priority,
        )
        for rule_id, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text)
    ]
    outermost = [
        a
        for a in detections
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in detections)
    ]
    rank = {a: (a[3], a[1] - a[0], -a[2]) for a in outermost}
    outranked = {
        a
        for a in outermost
        for b in outermost
        if b[0] <= a[1] and a[0] <= b[1] and rank[b] > rank[a]
    }
    return [(*a[:3], a not in outermost or a in outranked) for a in sorted(detections)]


def test_suppression_matches_reference_implementation(spark):
    patterns = [
        ("a", 90),
        ("a b", 10),
        ("b c", 50),
        ("a(?: a)+", 20),
        ("c a", 50),
        ("b c", 50),
        ("b . . b", 5),
    ]
    rules = [
        Signature(f"l{n}", p[0], p, priority)
        for n, (p, priority) in enumerate(patterns)
    ]
    texts = [" ".join(random.Random(n).choices("abc", k=n)) for n in range(120)]

    for row in collect_sorted_by_id(scan_licenses(documents(spark, texts), rules)):
        actual = [
            (d.first_word, d.last_word, d.rule, d.suppressed) for d in row.detections
        ]
        assert actual == reference_scan(row.text, rules)


def test_scans_long_text_with_many_license_statements(spark):
    text = generate_text("long", 100_000) + " MIT License" * 30_000
    row = scan_licenses(documents(spark, [text])).first()
    assert (row.n_words, len(row.detections)) == (160_000, 30_000)
    assert row.detections[-1].first_word == 159_998


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "MIT license")
    scanned_df = scan_licenses(docs)

    for row in assert_extra_columns_preserved(scanned_df):
        assert (row.n_words, row.licenses) == (
            (2, ["mit"]) if row.text == "MIT license" else (0, [])
        )
    assert scan_licenses(docs.limit(0)).isEmpty()
    assert "Exchange" not in physical_plan(scanned_df)
    assert_no_python_udfs(scanned_df)
