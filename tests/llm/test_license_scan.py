"""Tests for license scanning: rule matching, overlap resolution and base phrase counts."""

import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from rosterhouse.llm import queries
from rosterhouse.llm.license_rules import RULES, Priority, Rule
from rosterhouse.llm.license_scan import scan_licenses
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    read_sample_rows,
    with_clashing_columns,
)

# These notices are synthetic test data and do not license anything.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GPLv2 or the BSD 3-Clause License": ["bsd-3-clause", "gpl-2"],
    "CC BY-SA 4.0": ["cc-by-sa-4"],
    "CC BY-NC-ND 3.0": ["cc-by-nc", "cc-by-nc-nd-3"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 2.5": ["cc-by-nc-sa-2.5"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by-4"],
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy": [
        "mit"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2021 Example. All rights reserved.": ["all-rights-reserved", "copyright"],
    "Licensed under the Frobnitz terms": ["unknown-license"],
    "This is not licensed under the GPL, and not in the public domain.": [],
    "not released under the MIT License": ["mit"],
    "Restart Apache 2.4 after editing, or Apache 2. Please cc by Friday.": [],
    "License: Apache-2.0. Pictures are released under CC BY.": ["apache-2", "cc-by"],
    "Released under CC BY-SA": ["cc-by-sa"],
    "Er kam mit Licensee Apache; submit license fees": [],
}


def test_assigns_most_specific_labels(spark):
    scanned = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {
        row.text: sorted({d.label for d in row.detections}) for row in scanned
    } == NOTICES
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.detections)
        for row in scanned
    )


def test_every_rule_requires_its_keyword():
    assert len({rule.pattern for rule in RULES}) > 300
    for rule in RULES:
        prefix, suffix = rule.signature.split(f"<{rule.keyword}>")
        assert prefix.count("(") == prefix.count(")"), rule
        assert re.search(r"(^| | \)\?)$", prefix) and re.match(
            r"$| |\(\?: ", suffix
        ), rule


def test_every_rule_labels_text_generated_from_its_pattern(spark):
    generate_only = settings(phases=[Phase.generate], database=None, derandomize=True)
    texts = [
        find(st.from_regex(r.pattern, fullmatch=True), bool, settings=generate_only)
        for r in RULES
    ]
    scanned = scan_licenses(documents(spark, enumerate(texts)))
    actual = rows(scanned.select("doc_id", "text", "detections.label"))
    assert [
        row for row in actual if RULES[row[0]].label not in (row[2] or [None])
    ] == []


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    rules = [
        Rule("first", Priority.NAME, "<a> b"),
        Rule("same words", Priority.NAME, "a <b>"),
        Rule("inside", Priority.NAME, "<b>"),
        Rule("overlapping", Priority.NAME, "<b> c"),
        Rule("weak and long", Priority.HINT, "<c> d e f"),
    ]
    (row,) = scan_licenses(
        documents(spark, [(1, "a b c d e f, b; c d e f")]), rules
    ).collect()
    actual = [(d.start, d.end, d.label) for d in row.detections]
    assert actual == [(0, 2, "first"), (1, 3, "overlapping"), (6, 8, "overlapping")]


def test_handles_edge_cases_and_empty_input(spark):
    texts = [None, "", "?!", "cc by nc cc by nc", "écc by nc", "CC_BY\x00NC"]
    texts.append("x cc by nc " * 30_000)
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (0, None), (None, "a")])
    )
    starts_expr = "filter(detections, d -> d.pinned).start"
    assert rows(
        scan_licenses(docs).selectExpr("doc_id", "n_words", starts_expr, "score")
    ) == [
        (None, 1, [], 0),
        *[(doc_id, 0, [], 0) for doc_id in (0, 0, 1, 2)],
        (3, 6, [0, 3], 0.9),
        (4, 3, [], 0),
        (5, 3, [0], 0.9),
        (6, 120_000, [*range(1, 120_000, 4)], 0.9),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_finds_all_base_phrases_without_python_udf_or_shuffle(spark, small_dir):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2"}
    phrases["cc by nc"] = "cc-by-nc"
    expected = []
    for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (3, 4)
        )
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))

    result = queries.license_findings(spark, small_dir)
    assert not re.search("Exchange|Python|Arrow|from_json", get_executed_plan(result))
    actual = rows(result)
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in actual)
