"""The license notices in this module are synthetic test data and do not apply to this code."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flagfall.llm.licenses.rules import RULES
from flagfall.llm.licenses.scan import (
    Finding,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BSD_NOTICE = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "Available under the GPL.": ["gpl"],
    "GPLv2 or MPL 2.0": ["gpl-2", "mpl-2"],
    "Licensed under CC BY 4.0.": ["cc-by"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": [
        "cc-by-nc-nd"
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    BSD_NOTICE: ["bsd-2-clause"],
    f"{BSD_NOTICE} the name may not be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright (c) 2019 Someone. ALL RIGHTS RESERVED.": [
        "copyright",
        "all-rights-reserved",
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "This file is not licensed under the GNU General Public License.": [],
    "It is compatible with the GPLv3 and released under the zlib license.": ["zlib"],
    "Er kam mit Lizenz, by train, cc to the general public, with an MIT license plate.": [],
    "Permit license holders may submit licenses.": [],
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(RULES)


@pytest.mark.parametrize(
    ("text", "labels"), NOTICES.items(), ids=[text[:40] for text in NOTICES]
)
def test_scan_returns_most_specific_label(scanner, text, labels):
    assert [finding.label for finding in scanner.scan(text.encode())[2]] == labels


@settings(
    max_examples=1500,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.sampled_from(RULES), st.data())
def test_every_rule_match_contains_a_rule_keyword(rule, data):
    match = data.draw(st.from_regex(rule.expression, fullmatch=True))
    assert not rule.keywords.isdisjoint(match.split(" "))


def test_rules_have_keywords_and_reject_empty_string():
    assert len(RULES) > 250
    assert all(
        rule.keywords and not re.fullmatch(rule.expression, "") for rule in RULES
    )


def test_resolves_overlaps_by_priority_and_containment():
    strong = Finding("strong", 10, 20, 1.0)
    weak_enclosing = Finding("weak", 0, 30, 0.5)
    outer = Finding("outer", 40, 60, 0.9)
    inner = Finding("inner", 45, 50, 0.9)
    tie = Finding("tie", 40, 60, 0.9)
    overlapping = Finding("crossing", 55, 70, 0.9)
    adjacent = Finding("touching", 70, 75, 0.5)
    suppressor = Finding(None, 80, 90, 2.0)
    suppressed = Finding("silenced", 85, 95, 1.0)
    matches = [
        inner,
        weak_enclosing,
        suppressed,
        outer,
        tie,
        strong,
        adjacent,
        overlapping,
        suppressor,
    ]
    assert resolve_overlaps(matches) == [strong, outer, overlapping, adjacent]


def test_scan_licenses_handles_edge_cases(spark):
    texts = [
        None,
        "",
        "é CC_BY-NC-ND cc by ncé",
        f"{generate_text(100_000, 0)} Under\nthe MIT license",
        (1, ""),
        (None, "a"),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert scan_licenses(docs_df).collect() == [
        (0, 0, [], []),
        (1, 0, [], []),
        (2, 8, [("cc-by-nc", 1, 4, 1.0)], [("cc-by-nc-nd", 1, 5, 0.9)]),
        (
            3,
            100_004,
            [("mit", 100_000, 100_004, 1.0)],
            [("mit", 100_000, 100_004, 0.9)],
        ),
        (1, 0, [], []),
        (None, 1, [], []),
    ]
    assert scan_licenses(docs_df.limit(0)).count() == 0
