"""Tests for licence notice detection and SPDX expressions. All notices are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.licence_expressions import (
    PERMISSIVENESS,
    evaluate,
    get_licence_family,
    to_postfix,
)
from pricetide.llm.licences import NOTICES, scan_licences
from tests.llm.corpus import (
    ALPHANUMERIC_WORD,
    generate_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
    tokenize,
)

expressions = st.recursive(
    st.sampled_from(
        [
            ("MIT", "permissive"),
            ("GPL-3.0+", "copyleft"),
            ("CC-BY-NC-4.0", "restricted"),
        ]
    ),
    lambda children: st.builds(
        lambda a, op, b: (
            f"({a[0]} {op[0]} {b[0]})",
            op[1](a[1], b[1], key=PERMISSIVENESS.get),
        ),
        children,
        st.sampled_from([("AND", min), ("or", max)]),
        children,
    ),
)


@pytest.mark.parametrize(
    ("written", "postfix", "terms"),
    [
        ("MIT OR GPL-2.0 AND SSPL-1.0", "mit gpl-2.0 sspl-1.0 and or", "permissive"),
        ("(MIT OR GPL-2.0) AND SSPL-1.0", "mit gpl-2.0 or sspl-1.0 and", "restricted"),
        (
            "Zlib AND GPL-2.0+ WITH Font-exception",
            "zlib gpl-2.0+ font-exception with and",
            "weak-copyleft",
        ),
        ("CC0-1.0. The story goes on and on", "cc0-1.0", "public-domain"),
        ("LicenseRef-own--> OR MIT", "licenseref-own", "unknown"),
        ("AGPL-3.0\nOR MIT", "agpl-3.0", "copyleft"),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit", "permissive"),
    ],
    ids=lambda value: value[:30],
)
def test_parses_precedence_parentheses_and_expression_boundaries(
    written, postfix, terms
):
    parsed = to_postfix(written.encode())
    assert parsed == postfix.split()
    assert evaluate(parsed)[0] == terms


@pytest.mark.parametrize(
    "written",
    [
        "",
        "OR MIT",
        "MIT AND",
        "(MIT",
        "()",
        "(a b)",
        "a WITH (b)",
        "(a) WITH b",
        "a WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(written):
    assert to_postfix(written.encode()) is None


@settings(deadline=None, database=None)
@given(expressions)
def test_postfix_evaluation_matches_expression_tree(expression):
    assert evaluate(to_postfix(expression[0].encode()))[0] == expression[1]


def test_licence_family_uses_longest_match():
    identifiers = [
        "cc-by-nc-sa-4.0",
        "cc-by-4.0",
        "gplv3",
        "lgpl-2.1",
        "mitre",
        "bsd-3-clause",
    ]
    assert [get_licence_family(identifier) for identifier in identifiers] == [
        "cc-by-nc-sa",
        "cc-by",
        "gpl",
        "lgpl",
        "unknown",
        "bsd",
    ]


def test_notice_positions_match_brute_force(spark):
    rows = [
        (1, "# GNU General\n# Public LICENSE; cc-by cc by-NC-sa, mit_license"),
        (2, "submit license, mit licenses, acc by, apache"),
        (3, "license é MIT License"),
        (4, f"{generate_text(1, 70_000)} Apache License"),
        *generate_edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize(text, ALPHANUMERIC_WORD)
        matches = frozenset(
            (pos, phrase, label)
            for pos, word in enumerate(words)
            for phrase, label in NOTICES.items()
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        )
        expected[doc_id, len(words), matches] += 1
    docs_df = with_clashing_columns(documents(spark, rows), "found", "labels", "score")
    actual = scan_licences(docs_df).collect()
    assert (
        Counter((r.doc_id, r.n_words, frozenset(map(tuple, r.notices))) for r in actual)
        == expected
    )


def test_spdx_tags_override_notices_and_strictest_terms_apply(spark):
    cases = {
        None: ([], "none"),
        "All rights reserved.": (["all-rights-reserved"], "reserved"),
        "All rights reserved. BSD License": (
            ["all-rights-reserved", "bsd"],
            "permissive",
        ),
        "MIT License. Photos: CC BY-NC 4.0": (
            ["cc-by", "cc-by-nc", "mit"],
            "restricted",
        ),
        "é /* SPDX-License-Identifier: CC-BY-ND-4.0 OR ISC */": (
            ["cc-by", "cc-by-nd", "isc"],
            "permissive",
        ),
        "SPDX-License-Identifier: MIT\nspdx-license-identifier: MPL-2.0": (
            ["mit", "mpl"],
            "weak-copyleft",
        ),
        "SPDX-License-Identifier: (MIT": (["unknown"], "unknown"),
    }
    actual = (
        scan_licences(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [(row.labels, row.terms) for row in actual] == list(cases.values())
    assert [row.score for row in actual] == [
        PERMISSIVENESS[terms] for _, terms in cases.values()
    ]
    assert [row.expressions for row in actual[4:]] == [
        ["cc-by-nd-4.0 isc or"],
        ["mit", "mpl-2.0"],
        [None],
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
