"""Tests for URL rule matching and propagation to aliases. All hosts are fictitious."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from pricetide.llm.url_filter import apply_url_rules
from tests.llm.corpus import pages, collect_row_counts, with_clashing_columns

RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/good/"),
    ("block", "deep.bad.test", "/good/"),
    ("block", "Tie.test", None),
    ("allow", "tie.test", ""),
    ("block", "www.mirror.test", "/"),
]


def make_string_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(
            {
                name: pa.array([r[i] for r in rows], "string")
                for i, name in enumerate(columns)
            }
        )
    )


def rules(spark, rows=RULES):
    return make_string_df(spark, rows, "verdict", "host", "path")


def canonical(target):
    return f'<link href="{target}" REL="Canonical">'


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    cases = [
        (
            1,
            "https://A.BAD.test/X?to=http://z/#y",
            ("a.bad.test", "/X", "bad.test/", "block"),
        ),
        (
            2,
            "http://bad.test/good/1",
            ("bad.test", "/good/1", "bad.test/good/", "allow"),
        ),
        (
            3,
            "http://a.deep.bad.test/good/",
            ("a.deep.bad.test", "/good/", "deep.bad.test/good/", "block"),
        ),
        (4, "http://notbad.test/", ("notbad.test", "/", None, "allow")),
        (5, "http://c.bad.test?q=/", ("c.bad.test", "", None, "allow")),
        (6, "x://tie.test#/", ("tie.test", "", "tie.test", "allow")),
        (
            7,
            "http://Ä.test/\n" + "p" * 100_000,
            ("Ä.test", "/\n" + "p" * 100_000, None, "allow"),
        ),
        (8, "bad.test/no-scheme", ("", "", None, "allow")),
        (None, None, ("", "", None, "allow")),
    ] * 2
    pages_df = pages(spark, [(page_id, url, None) for page_id, url, _ in cases])
    result_df = apply_url_rules(
        with_clashing_columns(pages_df, "host", "rule", "verdict", "address"),
        rules(spark),
    )
    actual = collect_row_counts(result_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == Counter((page_id, *expected) for page_id, _, expected in cases)


def test_blocks_propagate_via_links_and_redirects_unless_alias_is_allowed(spark):
    meta_refresh = (
        "<meta http-equiv=refresh content=\"0; URL='/hop0?utm_source=a&amp;b=2&a=1'\">"
    )
    cases = [
        (
            "http://a.test/1",
            "text " * 100_000 + canonical("//bad.test/1"),
            "block",
            "bad.test/",
        ),
        ("https://a.test/1?utm_medium=x#top", "", "block", "bad.test/"),
        ("http://a.test/1?page=2", "", "allow", None),
        ("http://a.test/2", meta_refresh, "block", "bad.test/"),
        (
            "http://a.test/3",
            f"<!-- {canonical('//bad.test/1')} -->{canonical('http://[')}",
            "allow",
            None,
        ),
        ("http://bad.test/4", canonical("good/4"), "block", None),
        ("http://bad.test/good/4", "", "allow", None),
        ("http://a.test/4", canonical("http://bad.test/4"), "allow", "bad.test/good/"),
        ("http://www.mirror.test/5/index.html", "", "block", None),
        ("http://m.mirror.test/5/", "", "block", "www.mirror.test/"),
        *(
            (f"http://hub.test/{n}", canonical("http://a.test/2"), "block", "bad.test/")
            for n in range(50)
        ),
    ]
    hops = [f"http://a.test/hop{n}?a=1&b=2" for n in range(12)] + [
        "http://bad.test/end",
        None,
    ]
    redirects_df = make_string_df(spark, list(zip(hops, hops[1:])), "source", "target")
    pages_df = pages(
        spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    )
    actual = (
        apply_url_rules(pages_df, rules(spark), redirects_df)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.alias_rule) for row in actual] == [
        case[2:] for case in cases
    ]
    assert [row.alias_class for row in actual[:3]] == [
        "a.test/1",
        "a.test/1",
        "a.test/1?page=2",
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(pages(spark, []), rules(spark, [])).collect() == []


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(pages(spark, []), rules(spark, [("deny", "a.test", "/")]))
