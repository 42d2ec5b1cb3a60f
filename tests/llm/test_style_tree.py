"""Tests for main-text extraction on synthetic sites with known article text."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.dom import Page
from pricetide.llm.style_tree import extract_main_text
from tests.llm.corpus import (
    pages,
    generate_text,
    collect_row_counts,
    with_clashing_columns,
)

BOILERPLATE = (
    "All that you read here is for information only and no advice of any kind. " * 6
)

# Maps each host to its page count and HTML template.
TEMPLATES = {
    "semantic": (
        1,
        """<header><h1>Site</h1></header><nav>{links}</nav><div class="ad">{noise}</div><main>
        <article><header><h1>{title}</h1><p>By {noise}</p></header>{body}<footer>{noise}</footer>
        </article><section id="comments"><article>{chatter}</article></section></main>
        <aside>{chatter}</aside><form><label>Mail</label><button>Go</button></form>""",
    ),
    "classes": (
        2,
        """<form><div class="page has-sidebar"><div class="cookieNotice">{fixed}</div>
        <div class="post tag-social"><h1>{title}</h1><div class="text">{body}
        <div class="share-box">{noise}</div><p hidden>{noise}</p></div></div>
        <div class="sidebar">{chatter}</div></div></form>""",
    ),
    "nameless": (
        8,
        """<div>{links}</div><div><p>{fixed}</p></div><div><div><h1>{title}</h1>{body}
        <div>Did you like this? {number} others did.</div><ul>{links}</ul></div>
        <div><p>{noise}</p></div></div><div>{fixed} {number}</div>""",
    ),
    "tables": (
        6,
        """<table><tr><td>{links}<td><h1>{title}</h1>{body}<p class="x7">{fixed}
        <td>{noise}<tr><td>{fixed}</table>""",
    ),
    "talkative": (
        4,
        """<h1>Site</h1><div><div><h2>{title}</h2></div><div>{body}</div>
        <div><div><b>Reader {number}</b>{chatter}</div><div><b>Guest</b><p>{noise}</p></div></div>
        <ol><li><h3><a href="/1">{noise}</a></h3>{chatter}<li><h3><a href="/2">More</a></h3></ol>
        </div>""",
    ),
    "readers": (
        5,
        """<div class="q"><h1>{title}</h1><section>{body}</section></div>
        <div class="r"><h3>Your turn</h3>
        <div class="s">{noise}</div><div class="s">{noise}</div></div>""",
    ),
}


def generate_alphabetic_text(seed, length):
    return generate_text(seed, length).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def generate_site_pages(host):
    page_count, template = TEMPLATES[host]
    for page_id in range(page_count):
        seed = 100 * page_id
        blocks = [
            generate_alphabetic_text(seed, 6),
            *(
                generate_alphabetic_text(seed + n, 30)
                for n in range(1, 3 + page_id % 3)
            ),
        ]
        html = template.format(
            title=blocks[0],
            body="".join(f"<p>{block}</p>" for block in blocks[1:]),
            links="".join(
                f'<li><a href="/{n}">{generate_alphabetic_text(seed + 20 + n, 5)}</a></li>'
                for n in range(6)
            ),
            noise=generate_alphabetic_text(seed + 40, 12),
            chatter=f"<p>{generate_alphabetic_text(seed + 41, 200)}</p>",
            fixed=BOILERPLATE,
            number=page_id,
        )
        yield f"http://{host}.test/{page_id}", html, "\n".join(blocks)


def extract_block_texts(html):
    return [block.text for block in Page(html).blocks]


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (0, url, html)
        for host in TEMPLATES
        for url, html, _ in generate_site_pages(host)
    ]
    return {
        row.url: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }


@pytest.mark.parametrize("host", TEMPLATES)
def test_extracts_exact_article_text(extracted, host):
    for url, _, article in generate_site_pages(host):
        assert extracted[url] == article


def test_article_includes_sections_lists_tables_and_blockquotes(spark):
    rows, expected = [], []
    for page_id in range(4):
        sizes = [5, 40, 3, 60, 3, 300, 4, 4, 2, 30, 2, 30, 20, 8]
        blocks = [
            generate_alphabetic_text(100 * page_id + n, size)
            for n, size in enumerate(sizes)
        ]
        template = """<div><a href="/">Home</a></div><div><h1>{}</h1><p>{}</p>
            <section><h2>{}</h2><p>{}</p></section><section><h2>{}</h2><p>{}</p></section>
            <ul><li>{}<li>{}</ul><table><tr><td>{}<td>{}<tr><td>{}<td>{}</table>
            <blockquote><p>{}</p></blockquote><figure><figcaption>{}</figcaption></figure></div>"""
        rows.append((page_id, "http://long.test/", template.format(*blocks)))
        expected.append((page_id, "\n".join(blocks)))
    assert (
        sorted(
            collect_row_counts(extract_main_text(pages(spark, rows)), "page_id", "text")
        )
        == expected
    )


def test_extracts_full_article_across_sibling_blocks(spark):
    layouts = {
        "main": (
            60,
            "<main><div><h1>{}</h1><p>{}</p></div><div><p>{}</p></div>{extra}</main>",
        ),
        "tail": (
            8,
            '<div class="post"><div><h1>{}</h1><p>{}</p></div><div>{}</div>{extra}</div>',
        ),
        "untitled": (
            200,
            '<div id="story"><div><p>{}<p>{}</div><div><p>{}</div>{extra}</div>',
        ),
        "cells": (
            60,
            "<main><table><tr><td><h1>{}</h1><p>{}<td><p>{}</table>{extra}</main>",
        ),
        "parts": (
            60,
            '<div id="post"><h1>{}</h1><p>{}</div><div><p id="story">{}</div>{extra}',
        ),
    }
    rows, expected = [], {}
    for host, (tail_size, template) in layouts.items():
        for page_id in range(4):
            blocks = [
                generate_alphabetic_text(100 * page_id + n, size)
                for n, size in enumerate([5, 40, tail_size])
            ]
            noise = generate_alphabetic_text(100 * page_id + 9, 30)
            extra_html = f'<div>{BOILERPLATE}</div><div><a href="/">{noise}</a></div><aside>{noise}</aside>'
            url = f"http://{host}.test/{page_id}"
            rows.append((page_id, url, template.format(*blocks, extra=extra_html)))
            expected[url] = "\n".join(blocks)
    actual = extract_main_text(pages(spark, rows)).collect()
    assert {row.url: row.text for row in actual} == expected


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    long_text = generate_alphabetic_text(1, 80_000)
    duplicate_html = (
        "<div>Menu</div><article><h1>Same</h1><p>Same on every page.</p></article>"
    )
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (None, None, "bare 😀 text", "bare 😀 text"),
        (3, "http://b.test/", f"<p>{long_text}", long_text),
        (4, "http://c.test/", "<div>" * 3000 + "deep", "deep"),
        (5, "http://d.test/", "<nav>only a menu</nav>", ""),
        *[
            (6, f"http://e.test/{n % 3}", duplicate_html, "Same\nSame on every page.")
            for n in range(9)
        ],
    ]
    pages_df = with_clashing_columns(
        pages(spark, [case[:3] for case in cases]), "text", "page", "layout"
    )
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert collect_row_counts(extract_main_text(pages_df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p><b>one<br><p>t<i>w</i>o \n\t too<br>x</p>tail",
            ["one", "two too x", "tail"],
        ),
        (
            "<P title='a>b'>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;1 < 2",
            ["<p> &amp; é😀 1 < 2"],
        ),
        (
            '<title>t</title><script>var p = "</p><p>";</SCRIPT >a<!-- <p>b -->c<style>d',
            ["ac"],
        ),
        ("<p>a<button>b<button>c</button>d</button>e<select>f</p><p>g", ["ae", "g"]),
        ("<h1>a<h2>b</h3>c</div></span><a href='", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_malformed_and_edge_case_html(html, texts):
    assert extract_block_texts(html) == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <!-- --> = " p div li td h1 a script svg hidden x &'.split() + [" "]
        )
    )
)
def test_arbitrary_markup_parses_into_valid_tree(fragments):
    page = Page("".join(fragments))
    assert len(page.marks()) == len(page.branches)
    assert all(node.parent < index for index, node in enumerate(page.branches))
