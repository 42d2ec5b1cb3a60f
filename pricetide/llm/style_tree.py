"""Extracts the main text of web pages by comparing the pages of each host.

See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The pages
of a host are merged into a site style tree. Template boilerplate has the same layout and text on
every page, so a node's importance measures how much its layout and text vary:

* *presentation importance* is the entropy of the node's child layouts across pages;
* *content importance* is one minus the entropy of its text blocks' distribution over those pages.
  Link text and text marked up as boilerplate carry no information even if they vary, as ads do.
  Links and markup are also the only signals available for a host with a single page.

The tree is a table of nodes built by aggregation, so a host may have any number of pages. Each
distinct page layout is then pruned once, and its pages keep the blocks of the remaining branches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import compress

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from pricetide.llm import urls
from pricetide.llm.arrays import BLOCK_BYTES, to_utf8_bytes, blocks
from pricetide.llm.dom import CONTENT, FURNITURE, PROSE_TAGS, UNMARKED, Page
from pricetide.llm.frames import run_and_materialize
from pricetide.runtime.scratch import materialize

MIN_IMPORTANCE = 0.25

# Text must appear on this many pages to count as template; fewer may be versions of one article.
_MIN_TEMPLATE_PAGES = 3

# The paper's attenuation factor: the more layouts a node has, the less weight its descendants get.
_ATTENUATION = 0.9

# The main subtree search descends into a child with over _MAIN_SHARE of its parent's information,
# or over _TITLED_SHARE if it contains the title. Unmarked text is weighted by _UNMARKED_WEIGHT on
# pages that explicitly mark their content.
_MAIN_SHARE = 0.7
_TITLED_SHARE = 0.3
_UNMARKED_WEIGHT = 0.25

# A listing entry has one of _ENTRY_TAGS and a similar sibling on at least _TWIN_SHARE of its pages.
# Blocks averaging under _BYLINE_CHARS are treated as metadata. Listings that hold at least
# _LISTING_SHARE of the information are the site's main content.
_ENTRY_TAGS = ("article", "div", "li", "section")
_SECTION_TITLES = ("h1", "h2", "h3")
_TWIN_SHARE = 0.2
_BYLINE_CHARS = 50
_LISTING_SHARE = 0.9

_DIGITS = re.compile(r"[0-9]+")
_SHORT_LINE_CHARS = 200

_NODE_FIELDS = {
    "node": pa.int64(),
    "parent": pa.int32(),
    "tag": pa.string(),
    "mark": pa.int32(),
}
_STYLE_FIELDS = {"node": pa.int64(), "style": pa.int64(), "has_twin": pa.bool_()}
_TEXT_FIELDS = {
    "node": pa.int64(),
    "text": pa.int64(),
    "chars": pa.int64(),
    "plain_chars": pa.int64(),
}
_PROFILE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "content": pa.int64(),
        "tree": pa.list_(pa.struct(_NODE_FIELDS)),
        "styles": pa.list_(pa.struct(_STYLE_FIELDS)),
        "texts": pa.list_(pa.struct(_TEXT_FIELDS)),
    }
)
_BLOCKS_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "blocks": pa.list_(pa.struct({"branch": pa.int32(), "text": pa.string()})),
    }
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed, as is
    any branch of the article scoring below ``min_importance`` times the article body's importance.
    HTML entities are decoded, whitespace in a block is collapsed, and blocks are joined by newlines.

    Null or empty HTML yields empty text; long or malformed HTML is parsed in full. Pages without a
    host are grouped as one site. Duplicate pages count once in the statistics, but every row gets
    its text, so duplicate rows and null ids are allowed.
    """
    site = urls.host("url")

    def build_pruned_layouts() -> DataFrame:
        profile = arrow_udf(_profile_pages, from_arrow_type(_PROFILE_TYPE))(
            site, "html"
        )
        profiles = materialize(pages.select(profile.alias("page")).select("page.*"))
        return _prune_layouts(profiles, _build_style_tree(profiles), min_importance)

    parsed = arrow_udf(_extract_text_blocks, from_arrow_type(_BLOCKS_TYPE))(
        site, "html"
    )
    main_text_expr = (
        "array_join(filter(blocks, block -> kept[block.branch]).text, '\n')"
    )
    return (
        pages.select("page_id", "url", parsed.alias("page"))
        .select("page_id", "url", "page.*")
        .join(
            run_and_materialize(pages.sparkSession, build_pruned_layouts),
            "layout",
            "left",
        )
        .selectExpr("page_id", "url", f"{main_text_expr} AS text")
        .withColumn("n_chars", length("text").cast("long"))
    )


def _build_style_tree(profiles: DataFrame) -> DataFrame:
    """Aggregate page profiles into one row of statistics per node.

    Includes ``n_styles``, both importance scores, and the average ``chars`` and ``information``
    per page, excluding descendants.
    """
    distinct_profiles = materialize(
        profiles.select("content", "styles", "texts").dropDuplicates(["content"])
    )
    style_stats = (
        distinct_profiles.select(inline("styles"))
        .groupBy("node", "style")
        .agg(count("*").alias("count"), count_if("has_twin").alias("with_twin"))
        .groupBy("node")
        .agg(
            F.sum("count").alias("pages"),
            count("*").alias("n_styles"),
            F.sum("with_twin").alias("with_twin"),
            expr("sum(count * ln(count)) AS sameness"),
        )
    )
    text_stats = (
        distinct_profiles.select(inline("texts"))
        .groupBy("node", "text")
        .agg(
            count("*").alias("count"),
            *(F.sum(c).alias(c) for c in ("chars", "plain_chars")),
        )
        .groupBy("node")
        .agg(
            *(F.sum(c).alias(c) for c in ("chars", "plain_chars")),
            F.sum("count").alias("blocks"),
            expr(
                f"sum(if(count < {_MIN_TEMPLATE_PAGES}, 0, plain_chars * ln(count))) AS spread"
            ),
        )
    )
    novel_chars_expr = (
        "greatest(plain_chars - coalesce(try_divide(spread, ln(pages)), 0), 0)"
    )
    return style_stats.join(text_stats, "node", "left").selectExpr(
        "node",
        "n_styles",
        "round(coalesce(1 - try_divide(sameness, pages * ln(pages)), 0), 9) AS presentation",
        f"round(coalesce({novel_chars_expr} / chars, 0), 9) AS content",
        f"round({novel_chars_expr} / pages, 6) AS information",
        "coalesce(chars / pages, 0) AS chars",
        f"chars < {_BYLINE_CHARS} * blocks AS is_terse",
        f"with_twin >= {_TWIN_SHARE} * pages AS is_listed",
    )


def _prune_layouts(
    profiles: DataFrame, style_tree: DataFrame, min_importance: float
) -> DataFrame:
    """Compute the ``kept`` branch mask per ``layout``. Each group is no larger than one page."""

    def prune_batch(layouts: pa.Array) -> pa.Array:
        keep_masks = [_prune(nodes.as_py(), min_importance) for nodes in layouts]
        return pa.array(keep_masks, pa.list_(pa.bool_()))

    nodes = (
        profiles.select("layout", "tree")
        .dropDuplicates(["layout"])
        .select("layout", posexplode("tree").alias("branch", "place"))
        .select("layout", "branch", "place.*")
        .join(style_tree, "node")
    )
    sorted_nodes = sort_array(
        collect_list(struct(*nodes.drop("layout", "node").columns))
    )
    layouts = nodes.groupBy("layout").agg(sorted_nodes.alias("nodes"))
    return layouts.select(
        "layout", arrow_udf(prune_batch, "array<boolean>")("nodes").alias("kept")
    )


def _prune(nodes: list[dict], min_importance: float) -> list[bool]:
    """Return a mask of the main subtree's nodes that are, or have a descendant that is, important."""
    children = [[] for _ in nodes]
    for idx, node in enumerate(nodes[1:], 1):
        children[node["parent"]].append(idx)
    _mark_boilerplate_listings(nodes, children)
    _compute_subtree_stats(nodes, children)

    main_idx = _find_main_subtree(nodes, children)
    main_mask = [False] * len(nodes)
    for idx, node in enumerate(nodes[main_idx:], main_idx):
        main_mask[idx] = idx == main_idx or main_mask[node["parent"]]
    body = max(compress(nodes, main_mask), key=lambda node: node["information"])
    threshold = min_importance * body["content"]

    def is_important(node: dict) -> bool:
        is_title = (node["tag"], node["mark"]) == ("h1", CONTENT)
        return is_title or (node["mark"] != FURNITURE and node["peak"] >= threshold)

    return [in_main and is_important(node) for node, in_main in zip(nodes, main_mask)]


def _mark_boilerplate_listings(nodes: list[dict], children: list[list[int]]) -> None:
    """Mark comment and teaser listings as boilerplate, unless they are most of the site's content.

    Their text varies like an article's, so they are detected by structure: entries have similar
    markup, and each has a byline, a link or template text alongside its own text.
    """
    in_listing = [False] * len(nodes)
    for idx, node in enumerate(nodes[1:], 1):
        parts = [
            part for part in (node, *(nodes[i] for i in children[idx])) if part["chars"]
        ]
        n_metadata = sum(
            part["content"] < 0.5
            or (part["is_terse"] and part["tag"] not in _SECTION_TITLES)
            for part in parts
        )
        is_entry = (
            node["is_listed"]
            and node["tag"] in _ENTRY_TAGS
            and 0 < n_metadata < len(parts)
        )
        in_listing[idx] = is_entry or in_listing[node["parent"]]
    listing_information = sum(
        node["information"] for node in compress(nodes, in_listing)
    )
    if listing_information < _LISTING_SHARE * sum(
        node["information"] for node in nodes
    ):
        for node in compress(nodes, in_listing):
            node.update(mark=FURNITURE, information=0.0)


def _compute_subtree_stats(nodes: list[dict], children: list[list[int]]) -> None:
    """Annotate each node in place with its subtree's statistics, computed bottom-up.

    ``importance`` is the paper's composite importance and ``peak`` is its maximum in the subtree.
    ``titled`` flags an informative title, and ``mass`` is the weighted non-title information.
    ``has_content`` flags subtrees with any informative text marked up as content.
    """
    has_content_markup = any(
        node["mark"] == CONTENT and node["chars"] for node in nodes
    )
    weights = {
        CONTENT: 1,
        FURNITURE: 0,
        UNMARKED: _UNMARKED_WEIGHT if has_content_markup else 1,
    }
    informative_tags = [node["tag"] for node in nodes if node["information"]]
    title_tag = (
        "h2"
        if "h1" not in informative_tags and informative_tags.count("h2") == 1
        else "h1"
    )
    for node, child_indices in zip(reversed(nodes), reversed(children)):
        child_nodes = [nodes[idx] for idx in child_indices]
        node["size"] = node["chars"] + sum(child["size"] for child in child_nodes)
        score_sum = node["content"] * node["chars"] + sum(
            c["importance"] * c["size"] for c in child_nodes
        )
        attenuation = _ATTENUATION ** node["n_styles"] if child_nodes else 1
        mean_score = score_sum / (node["size"] or 1)
        node["importance"] = (1 - attenuation) * node[
            "presentation"
        ] + attenuation * mean_score
        node["peak"] = max(
            [node["importance"], node["content"], *(c["peak"] for c in child_nodes)]
        )
        weighted_info = node["information"] * weights[node["mark"]]
        is_title = node["tag"] == title_tag and weighted_info > 0
        node["mass"] = (0 if is_title else weighted_info) + sum(
            child["mass"] for child in child_nodes
        )
        node["titled"] = is_title or any(child["titled"] for child in child_nodes)
        is_content = node["mark"] == CONTENT and weighted_info > 0
        node["has_content"] = is_content or any(
            child["has_content"] for child in child_nodes
        )


def _find_main_subtree(nodes: list[dict], children: list[list[int]]) -> int:
    """Return the main subtree's root index, descending while one child holds the whole article.

    Informative text marked as content is never excluded here; it is pruned by importance instead.
    """
    current = 0
    while children[current] and nodes[current]["tag"] != "article":
        best = max(children[current], key=lambda idx: nodes[idx]["mass"])
        titled = [idx for idx in children[current] if nodes[idx]["titled"]]
        if (
            len(titled) == 1
            and nodes[titled[0]]["mass"] > _TITLED_SHARE * nodes[current]["mass"]
        ):
            best = titled[0]
        elif titled or nodes[best]["mass"] <= _MAIN_SHARE * nodes[current]["mass"]:
            break
        sibling_tags = {
            nodes[i]["tag"] for i in children[current] if i != best and nodes[i]["mass"]
        }
        continues_in_sibling = nodes[best]["tag"] in sibling_tags - {
            "div",
            "td",
            "table",
        }
        sibling_has_content = any(
            nodes[i]["has_content"] for i in children[current] if i != best
        )
        enters_content = nodes[best]["mark"] == CONTENT != nodes[current]["mark"]
        has_own_prose = sibling_tags & PROSE_TAGS or nodes[current]["information"]
        if (
            nodes[best]["tag"] in PROSE_TAGS
            or continues_in_sibling
            or sibling_has_content
            or (has_own_prose and not enters_content)
        ):
            break
        current = best
    return current


def _profile_pages(sites: pa.Array, pages: pa.Array) -> pa.Array:
    """Extract each page's layout, style and text features for its site's style tree."""

    def build_profile(site: str, page: Page) -> tuple:
        tree, layout_hash = _build_page_tree(site, page)
        styles = [[] for _ in tree]
        for branch in page.branches[1:]:
            styles[branch.parent].append(branch.label)
        text_sizes = defaultdict(lambda: [0, 0])
        for branch, text, link_chars in page.blocks:
            node, _, _, mark = tree[branch]
            sizes = text_sizes[node, _hash(_strip_counters(text))]
            sizes[0] += len(text)
            sizes[1] += 0 if mark == FURNITURE else len(text) - link_chars
        return (
            layout_hash,
            _hash(
                repr(
                    [
                        layout_hash,
                        *(key for key, sizes in text_sizes.items() if sizes[1]),
                    ]
                )
            ),
            tree,
            [
                (node[0], _hash("\n".join(style)), has_similar_sibling)
                for node, style, has_similar_sibling in zip(tree, styles, page.twins())
            ],
            [(*key, *sizes) for key, sizes in text_sizes.items()],
        )

    return _map_pages(build_profile, sites, pages, _PROFILE_TYPE)


def _extract_text_blocks(sites: pa.Array, pages: pa.Array) -> pa.Array:
    def extract_blocks(site: str, page: Page) -> tuple:
        return _build_page_tree(site, page)[1], [
            (block.branch, block.text) for block in page.blocks
        ]

    return _map_pages(extract_blocks, sites, pages, _BLOCKS_TYPE)


def _map_pages(
    func: Callable[[str, Page], tuple],
    sites: pa.Array,
    pages: pa.Array,
    return_type: pa.DataType,
) -> pa.Array:
    """Parse pages and apply ``func`` in batches, as Python objects are far larger than Arrow's."""
    site_iter, results = iter(sites.to_pylist()), []
    for batch in blocks(pages, BLOCK_BYTES):
        parsed = (Page(html.decode(errors="replace")) for html in to_utf8_bytes(batch))
        results.append(
            pa.array([func(next(site_iter), page) for page in parsed], return_type)
        )
    return pa.concat_arrays(results)


def _build_page_tree(site: str, page: Page) -> tuple[list[tuple], int]:
    """Return a (style tree node id, parent, tag, mark) tuple per branch, and the layout hash."""
    tree = []
    for (parent, tag, label, _, position), mark in zip(page.branches, page.marks()):
        parent_key = tree[parent][0] if tree else site
        tree.append(
            (_hash(f"{parent_key} {mark} {label} {position}"), parent, tag, mark)
        )
    return tree, _hash(repr([node[0] for node in tree]))


def _strip_counters(text: str) -> str:
    """Strip digits from short, mostly alphabetic lines so that counters like "12 views" match."""
    if len(text) > _SHORT_LINE_CHARS:
        return text
    stripped = _DIGITS.sub("", text)
    return stripped if sum(map(str.isalpha, stripped)) * 2 > len(text) else text


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)
