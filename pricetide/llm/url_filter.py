"""Allows or blocks pages by URL rules, and propagates the verdicts to the pages' aliases.

Redirects and canonical links form edges between normalized URLs of the same page. Each connected
component is an alias class, and a URL that matches no rule inherits the verdict of its class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    size,
    split,
    when,
)

from pricetide.llm import urls
from pricetide.llm.frames import run_and_materialize
from pricetide.llm.markup import parse_attributes, tokens
from pricetide.operators.components import connected_components
from pricetide.operators.skew import join_lookup
from pricetide.runtime.scratch import materialize

_META_REFRESH = re.compile(
    r"""\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    infer_redirects: bool = True,
) -> DataFrame:
    """Assign each page an allow or block verdict based on its URL and aliases.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule``, the ``verdict``, the inherited
    ``alias_rule`` if no rule matches, and ``alias_class``, the minimum equivalent normalized URL.

    ``rules`` has the columns ``verdict`` ("allow" or "block"), ``host`` and ``path``, and may be of
    any size. A rule matches its host and all subdomains if its path is a prefix of the URL's. The
    longest rule takes precedence, with ties resolved to allow.

    A page with no matching rule is blocked if one of its aliases is, unless another is explicitly
    allowed. Aliases come from canonical links and meta refresh tags in the pages' HTML, from
    ``redirects`` (``source``, ``target``), and from ``urls.infer_redirect_target``. They need not
    appear in ``pages``.

    A URL that is null or has no ``://`` has an empty host and path, no rule and no aliases, and
    is allowed. Null HTML has no links, and long HTML is parsed in full. Duplicate rows and null ids
    are supported.
    """

    def compute_verdicts() -> DataFrame:
        candidate_html = when(col("html").rlike("(?i)canonical|refresh"), col("html"))
        parsed_pages = materialize(
            pages.select(
                "page_id",
                urls.host("url").alias("host"),
                urls.path("url").alias("path"),
                urls.address("url").alias("address"),
                arrow_udf(_link_targets, "array<string>")("url", candidate_html).alias(
                    "targets"
                ),
            )
        )
        edges = materialize(_edges(parsed_pages, redirects, infer_redirects))
        endpoints = edges.selectExpr("stack(2, a, b) AS address")
        addresses = parsed_pages.select("address").union(endpoints).dropna().distinct()
        nodes = materialize(
            _with_best_rule(materialize(addresses), rules)
            .join(
                connected_components(edges).withColumnRenamed("node", "address"),
                "address",
                "left",
            )
            .selectExpr(
                "address", "best", "coalesce(component, address) AS alias_class"
            )
        )
        class_rules = (
            nodes.filter("best IS NOT NULL")
            .groupBy("alias_class")
            .agg(expr("max(struct(best.allows, best.length, best.rule)) AS inherited"))
        )
        resolved_rules = nodes.join(class_rules, "alias_class", "left")
        return parsed_pages.join(resolved_rules, "address", "left").selectExpr(
            "page_id",
            "host",
            "path",
            "best.rule",
            "if(coalesce(best.allows, inherited.allows, true), 'allow', 'block') AS verdict",
            "if(best IS NULL, inherited.rule, NULL) AS alias_rule",
            "substring(alias_class, 4) AS alias_class",
        )

    return run_and_materialize(pages.sparkSession, compute_verdicts)


def _edges(
    pages: DataFrame, redirects: DataFrame | None, infer_redirects: bool
) -> DataFrame:
    """Build the edges (``a``, ``b``) between normalized URLs that refer to the same page."""
    links = pages.select("address", explode("targets").alias("target"))
    edges = links.select(col("address").alias("a"), urls.address("target").alias("b"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(urls.address("source"), urls.address("target"))
        )
    if infer_redirects:
        addresses = pages.select("address").union(edges.selectExpr("stack(2, a, b)"))
        edges = edges.union(
            addresses.select("address", urls.infer_redirect_target("address"))
        )
    return edges.filter("a != b")


def _with_best_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``best`` column with each address's best matching rule, or null if none matches.

    The join keys are the address's host suffixes and its path prefixes at each of that host's
    distinct rule path lengths, so the cost doesn't grow with the number of rules per host.
    """
    rules = materialize(_validate_rules(rules))
    path_lengths = rules.groupBy("host").agg(
        collect_set(length("path")).alias("lengths")
    )
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    host_suffixes = addresses.select(
        "address",
        urls.host("address").alias("whole_host"),
        urls.path("address").alias("whole_path"),
    ).selectExpr(
        "address",
        "whole_path",
        f"explode(array_distinct(transform(sequence(1, {max_labels}), "
        "labels -> substring_index(whole_host, '.', -labels)))) AS host",
    )
    path_prefixes = join_lookup(host_suffixes, path_lengths, ["host"]).selectExpr(
        "address",
        "host",
        "explode(transform(lengths, size -> left(whole_path, size))) AS path",
    )
    matches = join_lookup(path_prefixes, rules, ["host", "path"]).selectExpr(
        "*", "host || path AS rule"
    )
    best_rule = expr("max(struct(length(rule) AS length, allows, rule)) AS best")
    return addresses.join(matches.groupBy("address").agg(best_rule), "address", "left")


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate rules and return one ``allows`` flag per ``host`` and ``path``.

    A null path is treated as empty.
    """
    allows = expr(
        "CASE WHEN host != '' AND verdict IN ('allow', 'block') THEN verdict = 'allow' "
        "ELSE raise_error('a rule needs a host, and the verdict allow or block') END"
    )
    return (
        rules.select(
            allows.alias("allows"),
            urls.host(concat(lit("://"), "host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .groupBy("host", "path")
        .agg(F.max("allows").alias("allows"))
    )


def _link_targets(page_urls: pa.Array, pages: pa.Array) -> pa.Array:
    targets = [
        list(_extract_target_urls(html.as_py(), url)) if url and html.is_valid else []
        for url, html in zip(page_urls.to_pylist(), pages)
    ]
    return pa.array(targets, pa.list_(pa.string()))


def _extract_target_urls(html: str, base_url: str) -> Iterator[str]:
    """Yield absolute URLs from canonical links and meta refresh tags, skipping unresolvable ones."""
    for _, tag, is_end_tag, raw_attrs in tokens(html):
        if is_end_tag or tag not in ("base", "link", "meta"):
            continue
        attrs = parse_attributes(raw_attrs)
        with suppress(ValueError):
            if tag == "base":
                base_url = urljoin(base_url, attrs.get("href", "").strip())
            elif tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
                yield urljoin(base_url, attrs.get("href", "").strip())
            elif attrs.get("http-equiv", "").lower() == "refresh":
                if refresh_match := _META_REFRESH.match(attrs.get("content", "")):
                    yield urljoin(base_url, refresh_match[1].strip())
