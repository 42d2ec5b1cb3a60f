"""Connected components of a graph given as a table of edges.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in path length,
the edge count never grows, and the neighbours of high-degree nodes are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricetide.operators.skew import Groups, apply_per_group
from pricetide.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (minimum connected node), given edges ``a``-``b``.

    Isolated nodes and the minimum node of each component are omitted.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links = materialize(oriented_edges.distinct())
    while not _is_star_forest(links):
        symmetric_edges = links.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        links = materialize(apply_per_group(symmetric_edges, ["node"], _large_star))
        links = materialize(apply_per_group(links, ["high"], _small_star).distinct())
    return links.selectExpr("high AS node", "low AS component")


def _large_star(neighbours: DataFrame, nodes: Groups) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        nodes.with_totals(neighbours, least_neighbour=F.min("neighbour"))
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, least_neighbour) AS low")
    )


def _small_star(links: DataFrame, nodes: Groups) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return nodes.with_totals(links, least_neighbour=F.min("low")).selectExpr(
        "if(low = least_neighbour, high, low) AS high", "least_neighbour AS low"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    return (
        links.selectExpr("stack(2, high, true, low, false) AS (node, points_on)")
        .groupBy("node")
        .agg(expr("bool_or(points_on) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
