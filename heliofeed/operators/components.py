"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and the number of edges never increases. Every edge points from
a ``node`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.operators.grouping import with_group_aggregates
from heliofeed.session import pin


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the smallest node) as ``parent``."""
    edges = pin(
        links.filter(f"{src_col} != {dst_col}")
        .selectExpr(
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS parent",
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = pin(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, parent AS other), struct(parent AS node, node AS other)))"
    )
    return (
        with_group_aggregates(
            symmetric_edges, "node", "other", F.expr("least(node, min(other)) AS least")
        )
        .filter("other > node")
        .selectExpr("other AS node", "least AS parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_aggregates(edges, "node", "parent", F.expr("min(parent) AS least"))
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("posexplode(array(node, parent)) AS (is_parent, node)")
    link_counts = endpoints.groupBy("node").agg(
        F.expr("count_if(is_parent = 0) + max(is_parent) AS ties")
    )
    return link_counts.filter("ties > 1").isEmpty()
