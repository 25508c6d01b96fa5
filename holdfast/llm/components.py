"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdfast.llm.hot_keys import join_salted_summary, add_salt, aggregate_salted
from holdfast.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map undirected (a, b) edges to (node, root) rows, where root is the component's minimum node.

    Roots have no row of their own. The edge count never grows, the iteration count is
    polylogarithmic even for chains, and edges of high-degree nodes are salted to avoid skew.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        directed_edges = materialize(directed_edges.distinct())
        symmetric_edges = directed_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        salted_edges = add_salt(symmetric_edges, "other")
        min_neighbour = F.min("other").alias("smallest")
        degree = count("*").alias("degree")
        node_stats = materialize(
            aggregate_salted(salted_edges, "node", min_neighbour, degree)
        )
        if node_stats.filter("smallest < node AND degree > 1").isEmpty():
            return directed_edges.withColumnRenamed("other", "root")
        large_star = join_salted_summary(
            salted_edges.filter("other > node"), node_stats, "node"
        ).selectExpr("other AS node", "least(node, smallest) AS other")
        directed_edges = _small_star(materialize(large_star))


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    salted_edges = add_salt(directed_edges, "other")
    node_stats = aggregate_salted(
        salted_edges, "node", F.min("other").alias("smallest")
    )
    return join_salted_summary(salted_edges, node_stats, "node").selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
