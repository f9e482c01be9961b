"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
scales with the logarithm of a component's size rather than its diameter, and the edge count never
increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coverbook.operators.joins import SkewAwareJoin
from coverbook.sources.scratch import stage


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, the smallest connected node id.

    Nodes that have only self-loops are excluded.
    """
    edges = build_star_edges(df, src_col, dst_col)
    members = edges.selectExpr("high AS node", "low AS component")
    return members.unionByName(
        edges.selectExpr("low AS node", "low AS component").distinct()
    )


def build_star_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return staged edges from each component's smallest node (``low``) to the rest (``high``)."""
    oriented_edges = df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges = stage(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_contract_edges(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step.

    Uses joins to avoid collecting the adjacency lists of high-degree nodes.
    """
    low_join, high_join = (
        SkewAwareJoin.measure(edges, edges, key) for key in ("low", "high")
    )

    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    large_star_edges = low_join.join(edges, min_neighbours, "left").selectExpr(
        "high", "ifnull(lowest, low) AS low"
    )

    joined_df = high_join.join(large_star_edges, _min_neighbours(large_star_edges))
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
