"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from stridesieve.operators.skew import lookup_join
from stridesieve.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges), "edges")
    return edges.toDF("node", "root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    # Large star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    large_star = lookup_join(edges, min_neighbours, on=["low"], how="left")
    large_star = large_star.selectExpr("high", "coalesce(least, low) AS low").distinct()
    # Small star: connect each node and its lower neighbours to its minimum neighbour.
    joined = lookup_join(
        large_star, _min_neighbours(large_star), on=["high"], census=edges
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
