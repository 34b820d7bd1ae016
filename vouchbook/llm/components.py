"""Connected components by alternating large-star and small-star.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count. Each node's minimum neighbour is aggregated and joined back, so no task has to hold
the full adjacency list of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from vouchbook.operators.joins import lookup
from vouchbook.storage.scratch import ScratchFolder


def find_connected_components(pairs: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each connected ``id`` with its ``component``, the minimum id reachable from it.

    ``pairs`` has two id columns and is read multiple times. The minimum id of each component has
    no output row. The result is stored in ``scratch``.
    """
    edges = pairs.toDF("a", "b").where("a != b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    staged = None
    while staged is None or not _is_star_forest(edges):
        staged = scratch.stage(_small_star(_large_star(edges)), staged)
        edges = staged.rows
    return edges.toDF("id", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.where("is_unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum lower neighbour, if it has one."""
    return lookup(
        edges, _min_neighbours(edges).toDF("low", "lowest"), "low"
    ).selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its minimum neighbour, and reconnect its other lower neighbours there."""
    edges_with_min = lookup(edges, _min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
