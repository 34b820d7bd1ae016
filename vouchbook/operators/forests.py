"""Roots and subtrees in a graph where each node has at most one parent. Cycles may occur.

Both operators take a table of ``node`` and ``parent`` and use pointer doubling: each iteration
doubles the distance of a node's ancestor pointer, so a chain of length n takes O(log n) iterations
and ancestor lists are never materialised. Most nodes are leaves, which are excluded from the loop.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.operators.ordered import OrderedGroups, group_max, group_sum, max_before
from vouchbook.storage.scratch import ScratchFolder, checkpoint


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node with its ``parent``, ``root`` and distance to the root (``steps``).

    A node without a parent is its own root. Root and steps are null if its ancestors reach a cycle.
    """
    with ScratchFolder(parents.sparkSession, "roots") as scratch:
        parents = scratch.stage(parents).rows
        initial = _find_internal_nodes(parents).selectExpr(
            "node",
            "coalesce(parent, node) AS ancestor",
            "if(parent IS NULL, 0L, 1L) AS steps",
            "parent IS NULL AS is_rooted",
        )
        state, prev_rooted_count = (
            scratch.stage(initial, rooted="count_if(is_rooted)"),
            0,
        )
        while prev_rooted_count < state.counts["rooted"] < state.counts["rows"]:
            prev_rooted_count = state.counts["rooted"]
            state = scratch.stage(
                _jump_pointers(state.rows), state, rooted="count_if(is_rooted)"
            )
        internal_nodes = state.rows.where("is_rooted").selectExpr(
            "node", "ancestor AS root", "steps"
        )
        roots_by_parent = internal_nodes.selectExpr(
            "node AS parent", "root", "steps + 1 AS steps"
        )
        return checkpoint(
            union_by_name(
                lookup(parents, roots_by_parent, "parent"),
                internal_nodes.where("steps = 0"),
            )
        )


def compute_subtree_stats(parents: DataFrame) -> DataFrame:
    """Return the ``children`` and ``descendants`` counts and ``height`` of each internal node.

    Height is the distance to the farthest descendant. For a node on a cycle, descendants include
    the rest of the cycle and all attached subtrees, but not the node itself.
    """
    with ScratchFolder(parents.sparkSession, "subtrees") as scratch:
        internal_nodes = _find_internal_nodes(scratch.stage(parents).rows)
        state = scratch.stage(
            internal_nodes.selectExpr(
                "*",
                "parent AS ancestor",
                "children AS descendants",
                "1L AS height",
                "struct(node, 0L AS steps) AS lowest",
            )
        )
        prev_growing_count = state.counts["rows"]
        # ``is_growing`` holds while a node has descendants beyond the current stride. Once the
        # count of such nodes stops decreasing, only nodes on cycles remain.
        for iteration in itertools.count():
            state = scratch.stage(
                _apply_doubling_step(state.rows, 2**iteration),
                state,
                growing="count_if(is_growing)",
                unsettled="count_if(is_growing AND found_lower)",
            )
            if (
                state.counts["growing"] in (0, prev_growing_count)
                and not state.counts["unsettled"]
            ):
                break
            prev_growing_count = state.counts["growing"]
        stats = state.rows.where("NOT is_growing")
        if state.counts["growing"]:
            stats = union_by_name(
                stats, _compute_cycle_stats(state.rows.where("is_growing"), stats)
            )
        return checkpoint(stats.select("node", "children", "descendants", "height"))


def _find_internal_nodes(parents: DataFrame) -> DataFrame:
    """Return each non-leaf node with its child count and its parent, if any."""
    child_counts = parents.groupBy(col("parent").alias("node")).agg(
        count("*").alias("children")
    )
    return child_counts.join(parents, "node", "left")


def _jump_pointers(state: DataFrame) -> DataFrame:
    ancestors = state.toDF("ancestor", "next_ancestor", "more_steps", "reaches_root")
    updated = lookup(state.where("NOT is_rooted"), ancestors, "ancestor").selectExpr(
        "node", "next_ancestor", "steps + more_steps", "reaches_root"
    )
    return state.where("is_rooted").union(updated)


def _apply_doubling_step(state: DataFrame, stride: int) -> DataFrame:
    """Extend each node's state from ``stride`` to ``2 * stride`` levels in both directions.

    ``lowest`` is the smallest node on the ancestor path. On a cycle it serves as the cycle id, and
    its distance gives the node's position in the cycle.
    """
    descendant_stats = state.groupBy(col("ancestor").alias("node")).agg(
        F.sum("descendants").alias("far_descendants"),
        F.max("height").alias("far_height"),
    )
    ancestors = state.selectExpr(
        "node AS ancestor",
        "ancestor AS far_ancestor",
        f"struct(lowest.node AS node, lowest.steps + {stride} AS steps) AS far_lowest",
    )
    return lookup(
        state.join(descendant_stats, "node", "left"), ancestors, "ancestor"
    ).selectExpr(
        "node",
        "children",
        "parent",
        "far_ancestor AS ancestor",
        "descendants + coalesce(far_descendants, 0) AS descendants",
        f"greatest(height, far_height + {stride}) AS height",
        "least(lowest, far_lowest) AS lowest",
        "far_height IS NOT NULL AS is_growing",
        "far_lowest < lowest AS found_lower",
    )


def _compute_cycle_stats(cycle_nodes: DataFrame, subtree_stats: DataFrame) -> DataFrame:
    """Compute the stats of nodes on cycles from the stats of their attached subtrees."""
    attached_stats = subtree_stats.groupBy(col("parent").alias("node")).agg(
        F.sum("descendants").alias("tree_descendants"),
        F.max("height").alias("tree_height"),
    )
    members = cycle_nodes.join(attached_stats, "node", "left").selectExpr(
        "node",
        "children",
        "lowest.node AS cycle",
        "lowest.steps AS position",
        "children + coalesce(tree_descendants, 0) AS share",
        "lowest.steps + 1 + coalesce(tree_height, 0) AS reach",
        "children > 1 AS has_tree",
    )
    # ``reach`` is the distance to position 0 from the deepest node attached at this cycle node.
    max_distance = expr("if(has_tree, reach, position)")
    cycles = OrderedGroups.of(members, ["cycle"], ["position"]).with_values(
        length=group_sum(lit(1)),
        nodes=group_sum(col("share")),
        farthest=group_max(max_distance),
        farthest_around=max_before(max_distance),
    )
    return cycles.rows().selectExpr(
        "node",
        "children",
        "nodes - 1 AS descendants",
        "greatest(farthest, farthest_around + length) - position AS height",
    )
