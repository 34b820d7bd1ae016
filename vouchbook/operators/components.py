"""Connected and strongly connected components of an edge list with ``src`` and ``dst`` columns.

Nodes get ids in pseudorandom order, then min-label propagation finds the smallest id upstream and
downstream of each node. Labels act as shortcut edges in the next iteration, so a long path needs
far fewer iterations than it has edges. Propagation runs until convergence, with no limit on graph
depth or size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    monotonically_increasing_id,
    xxhash64,
)

from vouchbook.operators.forests import find_roots
from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.storage.scratch import ScratchFolder, StagedTable, checkpoint

_LABEL_COLUMNS = ("id", "upstream", "downstream")

# Keep pruning dangling edges layer by layer while each pass removes at least this fraction.
_MIN_PRUNE_RATIO = 0.25


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest member) and component ``size``."""
    with ScratchFolder(edges.sparkSession, "components") as scratch:
        node_ids, id_edges = _assign_node_ids(
            scratch.stage(edges.distinct()).rows, scratch
        )
        labels = _propagate_min_labels(id_edges.rows, scratch, directed=False)
        return _build_component_table(labels, node_ids)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, for strongly connected components of two or more nodes."""
    with ScratchFolder(edges.sparkSession, "strong-components") as scratch:
        pruned_edges = _prune_acyclic_edges(
            scratch.stage(edges.where("src != dst").distinct()), scratch
        )
        node_ids, id_edges = _assign_node_ids(pruned_edges, scratch)
        resolved = [node_ids.selectExpr("id", "id AS upstream").limit(0)]
        while id_edges.counts["rows"]:
            labels = _propagate_min_labels(id_edges.rows, scratch, directed=True)
            resolved.append(labels.where("upstream = downstream"))
            id_edges = scratch.stage(
                _prune_dangling_edges(_resolve_components(id_edges.rows, labels)),
                id_edges,
            )
        return _build_component_table(union_by_name(*resolved), node_ids).where(
            "size > 1"
        )


def _prune_acyclic_edges(edges: StagedTable, scratch: ScratchFolder) -> DataFrame:
    """Cheaply prune most edges that are not on a cycle: dangling edges first, then long chains."""
    while True:
        prev_count = edges.counts["rows"]
        edges = scratch.stage(_prune_dangling_edges(edges.rows), edges)
        if edges.counts["rows"] in (0, prev_count):
            return edges.rows
        if edges.counts["rows"] > (1 - _MIN_PRUNE_RATIO) * prev_count:
            return scratch.stage(_prune_dangling_chains(edges.rows), edges).rows


def _prune_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose destination has no outgoing edge."""
    with_incoming = edges.selectExpr("dst AS src").distinct()
    with_outgoing = edges.selectExpr("src AS dst").distinct()
    return lookup(
        lookup(edges, with_outgoing, "dst", "left_semi"),
        with_incoming,
        "src",
        "left_semi",
    )


def _prune_dangling_chains(edges: DataFrame) -> DataFrame:
    """Drop nodes on non-branching paths that lead forwards to a sink or backwards to a source."""
    forward = edges.selectExpr("true AS forwards", "src AS start", "dst AS next")
    backward = edges.selectExpr("false AS forwards", "dst AS start", "src AS next")
    successors = (
        union_by_name(forward, backward)
        .groupBy("forwards", "start")
        .agg(F.min("next").alias("next"), count("*").alias("ways_on"))
        .selectExpr(
            "struct(forwards, start) AS node",
            "struct(forwards, next AS start) AS parent",
            "ways_on",
        )
    )
    chain_roots = find_roots(successors.where("ways_on = 1").drop("ways_on")).where(
        "root IS NOT NULL"
    )
    dangling = lookup(
        chain_roots, successors.selectExpr("node AS root"), "root", "left_anti"
    )
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            dangling.selectExpr(f"node.start AS {endpoint}"),
            endpoint,
            "left_anti",
        )
    return edges


def _assign_node_ids(
    edges: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, StagedTable]:
    """Return a unique, topology-independent ``id`` per node, and the edges mapped to those ids."""
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    hash_sorted = nodes.sortWithinPartitions(xxhash64("node"))
    node_ids = scratch.stage(
        hash_sorted.withColumn("id", monotonically_increasing_id())
    ).rows
    for endpoint in ("src", "dst"):
        edges = lookup(edges, node_ids.toDF(endpoint, f"{endpoint}_id"), endpoint)
    return node_ids, scratch.stage(edges.selectExpr("src_id AS src", "dst_id AS dst"))


def _propagate_min_labels(
    edges: DataFrame, scratch: ScratchFolder, directed: bool
) -> DataFrame:
    """Return the smallest ids ``upstream`` and ``downstream`` of each ``id``, including itself."""
    endpoints = edges.selectExpr(
        "stack(2, src, src, least(src, dst), dst, least(src, dst), dst)"
    )
    initial = (
        endpoints.toDF(*_LABEL_COLUMNS)
        .groupBy("id")
        .agg(*_min_label_aggregates(directed), col("id").alias("mate"))
    )
    labels = scratch.stage(initial, changed="count(*)")
    while labels.counts["changed"]:
        updated = _propagate_labels_once(edges, labels.rows, directed)
        labels = scratch.stage(
            updated, labels, changed="count_if(upstream + downstream < before)"
        )
    return labels.rows.select(*_LABEL_COLUMNS)


def _propagate_labels_once(
    edges: DataFrame, labels: DataFrame, directed: bool
) -> DataFrame:
    """Run one iteration of label propagation over all edges and shortcuts.

    ``mate`` is the last label a node had both upstream and downstream, so the two are mutually
    reachable. Other nodes also point to the mate, so sending it a smaller label updates them all.
    """
    shortcuts = labels.selectExpr(
        "stack(4, upstream, id, id, downstream, mate, id, id, mate) AS (src, dst)"
    )
    all_edges = union_by_name(edges, shortcuts.where("src != dst"))
    forward = lookup(all_edges, labels.selectExpr("id AS src", "upstream"), "src")
    backward = lookup(all_edges, labels.selectExpr("id AS dst", "downstream"), "dst")
    current = labels.selectExpr(
        *_LABEL_COLUMNS,
        "if(upstream = downstream, upstream, mate) AS mate",
        "upstream + downstream AS before",
    )
    candidates = union_by_name(
        current,
        forward.withColumnRenamed("dst", "id"),
        backward.withColumnRenamed("src", "id"),
    )
    return candidates.groupBy("id").agg(
        *_min_label_aggregates(directed),
        F.max("mate").alias("mate"),
        F.max("before").alias("before"),
    )


def _min_label_aggregates(directed: bool) -> list[Column]:
    upstream = F.min("upstream")
    downstream = F.min("downstream")
    if not directed:
        upstream = downstream = least(upstream, downstream)
    return [upstream.alias("upstream"), downstream.alias("downstream")]


def _resolve_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges that may be in an unresolved component: their endpoints share both labels."""
    unresolved = labels.where("upstream != downstream")
    labelled_edges = lookup(
        edges, unresolved.withColumnRenamed("id", "src"), "src", "inner"
    )
    dst_labels = unresolved.withColumnRenamed("id", "dst")
    return lookup(labelled_edges, dst_labels, dst_labels.columns, "left_semi").select(
        "src", "dst"
    )


def _build_component_table(labels: DataFrame, node_ids: DataFrame) -> DataFrame:
    members = labels.join(node_ids, "id")
    components = members.groupBy("upstream").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return checkpoint(
        lookup(members, components, "upstream").select("node", "component", "size")
    )
