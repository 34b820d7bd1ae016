"""Cluster similar items that share a bucket, without materializing every pair in the bucket.

The result matches an all-pairs comparison within each bucket. Members are first compared with one
pivot per bucket, which connects a group of duplicates of any size in linear time. After that, only
members of different components need to be compared. The remaining comparisons are split into tiles
of bounded size, so the work is distributed across the cluster regardless of bucket size.

All comparisons are passed to the caller as a DataFrame of tiles:

    tile      tile id, shared by the rows to compare with each other
    id        item id
    is_left   side of the comparison; left rows are compared with right rows of a higher rank
    rank      comparison order; rows of equal rank are already in the same component
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, count, expr, xxhash64

from vouchbook.llm.components import find_connected_components
from vouchbook.operators.joins import lookup
from vouchbook.storage.scratch import ScratchFolder

_HIGHEST_RANK = 2**63 - 1

# Pivots sampled per bucket in each round after the first, since some pivots may match nothing.
_PIVOT_SAMPLES = 2
# Stop sampling pivots once a round leaves more than this fraction of the pairs unresolved.
_STALL_THRESHOLD = 0.9**_PIVOT_SAMPLES


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-row buckets and add each remaining bucket's minimum ``id`` as ``pivot``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), count("*").alias("size")
    )
    return lookup(
        members, bucket_stats.where("size > 1").drop("size"), "bucket", "inner"
    )


def deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Like ``drop_singleton_buckets``, but also merge buckets with identical members."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"),
        count("*").alias("size"),
        bit_xor(xxhash64("id")).alias("merged"),
    )
    non_singletons = lookup(
        members, bucket_stats.where("size > 1").drop("size"), "bucket", "inner"
    )
    return (
        non_singletons.withColumn("bucket", xxhash64("pivot", "merged"))
        .drop("merged")
        .distinct()
    )


def filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one ``component``, and add the bucket ``size``."""
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"), expr("min(component) < max(component) AS is_mixed")
    )
    return lookup(
        members, bucket_stats.where("is_mixed").drop("is_mixed"), "bucket", "inner"
    )


def linked_components(
    members: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    scratch: ScratchFolder,
    tile_side: int,
    pool: bool = False,
    rebucket: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the components of the verified edges, in the format of ``find_connected_components``.

    Args:
        members: The staged result of ``drop_singleton_buckets``. Each item has a ``weight`` of at
            least 1 that reflects the memory needed to compare it.
        verify_pairs: Maps tiles to edges with two id columns. It may omit an edge whose endpoints
            are connected by its other edges.
        tile_side: Approximate maximum total weight of each side (left or right) of a tile.
        pool: Merge overlapping buckets before tiling, to avoid comparing a pair once per bucket.
            Items with no common bucket may then be compared too, so use this when the buckets
            already cover every edge.
        rebucket: Assigns new buckets to each ``id`` left unresolved by the first pivot round, given
            its ``component`` and ``weight``. Similar items in different components must share a
            ``bucket``.
    """

    def update_components(components: DataFrame, tiles: DataFrame) -> DataFrame:
        edges = scratch.stage(verify_pairs(tiles))
        if not edges.counts["rows"]:
            return components
        return find_connected_components(components.union(edges.rows), scratch)

    components = members.selectExpr("id", "id AS component").limit(0)
    members = members.selectExpr(
        "*", "array(pivot) AS pivots", "id = pivot AS is_pivot"
    )
    unresolved_pairs = math.inf
    for seed in itertools.count():
        components = update_components(components, _build_pivot_tiles(members))
        members = members.where("NOT is_pivot")
        if rebucket and not seed:
            items = scratch.stage(_get_unresolved_items(members, components))
            if not items.counts["rows"]:
                return components
            members = scratch.stage(rebucket(items.rows), replaces=items).rows
        unresolved = scratch.stage(
            _get_unresolved_members(members, components, seed),
            weight="sum(weight)",
            pairs="sum(double(weight) * outsiders)",
        )
        members = unresolved.rows
        counts = unresolved.counts
        if not counts["rows"]:
            return components
        is_stalled = counts["pairs"] > _STALL_THRESHOLD * unresolved_pairs
        unresolved_pairs = counts["pairs"]
        if unresolved_pairs <= tile_side * counts["weight"] or is_stalled:
            if pool:
                members = scratch.stage(
                    _merge_unresolved_buckets(members), replaces=unresolved
                ).rows
            return update_components(
                components, _build_remaining_tiles(members, tile_side)
            )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per (item, pivot) pair, deduplicated across buckets."""
    pairs = (
        members.selectExpr("id", "explode(pivots) AS pivot")
        .where("id != pivot")
        .distinct()
    )
    return pairs.selectExpr(
        "xxhash64(id, pivot) AS tile",
        f"stack(2, id, true, 0L, pivot, false, {_HIGHEST_RANK}) AS (id, is_left, rank)",
    )


def _join_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(members, components, "id").selectExpr(
        "bucket", "id", "weight", "coalesce(component, id) AS component"
    )


def _get_unresolved_items(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct items that share a bucket with another component."""
    unresolved = filter_multi_component_buckets(_join_components(members, components))
    return unresolved.select("id", "component", "weight").distinct()


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, seed: int
) -> DataFrame:
    """Return the members of multi-component buckets, with newly sampled ``pivots``.

    A member's pivots exclude those in its own component. ``outsiders`` is the total weight of the
    members outside the bucket's ``largest`` component, which gets the highest rank.
    """
    labelled = _join_components(members, components)
    sample_indices = range(_PIVOT_SAMPLES)

    def sample_by_hash(value_col: str, id_col: str, sample_index: int) -> Column:
        return expr(f"min_by({value_col}, xxhash64({id_col}, {seed}, {sample_index}))")

    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .agg(
            F.sum("weight").alias("size"),
            *(sample_by_hash("id", "id", n).alias(f"id_{n}") for n in sample_indices),
        )
        .groupBy("bucket")
        .agg(
            expr("sum(size) - max(size) AS outsiders"),
            expr("max(struct(size, component)).component AS largest"),
            F.sum("size").alias("size"),
            array(
                *(sample_by_hash(f"id_{n}", f"id_{n}", n) for n in sample_indices)
            ).alias("pivots"),
            array(
                *(sample_by_hash("component", f"id_{n}", n) for n in sample_indices)
            ).alias("homes"),
        )
    )
    external_pivots_sql = ", ".join(
        f"if(homes[{n}] = component, NULL, pivots[{n}])" for n in sample_indices
    )
    return lookup(
        labelled, bucket_stats.where("outsiders > 0"), "bucket", "inner"
    ).selectExpr(
        *("bucket", "id", "weight", "size", "outsiders", "largest"),
        f"if(component = largest, {_HIGHEST_RANK}, component) AS rank",
        "array_contains(pivots, id) AS is_pivot",
        f"array_distinct(array_compact(array({external_pivots_sql}))) AS pivots",
    )


def _merge_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Merge unresolved buckets with the same ``largest`` component if that yields fewer pairs."""
    items = members.groupBy("largest", "id", "weight", "rank").agg(
        F.min("bucket").alias("bucket"),
        expr("sum(double(weight) * outsiders) AS pairs"),
    )
    pools = items.groupBy("largest").agg(
        F.min("bucket").alias("pool_bucket"),
        F.sum("weight").alias("pool_size"),
        expr(f"sum(weight) FILTER (WHERE rank < {_HIGHEST_RANK}) AS pool_outsiders"),
        F.sum("pairs").alias("pairs"),
    )
    cheaper_pools = pools.where("double(pool_size) * pool_outsiders < pairs")
    merged_exprs = (
        f"coalesce(pool_{name}, {name}) AS {name}"
        for name in ("bucket", "size", "outsiders")
    )
    return (
        lookup(members, cheaper_pools, "largest")
        .selectExpr("id", "rank", *merged_exprs)
        .distinct()
    )


def _build_remaining_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Build a grid of tiles per bucket.

    Members outside the largest component go on the left, and all members go on the right.
    """

    def hashed_index_sql(size_col: str) -> str:
        return f"pmod(xxhash64(id), ceil({size_col} / {tile_side}))"

    def all_indices_sql(size_col: str) -> str:
        return f"explode(sequence(0L, ceil({size_col} / {tile_side}) - 1))"

    left = members.where(f"rank < {_HIGHEST_RANK}").selectExpr(
        "*",
        "true AS is_left",
        f"{hashed_index_sql('outsiders')} AS down",
        f"{all_indices_sql('size')} AS across",
    )
    right = members.selectExpr(
        "*",
        "false AS is_left",
        f"{all_indices_sql('outsiders')} AS down",
        f"{hashed_index_sql('size')} AS across",
    )
    return left.union(right).selectExpr(
        "xxhash64(bucket, down, across) AS tile", "id", "is_left", "rank"
    )
