"""Tests for connected components and candidate pair matching within buckets."""

import random
from itertools import combinations, pairwise

import pyarrow as pa

from tests.llm import brute_force
from tests.support import collect_tuples
from vouchbook.llm.buckets import linked_components, drop_singleton_buckets
from vouchbook.llm.components import find_connected_components
from vouchbook.storage.scratch import ScratchFolder


def create_pairs_df(spark, pairs, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*pairs))), names=columns))


def drop_roots(components):
    return {node: root for node, root in components.items() if node != root}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-200, 0), 200)),
        *((999, leaf) for leaf in range(500, 1000)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(150)),
    ]
    with ScratchFolder(spark, "test") as scratch:
        actual = collect_tuples(
            find_connected_components(
                create_pairs_df(spark, edges * 2, "a", "b"), scratch
            )
        )
    expected = drop_roots(brute_force.connected_components(range(-200, 1000), edges))
    assert sorted(actual) == sorted(expected.items())


def test_linked_components_match_brute_force_with_few_comparisons(spark):
    # Items match if they have the same id // 1000. The hot bucket's first pivot has no match.
    buckets = {
        1: [0, *range(1000, 1900), 2000, 2001],
        2: [3000, 4000, 5000, 5001],
        3: [5002],
    }
    members = [(bucket, item) for bucket, items in buckets.items() for item in items]
    comparison_counts = []

    def verify_pairs(tiles_df):
        left_df = tiles_df.where("is_left").selectExpr(
            "tile", "id AS a", "rank AS a_rank"
        )
        pairs_df = left_df.join(tiles_df.where("NOT is_left"), "tile").where(
            "a_rank < rank"
        )
        comparison_counts.append(pairs_df.count())
        return pairs_df.where("a div 1000 = id div 1000").select("a", "id")

    with ScratchFolder(spark, "test") as scratch:
        members_df = create_pairs_df(spark, members, "bucket", "id").selectExpr(
            "*", "1 AS weight"
        )
        candidates_df = scratch.stage(drop_singleton_buckets(members_df)).rows
        actual = dict(
            collect_tuples(
                linked_components(candidates_df, verify_pairs, scratch, tile_side=8)
            )
        )
    pairs = (pair for items in buckets.values() for pair in combinations(items, 2))
    edges = [(a, b) for a, b in pairs if a // 1000 == b // 1000]
    assert actual == drop_roots(brute_force.connected_components(range(6000), edges))
    assert sum(comparison_counts) < 5 * len(members)


def test_pools_buckets_only_when_it_reduces_comparisons(spark):
    # 30 buckets have nearly identical members; another 100 share only item 9000.
    high_overlap = [
        (bucket, item)
        for bucket in range(1, 31)
        for item in range(40)
        if item != bucket
    ]
    low_overlap = [
        (bucket, item)
        for bucket in range(100, 200)
        for item in (bucket, bucket + 100, 9000)
    ]
    compared_pairs = []

    def verify_pairs(tiles_df):
        left_df = tiles_df.where("is_left").selectExpr(
            "tile", "id AS a", "rank AS a_rank"
        )
        pairs_df = left_df.join(tiles_df.where("NOT is_left"), "tile").where(
            "a_rank < rank"
        )
        compared_pairs.extend(
            tuple(sorted(pair)) for pair in collect_tuples(pairs_df.select("a", "id"))
        )
        return pairs_df.where("a = 7 AND id = 8 OR a = 250 AND id = 9000").select(
            "a", "id"
        )

    with ScratchFolder(spark, "test") as scratch:
        members_df = create_pairs_df(
            spark, high_overlap + low_overlap, "bucket", "id"
        ).selectExpr("*", "1 AS weight")
        candidates_df = scratch.stage(drop_singleton_buckets(members_df)).rows
        actual = dict(
            collect_tuples(
                linked_components(
                    candidates_df, verify_pairs, scratch, tile_side=32, pool=True
                )
            )
        )
    assert actual == {8: 7, 9000: 250}
    assert len(compared_pairs) == len(set(compared_pairs)) == 40 * 39 // 2 + 3 * 100


def test_mixed_bucket_takes_three_passes_and_compares_cluster_once(spark):
    # Items below 100 all match each other; the remaining items have no matches.
    edges_per_pass = []

    def verify_pairs(tiles_df):
        left_df = tiles_df.where("is_left").selectExpr(
            "tile", "id AS a", "rank AS a_rank"
        )
        pairs_df = left_df.join(tiles_df.where("NOT is_left"), "tile").where(
            "a_rank < rank"
        )
        edges_df = pairs_df.where("a < 100 AND id < 100").select("a", "id")
        edges_per_pass.append(edges_df.count())
        return edges_df

    with ScratchFolder(spark, "test") as scratch:
        members_df = spark.range(300).selectExpr("1L AS bucket", "id", "1 AS weight")
        candidates_df = scratch.stage(drop_singleton_buckets(members_df)).rows
        actual = dict(
            collect_tuples(
                linked_components(candidates_df, verify_pairs, scratch, tile_side=8)
            )
        )
    assert actual == dict.fromkeys(range(1, 100), 0)
    assert edges_per_pass == [99, 0, 0]
