"""Tests comparing graph operators with brute force on long chains, cycles, hubs and random graphs."""

import random
from collections import defaultdict

import pytest

from tests.support import make_ledger_entry, create_df, collect_tuples
from vouchbook.operators.components import (
    connected_components,
    strongly_connected_components,
)
from vouchbook.operators.forests import find_roots, compute_subtree_stats
from vouchbook.plans.network.referrals import compute_generations
from vouchbook.storage.scratch import ScratchFolder


def path(prefix, length, closed=False):
    return [
        (f"{prefix}{n}", f"{prefix}{(n + 1) % length}")
        for n in range(length - (not closed))
    ]


def generate_random_edges(prefix, num_nodes, num_edges):
    rng = random.Random(prefix)
    endpoints = [f"{prefix}{rng.randrange(num_nodes)}" for _ in range(2 * num_edges)]
    return list(zip(endpoints[::2], endpoints[1::2]))


def reachable(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    reachable_from = {}
    for start in {node for edge in edges for node in edge}:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {dst for node in frontier for dst in adjacency[node]} - visited
        reachable_from[start] = visited
    return reachable_from


def get_ancestor_path(parents, node):
    ancestor_path = [node]
    while (
        ancestor_path[-1] in parents and parents[ancestor_path[-1]] not in ancestor_path
    ):
        ancestor_path.append(parents[ancestor_path[-1]])
    return ancestor_path


@pytest.fixture(scope="module")
def parents():
    edges = (
        path("chain", 150)
        + path("ring", 37, closed=True)
        + path("pair", 2, closed=True)
    )
    edges += [*path("tail", 45), ("tail44", "ring20"), ("leaf", "ring3")]
    edges += [(f"fan{n}", "chain70") for n in range(100)]
    edges += [
        edge
        for n in range(12)
        for edge in generate_random_edges(f"t{n}-", 14, 40)
        if edge[0] != edge[1]
    ]
    return dict(edges)


@pytest.fixture
def passes(monkeypatch):
    """Record the tables staged during a test, one or more per iteration."""
    staged, original_stage = [], ScratchFolder.stage

    def stage_and_record(*args, **kwargs):
        staged.append(original_stage(*args, **kwargs))
        return staged[-1]

    monkeypatch.setattr(ScratchFolder, "stage", stage_and_record)
    return staged


def test_find_roots(spark, parents, passes):
    expected = set()
    for node in {*parents, *parents.values()}:
        ancestor_path = get_ancestor_path(parents, node)
        root_and_depth = (
            (None, None)
            if ancestor_path[-1] in parents
            else (ancestor_path[-1], len(ancestor_path) - 1)
        )
        expected.add((node, parents.get(node), *root_and_depth))
    roots = collect_tuples(
        find_roots(spark.createDataFrame(parents.items(), ["node", "parent"]))
    )
    assert len(roots) == len(expected) and set(roots) == expected
    assert len(passes) < 15


def test_referrer_with_only_a_second_ranked_claim_is_a_root(spark):
    claims = [
        make_ledger_entry(1, None, openid="undated", invitee_openid="customer"),
        make_ledger_entry(2, "2024-01-01", openid="first", invitee_openid="customer"),
        make_ledger_entry(3, openid="itself", invitee_openid="itself"),
    ]
    assert sorted(
        collect_tuples(compute_generations(create_df(spark, "rewards", claims)))
    ) == [
        ("customer", "first", "first", 1),
        ("first", None, "first", 0),
        ("undated", None, "undated", 0),
    ]


def test_compute_subtree_stats(spark, parents, passes):
    distances = defaultdict(list)
    for node in parents:
        for distance, ancestor in enumerate(get_ancestor_path(parents, node)[1:], 1):
            distances[ancestor].append(distance)
    expected = [
        (node, depths.count(1), len(depths), max(depths))
        for node, depths in distances.items()
    ]
    stats_df = compute_subtree_stats(
        spark.createDataFrame(parents.items(), ["node", "parent"])
    )
    assert sorted(collect_tuples(stats_df)) == sorted(expected)
    assert len(passes) < 15


def test_connected_components(spark, passes):
    edges = (
        path("chain", 400)
        + generate_random_edges("t", 150, 90)
        + [("hub", f"fan{n}") for n in range(200)]
    )
    components = reachable(edges + [(dst, src) for src, dst in edges])
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    components_df = connected_components(spark.createDataFrame(edges, ["src", "dst"]))
    assert sorted(collect_tuples(components_df)) == sorted(expected)
    assert len(passes) < 25


def test_strongly_connected_components(spark, passes):
    bidirectional_edges = path("lane", 60)
    edges = (
        path("ring", 300, closed=True)
        + bidirectional_edges
        + [(dst, src) for src, dst in bidirectional_edges]
    )
    edges += [
        *path("in", 200),
        ("in199", "ring5"),
        ("ring9", "out0"),
        *path("out", 200),
    ]
    edges += [
        ("ring7", "bridge0"),
        *path("bridge", 4),
        ("bridge3", "lane3"),
        ("self", "self"),
    ]
    edges += generate_random_edges("t", 40, 55)
    reachable_from = reachable(edges)
    components = {
        node: {other for other in reachable_from[node] if node in reachable_from[other]}
        for node in reachable_from
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    components_df = strongly_connected_components(
        spark.createDataFrame(edges, ["src", "dst"])
    )
    assert sorted(collect_tuples(components_df)) == sorted(expected)
    assert len(passes) < 70
