"""Trees, cycles and connected components of the referral graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from vouchbook.operators.components import (
    connected_components,
    strongly_connected_components,
)
from vouchbook.operators.forests import find_roots, compute_subtree_stats
from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.plans.finance.claims import normalise_account_phones
from vouchbook.plans.ledger.entries import filter_referrals
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.storage.scratch import checkpoint


def build_referral_edges(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one edge from ``src`` to ``dst`` per live acquisition, excluding self-referrals."""
    edges = filter_referrals(rewards, rules).withColumnsRenamed(
        {"openid": "src", "invitee_openid": "dst"}
    )
    return edges.where("src != dst")


def find_sponsors(edges: DataFrame) -> DataFrame:
    """Return each invited ``node`` with its sponsor (its earliest referrer) as ``parent``."""
    earliest_edge = F.min(
        struct(col("create_time").isNull(), "create_time", "reward_id", "src")
    )
    return edges.groupBy(col("dst").alias("node")).agg(
        earliest_edge["src"].alias("parent")
    )


def compute_generations(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each account in the graph with its sponsor, root and distance from the root."""
    edges = build_referral_edges(rewards, rules)
    tree_nodes = find_roots(find_sponsors(edges))
    # An uninvited account that was never anyone's first referrer is in no tree but is still a root.
    isolated_roots = (
        edges.selectExpr("src AS node").distinct().join(tree_nodes, "node", "left_anti")
    )
    return union_by_name(
        tree_nodes, isolated_roots.selectExpr("node", "node AS root", "0 AS steps")
    ).selectExpr(
        "node AS account_id",
        "parent AS sponsor_id",
        "root AS root_id",
        "int(steps) AS generation",
    )


def compute_downlines(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each sponsor's direct referral count, downline size and downline depth."""
    return compute_subtree_stats(
        find_sponsors(build_referral_edges(rewards, rules))
    ).selectExpr(
        "node AS referrer_id",
        "children AS direct",
        "descendants AS downline",
        "int(height) AS depth",
    )


def find_referral_rings(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find accounts in referral cycles, with the total reward earned within each ring."""
    edges = build_referral_edges(rewards, rules)
    components = strongly_connected_components(edges.select("src", "dst"))
    ring_rewards = (
        filter_intra_component_edges(edges, components)
        .groupBy("component")
        .agg(F.sum("reward").alias("reward"))
    )
    return lookup(components, ring_rewards, "component").selectExpr(
        "node AS account_id",
        "component AS ring_id",
        "size AS ring_size",
        "coalesce(reward, 0) AS ring_reward",
    )


def filter_intra_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in the same component, adding a ``component`` column."""
    inbound_edges = lookup(
        edges, components.selectExpr("node AS dst", "component"), "dst", "inner"
    )
    src_components = components.selectExpr("node AS src", "component")
    return lookup(inbound_edges, src_components, ["src", "component"], "left_semi")


def find_linked_groups(
    rewards: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group referrers into connected components by shared customers or customer phone numbers."""
    referrals = filter_referrals(rewards, rules).selectExpr(
        "openid AS src", "invitee_openid AS openid"
    )
    match_keys = checkpoint(
        lookup(referrals.distinct(), normalise_account_phones(users), "openid")
        .selectExpr(
            "src", "stack(2, 'account', openid, 'phone', phone) AS (kind, token)"
        )
        .where("token IS NOT NULL")
    )
    # Link referrers sharing a customer or phone to their minimum ID instead of linking every pair.
    hubs = match_keys.groupBy("kind", "token").agg(
        F.min("src").alias("dst"), F.max("src").alias("last")
    )
    edges = lookup(match_keys, hubs.where("dst != last"), ["kind", "token"], "inner")
    components = connected_components(edges.select("src", "dst").where("src != dst"))
    return (
        referrals.selectExpr("src AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr(
            "node AS referrer_id",
            "coalesce(component, node) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
