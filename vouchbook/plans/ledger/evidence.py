"""Audit queries that explain why reconciliation keeps or drops each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.operators.ordered import OrderedGroups, group_sum, running_count
from vouchbook.plans.ledger.entries import decode_entries, filter_live_rewards
from vouchbook.plans.ledger.lookups import expand_copies, add_copy_counts
from vouchbook.plans.ledger.reconciliation import (
    has_reversal_keyword,
    is_non_reversal_adjustment,
    get_override_orders,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint


def flag_abnormal_rows(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the enriched rows of non-override orders, with ``is_abnormal`` 1 for dropped rows."""
    entries = decode_entries(tables.rewards, rules).where("order_id IS NOT NULL")
    counted_entries = checkpoint(
        add_copy_counts(entries, tables).select(
            "reward_id",
            "order_id",
            "record_kind",
            has_reversal_keyword(rules).alias("has_keyword"),
            is_non_reversal_adjustment(rules).alias("stands"),
            "copies",
        )
    )
    multi_row_orders = (
        counted_entries.groupBy("order_id")
        .agg(F.sum("copies").alias("size"))
        .where("size > 1")
    )
    special_case_orders = multi_row_orders.join(
        get_override_orders(tables), "order_id", "full"
    )
    non_override_entries = lookup(
        counted_entries, special_case_orders, "order_id"
    ).where("is_override IS NULL")
    return expand_copies(non_override_entries).selectExpr(
        "reward_id",
        "order_id",
        "record_kind",
        "coalesce(size, 1) AS order_rows",
        "has_keyword",
        "int(size IS NOT NULL AND NOT stands) AS is_abnormal",
    )


def rank_override_entries(rewards: DataFrame, override_orders: DataFrame) -> DataFrame:
    """Rank each override order's live entries, newest first. Orders with none get rank 0."""
    overrides = override_orders.distinct()
    entries = filter_live_rewards(rewards).select(
        "order_num", "reward_id", "create_time", "record_type"
    )
    entries = lookup(entries, overrides, "order_num", "left_semi")
    orders = OrderedGroups.of(
        entries, keys=["order_num"], order=["create_time", "reward_id"]
    )
    ranked = orders.with_values(
        position=running_count(), entries=group_sum(lit(1))
    ).rows()
    unmatched = overrides.join(
        orders.rows().select("order_num").distinct(), "order_num", "left_anti"
    )
    rank = coalesce(col("entries") - col("position") + 1, lit(0))
    return union_by_name(ranked, unmatched).select(
        col("order_num").alias("order_id"),
        rank.alias("recency_rank"),
        "reward_id",
        "create_time",
        "record_type",
        (rank == 1).alias("is_kept"),
    )
