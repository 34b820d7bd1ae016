"""Order outcomes and lifecycle summaries, from booking to the last ledger entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from vouchbook.functions.periods import seconds_between
from vouchbook.functions.text import recode
from vouchbook.operators.joins import lookup
from vouchbook.plans.ledger.entries import (
    is_adjustment,
    is_master,
    is_reversal,
    filter_live_rewards,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.storage.scratch import checkpoint


def compute_order_outcomes(
    rewards: DataFrame, rules: Rules, *columns: str
) -> DataFrame:
    """Return one row per booked order, with ``opened_at`` and ``reversed_after``.

    ``opened_at`` and any extra ``columns`` come from the order's earliest master entry.
    ``reversed_after`` is the number of seconds until the first reversal at or after ``opened_at``,
    or null if there is none.
    """
    entries = filter_live_rewards(rewards, "order_num", "create_time")
    master_entries = entries.where(is_master(rules)).withColumnRenamed(
        "create_time", "opened_at"
    )
    first_bookings = (
        master_entries.groupBy("order_num")
        .agg(F.min(struct("opened_at", "reward_id", *columns)).alias("opening"))
        .select("order_num", "opening.*")
    )
    reversals = entries.where(is_reversal(rules)).select("order_num", "create_time")
    seconds_to_reversal = seconds_between(col("opened_at"), col("create_time"))
    reversed_orders = (
        lookup(reversals, first_bookings, "order_num", "inner")
        .where("create_time >= opened_at")
        .groupBy("order_num")
        .agg(F.min(seconds_to_reversal).alias("reversed_after"))
    )
    return first_bookings.join(reversed_orders, "order_num", "left")


def build_order_lifecycles(
    rewards: DataFrame, rules: Rules = DEFAULT_RULES, piece_size: int = 10_000
) -> DataFrame:
    """Summarise each order's entry counts, first and last timestamps and record kind sequence.

    No task collects more than ``piece_size`` entries of an order into one list. Larger orders are
    sorted across the cluster and aggregated in chunks, and the partial results are then merged.
    """
    create_time = col("create_time")
    record_kind = recode(col("record_type"), rules.record_labels)
    chunks = filter_live_rewards(rewards, "order_num").select(
        "order_num",
        lit(1).cast("long").alias("entries"),
        is_adjustment(rules).cast("long").alias("adjustments"),
        is_reversal(rules).cast("long").alias("reversals"),
        coalesce(record_kind, lit("?")).alias("kind_path"),
        create_time.alias("first_at"),
        create_time.alias("last_at"),
        when(is_reversal(rules), create_time).alias("reversed_at"),
        col("reward").alias("last_reward"),
        struct(create_time, "reward_id").alias("position"),
    )
    large_orders = checkpoint(
        chunks.groupBy("order_num").count().where(col("count") > piece_size)
    )
    if not large_orders.isEmpty():
        chunked_entries = (
            lookup(chunks, large_orders, "order_num", "left_semi")
            .orderBy("order_num", "position")
            .withColumn(
                "piece", expr(f"monotonically_increasing_id() div {piece_size}")
            )
        )
        merged_chunks = _merge_chunks(chunked_entries, "order_num", "piece").drop(
            "piece"
        )
        chunks = lookup(chunks, large_orders, "order_num", "left_anti").unionByName(
            merged_chunks
        )
    return _merge_chunks(chunks, "order_num").drop("position")


def _merge_chunks(chunks: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive chunks of an order's entries into one chunk with the same schema."""
    sorted_chunks = sort_array(
        collect_list(struct("position", "kind_path", "last_reward"))
    )
    return chunks.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("entries", "adjustments", "reversals")),
        array_join(sorted_chunks["kind_path"], ">").alias("kind_path"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("reversed_at").alias("reversed_at"),
        element_at(sorted_chunks, -1)["last_reward"].alias("last_reward"),
        element_at(sorted_chunks, 1)["position"].alias("position"),
    )
