"""Streaming jobs for ledger enrichment and order reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vouchbook.functions.money import TOTAL_TYPE
from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.plans.ledger.entries import decode_entries
from vouchbook.plans.ledger.lookups import (
    ENRICHED_COLUMNS,
    LOOKUP_KEYS,
    build_counted_lookups,
    enrich,
    join_lookups,
    prune_lookups_for_batch,
)
from vouchbook.plans.ledger.reconciliation import (
    is_non_reversal_adjustment,
    get_override_orders,
)
from vouchbook.storage.scratch import ScratchFolder
from vouchbook.storage.versions import publish, read_published
from vouchbook.streaming.job import StreamJob, deduplicate_changes


class EnrichedLedgerStream(StreamJob):
    """Enriches and appends each inserted entry exactly once, deduplicating redelivered changes."""

    reads = "reward_changes"
    layout = "change_id"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_entries(stream_df.where("change_type = 'insert'"), self.rules)

    def store(self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        entries = scratch.stage(deduplicate_changes(batch_df, self.table)).rows
        enriched = enrich(
            entries, prune_lookups_for_batch(entries, self.tables, scratch)
        )
        self.table.update(
            enriched.select("change_id", *ENRICHED_COLUMNS), batch_id=batch_id
        )


class OrderReconciliationStream(StreamJob):
    """Maintains each order's reconciliation state: total rows, retained rows and retained reward.

    State size per order is constant: a few running totals and the latest entry.
    """

    keys = ("order_id",)
    layout = "xxhash64(order_id)"

    def prepare(self) -> None:
        # Precompute at startup so that micro-batches don't scan the source lookup tables. Write
        # each lookup separately so that Spark has accurate size statistics for it.
        for key, counted_lookup in build_counted_lookups(self.tables).items():
            publish(counted_lookup, f"{self.output}/repeated/{key}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_entries(stream_df, self.rules).where("order_id IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        self.table.update(self.updated_orders(batch_df), batch_id=batch_id)

    def updated_orders(self, batch_df: DataFrame) -> DataFrame:
        """Return the updated state of each order in a micro-batch of decoded entries."""
        counted_lookups = {
            key: read_published(self.spark, f"{self.output}/repeated/{key}")
            for key in LOOKUP_KEYS
        }
        partial_states = (
            join_lookups(batch_df, counted_lookups)
            .withColumn("stands", is_non_reversal_adjustment(self.rules))
            .selectExpr(
                "order_id",
                "copies AS order_rows",
                "struct(ordered_at, reward_id, reward_amount) AS latest",
                "if(stands, copies, 0) AS standing_rows",
                f"CAST(if(stands, copies * reward_amount, 0) AS {TOTAL_TYPE}) AS standing_reward",
                "if(stands, reward_id, NULL) AS standing_id",
            )
        )
        if self.table.version():
            partial_states = union_by_name(
                partial_states, self.table.find(batch_df.select("order_id").distinct())
            )
        orders = partial_states.groupBy("order_id").agg(
            expr("sum(order_rows) AS order_rows"),
            expr("max(latest) AS latest"),
            expr("sum(standing_rows) AS standing_rows"),
            expr(f"CAST(sum(standing_reward) AS {TOTAL_TYPE}) AS standing_reward"),
            expr("max(standing_id) AS standing_id"),
        )
        flagged_orders = lookup(orders, get_override_orders(self.tables), "order_id")
        return flagged_orders.fillna({"is_override": False})

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("keeps_latest", expr("is_override OR order_rows = 1"))
            .withColumn(
                "kept", expr("if(keeps_latest, latest.reward_amount, standing_reward)")
            )
            .selectExpr(
                "order_id",
                "order_rows",
                "is_override",
                "if(keeps_latest, 1, standing_rows) AS kept_rows",
                f"CAST(coalesce(kept, 0) AS {TOTAL_TYPE}) AS kept_reward",
                "if(keeps_latest, latest.reward_id, standing_id) AS last_kept_id",
            )
        )
