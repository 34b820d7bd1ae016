"""SCD Type 2 history of ledger entries, for point-in-time reconstruction of past inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from vouchbook.functions.periods import midnight
from vouchbook.operators.grouping import get_latest_per_key
from vouchbook.operators.joins import union_by_name
from vouchbook.operators.ordered import OrderedGroups, lead_value, running_sum
from vouchbook.plans.ledger.changes import LEDGER_COLUMNS, as_changes, without_deletions
from vouchbook.sources.schemas import ENTRY_FIELDS


def build_version_history(rewards_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return one row per entry version, with all ledger columns and its validity interval.

    No-op changes do not create a version, and a delete only closes the previous version.
    """
    changed_ids_df = changes_df.select("reward_id").distinct()
    initial_df = as_changes(rewards_df)
    states_df = union_by_name(
        initial_df.join(changed_ids_df, "reward_id", "left_semi"), changes_df.distinct()
    )
    is_upsert = col("change_type") != "delete"
    versions = (
        OrderedGroups.of(states_df, ["reward_id"], ["change_id"])
        .run_starts(when(is_upsert, struct(*ENTRY_FIELDS)))
        .with_values(
            version_no=running_sum(is_upsert.cast("long")),
            next=lead_value(struct("changed_at")),
        )
    )
    unchanged_df = initial_df.join(changed_ids_df, "reward_id", "left_anti")
    return union_by_name(without_deletions(versions.rows()), unchanged_df).selectExpr(
        "reward_id",
        "coalesce(version_no, 1) AS version_no",
        "change_id",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
        "next IS NULL AS is_current",
        *ENTRY_FIELDS,
    )


def get_ledger_as_of(history_df: DataFrame, as_of: date) -> DataFrame:
    """Reconstruct the ledger at the start of ``as_of`` from ``build_version_history`` output."""
    cutoff = midnight(as_of)
    starts_before_cutoff = col("valid_from").isNull() | (col("valid_from") < cutoff)
    latest_df = get_latest_per_key(
        history_df.where(starts_before_cutoff), ["reward_id"], ["version_no"]
    )
    return latest_df.where(col("is_current") | (col("valid_to") >= cutoff)).select(
        *LEDGER_COLUMNS
    )
