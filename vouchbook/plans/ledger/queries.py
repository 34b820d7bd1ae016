"""Predefined ledger queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchbook.plans.ledger.entries import decode_entries
from vouchbook.plans.ledger.evidence import flag_abnormal_rows, rank_override_entries
from vouchbook.plans.ledger.lookups import ENRICHED_COLUMNS, enrich, expand_copies
from vouchbook.plans.ledger.orders import build_order_lifecycles
from vouchbook.plans.ledger.reconciliation import build_scoped_detail, build_wide_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables, read_table

_IN_SCOPE_COLUMNS = (
    "reward_id",
    "order_id",
    "referrer_id",
    "invitee_id",
    "referrer_name",
    "referrer_city",
    "referrer_created_at",
    "manager_name",
    "ordered_at",
    "billing_type",
)


def enriched_ledger(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return live entries with account details, cities, labels and amounts in major units."""
    tables = Tables.from_parquet(spark, source)
    return enrich(decode_entries(tables.rewards, rules), tables).select(
        *ENRICHED_COLUMNS
    )


def reconciled_detail(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile cancelled, adjusted and override orders and return the ledger sorted by time."""
    detail = build_wide_detail(Tables.from_parquet(spark, source), rules=rules)
    return expand_copies(detail, order_by="ordered_at")


def in_scope_detail(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reconciled rows used by reports, omitting referrers from excluded cities."""
    tables = Tables.from_parquet(spark, source)
    return expand_copies(build_scoped_detail(tables, _IN_SCOPE_COLUMNS, rules))


def abnormal_order_flags(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether reconciliation drops each row of a non-override order, and why."""
    return flag_abnormal_rows(Tables.from_parquet(spark, source), rules)


def override_order_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank each override order's entries, newest first, including orders with no entries."""
    tables = Tables.from_parquet(spark, source)
    return rank_override_entries(tables.rewards, tables.override_orders)


def order_lifecycle(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per order summarising its booking, adjustments and reversals."""
    return build_order_lifecycles(read_table(spark, source, "rewards"), rules)
