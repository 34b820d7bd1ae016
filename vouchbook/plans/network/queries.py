"""Predefined referral graph queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchbook.plans.network.referrals import (
    compute_downlines,
    compute_generations,
    find_linked_groups,
    find_referral_rings,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables, read_table


def referral_generations(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Trace each customer to the root referrer of its referral chain."""
    return compute_generations(read_table(spark, source, "rewards"), rules)


def referrer_downline(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the customers each referrer acquired, directly or indirectly."""
    return compute_downlines(read_table(spark, source, "rewards"), rules)


def referral_rings(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find groups of accounts that earn rewards through circular referrals."""
    return find_referral_rings(read_table(spark, source, "rewards"), rules)


def linked_referrer_groups(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group referrers that are connected by shared customers or customer phone numbers."""
    tables = Tables.from_parquet(spark, source)
    return find_linked_groups(tables.rewards, tables.users, rules)
