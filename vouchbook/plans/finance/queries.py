"""Predefined finance queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE
from vouchbook.plans.finance.claims import (
    find_contested_claims,
    attribute_renewals,
    find_self_referrals,
)
from vouchbook.plans.finance.payouts import (
    compute_reward_concentration,
    find_reward_outliers,
    publish_statements,
    compute_unpaid_ageing,
)
from vouchbook.plans.finance.reversals import (
    find_clawbacks,
    compute_manager_reversal_rates,
)
from vouchbook.plans.finance.spend import (
    compute_cost_flows,
    roll_up_spend_by_cost_city,
    compute_tier_economics,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables, read_table
from vouchbook.storage.scratch import new_temp_path
from vouchbook.storage.versions import read_published


def cost_city_spend(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up order value and reward cost by paying city, month and billing type, with subtotals."""
    return roll_up_spend_by_cost_city(Tables.from_parquet(spark, source), rules)


def cross_city_costs(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the reward costs each city pays for referrers from other cities."""
    return compute_cost_flows(Tables.from_parquet(spark, source), rules)


def channel_tier_economics(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly acquisitions, cost per customer and typical order value per referrer tier."""
    return compute_tier_economics(Tables.from_parquet(spark, source), rules)


def referrer_payout_statement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each referrer's monthly reward statement and return the published data."""
    output = output or new_temp_path(spark, "statements")
    publish_statements(Tables.from_parquet(spark, source), output, rules)
    return read_published(spark, output)


def unpaid_reward_aging(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate unpaid referrer rewards by status and age bucket."""
    return compute_unpaid_ageing(Tables.from_parquet(spark, source), as_of, rules)


def reward_concentration(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how concentrated each city's rewards are among its top referrers."""
    return compute_reward_concentration(Tables.from_parquet(spark, source), rules)


def reward_outliers(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find rewards that exceed five times the median for their order type and tier."""
    return find_reward_outliers(read_table(spark, source, "rewards"), rules)


def reversal_rates(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each manager's order reversal rate and median time to reversal."""
    return compute_manager_reversal_rates(read_table(spark, source, "rewards"), rules)


def reward_clawbacks(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find paid rewards on reversed orders that have not been fully clawed back."""
    return find_clawbacks(read_table(spark, source, "rewards"), rules)


def renewal_credit_check(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether each renewal is credited to the referrer who last acquired the customer."""
    return attribute_renewals(Tables.from_parquet(spark, source), rules)


def contested_invitees(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find customers claimed as new by multiple referrers, with the contested reward amounts."""
    return find_contested_claims(Tables.from_parquet(spark, source), rules)


def self_referral_suspects(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find acquisition rewards that are suspected self-referrals."""
    tables = Tables.from_parquet(spark, source)
    return find_self_referrals(tables.rewards, tables.users, rules)
