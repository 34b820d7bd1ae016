"""Predefined cohort queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE
from vouchbook.plans.cohorts.invitees import compute_renewal_cohorts
from vouchbook.plans.cohorts.referrers import (
    compute_activation_funnel,
    build_assignment_history,
    find_lapsed_referrers,
    compute_cohort_retention,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables, read_table


def referrer_cohort_retention(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of each sign-up cohort that acquires customers in each month."""
    return compute_cohort_retention(Tables.from_parquet(spark, source), rules)


def referrer_activation_funnel(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sign-ups reaching each activation stage, with the median days to first acquisition."""
    return compute_activation_funnel(Tables.from_parquet(spark, source), rules)


def invitee_renewal_cohorts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute renewal metrics for each monthly cohort of referred customers."""
    return compute_renewal_cohorts(Tables.from_parquet(spark, source), rules)


def dormant_referrers(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a call list of previously active referrers with no acquisitions in the last 30 days."""
    return find_lapsed_referrers(Tables.from_parquet(spark, source), as_of, rules=rules)


def referrer_assignment_history(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the history of each referrer's manager and tier assignments."""
    return build_assignment_history(read_table(spark, source, "rewards"), rules)
