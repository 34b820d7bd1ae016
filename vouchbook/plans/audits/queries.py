"""Predefined audit queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE
from vouchbook.plans.audits.entries import (
    find_duplicate_entries,
    find_dropped_unreversed_orders,
    find_unknown_codes,
)
from vouchbook.plans.audits.keys import count_orphan_keys, find_duplicate_keys
from vouchbook.plans.audits.managers import audit_double_counting, audit_roster
from vouchbook.plans.audits.reconciliation import (
    build_case_insensitive_detail,
    get_exclusion_reasons,
    compute_restatements,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables, read_table


def ledger_row_disposition(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each ledger entry as reported or with the rule that excluded it."""
    return get_exclusion_reasons(Tables.from_parquet(spark, source), rules)


def repeated_lookup_keys(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate user, referrer and city keys and count the orders dropped as a result."""
    return find_duplicate_keys(Tables.from_parquet(spark, source), rules)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphan foreign keys for each of the six lookups."""
    return count_orphan_keys(Tables.from_parquet(spark, source))


def double_submitted_entries(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate entries, which cause double payouts and make normal orders look abnormal."""
    return find_duplicate_entries(read_table(spark, source, "rewards"))


def override_candidates(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find unreversed orders dropped from the reports, as candidates for a manual override."""
    return find_dropped_unreversed_orders(Tables.from_parquet(spark, source), rules)


def unmapped_codes(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find unmapped order types, tiers and record types and suggest the likely intended code."""
    return find_unknown_codes(read_table(spark, source, "rewards"), rules)


def manager_name_audit(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check the roster against the ledger for unused, unlisted, near-matching and shared names."""
    return audit_roster(Tables.from_parquet(spark, source), rules)


def city_double_counting(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the city report's summed referrer and invitee counts with the distinct counts."""
    return audit_double_counting(Tables.from_parquet(spark, source), as_of, rules)


def case_blind_reconciliation(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the detail as a case-insensitive database would, to explain migration differences."""
    return build_case_insensitive_detail(Tables.from_parquet(spark, source), rules)


def report_restatement(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily new customer counts as first reported and after later cancellations."""
    return compute_restatements(Tables.from_parquet(spark, source), rules)
