"""Predefined report queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions import periods
from vouchbook.functions.periods import DEFAULT_RUN_DATE
from vouchbook.operators.grouping import aggregate_measures
from vouchbook.plans.ledger.reconciliation import build_scoped_detail
from vouchbook.plans.reports import managers, referrers
from vouchbook.plans.reports.proposals import RuleProposal, compute_proposal_impact
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables

# Additional reversal keywords. In English: rent refunded, old client, not continued, returned,
# paid back, terminated, recovered.
_EXTRA_REVERSAL_KEYWORDS = (
    "租金已退",
    "老客户",
    "不再续用",
    "归还",
    "返还",
    "终止",
    "追回",
)


def manager_kpis(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count referrers, active referrers and new customers per manager for yesterday and MTD."""
    return managers.compute_daily_kpis(Tables.from_parquet(spark, source), as_of, rules)


def city_summary(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum manager KPIs by city, sorted by descending month-to-date acquisitions."""
    return managers.city_summary(manager_kpis(spark, source, as_of, rules))


def city_summary_month_start(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the city report as of the first of the run month, when month to date is empty."""
    return city_summary(spark, source, as_of.replace(day=1), rules)


def manager_scorecard(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the KPI scorecard for managers on the roster."""
    tables = Tables.from_parquet(spark, source)
    kpis = managers.compute_daily_kpis(tables, as_of, rules)
    return managers.manager_scorecard(kpis, tables.manager_roster)


def referrer_report(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count new customers for each referrer with at least one acquisition this month."""
    detail = build_scoped_detail(
        Tables.from_parquet(spark, source), referrers.REFERRER_INPUT_COLUMNS, rules
    )
    return referrers.referrer_report(detail, as_of, rules)


def period_kpis(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the three manager KPIs for five common periods, from yesterday to quarter to date."""
    report_periods = {
        "yesterday": periods.yesterday(as_of),
        "last_7_days": periods.trailing_days(as_of, 7),
        "month_to_date": periods.month_to_date(as_of),
        "quarter_to_date": periods.quarter_to_date(as_of),
        "previous_month": periods.previous_month(as_of),
    }
    detail = managers.build_kpi_detail(
        Tables.from_parquet(spark, source), report_periods, rules
    )
    return managers.compute_period_kpis(detail, report_periods, rules)


def active_referrers(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List each manager's active referrers for yesterday and month to date."""
    report_periods = managers.get_report_periods(as_of)
    detail = managers.build_kpi_detail(
        Tables.from_parquet(spark, source), report_periods, rules
    )
    return managers.find_active_referrers(detail, report_periods, rules)


def manager_dominant_city(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each manager's reporting city and the row counts used to select it."""
    detail = build_scoped_detail(
        Tables.from_parquet(spark, source),
        ["manager_name"],
        rules,
        shrink=lambda df: aggregate_measures(df, copies=F.sum("copies")),
    )
    return managers.find_dominant_cities(detail, rules)


def rule_change_impact(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the impact of each of four proposed rule changes on manager KPIs and cities."""
    tables = Tables.from_parquet(spark, source)
    proposals = {
        "more_keywords": RuleProposal(
            reversal_keywords=(*rules.reversal_keywords, *_EXTRA_REVERSAL_KEYWORDS)
        ),
        "no_overrides": RuleProposal(override_orders=tables.override_orders.limit(0)),
        "no_exclusions": RuleProposal(excluded_cities=()),
        "lower_threshold": RuleProposal(
            active_threshold=max(rules.active_threshold - 1, 0)
        ),
    }
    return compute_proposal_impact(tables, as_of, proposals, rules)
