"""Predefined trend queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE, date_range_inclusive
from vouchbook.plans.ledger.reconciliation import build_scoped_detail
from vouchbook.plans.reports.managers import KPI_INPUT_COLUMNS
from vouchbook.plans.trends.acquisitions import (
    compute_active_referrer_churn,
    build_leaderboards,
    compute_rolling_acquisitions,
)
from vouchbook.plans.trends.kpi_history import compute_kpi_history
from vouchbook.plans.trends.point_in_time import build_point_in_time_scorecards
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables


def daily_kpi_history(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each manager's daily and month-to-date KPIs for every run date."""
    return compute_kpi_history(
        build_scoped_detail(
            Tables.from_parquet(spark, source), KPI_INPUT_COLUMNS, rules
        ),
        rules,
    )


def point_in_time_scorecard(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE + timedelta(days=7),
    days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build scorecards for recent run dates from the ledger state at the start of each date."""
    run_dates = date_range_inclusive(as_of - timedelta(days=days - 1), as_of)
    return build_point_in_time_scorecards(
        Tables.from_parquet(spark, source), run_dates, rules
    )


def monthly_active_movement(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the month-on-month change in each manager's active referrers."""
    return compute_active_referrer_churn(
        Tables.from_parquet(spark, source), as_of, rules
    )


def rolling_city_acquisitions(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct new customers per home city over rolling 1-, 7- and 30-day windows."""
    return compute_rolling_acquisitions(Tables.from_parquet(spark, source), rules=rules)


def top_referrers_per_city(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten referrers by new customers for each city and month."""
    return build_leaderboards(Tables.from_parquet(spark, source), rules=rules)
