"""Manager KPIs for multiple run dates in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    explode,
    expr,
    last_day,
    lit,
    row_number,
)

from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import ONE_DAY, Period, month_of
from vouchbook.plans.ledger.entries import acquired_invitee
from vouchbook.plans.reports.managers import (
    KPI_COLUMNS,
    find_dominant_cities,
    build_kpi_detail,
    add_net_active,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint

_MANAGER_MONTH_KEYS = ["manager_name", "month"]
_METRICS = ("referrers", "active", "acquired")


def compute_kpi_history(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute KPIs for every run date on which a manager has rows for yesterday or month to date.

    A month-to-date distinct count is the cumulative sum of daily first occurrences, so the detail
    is read once and only each manager's daily totals are exploded to later run dates.
    """
    exploded_increments = (
        _compute_daily_increments(detail, rules)
        .withColumns(
            {"next_day": date_add("month", "day"), "month_end": last_day("month")}
        )
        .withColumn(
            "as_of", expr("explode(sequence(next_day, greatest(next_day, month_end)))")
        )
    )
    metrics = exploded_increments.groupBy("as_of", "manager_name").agg(
        *(
            expr(f"sum(if(as_of = next_day, {name}, 0)) AS yd_{name}")
            for name in _METRICS
        ),
        *(
            expr(f"sum(if(as_of <= month_end, new_{name}, 0)) AS mtd_{name}")
            for name in _METRICS
        ),
    )
    return add_net_active(metrics).select("as_of", "manager_name", *KPI_COLUMNS)


def compute_kpis_for_dates(
    tables: Tables, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``compute_manager_kpis`` results per run date (``as_of``) in one ledger pass."""
    covering_period = get_covering_period(run_dates)
    detail = checkpoint(build_kpi_detail(tables, {"span": covering_period}, rules))
    manager_dates = find_dominant_cities(detail, rules).select(
        explode(lit(list(run_dates))).alias("as_of"), "city", "manager_name"
    )
    return manager_dates.join(
        compute_kpi_history(detail, rules), ["as_of", "manager_name"], "left"
    ).fillna(0)


def get_covering_period(run_dates: Sequence[date]) -> Period:
    """Return the period that covers yesterday and month to date for every run date."""
    earliest_date = min(run_dates)
    return Period(
        min(earliest_date - ONE_DAY, earliest_date.replace(day=1)), max(run_dates)
    )


def _compute_daily_increments(detail: DataFrame, rules: Rules) -> DataFrame:
    """Compute daily metrics and month-to-date increments per manager and day."""
    dated_rows = detail.where(all_not_null("manager_name", "ordered_at")).select(
        "manager_name",
        month_of(col("ordered_at")).alias("month"),
        dayofmonth("ordered_at").alias("day"),
        "referrer_id",
        acquired_invitee(rules).alias("invitee"),
    )
    # Deduplicate invitees at two grains: per referrer, and across all of a manager's referrers.
    referrer_invitee_keys = [*_MANAGER_MONTH_KEYS, "referrer_id", "invitee"]
    invitee_keys = [*_MANAGER_MONTH_KEYS, "invitee"]
    invitees = dated_rows.groupingSets(
        [referrer_invitee_keys, invitee_keys], *referrer_invitee_keys
    ).agg(
        expr("grouping(referrer_id) = 1 AS pooled"),
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
        expr("bit_or(shiftleft(1L, day)) AS days_seen"),
    )
    partition_keys = [*_MANAGER_MONTH_KEYS, "pooled", "referrer_id"]
    mtd_window = Window.partitionBy(*partition_keys).orderBy("day")
    daily_counts = (
        invitees.withColumn("day", expr("explode(sequence(first_day, last_day))"))
        .where("bit_get(days_seen, day) = 1")
        .groupBy(*partition_keys, "day")
        .agg(
            expr("count(invitee) AS won"),
            expr("count(if(day = first_day, invitee, NULL)) AS newly_won"),
        )
        .withColumns(
            {
                "won_so_far": F.sum("newly_won").over(mtd_window),
                "nth_day": row_number().over(mtd_window),
            }
        )
    )
    threshold = rules.active_threshold
    crosses_threshold = (
        f"won_so_far > {threshold} AND won_so_far - newly_won <= {threshold}"
    )
    return daily_counts.groupBy(*_MANAGER_MONTH_KEYS, "day").agg(
        expr("count(referrer_id) AS referrers"),
        expr("count(if(nth_day = 1, referrer_id, NULL)) AS new_referrers"),
        expr(f"count(if(won > {threshold}, referrer_id, NULL)) AS active"),
        expr(f"count(if({crosses_threshold}, referrer_id, NULL)) AS new_active"),
        expr("sum(if(pooled, won, 0)) AS acquired"),
        expr("sum(if(pooled, newly_won, 0)) AS new_acquired"),
    )
