"""KPIs per sales manager, and the city and manager reports built from them.

Managers are keyed by name, so accounts that share a name are one manager. This key has low
cardinality and many rows per value, so every distinct count is a multi-stage aggregation whose
first shuffle is also partitioned by referrer and invitee to avoid skew.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import Period, day_of, month_to_date, yesterday
from vouchbook.operators.grouping import aggregate_measures
from vouchbook.plans.ledger.entries import acquired_invitee, has_billing_type
from vouchbook.plans.ledger.reconciliation import build_scoped_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables

# In-scope detail columns required to compute the KPIs, in addition to ``copies``.
KPI_INPUT_COLUMNS = (
    "manager_name",
    "referrer_id",
    "referrer_city",
    "invitee_id",
    "ordered_at",
    "billing_type",
)
KPI_COLUMNS = (
    "yd_referrers",
    "mtd_referrers",
    "yd_active",
    "mtd_active",
    "net_active",
    "yd_acquired",
    "mtd_acquired",
)


def get_report_periods(as_of: date) -> dict[str, Period]:
    """Return the two daily reporting periods: yesterday and month to date."""
    return {"yd": yesterday(as_of), "mtd": month_to_date(as_of)}


def build_kpi_detail(
    tables: Tables, periods: Mapping[str, Period], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the in-scope detail, pre-aggregated to the grain needed for these periods' KPIs."""
    return build_scoped_detail(
        tables, KPI_INPUT_COLUMNS, rules, lambda df: condense(df, periods, rules)
    )


def condense(
    detail: DataFrame, periods: Mapping[str, Period], rules: Rules
) -> DataFrame:
    """Pre-aggregate the detail without changing the KPIs for the given periods.

    Rows outside the periods only affect the manager's city, so the remaining history is reduced
    to one row per referrer and manager.
    """
    in_any_period = _any_of(_build_period_conditions(periods).values())
    coarsened_columns = {
        "ordered_at": when(
            in_any_period, day_of(col("ordered_at")).cast("timestamp_ntz")
        ),
        "invitee_id": when(in_any_period, acquired_invitee(rules)),
        "billing_type": when(in_any_period, col("billing_type")),
    }
    return aggregate_measures(
        detail.withColumns(coarsened_columns), copies=F.sum("copies")
    )


def compute_daily_kpis(
    tables: Tables, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the detail from the source tables and run ``compute_manager_kpis`` on it."""
    return compute_manager_kpis(
        build_kpi_detail(tables, get_report_periods(as_of), rules), as_of, rules
    )


def compute_manager_kpis(
    detail: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each manager's city and seven daily KPIs, even if they have no recent activity."""
    metrics = aggregate_manager_metrics(
        detail, _build_period_conditions(get_report_periods(as_of)), rules
    )
    return add_net_active(metrics).select("city", "manager_name", *KPI_COLUMNS)


def city_summary(kpis: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum manager KPIs by city. A person under two managers is counted twice."""
    totals = [F.sum(name).alias(name) for name in KPI_COLUMNS]
    return (
        kpis.groupBy(*within, "city")
        .agg(count("*").alias("manager_count"), *totals)
        .orderBy(*within, desc("mtd_acquired"), "city")
    )


def manager_scorecard(kpis: DataFrame, roster: DataFrame) -> DataFrame:
    """Return KPIs for managers on the roster, sorted by city and descending ``mtd_acquired``."""
    return (
        kpis.join(roster, "manager_name", "left_semi")
        .select(*kpis.columns)
        .orderBy("city", desc("mtd_acquired"), "manager_name")
    )


def add_net_active(metrics: DataFrame) -> DataFrame:
    """Add ``net_active``: the month-to-date active referrer count minus yesterday's count."""
    return metrics.withColumn("net_active", col("mtd_active") - col("yd_active"))


def aggregate_manager_metrics(
    detail: DataFrame,
    periods: Mapping[str, Column],
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute each manager's city and metrics for several periods in one pass over the detail.

    ``periods`` maps a column prefix to the predicate for rows in that period. Per prefix:

    * ``_referrers``: distinct referrers, across all billing types.
    * ``_acquired``: distinct acquired invitees, with or without a referrer.
    * ``_active``: referrers with more acquired invitees than the threshold.
    * ``_seen``: whether the manager has any row in the period.

    ``city`` is the most frequent referrer city in the manager's rows, over all history.
    """
    keys = [*within, "manager_name"]
    in_any_period = _any_of(periods.values())
    flagged_rows = detail.where(all_not_null("manager_name")).select(
        *keys,
        "referrer_city",
        "copies",
        when(in_any_period, col("referrer_id")).alias("referrer"),
        when(in_any_period, acquired_invitee(rules)).alias("invitee"),
        *(condition.alias(f"{name}_seen") for name, condition in periods.items()),
    )
    seen_exprs = [bool_or(f"{name}_seen").alias(f"{name}_seen") for name in periods]

    city_keys = [*keys, "referrer_city"]
    referrer_invitee_keys = [*keys, "referrer", "invitee"]
    invitee_keys = [*keys, "invitee"]
    deduplicated = flagged_rows.groupingSets(
        [city_keys, referrer_invitee_keys, invitee_keys],
        *city_keys,
        "referrer",
        "invitee",
    ).agg(
        (grouping("referrer") == 1).alias("pooled"),
        F.sum("copies").alias("votes"),
        *seen_exprs,
    )

    partial_counts = deduplicated.groupBy(*city_keys, "referrer", "pooled").agg(
        F.sum("votes").alias("votes"),
        *seen_exprs,
        *(
            expr(f"count(if({name}_seen, invitee, NULL)) AS {name}_won")
            for name in periods
        ),
    )

    metric_exprs = []
    for name in periods:
        is_active = f"{name}_won > {rules.active_threshold}"
        metric_exprs += [
            expr(f"count(if({name}_seen, referrer, NULL)) AS {name}_referrers"),
            expr(f"count(if({is_active}, referrer, NULL)) AS {name}_active"),
            expr(f"sum(if(pooled, {name}_won, 0)) AS {name}_acquired"),
        ]
    return partial_counts.groupBy(*keys).agg(
        _most_frequent_city(rules).alias("city"), *seen_exprs, *metric_exprs
    )


def compute_period_kpis(
    detail: DataFrame, periods: Mapping[str, Period], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the three KPIs per period for each manager with rows in it. Periods may overlap."""
    prefixes = {name: f"period{index}" for index, name in enumerate(periods)}
    period_conditions = _build_period_conditions(
        {prefixes[name]: period for name, period in periods.items()}
    )
    metrics = aggregate_manager_metrics(
        detail.where(_any_of(period_conditions.values())), period_conditions, rules
    )
    measures = ("referrers", "acquired", "active")
    period_structs = [
        struct(
            lit(name).alias("period_name"),
            *(
                col(f"{prefix}_{measure}").alias(measure)
                for measure in (*measures, "seen")
            ),
        )
        for name, prefix in prefixes.items()
    ]
    return (
        metrics.select("manager_name", inline(array(*period_structs)))
        .where("seen")
        .select("period_name", "manager_name", *measures)
    )


def find_active_referrers(
    detail: DataFrame, periods: Mapping[str, Period], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each manager's active referrers and their new-customer counts per period."""
    period_conditions = _build_period_conditions(periods)
    period_names = array(
        *(when(condition, name) for name, condition in period_conditions.items())
    )
    return (
        detail.where(
            has_billing_type(rules, "COMMON") & _any_of(period_conditions.values())
        )
        .withColumn("period_name", explode(period_names))
        .where(all_not_null("period_name", "manager_name", "referrer_id"))
        .groupBy("period_name", "manager_name", "referrer_id")
        .agg(count_distinct("invitee_id").alias("acquired"))
        .where(col("acquired") > rules.active_threshold)
    )


def find_dominant_cities(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each manager's most frequent city, with counts that show how dominant it is."""
    row_weight = when(all_not_null("referrer_city"), col("copies")).otherwise(0)
    frequency = col("votes")
    return (
        detail.where(all_not_null("manager_name"))
        .groupBy("manager_name", "referrer_city")
        .agg(F.sum(row_weight).alias("votes"))
        .withColumn(
            "leads",
            frequency == F.max(frequency).over(Window.partitionBy("manager_name")),
        )
        .groupBy("manager_name")
        .agg(
            _most_frequent_city(rules).alias("city"),
            F.max(frequency).alias("city_votes"),
            F.sum(frequency).alias("all_votes"),
            count_if(col("leads") & (frequency > 0)).alias("leading_cities"),
        )
    )


def _most_frequent_city(rules: Rules) -> Column:
    """Aggregate to the most frequent city, or unknown if none. Break ties by ascending name."""
    sort_key = when(
        all_not_null("referrer_city"), struct(-col("votes"), "referrer_city")
    )
    return coalesce(F.min(sort_key)["referrer_city"], lit(rules.unknown))


def _build_period_conditions(periods: Mapping[str, Period]) -> dict[str, Column]:
    return {name: period.holds(col("ordered_at")) for name, period in periods.items()}


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
