"""Point-in-time scorecards, built from the ledger state as of each run date.

Setting a run date only shifts the reporting periods; reconciliation still includes later entries.
To reproduce a past report exactly, the ledger is reconstructed from its snapshot and change feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    date_sub,
    desc,
    explode,
    lit,
    trunc,
    when,
)

from vouchbook.functions.periods import day_of, midnight
from vouchbook.operators.joins import among, lookup, union_by_name
from vouchbook.plans.ledger.changes import (
    as_changes,
    deciding_changes,
    without_deletions,
)
from vouchbook.plans.ledger.entries import decode_entries
from vouchbook.plans.ledger.lookups import build_pruned_lookups
from vouchbook.plans.ledger.reconciliation import (
    apply_lookups,
    filter_in_scope,
    select_candidates,
)
from vouchbook.plans.reports.managers import (
    KPI_COLUMNS,
    KPI_INPUT_COLUMNS,
    condense,
    aggregate_manager_metrics,
    add_net_active,
)
from vouchbook.plans.trends.kpi_history import get_covering_period
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint


def build_point_in_time_scorecards(
    tables: Tables, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the manager scorecard for each run date, using only changes made before that date."""
    order_date = day_of(col("ordered_at"))
    as_of = col("as_of")
    period_conditions = {
        "yd": order_date == date_sub(as_of, 1),
        "mtd": (order_date >= trunc(as_of, "month")) & (order_date < as_of),
    }
    detail = _build_point_in_time_detail(tables, sorted(set(run_dates)), rules)
    roster_detail = lookup(detail, tables.manager_roster, "manager_name", "left_semi")
    metrics = aggregate_manager_metrics(
        roster_detail, period_conditions, rules, within=["as_of"]
    )
    return add_net_active(metrics).select("as_of", "city", "manager_name", *KPI_COLUMNS)


def _build_point_in_time_detail(
    tables: Tables, run_dates: list[date], rules: Rules
) -> DataFrame:
    """Build the pre-aggregated in-scope detail for each run date.

    Only orders affected by the change feed are reconciled once per date. All others are reconciled
    and pre-aggregated once, with a null ``as_of``, and then exploded to every date.
    """
    changes = tables.reward_changes.where(col("changed_at") < midnight(run_dates[-1]))
    changed_rewards = among(tables.rewards, changes.select("reward_id").distinct())
    affected_orders = checkpoint(
        union_by_name(changed_rewards, changes).select("order_num").distinct()
    )

    change_log = union_by_name(
        as_changes(among(tables.rewards, affected_orders)), changes
    )
    versions = decode_entries(
        without_deletions(_get_effective_changes(change_log, run_dates)), rules
    )
    changed_candidates = select_candidates(
        versions, tables, ["as_of", *KPI_INPUT_COLUMNS], rules, within=["as_of"]
    )

    entries = decode_entries(tables.rewards, rules)
    unchanged_candidates = select_candidates(
        entries, tables, ["order_id", *KPI_INPUT_COLUMNS], rules
    ).join(affected_orders.toDF("order_id"), "order_id", "left_anti")

    lookups = build_pruned_lookups(
        union_by_name(entries, decode_entries(changes, rules)),
        tables,
        KPI_INPUT_COLUMNS,
    )
    pre_aggregate = partial(
        condense, periods={"span": get_covering_period(run_dates)}, rules=rules
    )
    detail = apply_lookups(
        union_by_name(changed_candidates, unchanged_candidates),
        lookups,
        ["as_of", *KPI_INPUT_COLUMNS],
        pre_aggregate,
    )
    as_of_dates = when(col("as_of").isNull(), lit(run_dates)).otherwise(array("as_of"))
    return filter_in_scope(detail, tables.city_rules).withColumn(
        "as_of", explode(as_of_dates)
    )


def _get_effective_changes(change_log: DataFrame, run_dates: list[date]) -> DataFrame:
    """Return the change in effect for each entry on each run date (``as_of``).

    A change is effective from the first run date on which it is visible until a higher-ranked
    change supersedes it. Rows are exploded to their dates only after the shuffles, and each window
    partition holds at most one row per date.
    """
    as_of_dates = lit(run_dates)
    changed_at = col("changed_at")
    first_visible_date = array_min(
        F.filter(
            as_of_dates,
            lambda as_of: changed_at.isNull() | (day_of(changed_at) < as_of),
        )
    )
    precedence_window = Window.partitionBy("reward_id").orderBy(
        *map(desc, ("change_id", "change_type", "changed_at"))
    )
    higher_ranked_window = precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        deciding_changes(
            change_log.withColumn("known_on", first_visible_date), ["known_on"]
        )
        .withColumn("outdated_on", F.min("known_on").over(higher_ranked_window))
        .withColumn("as_of", explode(as_of_dates))
        .where("as_of >= known_on AND (outdated_on IS NULL OR as_of < outdated_on)")
        .drop("known_on", "outdated_on")
    )
