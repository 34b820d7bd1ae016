"""Impact analysis of proposed business rule changes on manager KPIs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from vouchbook.operators.grouping import aggregate_measures
from vouchbook.operators.joins import among, union_by_name
from vouchbook.plans.ledger.entries import decode_entries
from vouchbook.plans.ledger.lookups import build_pruned_lookups
from vouchbook.plans.ledger.reconciliation import (
    apply_lookups,
    filter_in_scope,
    is_non_reversal_adjustment,
    select_candidates,
)
from vouchbook.plans.reports.managers import (
    KPI_COLUMNS,
    KPI_INPUT_COLUMNS,
    condense,
    compute_manager_kpis,
    get_report_periods,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.lists import tables_from_lists
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import ScratchFolder, checkpoint


@dataclass(frozen=True)
class RuleProposal:
    """Proposed values for up to four rules. Fields left as ``None`` keep the current value."""

    reversal_keywords: tuple[str, ...] | None = None
    override_orders: DataFrame | None = None
    excluded_cities: Collection[str] | None = None
    active_threshold: int | None = None

    @property
    def changes_detail(self) -> bool:
        """Whether orders have to be reconciled again."""
        return self.reversal_keywords is not None or self.override_orders is not None

    def applied_to(self, tables: Tables, rules: Rules) -> tuple[Tables, Rules]:
        """Return the tables and rules with this proposal applied."""
        table_overrides = tables_from_lists(
            tables.spark, excluded_cities=self.excluded_cities
        )
        if self.override_orders is not None:
            table_overrides["override_orders"] = self.override_orders
        settings = {
            name: getattr(self, name)
            for name in ("reversal_keywords", "active_threshold")
        }
        rule_overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        return tables.replacing(**table_overrides), replace(rules, **rule_overrides)


def compute_proposal_impact(
    tables: Tables,
    as_of: date,
    proposals: Mapping[str, RuleProposal],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the managers whose city or KPIs change under each proposal, with the KPI deltas.

    A manager missing from one side of the comparison has a null city and zero KPIs on that side.
    The full ledger is reconciled once; each proposal reprocesses only the orders it could affect.
    """
    entries = decode_entries(tables.rewards, rules)
    with ScratchFolder(tables.spark, "proposals") as scratch:
        lookups = build_pruned_lookups(entries, tables, KPI_INPUT_COLUMNS)
        lookups = {key: scratch.stage(table).rows for key, table in lookups.items()}
        build_detail = partial(_build_aggregated_detail, lookups, as_of)
        baseline_detail = scratch.stage(build_detail(entries, tables, rules)).rows
        baseline_kpis = compute_manager_kpis(
            filter_in_scope(baseline_detail, tables.city_rules), as_of, rules
        )
        proposal_col = explode(lit(list(proposals)).cast("array<string>")).alias(
            "proposal"
        )
        signed_kpis = [baseline_kpis.select("*", proposal_col, lit(-1).alias("sign"))]
        for name, proposal in proposals.items():
            new_tables, new_rules = proposal.applied_to(tables, rules)
            detail = baseline_detail
            if proposal.changes_detail:
                affected_orders = scratch.stage(
                    _find_affected_orders(entries, tables, rules, proposal)
                ).rows
                affected_entries = scratch.stage(among(entries, affected_orders)).rows
                retractions = build_detail(affected_entries, tables, rules).withColumn(
                    "copies", -col("copies")
                )
                signed_detail = union_by_name(
                    baseline_detail,
                    retractions,
                    build_detail(affected_entries, new_tables, new_rules),
                )
                merged = aggregate_measures(signed_detail, copies=F.sum("copies"))
                detail = scratch.stage(merged.where("copies > 0")).rows
            proposed_kpis = compute_manager_kpis(
                filter_in_scope(detail, new_tables.city_rules), as_of, new_rules
            )
            signed_kpis.append(
                proposed_kpis.withColumns({"proposal": lit(name), "sign": lit(1)})
            )

        any_kpi_changed = " OR ".join(f"{name}_change != 0" for name in KPI_COLUMNS)
        return checkpoint(
            union_by_name(*signed_kpis)
            .groupBy("proposal", "manager_name")
            .agg(
                expr("max(city) FILTER (WHERE sign < 0) AS city_before"),
                expr("max(city) FILTER (WHERE sign > 0) AS city_after"),
                *(expr(f"sum(sign * {name}) AS {name}_change") for name in KPI_COLUMNS),
            )
            .where(f"NOT city_before <=> city_after OR {any_kpi_changed}")
        )


def _find_affected_orders(
    entries: DataFrame, tables: Tables, rules: Rules, proposal: RuleProposal
) -> DataFrame:
    """Return orders added to or removed from the overrides, or with a reclassified adjustment."""
    new_tables, new_rules = proposal.applied_to(tables, rules)
    old_ids, new_ids = (
        table_set.override_orders.toDF("order_id") for table_set in (tables, new_tables)
    )
    reclassified = entries.where(
        is_non_reversal_adjustment(rules) != is_non_reversal_adjustment(new_rules)
    )
    return union_by_name(
        reclassified.select("order_id"),
        old_ids.subtract(new_ids),
        new_ids.subtract(old_ids),
    ).distinct()


def _build_aggregated_detail(
    lookups: Mapping[str, DataFrame],
    as_of: date,
    entries: DataFrame,
    tables: Tables,
    rules: Rules,
) -> DataFrame:
    pre_aggregate = partial(condense, periods=get_report_periods(as_of), rules=rules)
    candidates = select_candidates(entries, tables, KPI_INPUT_COLUMNS, rules)
    return apply_lookups(candidates, lookups, KPI_INPUT_COLUMNS, pre_aggregate)
