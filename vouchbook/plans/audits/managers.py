"""Audits for side effects of grouping managers by name and summing their metrics by city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from vouchbook.functions.periods import month_to_date
from vouchbook.functions.text import loose_form
from vouchbook.operators.grouping import aggregate_measures
from vouchbook.operators.joins import lookup
from vouchbook.plans.ledger.entries import acquired_invitee
from vouchbook.plans.ledger.reconciliation import build_counted_detail
from vouchbook.plans.reports.managers import find_dominant_cities, build_kpi_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint


def audit_roster(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return row and account counts for each manager name in the roster or the detail.

    Names missing from the roster also get a suggested match on the normalised name, if any.
    """
    detail = build_counted_detail(
        tables,
        ["manager_name", "manager_id", "ordered_at"],
        rules,
        lambda df: aggregate_measures(
            df, copies=F.sum("copies"), ordered_at=F.max("ordered_at")
        ),
    )
    manager_stats = (
        detail.where("manager_name IS NOT NULL")
        .groupBy("manager_name")
        .agg(
            F.sum("copies").alias("detail_rows"),
            count_distinct("manager_id").alias("accounts"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
    )
    normalised_name = loose_form(col("manager_name"))
    roster = tables.manager_roster.distinct().withColumn("listed", lit(True))
    match_candidates = roster.groupBy(normalised_name.alias("spelling")).agg(
        F.min("manager_name").alias("nearest")
    )
    return (
        manager_stats.join(roster, "manager_name", "full")
        .withColumn("spelling", normalised_name)
        .join(match_candidates, "spelling", "left")
        .selectExpr(
            "manager_name",
            "listed IS NOT NULL AS on_roster",
            "coalesce(detail_rows, 0) AS detail_rows",
            "coalesce(accounts, 0) AS accounts",
            "last_ordered_at",
            "if(listed, NULL, nearest) AS near_roster_name",
        )
    )


def audit_double_counting(
    tables: Tables, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the city report's summed month-to-date referrers and invitees with distinct counts."""
    month = month_to_date(as_of)
    detail = checkpoint(build_kpi_detail(tables, {"mtd": month}, rules))
    manager_cities = find_dominant_cities(detail, rules).select("manager_name", "city")
    in_month = month.holds(col("ordered_at"))
    role_columns = {
        "referrers": col("referrer_id"),
        "acquired": acquired_invitee(rules),
    }
    managers_per_person = (
        lookup(detail, manager_cities, "manager_name", "inner")
        .unpivot(
            ["city", "manager_name"],
            [
                when(in_month, person_id).alias(role)
                for role, person_id in role_columns.items()
            ],
            "role",
            "person",
        )
        .groupBy("city", "role", "person")
        .agg(count_distinct("manager_name").alias("managers"))
    )
    agg_exprs = []
    for role in role_columns:
        has_role = (col("role") == role) & col("person").isNotNull()
        agg_exprs += [
            F.sum(when(has_role, col("managers")).otherwise(0)).alias(f"summed_{role}"),
            count_if(has_role).alias(f"distinct_{role}"),
        ]
    return managers_per_person.groupBy("city").agg(*agg_exprs)
