"""Reconciliation audits: exclusion reasons, restatements and the effect of case sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import day_of
from vouchbook.functions.text import ascii_lower
from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.plans.ledger.entries import has_billing_type, decode_entries, is_live
from vouchbook.plans.ledger.lookups import (
    LOOKUP_KEYS,
    build_counted_lookups,
    expand_copies,
    add_copy_counts,
)
from vouchbook.plans.ledger.reconciliation import (
    apply_lookups,
    build_counted_detail,
    excluded_cities,
    filter_in_scope,
    get_override_orders,
    reconcile,
    select_retained_adjustments,
    summarise_orders,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables


def get_exclusion_reasons(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the first rule, if any, that excludes each ledger entry from the reports."""
    detail = build_counted_detail(
        tables, ["reward_id", "referrer_city", "manager_name"], rules
    )
    city_exclusions = excluded_cities(tables.city_rules).withColumn(
        "excluded", lit(True)
    )
    outcomes = (
        lookup(detail, city_exclusions, "referrer_city")
        .groupBy("reward_id")
        .agg(
            expr("sum(copies) AS detail_rows"),
            expr("bool_or(excluded IS NULL) AS in_scope"),
            expr(
                "bool_or(excluded IS NULL AND manager_name IS NOT NULL) AS has_manager"
            ),
        )
    )
    entries = add_copy_counts(decode_entries(tables.rewards, rules), tables)
    live_entries = (
        lookup(entries, get_override_orders(tables), "order_id")
        .join(outcomes, "reward_id", "left")
        .selectExpr(
            "reward_id",
            """CASE
                WHEN order_id IS NULL THEN 'no_order'
                WHEN detail_rows IS NULL AND is_override THEN 'superseded'
                WHEN detail_rows IS NULL THEN 'abnormal'
                WHEN NOT in_scope THEN 'excluded_city'
                WHEN NOT has_manager THEN 'no_manager'
                ELSE 'reported'
            END AS disposition""",
            "copies AS enriched_rows",
            "detail_rows",
        )
    )
    deleted_entries = tables.rewards.where(~is_live()).selectExpr(
        "reward_id",
        "if(is_deleted <=> 0, 'deleted_status', 'deleted_flag') AS disposition",
    )
    return union_by_name(live_entries, deleted_entries).fillna(
        0, ["enriched_rows", "detail_rows"]
    )


def build_case_insensitive_detail(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the detail with ASCII case-insensitive matching of order IDs, codes and statuses.

    ``kept_when_exact`` is false for rows that only a case-insensitive database would report.
    """
    entries = decode_entries(tables.rewards, rules, ignore_case=True).withColumns(
        {"spelling": col("order_id"), "order_id": ascii_lower(col("order_id"))}
    )
    overrides = tables.override_orders.withColumn(
        "order_num", ascii_lower(col("order_num"))
    )
    columns = ["reward_id", "spelling", "billing_type", "channel_tier", "record_kind"]
    case_insensitive_detail = reconcile(
        entries, tables.replacing(override_orders=overrides), columns, rules
    )
    case_sensitive_detail = build_counted_detail(
        tables, ["reward_id"], rules
    ).selectExpr("reward_id", "true AS kept_when_exact")
    comparison = case_insensitive_detail.join(
        case_sensitive_detail, "reward_id", "left"
    ).fillna({"kept_when_exact": False})
    return expand_copies(comparison).withColumnRenamed("spelling", "order_id")


def compute_restatements(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare new customer counts as of end of day with current counts, per day and manager."""
    columns = [
        "order_date",
        "manager_name",
        "invitee_id",
        "billing_type",
        "referrer_city",
        "still_kept",
    ]
    entries = decode_entries(tables.rewards, rules).where("order_id IS NOT NULL")
    candidates = _get_end_of_day_candidates(entries, tables, rules)
    detail = apply_lookups(candidates, build_counted_lookups(tables, columns), columns)
    return (
        filter_in_scope(detail, tables.city_rules)
        .where(
            has_billing_type(rules, "COMMON")
            & all_not_null("order_date", "manager_name", "invitee_id")
        )
        .groupBy("order_date", "manager_name", "invitee_id")
        .agg(bool_or("still_kept").alias("still_kept"))
        .groupBy("order_date", "manager_name")
        .agg(
            count("*").alias("first_reported"),
            count_if("still_kept").alias("still_counted"),
        )
        .withColumn("withdrawn", col("first_reported") - col("still_counted"))
    )


def _get_end_of_day_candidates(
    entries: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    """Return each day's end-of-day candidates, with ``still_kept`` marking those retained now.

    Aggregating by order and day covers all days at once and avoids reconciling each separately.
    """
    entries = entries.withColumn("order_date", day_of(col("ordered_at")))
    passthrough_columns = ["order_date", "billing_type", *LOOKUP_KEYS]
    order_window = Window.partitionBy("order_id")
    summaries = summarise_orders(
        entries, tables, ["order_id", "order_date"], passthrough_columns, rules
    )
    flagged_summaries = summaries.withColumns(
        {
            "is_first_day": col("order_date") == F.min("order_date").over(order_window),
            "is_last_day": col("order_date") == F.max("order_date").over(order_window),
            "stays_alone": F.sum("order_entries").over(order_window) == 1,
        }
    )
    latest_entries = flagged_summaries.where(
        "is_override OR (is_first_day AND order_entries = 1 AND NOT is_plain_adjustment)"
    ).selectExpr(
        *passthrough_columns,
        "if(is_override, 'settled', 'lone') AS ground",
        "if(is_override, is_last_day, stays_alone) AS still_kept",
    )
    adjustments = select_retained_adjustments(
        entries, tables, passthrough_columns, rules
    )
    return latest_entries.unionByName(adjustments.withColumn("still_kept", lit(True)))
