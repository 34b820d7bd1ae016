"""Renewal cohort analysis of referred customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from vouchbook.functions.money import sum_money
from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import month_of, calendar_months_between
from vouchbook.operators.joins import lookup
from vouchbook.plans.ledger.entries import has_billing_type
from vouchbook.plans.ledger.reconciliation import build_counted_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint


def compute_renewal_cohorts(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate renewals by acquisition month and cohort age, with cumulative value per customer."""
    columns = ["invitee_id", "ordered_at", "order_amount"]
    orders = checkpoint(
        build_counted_detail(tables, [*columns, "billing_type"], rules)
        .where(
            has_billing_type(rules, "COMMON", "RENEWAL")
            & all_not_null("invitee_id", "ordered_at")
        )
        .select(*columns, has_billing_type(rules, "RENEWAL").alias("is_renewal"))
    )
    customers = (
        orders.where("NOT is_renewal")
        .groupBy("invitee_id")
        .agg(F.min("ordered_at").alias("won_at"))
        .withColumn("cohort_month", month_of(col("won_at")))
    )
    renewals = (
        lookup(orders.where("is_renewal"), customers, "invitee_id", "inner")
        .where("ordered_at >= won_at")
        .withColumn(
            "months_since", calendar_months_between(col("won_at"), col("ordered_at"))
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count_distinct("invitee_id").alias("renewing"),
            sum_money("order_amount").alias("renewal_total"),
        )
    )
    cohort_sizes = customers.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    running_total = F.sum("renewal_total").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return renewals.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "renewing",
        "renewal_total",
        (running_total.cast("double") / col("cohort_size")).alias("value_per_invitee"),
    )
