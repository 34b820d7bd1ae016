"""Order value and reward spend by city and tier, including referrers from excluded home cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    when,
)

from vouchbook.functions.money import sum_money
from vouchbook.functions.periods import month_of
from vouchbook.operators.grouping import aggregate_measures
from vouchbook.operators.medians import median_by_group
from vouchbook.plans.ledger.entries import acquired_invitee, decode_entries
from vouchbook.plans.ledger.lookups import map_to_cost_city
from vouchbook.plans.ledger.reconciliation import build_counted_detail, reconcile
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables

_AMOUNT_COLUMNS = ("order_amount", "reward_amount")


def roll_up_spend_by_cost_city(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up spend from cost city, month and billing type (``level`` 3) to the grand total (0)."""
    columns = [
        "cost_city",
        "ordered_at",
        "billing_type",
        "order_id",
        "record_kind",
        *_AMOUNT_COLUMNS,
    ]
    dimensions = ["cost_city", "order_month", "billing_type"]
    # Only adjustments can share an order ID with another detail row. Every other row is a unique
    # order, so it needs no distinct count and can be aggregated before the shuffle.
    may_share_order = col("record_kind") == rules.record_labels["adjustment"]
    partial_totals = (
        build_counted_detail(tables, columns, rules)
        .withColumn("order_month", month_of(col("ordered_at")))
        .groupBy(
            *dimensions, when(may_share_order, col("order_id")).alias("shared_order")
        )
        .agg(
            expr("sum(copies) AS entries"),
            expr("sum(order_amount * copies) AS order_total"),
            expr("sum(reward_amount * copies) AS reward_total"),
        )
    )
    single_row_order_count = F.sum(
        when(col("shared_order").isNull(), col("entries")).otherwise(0)
    )
    metrics = {
        "entries": F.sum("entries"),
        "order_count": single_row_order_count + count_distinct("shared_order"),
        "order_total": sum_money("order_total"),
        "reward_total": sum_money("reward_total"),
    }
    return (
        partial_totals.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", *dimensions, *metrics)
    )


def compute_cost_flows(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate entries and rewards by referrer home city and cost city."""
    earnings = aggregate_referrer_earnings(tables, rules, "referrer_city", "cost_city")
    return (
        map_to_cost_city(earnings, tables.city_rules, "referrer_city")
        .groupBy(col("referrer_city").alias("home_city"), "cost_city")
        .agg(
            F.sum("entries").alias("entries"),
            count_distinct("referrer_id").alias("referrers"),
            sum_money("reward_amount").alias("reward_total"),
        )
        .withColumns(
            {
                "entry_share": col("entries")
                / F.sum("entries").over(Window.partitionBy("cost_city")),
                "is_cross_city": expr(
                    "home_city NOT IN ('', cost_city) AND cost_city != ''"
                ),
            }
        )
    )


def aggregate_referrer_earnings(
    tables: Tables, rules: Rules, *columns: str
) -> DataFrame:
    """Pre-aggregate reconciled ``entries`` and ``reward_amount`` by referrer and ``columns``."""
    measures = {"entries": F.sum("entries"), "reward_amount": F.sum("reward_amount")}
    detail = reconcile(
        decode_entries(tables.rewards, rules).withColumn("entries", lit(1)),
        tables,
        ["referrer_id", *columns, *measures],
        rules,
        lambda df: aggregate_measures(df, **measures),
    )
    return detail.selectExpr(
        "referrer_id", *columns, *(f"{name} * copies AS {name}" for name in measures)
    )


def compute_tier_economics(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute account counts, totals, reward per acquisition and median order by month and tier."""
    keys = ["order_month", "channel_tier"]
    columns = [
        "ordered_at",
        "channel_tier",
        "referrer_id",
        "invitee_id",
        "billing_type",
        *_AMOUNT_COLUMNS,
    ]
    detail = (
        build_counted_detail(tables, columns, rules)
        .where("ordered_at IS NOT NULL")
        .withColumns(
            {
                "order_month": month_of(col("ordered_at")),
                "invitee_id": acquired_invitee(rules),
            }
        )
        .fillna({"channel_tier": rules.unknown})
    )
    # Grouping sets find each group's distinct referrers, invitees and order amounts in one pass.
    distinct_columns = ["referrer_id", "invitee_id", "order_amount"]
    value_counts = detail.groupingSets(
        [[*keys, name] for name in distinct_columns], *keys, *distinct_columns
    ).agg(
        F.sum("copies").alias("orders"),
        expr(
            "if(grouping(order_amount) = 0, sum(reward_amount * copies), NULL) AS paid"
        ),
    )
    histogram = value_counts.groupBy(*keys, "order_amount").agg(
        count("referrer_id").alias("referrers"),
        count("invitee_id").alias("acquired"),
        F.sum("orders").alias("orders"),
        F.sum("paid").alias("paid"),
    )
    metrics = {
        "referrers": F.sum("referrers"),
        "acquired": F.sum("acquired"),
        "order_total": sum_money(col("order_amount") * col("orders")),
        "reward_total": sum_money("paid"),
    }
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return median_by_group(
        histogram, keys, "order_amount", "orders", *aggregates
    ).selectExpr(
        *keys,
        *metrics,
        "try_divide(double(reward_total), acquired) AS reward_per_acquired",
        "median AS median_order",
    )
