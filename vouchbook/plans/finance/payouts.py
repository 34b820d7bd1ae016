"""Referrer payout statements, unpaid reward ageing, reward concentration and outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr, lit, when

from vouchbook.functions.money import TOTAL_TYPE, sum_money
from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import day_of, month_of
from vouchbook.operators.joins import lookup
from vouchbook.operators.medians import median_by_group
from vouchbook.operators.ordered import OrderedGroups, group_sum, running_sum
from vouchbook.plans.finance.spend import aggregate_referrer_earnings
from vouchbook.plans.ledger.entries import (
    has_billing_type,
    is_master,
    filter_live_rewards,
)
from vouchbook.plans.ledger.reconciliation import build_counted_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.versions import publish


def build_payout_statements(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate reconciled rewards per referrer and month, with a running total.

    Each entry is paid once, even if duplicate lookup keys fan it out into multiple detail rows.
    """
    columns = ["referrer_id", "ordered_at", "billing_type", "reward_amount"]
    reward = col("reward_amount")
    category_conditions = {
        "acquisition_reward": has_billing_type(rules, "COMMON"),
        "renewal_reward": has_billing_type(rules, "RENEWAL"),
        "other_reward": ~has_billing_type(rules, "COMMON", "RENEWAL"),
    }
    running_window = Window.partitionBy("referrer_id").orderBy("statement_month")
    return (
        build_counted_detail(tables, columns, rules)
        .where(all_not_null("referrer_id", "ordered_at"))
        .groupBy("referrer_id", month_of(col("ordered_at")).alias("statement_month"))
        .agg(
            count("*").alias("entries"),
            *(
                sum_money(when(condition, reward)).alias(name)
                for name, condition in category_conditions.items()
            ),
            sum_money(reward).alias("month_reward"),
        )
        .withColumn(
            "running_reward",
            F.sum("month_reward").over(running_window).cast(TOTAL_TYPE),
        )
    )


def publish_statements(
    tables: Tables, output: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Replace the statements in ``output``, partitioned by month, and return their path."""
    statements = build_payout_statements(tables, rules).hint(
        "rebalance", "statement_month"
    )
    return publish(statements, output, ["statement_month"])


def compute_unpaid_ageing(
    tables: Tables, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate unpaid reconciled rewards by status and age bucket as of the run date."""
    age_days = datediff(lit(as_of), day_of(col("ordered_at")))
    age_bucket = when(age_days.isNull(), "undated").when(age_days < 0, "dated ahead")
    for max_days in (30, 60, 90):
        age_bucket = age_bucket.when(age_days <= max_days, f"up to {max_days} days")
    return (
        build_counted_detail(
            tables, ["status", "referrer_id", "ordered_at", "reward_amount"], rules
        )
        .where("status != 'paid' AND reward_amount > 0")
        .groupBy("status", age_bucket.otherwise("older").alias("age"))
        .agg(
            count("*").alias("entries"),
            count_distinct("referrer_id").alias("referrers"),
            sum_money("reward_amount").alias("reward_total"),
        )
    )


def compute_reward_concentration(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the top-earner share, top-decile share and Gini coefficient per home city."""
    earnings_histogram = (
        aggregate_referrer_earnings(tables, rules, "referrer_city")
        .where(all_not_null("referrer_id", "referrer_city"))
        .groupBy(col("referrer_city").alias("city"), "referrer_id")
        .agg(sum_money("reward_amount").alias("earned"))
        .where("earned > 0")
        .groupBy("city", "earned")
        .agg(count("*").alias("tied"))
    )
    # Referrers with equal earnings occupy ranks (last - tied + 1) through last, out of n.
    ranked = OrderedGroups.of(earnings_histogram, ["city"], ["earned"]).with_values(
        last=running_sum(col("tied")), n=group_sum(col("tied"))
    )
    top_decile_count_sql = "greatest(0, least(tied, last - n + (n + 9) div 10))"
    return (
        ranked.rows()
        .groupBy("city")
        .agg(
            F.sum("tied").alias("earners"),
            sum_money(expr("earned * tied")).alias("reward_total"),
            F.max("earned").alias("top"),
            expr(f"sum(earned * {top_decile_count_sql}) AS top_tenth"),
            expr("sum(earned * tied * (2 * last - tied - n)) AS spread"),
        )
        .selectExpr(
            "city",
            "earners",
            "reward_total",
            "double(top) / reward_total AS top_share",
            "double(top_tenth) / reward_total AS top_tenth_share",
            "double(spread) / (earners * reward_total) AS gini",
        )
    )


def find_reward_outliers(
    rewards: DataFrame, rules: Rules = DEFAULT_RULES, factor: int = 5
) -> DataFrame:
    """Find bookings whose reward exceeds ``factor`` times the median for their order type and tier."""
    peer_keys = ["order_type", "channel_level"]
    bookings = (
        filter_live_rewards(rewards)
        .where(is_master(rules) & (col("reward") > 0))
        .select("reward_id", *peer_keys, "reward")
    )
    histogram = bookings.groupBy(*peer_keys, "reward").count()
    peer_medians = median_by_group(
        histogram, peer_keys, "reward", "count", F.sum("count").alias("peer_count")
    )
    return (
        lookup(bookings, peer_medians, peer_keys, nulls_match=True)
        .where(col("reward") > factor * col("median"))
        .selectExpr(
            *bookings.columns,
            "peer_count",
            "median AS peer_median",
            "reward / median AS times_median",
        )
    )
