"""Reversal rates and outstanding clawbacks for cancelled, voided or refunded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from vouchbook.functions.money import TOTAL_TYPE, sum_money, to_major_units
from vouchbook.functions.periods import month_of
from vouchbook.operators.medians import median_by_group
from vouchbook.plans.ledger.entries import is_reversal, filter_live_rewards
from vouchbook.plans.ledger.orders import compute_order_outcomes
from vouchbook.rules import DEFAULT_RULES, Rules


def compute_manager_reversal_rates(
    rewards: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the order reversal rate and median delay per manager account and opening month."""
    group_keys = ["biz_manager", "order_month"]
    delay_histogram = (
        compute_order_outcomes(rewards, rules, "biz_manager")
        .where("biz_manager IS NOT NULL")
        .withColumn("order_month", month_of(col("opened_at")))
        .groupBy(*group_keys, "reversed_after")
        .count()
    )
    count_exprs = (
        expr("sum(count) AS order_count"),
        expr("sum(if(reversed_after IS NULL, 0, count)) AS reversed_count"),
    )
    return median_by_group(
        delay_histogram, group_keys, "reversed_after", "count", *count_exprs
    ).selectExpr(
        *group_keys,
        "order_count",
        "reversed_count",
        "reversed_count / order_count AS reversal_rate",
        "median / 3600 AS median_hours",
    )


def find_clawbacks(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find reversed orders where the reward paid exceeds the amount clawed back.

    An adjustment restates the reward, so ``paid`` comes from the latest paid, non-reversal entry
    with a non-null reward. Every live reversal counts as clawed back, even while pending or frozen,
    because it is already booked and does not need to be claimed again.
    """
    reward = to_major_units(col("reward"))
    is_paid = (
        ~is_reversal(rules) & (col("status") == "paid") & col("reward").isNotNull()
    )
    payment = when(is_paid, struct("create_time", "reward_id", reward.alias("amount")))
    return (
        filter_live_rewards(rewards, "order_num")
        .where(is_paid | is_reversal(rules))
        .groupBy("order_num")
        .agg(
            count_if(is_reversal(rules)).alias("reversals"),
            F.max(when(is_reversal(rules), col("create_time"))).alias(
                "last_reversed_at"
            ),
            F.max(payment)["amount"].cast(TOTAL_TYPE).alias("paid"),
            sum_money(when(is_reversal(rules), -reward)).alias("taken_back"),
        )
        .where("reversals > 0 AND paid > 0 AND paid > taken_back")
        .withColumn("outstanding", (col("paid") - col("taken_back")).cast(TOTAL_TYPE))
    )
