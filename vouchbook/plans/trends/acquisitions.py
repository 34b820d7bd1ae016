"""Monthly and daily trends in new customers and active referrers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    when,
)

from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import day_of, midnight, month_of
from vouchbook.operators.ordered import OrderedGroups, running_count
from vouchbook.plans.ledger.entries import has_billing_type
from vouchbook.plans.ledger.reconciliation import build_scoped_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables


def get_scoped_acquisitions(tables: Tables, rules: Rules, *columns: str) -> DataFrame:
    """Return in-scope acquisitions with the requested columns and ``order_month``.

    Rows with a null invitee or order time are excluded.
    """
    return (
        build_scoped_detail(
            tables, [*columns, "invitee_id", "ordered_at", "billing_type"], rules
        )
        .where(
            has_billing_type(rules, "COMMON") & all_not_null("invitee_id", "ordered_at")
        )
        .withColumn("order_month", month_of(col("ordered_at")))
    )


def compute_active_referrer_churn(
    tables: Tables, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count retained, gained and lost active referrers per manager and month."""
    referrer_keys = ["manager_name", "referrer_id"]
    active_months = (
        get_scoped_acquisitions(tables, rules, *referrer_keys)
        .where(all_not_null(*referrer_keys) & (col("ordered_at") < midnight(as_of)))
        .groupBy(*referrer_keys, "order_month")
        .agg(count_distinct("invitee_id").alias("won"))
        .where(col("won") > rules.active_threshold)
    )
    # Emit two rows per active month: one sets its is_active, the other next month's was_active.
    activity_flags = (
        active_months.selectExpr(
            *referrer_keys,
            "stack(2, 0, order_month, 1, add_months(order_month, 1)) AS (age, order_month)",
        )
        .where(col("order_month") <= as_of)
        .groupBy(*referrer_keys, "order_month")
        .agg(
            expr("bool_or(age = 0) AS is_active"),
            expr("bool_or(age = 1) AS was_active"),
        )
    )
    return (
        activity_flags.groupBy("manager_name", "order_month")
        .agg(
            expr("count_if(is_active) AS active"),
            expr("count_if(is_active AND was_active) AS retained"),
            expr("count_if(NOT was_active) AS gained"),
            expr("count_if(NOT is_active) AS lost"),
        )
        .withColumn("net_change", col("gained") - col("lost"))
    )


def compute_rolling_acquisitions(
    tables: Tables, window_days: Sequence[int] = (7, 30), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct new customers per home city, for each day and its trailing windows.

    Within a window, a customer is counted only by their latest order date. Each order date
    therefore contributes until the next one, and only aggregated counts are exploded to later days.
    """
    window_days = sorted({1, *window_days})
    daily_invitees = (
        get_scoped_acquisitions(tables, rules)
        .select(
            coalesce("referrer_city", lit(rules.unknown)).alias("city"),
            "invitee_id",
            day_of(col("ordered_at")).alias("day"),
        )
        .distinct()
    )
    next_order_date = lead("day").over(
        Window.partitionBy("city", "invitee_id").orderBy("day")
    )
    return (
        daily_invitees.withColumn(
            "lasts", least(datediff(next_order_date, "day"), lit(window_days[-1]))
        )
        .groupBy("city", "day", "lasts")
        .count()
        .withColumn("age", expr("explode(sequence(0, lasts - 1))"))
        .groupBy("city", date_add("day", "age").alias("order_date"))
        .agg(
            *(
                expr(f"sum(if(age < {days}, count, 0)) AS acquired_{days}d")
                for days in window_days
            )
        )
        .where("acquired_1d > 0")
    )


def build_leaderboards(
    tables: Tables, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top referrers per home city and month, with their previous month's rank."""
    partition_keys = ["city", "order_month"]
    acquisition_counts = (
        get_scoped_acquisitions(tables, rules, "referrer_id")
        .withColumnRenamed("referrer_city", "city")
        .where(all_not_null("city", "referrer_id"))
        .groupBy(*partition_keys, "referrer_id")
        .agg(count_distinct("invitee_id").alias("acquired"))
        .withColumn("best_first", -col("acquired"))
    )
    ranked = OrderedGroups.of(
        acquisition_counts, partition_keys, ["best_first", "referrer_id"]
    ).with_values(place=running_count())
    referrer_window = Window.partitionBy("city", "referrer_id").orderBy("order_month")
    is_consecutive_month = lag("order_month").over(referrer_window) == add_months(
        "order_month", -1
    )
    return (
        ranked.rows()
        .withColumn(
            "previous_place",
            when(is_consecutive_month, lag("place").over(referrer_window)),
        )
        .where(col("place") <= top_n)
        .select(*partition_keys, "place", "referrer_id", "acquired", "previous_place")
    )
