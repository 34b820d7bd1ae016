"""Referrer lifecycle analysis: sign-up, activation, retention and dormancy."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import (
    day_of,
    midnight,
    month_of,
    calendar_months_between,
)
from vouchbook.operators.medians import median_by_group
from vouchbook.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    running_count,
)
from vouchbook.plans.ledger.entries import (
    has_billing_type,
    is_master,
    filter_live_rewards,
)
from vouchbook.plans.ledger.reconciliation import build_counted_detail
from vouchbook.plans.trends.acquisitions import get_scoped_acquisitions
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables


def get_first_signups(referrers: DataFrame) -> DataFrame:
    """Return each referrer's earliest sign-up date and month, ignoring null IDs and timestamps."""
    first_signup_at = F.min("create_time")
    return (
        referrers.where(all_not_null("openid", "create_time"))
        .groupBy(col("openid").alias("referrer_id"))
        .agg(
            day_of(first_signup_at).alias("signed_up_on"),
            month_of(first_signup_at).alias("cohort_month"),
        )
    )


def compute_cohort_retention(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the share of each cohort acquiring a customer per month, from its sign-up month on."""
    cohorts = get_first_signups(tables.referrers)
    retained_counts = (
        build_counted_detail(
            tables, ["referrer_id", "ordered_at", "billing_type"], rules
        )
        .where(has_billing_type(rules, "COMMON"))
        .select("referrer_id", month_of(col("ordered_at")).alias("month"))
        .distinct()
        .join(cohorts, "referrer_id")
        .withColumn(
            "months_since", calendar_months_between(col("cohort_month"), col("month"))
        )
        .where("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("producing"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return retained_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "producing",
        "producing / cohort_size AS retention",
    )


def compute_activation_funnel(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the referrers in each cohort who signed up, acquired a customer and became active.

    The result includes the median number of days from sign-up to first acquisition.
    """
    columns = [
        "referrer_id",
        "manager_name",
        "invitee_id",
        "ordered_at",
        "billing_type",
    ]
    is_active = all_not_null("manager_name") & (col("won") > rules.active_threshold)
    referrer_activity = (
        build_counted_detail(tables, columns, rules)
        .where(
            has_billing_type(rules, "COMMON") & all_not_null("invitee_id", "ordered_at")
        )
        .groupBy("referrer_id", "manager_name", month_of(col("ordered_at")))
        .agg(
            count_distinct("invitee_id").alias("won"),
            F.min("ordered_at").alias("first_at"),
        )
        .groupBy("referrer_id")
        .agg(
            day_of(F.min("first_at")).alias("started_on"),
            bool_or(is_active).alias("activated"),
        )
    )
    days_to_start_histogram = (
        get_first_signups(tables.referrers)
        .join(referrer_activity, "referrer_id", "left")
        .groupBy("cohort_month", datediff("started_on", "signed_up_on").alias("days"))
        .agg(
            count("*").alias("signed_up"),
            count("started_on").alias("started"),
            count_if("activated").alias("activated"),
        )
    )
    stages = ("signed_up", "started", "activated")
    stage_totals = (F.sum(stage).alias(stage) for stage in stages)
    return median_by_group(
        days_to_start_histogram, ["cohort_month"], "days", "started", *stage_totals
    ).selectExpr("cohort_month", *stages, "median AS median_days_to_start")


def find_lapsed_referrers(
    tables: Tables, as_of: date, inactive_days: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find previously active referrers with no acquisitions in the ``inactive_days`` before ``as_of``."""
    acquisitions = get_scoped_acquisitions(
        tables, rules, "referrer_id", "manager_name"
    ).where(all_not_null("referrer_id") & (col("ordered_at") < midnight(as_of)))
    # Count each referrer's invitees per manager and month. Rows with a null month hold lifetime counts.
    monthly_keys = ["referrer_id", "manager_name", "order_month"]
    monthly_invitee_keys = [*monthly_keys, "invitee_id"]
    invitee_counts = (
        acquisitions.groupingSets(
            [monthly_invitee_keys, ["referrer_id", "invitee_id"]], *monthly_invitee_keys
        )
        .agg(F.max("ordered_at").alias("last_at"))
        .groupBy(*monthly_keys)
        .agg(count("*").alias("won"), F.max("last_at").alias("last_at"))
    )
    has_manager = all_not_null("manager_name")
    recency_sort_key = struct(midnight(as_of) - col("last_at"), "manager_name")
    is_active = has_manager & (col("won") > rules.active_threshold)
    return (
        invitee_counts.groupBy("referrer_id")
        .agg(
            F.min(when(has_manager, recency_sort_key))["manager_name"].alias(
                "manager_name"
            ),
            F.max("last_at").alias("last_acquired_at"),
            datediff(lit(as_of), day_of(F.max("last_at"))).alias("idle_days"),
            count_distinct(when(is_active, col("order_month"))).alias("active_months"),
            expr("sum(if(order_month IS NULL, won, 0)) AS lifetime_acquired"),
        )
        .where("active_months > 0")
        .where(
            col("last_acquired_at") < midnight(as_of - timedelta(days=inactive_days))
        )
    )


def build_assignment_history(
    rewards: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history of each referrer's manager and tier from consecutive bookings."""
    assignment_columns = ["biz_manager", "channel_level"]
    bookings = (
        filter_live_rewards(rewards, "openid", "create_time", *assignment_columns)
        .where(is_master(rules))
        .select("openid", "create_time", "reward_id", *assignment_columns)
    )
    assignment_periods = (
        OrderedGroups.of(bookings, ["openid"], ["create_time", "reward_id"])
        .run_starts(
            struct(*assignment_columns),
            position=running_count(),
            total=group_sum(lit(1)),
        )
        .with_values(
            spell_no=running_count(), next=lead_value(struct("create_time", "position"))
        )
    )
    return assignment_periods.rows().selectExpr(
        "openid",
        "spell_no",
        *assignment_columns,
        "create_time AS valid_from",
        "next.create_time AS valid_to",
        "coalesce(next.position, total + 1) - position AS entries",
    )
