"""Customer acquisition report per referrer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, desc

from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.periods import month_onward, yesterday
from vouchbook.plans.ledger.entries import has_billing_type
from vouchbook.rules import DEFAULT_RULES, Rules

# One row per referrer and manager. These keys also break ties when sorting by city and count.
_GROUP_KEYS = ("referrer_id", "referrer_name", "manager_name", "referrer_created_at")

# In-scope detail columns required to build the report.
REFERRER_INPUT_COLUMNS = (
    *_GROUP_KEYS,
    "referrer_city",
    "invitee_id",
    "ordered_at",
    "billing_type",
)


def referrer_report(
    detail: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each referrer's new customers for this month, yesterday and all time.

    Only referrers with an acquisition this month are included. Unlike month to date in the manager
    KPIs, this month has no upper bound: it includes the run date and later dates.
    Referrers with a null name, manager name, home city or sign-up time are excluded.
    """
    report_keys = [*_GROUP_KEYS, "referrer_city"]
    ordered_at = col("ordered_at")
    # Deduplicate invitees once for all three distinct counts, reducing skew from hot referrers.
    invitees = (
        detail.where(
            has_billing_type(rules, "COMMON") & all_not_null(*report_keys, "invitee_id")
        )
        .groupBy(*report_keys, "invitee_id")
        .agg(
            bool_or(month_onward(as_of).holds(ordered_at)).alias("this_month"),
            bool_or(yesterday(as_of).holds(ordered_at)).alias("yesterday"),
        )
    )
    count_exprs = {
        "month_acquired": count_if("this_month"),
        "yd_acquired": count_if("yesterday"),
        "lifetime_acquired": count("*"),
    }
    return (
        invitees.groupBy(*_GROUP_KEYS, col("referrer_city").alias("city"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .where("month_acquired > 0")
        .orderBy("city", desc("month_acquired"), *_GROUP_KEYS)
        .select(
            "city", "referrer_name", "manager_name", "referrer_created_at", *count_exprs
        )
    )
