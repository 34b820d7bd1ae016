"""Row-level filters and decoding for ledger entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from vouchbook.functions.money import to_major_units
from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.text import ascii_lower, contains_any, recode
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.schemas import ENTRY_FIELDS


def is_live(ignore_case: bool = False) -> Column:
    """Whether a raw entry is not soft-deleted. A null flag or status counts as deleted."""
    status = ascii_lower(col("status")) if ignore_case else col("status")
    return col("is_deleted").eqNullSafe(0) & status.isNotNull() & (status != "deleted")


def is_acquisition(rules: Rules) -> Column:
    """Whether a raw entry is for a new customer."""
    return _matches_code_label("order_type", rules.billing_labels, "COMMON")


def is_renewal(rules: Rules) -> Column:
    """Whether a raw entry is for a rental renewal."""
    return _matches_code_label("order_type", rules.billing_labels, "RENEWAL")


def is_master(rules: Rules) -> Column:
    """Whether a raw entry is a master record, which creates an order rather than modifying one."""
    return _matches_code_label("record_type", rules.record_labels, "master")


def is_adjustment(rules: Rules) -> Column:
    """Whether a raw entry is an order adjustment."""
    return _matches_code_label("record_type", rules.record_labels, "adjustment")


def is_reversal(rules: Rules) -> Column:
    """Whether a raw entry is a cancellation, a void or an adjustment with a reversal keyword."""
    is_cancelled_or_voided = _matches_code_label(
        "record_type", rules.record_labels, "unbind_rentals", "forfeiture"
    )
    has_keyword = contains_any(col("adjust_reasons"), rules.reversal_keywords)
    return is_cancelled_or_voided | (is_adjustment(rules) & has_keyword)


def _matches_code_label(column: str, labels: Mapping[str, str], *codes: str) -> Column:
    """Whether a raw value decodes to the label of any of ``codes``. Supports predicate pushdown."""
    target_labels = {labels[code] for code in codes}
    raw_values = sorted(
        value
        for value in {*labels, *target_labels}
        if labels.get(value, value) in target_labels
    )
    return col(column).isNotNull() & col(column).isin(raw_values)


def filter_live_rewards(rewards: DataFrame, *required_columns: str) -> DataFrame:
    """Return live raw entries with no nulls in ``required_columns``."""
    return rewards.where(is_live() & all_not_null(*required_columns))


def filter_referrals(rewards: DataFrame, rules: Rules) -> DataFrame:
    """Return live raw acquisition entries with a non-null referrer and invitee."""
    return filter_live_rewards(rewards, "openid", "invitee_openid").where(
        is_acquisition(rules)
    )


def filter_new_customer_bookings(
    rewards: DataFrame, rules: Rules, *required_columns: str
) -> DataFrame:
    """Return live raw master entries for new customers that have a non-null ``create_time``."""
    dated_entries = filter_live_rewards(rewards, "create_time", *required_columns)
    return dated_entries.where(is_acquisition(rules) & is_master(rules))


def decode_entries(
    rewards: DataFrame, rules: Rules = DEFAULT_RULES, ignore_case: bool = False
) -> DataFrame:
    """Return live entries with report column names, decoded labels and amounts in major units.

    Non-ledger columns, such as ``change_id``, are passed through unchanged.
    """
    return rewards.where(is_live(ignore_case)).select(
        *(name for name in rewards.columns if name not in ENTRY_FIELDS),
        col("order_num").alias("order_id"),
        col("openid").alias("referrer_id"),
        col("invitee_openid").alias("invitee_id"),
        col("biz_manager").alias("manager_id"),
        "reward_city_id",
        to_major_units(col("order_amount")).alias("order_amount"),
        to_major_units(col("reward")).alias("reward_amount"),
        col("create_time").alias("ordered_at"),
        "order_type",
        recode(col("order_type"), rules.billing_labels, ignore_case).alias(
            "billing_type"
        ),
        recode(col("channel_level"), rules.tier_labels, ignore_case).alias(
            "channel_tier"
        ),
        recode(col("record_type"), rules.record_labels, ignore_case).alias(
            "record_kind"
        ),
        "status",
        coalesce("adjust_reasons", lit(rules.no_reason)).alias("adjust_reason"),
    )


def has_billing_type(rules: Rules, *codes: str) -> Column:
    """Whether a decoded row's billing type matches any of the given order-type codes."""
    billing_type = col("billing_type")
    labels = [rules.billing_labels[code] for code in codes]
    return billing_type.isNotNull() & billing_type.isin(labels)


def acquired_invitee(rules: Rules) -> Column:
    """Return ``invitee_id`` if the decoded row is an acquisition, otherwise null."""
    return when(has_billing_type(rules, "COMMON"), col("invitee_id"))
