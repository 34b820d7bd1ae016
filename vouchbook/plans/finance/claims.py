"""Attribution checks that verify rewards are credited to the correct referrer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, when

from vouchbook.functions.money import TOTAL_TYPE, sum_money
from vouchbook.functions.nulls import all_not_null
from vouchbook.functions.text import phone_digits
from vouchbook.operators.joins import lookup
from vouchbook.operators.ordered import OrderedGroups, lag_non_null
from vouchbook.plans.ledger.entries import has_billing_type, filter_referrals
from vouchbook.plans.ledger.reconciliation import build_counted_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables

_CLAIM_COLUMNS = ("reward_id", "invitee_id", "referrer_id", "ordered_at")


def attribute_renewals(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Match each renewal to the customer's latest preceding initial order and compare referrers."""
    entries = (
        build_counted_detail(tables, [*_CLAIM_COLUMNS, "billing_type"], rules)
        .where(has_billing_type(rules, "COMMON", "order_add", "RENEWAL"))
        .where(all_not_null("invitee_id", "ordered_at"))
        .select(*_CLAIM_COLUMNS, has_billing_type(rules, "RENEWAL").alias("is_renewal"))
    )
    # On timestamp ties, initial orders sort before renewals so that they count as preceding.
    timelines = OrderedGroups.of(
        entries, ["invitee_id"], ["ordered_at", "is_renewal", "reward_id"]
    )
    initial_order = when(
        ~col("is_renewal"), struct("reward_id", "referrer_id", "ordered_at")
    )
    return (
        timelines.with_values(origin=lag_non_null(initial_order))
        .rows()
        .where("is_renewal")
        .selectExpr(
            *_CLAIM_COLUMNS,
            "origin.reward_id AS origin_reward_id",
            "origin.referrer_id AS origin_referrer_id",
            "origin.ordered_at AS origin_at",
            """CASE
                WHEN origin IS NULL THEN 'no_origin'
                WHEN referrer_id = origin.referrer_id THEN 'same_referrer'
                WHEN referrer_id != origin.referrer_id THEN 'other_referrer'
                ELSE 'unknown'
            END AS verdict""",
        )
    )


def find_contested_claims(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find customers claimed as new by multiple referrers and sum the later claimants' rewards."""
    claim = struct("ordered_at", "reward_id", "referrer_id")
    claimants = (
        build_counted_detail(
            tables, [*_CLAIM_COLUMNS, "billing_type", "reward_amount"], rules
        )
        .where(has_billing_type(rules, "COMMON") & all_not_null(*_CLAIM_COLUMNS))
        .groupBy("invitee_id", "referrer_id")
        .agg(
            count("*").alias("claims"),
            F.min(claim).alias("earliest"),
            F.max(claim).alias("latest"),
            sum_money("reward_amount").alias("earned"),
        )
    )
    first_claim = F.min("earliest")
    last_claim = F.max("latest")
    contested_reward = F.sum("earned") - min_by("earned", "earliest")
    return (
        claimants.groupBy("invitee_id")
        .agg(
            F.sum("claims").alias("claims"),
            count("*").alias("claimants"),
            first_claim["referrer_id"].alias("first_referrer_id"),
            first_claim["ordered_at"].alias("first_at"),
            last_claim["referrer_id"].alias("last_referrer_id"),
            last_claim["ordered_at"].alias("last_at"),
            contested_reward.cast(TOTAL_TYPE).alias("contested_reward"),
        )
        .where("claimants > 1")
    )


def find_self_referrals(
    rewards: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find acquisitions where the customer and referrer share an account or phone number."""
    pair_keys = ["openid", "invitee_openid"]
    entries = filter_referrals(rewards, rules).select("reward_id", *pair_keys, "reward")
    phones = normalise_account_phones(users)
    # Check only pairs present in the ledger, so a widely shared phone number causes no join fan-out.
    invitee_phones = lookup(
        entries.select(*pair_keys).distinct(),
        phones.withColumnRenamed("openid", "invitee_openid"),
        "invitee_openid",
        "inner",
    )
    shared_phone_pairs = (
        lookup(invitee_phones, phones, ["openid", "phone"], "left_semi")
        .select(*pair_keys, lit("same_phone").alias("evidence"))
        .distinct()
    )
    return (
        lookup(entries, shared_phone_pairs, pair_keys)
        .withColumn(
            "evidence", expr("if(openid = invitee_openid, 'same_account', evidence)")
        )
        .where("evidence IS NOT NULL")
    )


def normalise_account_phones(users: DataFrame) -> DataFrame:
    """Return each account's distinct usable phone numbers, normalised to digits only."""
    phones = users.select("openid", phone_digits(col("phone_num")).alias("phone"))
    return phones.where(all_not_null("openid", "phone")).distinct()
