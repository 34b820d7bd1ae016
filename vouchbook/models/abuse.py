"""Anomaly scoring to rank referrers for abuse investigation.

Each of four signals counts a referrer's suspicious cases against a denominator:

* ``reversals``: reversed orders, out of all its orders.
* ``bursts``: new-customer bookings made in a burst, out of all its new-customer bookings.
* ``shared_phones``: customers who share a phone with the referrer or another of its customers.
* ``circular``: customers who are self-referrals or in a referral cycle with the referrer.

Scoring is unsupervised. Each signal is tested against the programme-wide rate, so a high rate
scores higher when the sample is larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from vouchbook.operators.components import strongly_connected_components
from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.operators.ordered import number_rows
from vouchbook.plans.cohorts.referrers import get_first_signups
from vouchbook.plans.finance.claims import normalise_account_phones
from vouchbook.plans.ledger.entries import filter_referrals
from vouchbook.plans.ledger.orders import compute_order_outcomes
from vouchbook.plans.network.referrals import filter_intra_component_edges
from vouchbook.plans.trends.bursts import sessionise_bookings, is_burst
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint

# Maps each signal's count column to its denominator column.
SIGNAL_DENOMINATORS = {
    "reversals": "orders",
    "bursts": "bookings",
    "shared_phones": "customers",
    "circular": "customers",
}
_COUNT_COLUMNS = ("orders", "bookings", "customers", *SIGNAL_DENOMINATORS)


def rank_by_abuse_score(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank all referrers by descending anomaly score, with their signal counts and main signal.

    The score sums ``log1p`` of each signal's z-score, so several anomalous signals outrank a single
    extreme one. A high score warrants review but is not proof of abuse.
    """
    signal_counts = checkpoint(count_abuse_signals(tables, rules))
    totals = (
        signal_counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .fillna(0)
        .first()
    )
    z_scores = {
        signal: _likelihood_ratio_z_score(
            signal, denominator, (totals[signal] + 1) / (totals[denominator] + 2)
        )
        for signal, denominator in SIGNAL_DENOMINATORS.items()
    }
    top_signal = greatest(
        *(
            struct(z.alias("z"), lit(signal).alias("signal"))
            for signal, z in z_scores.items()
        )
    )
    scored = signal_counts.join(
        get_first_signups(tables.referrers), "referrer_id", "left"
    ).select(
        "referrer_id",
        F.round(sum(log1p(z) for z in z_scores.values()), 6).alias("score"),
        when(top_signal["z"] > 0, top_signal["signal"]).alias("main_signal"),
        "signed_up_on",
        *_COUNT_COLUMNS,
    )
    return number_rows(scored, [desc("score"), "referrer_id"], "place")


def count_abuse_signals(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate each signal's count and denominator per referrer."""
    orders = compute_order_outcomes(tables.rewards, rules, "openid").selectExpr(
        "openid", "1 AS orders", "int(reversed_after IS NOT NULL) AS reversals"
    )
    sessions = sessionise_bookings(tables.rewards, rules).select(
        "openid",
        col("entries").alias("bookings"),
        when(is_burst(), col("entries")).alias("bursts"),
    )
    edges = filter_referrals(tables.rewards, rules).selectExpr(
        "openid AS src", "invitee_openid AS dst"
    )
    edges = checkpoint(edges.distinct())
    cycle_edges = filter_intra_component_edges(
        edges.where("src != dst"), strongly_connected_components(edges)
    )
    signal_rows = union_by_name(
        orders,
        sessions,
        edges.selectExpr("src AS openid", "1 AS customers"),
        _filter_shared_phone_pairs(edges, tables.users).selectExpr(
            "src AS openid", "1 AS shared_phones"
        ),
        union_by_name(cycle_edges, edges.where("src = dst")).selectExpr(
            "src AS openid", "1 AS circular"
        ),
    )
    return (
        signal_rows.where("openid IS NOT NULL")
        .groupBy(col("openid").alias("referrer_id"))
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .fillna(0)
    )


def _filter_shared_phone_pairs(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return pairs whose customer shares a phone with the referrer or another of its customers."""
    related_accounts = edges.selectExpr(
        "src", "explode(array(src, dst)) AS openid"
    ).distinct()
    phones = lookup(
        related_accounts, normalise_account_phones(users), "openid", "inner"
    )
    shared_phones = phones.groupBy("src", "phone").count().where("count > 1")
    matched_customers = lookup(
        phones.where("openid != src"), shared_phones, ["src", "phone"], "left_semi"
    )
    return matched_customers.select("src", "openid").distinct()


def _likelihood_ratio_z_score(
    count_col: str, denominator_col: str, base_rate: float
) -> Column:
    """Return a count's likelihood-ratio z-score, or 0 unless it exceeds the expected count."""
    observed = col(count_col)
    expected = col(denominator_col) * base_rate
    deviance = 2 * (
        observed * log(try_divide(observed, expected)) - (observed - expected)
    )
    return when(observed > expected, sqrt(greatest(deviance, lit(0.0)))).otherwise(0.0)
