"""Burst detection: sessions in which one referrer signs up many customers in quick succession."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vouchbook.operators.joins import union_by_name
from vouchbook.operators.sessions import (
    count_distinct_per_session,
    merge_partial_sessions,
    time_slot,
    build_partial_sessions,
)
from vouchbook.plans.ledger.entries import filter_new_customer_bookings
from vouchbook.rules import DEFAULT_RULES, Rules

# Inactivity longer than the gap ends a session. A burst has more customers than the threshold.
SESSION_GAP = timedelta(minutes=30)
BURST_THRESHOLD = 3


def assign_booking_slots(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return referrers' new-customer bookings with their time bucket as ``slot``."""
    return filter_new_customer_bookings(rewards, rules, "openid").select(
        "openid",
        "invitee_openid",
        "create_time",
        time_slot("create_time", SESSION_GAP).alias("slot"),
    )


def sessionise_bookings(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group each referrer's bookings into sessions. See ``add_invitee_counts`` for the output."""
    bookings = assign_booking_slots(rewards, rules)
    partial_sessions = build_partial_sessions(
        bookings, "openid", "create_time", SESSION_GAP
    )
    return add_invitee_counts(
        merge_partial_sessions(partial_sessions, "openid", SESSION_GAP), bookings
    )


def add_invitee_counts(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add each session's distinct invitee count as ``invitees``.

    The count is left null for the many sessions with too few entries to be a burst.
    """
    is_burst_candidate = col("entries") > BURST_THRESHOLD
    sessions_with_counts = count_distinct_per_session(
        sessions.where(is_burst_candidate),
        bookings,
        "openid",
        "invitee_openid",
        SESSION_GAP,
        "invitees",
    )
    return union_by_name(sessions_with_counts, sessions.where(~is_burst_candidate))


def is_burst() -> Column:
    """Return a predicate for sessions whose invitee count exceeds the burst threshold."""
    return col("invitees") > BURST_THRESHOLD
