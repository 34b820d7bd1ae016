"""Ledger data quality checks: duplicate entries, orders dropped as a result, and unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from vouchbook.functions.text import loose_form
from vouchbook.operators.joins import lookup
from vouchbook.plans.ledger.entries import (
    decode_entries,
    is_acquisition,
    is_adjustment,
    is_master,
    is_reversal,
    filter_live_rewards,
)
from vouchbook.plans.ledger.lookups import add_copy_counts
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.schemas import ENTRY_FIELDS
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint


def find_duplicate_entries(rewards: DataFrame) -> DataFrame:
    """Return live entries that duplicate an entry with a lower id in every field except the id."""
    fields = list(ENTRY_FIELDS)
    entries = filter_live_rewards(rewards, "order_num").withColumn(
        "fingerprint", xxhash64(*fields)
    )
    # The hash is only a prefilter; the few remaining candidates are then compared on all fields.
    duplicate_hashes = entries.groupBy("fingerprint").count().where("count > 1")
    candidates = checkpoint(
        lookup(entries, duplicate_hashes, "fingerprint", "left_semi")
    )
    duplicate_groups = candidates.groupBy(*fields).agg(
        F.min("reward_id").alias("original_id"), count("*").alias("copies")
    )
    return (
        lookup(candidates, duplicate_groups, fields, "inner", nulls_match=True)
        .where("reward_id != original_id")
        .select("reward_id", "original_id", "order_num", "reward", "copies")
    )


def find_dropped_unreversed_orders(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return booked orders that reconciliation drops entirely even though they have no reversal.

    These orders have multiple rows but no adjustment. The ``cause`` is ``several_entries`` (e.g. a
    duplicate submission or a transfer) or ``repeated_lookup_key`` (join fan-out of one booking).
    Adding such an order to the manual overrides restores its latest entry to the reports.
    """
    flags = {
        "is_booking": is_master(rules),
        "is_acquisition": is_acquisition(rules),
        "is_explained": is_reversal(rules) | is_adjustment(rules),
    }
    entries = decode_entries(tables.rewards.withColumns(flags), rules).where(
        "order_id IS NOT NULL"
    )
    return (
        add_copy_counts(entries, tables)
        .groupBy(col("order_id").alias("order_num"))
        .agg(
            count("*").alias("entries"),
            count_if("is_booking").alias("bookings"),
            bool_or("is_acquisition").alias("is_acquisition"),
            F.max("ordered_at").alias("last_at"),
            expr("sum(copies) > 1 AND NOT bool_or(is_explained) AS is_lost"),
        )
        .where("is_lost AND bookings > 0")
        .join(tables.override_orders, "order_num", "left_anti")
        .drop("is_lost")
        .withColumn(
            "cause", expr("if(entries > 1, 'several_entries', 'repeated_lookup_key')")
        )
    )


def find_unknown_codes(rewards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return unrecognised values in the three code columns, with the likely intended code."""
    known_codes = {
        "order_type": list(rules.billing_labels),
        "channel_level": list(rules.tier_labels),
        "record_type": list(rules.record_labels),
    }
    unknown_code_cols = [
        when(~col(field).isin(codes), col(field)).alias(field)
        for field, codes in known_codes.items()
    ]
    normalised_code = loose_form(col("code"))
    suggestions = [
        when(
            (col("field_name") == field) & (normalised_code == loose_form(lit(code))),
            code,
        )
        for field, codes in known_codes.items()
        for code in codes
    ]
    return (
        filter_live_rewards(rewards)
        .unpivot("create_time", unknown_code_cols, "field_name", "code")
        .where("code IS NOT NULL")
        .groupBy("field_name", "code")
        .agg(
            count("*").alias("entries"),
            F.min("create_time").alias("first_seen"),
            F.max("create_time").alias("last_seen"),
        )
        .withColumn("likely_code", coalesce(*suggestions))
    )
