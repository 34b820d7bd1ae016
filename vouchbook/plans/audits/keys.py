"""Data quality checks for duplicate and orphan lookup keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, lit

from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.plans.ledger.entries import decode_entries, filter_live_rewards
from vouchbook.plans.ledger.reconciliation import is_non_reversal_adjustment
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint

_KEY_COLUMNS = ["source_table", "lookup_key"]

# Each ledger lookup is (lookup name, foreign key column, lookup table).
_LEDGER_LOOKUPS = (
    ("cost_city", "reward_city_id", "cities"),
    ("invitee", "invitee_openid", "users"),
    ("referrer", "openid", "users"),
    ("signup", "openid", "referrers"),
    ("manager", "biz_manager", "users"),
)
_SIGNUP_LOOKUP = ("home_city", "city_id", "cities")


def find_duplicate_keys(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return duplicate lookup keys with counts of affected ledger entries and dropped orders.

    Joining on a duplicate key fans an entry out into multiple rows. If it is the order's only
    entry, the order is dropped, unless it has a manual override or the entry is a non-reversal
    adjustment.
    """
    lookup_rows = _union_lookup_tables(tables)
    duplicate_keys = checkpoint(
        lookup_rows.groupBy(*lookup_rows.columns)
        .count()
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .where("copies > 1")
    )
    entries = decode_entries(tables.rewards, rules)
    affected_entries = lookup(
        _get_referenced_keys(entries, tables, duplicate_keys),
        duplicate_keys,
        _KEY_COLUMNS,
        "left_semi",
    )
    multi_entry_orders = (
        entries.groupBy("order_id").count().where("count > 1").select("order_id")
    )
    exempt_orders = (
        multi_entry_orders.union(tables.override_orders)
        .distinct()
        .withColumn("unharmed", lit(True))
    )
    is_dropped = expr(
        "order_id IS NOT NULL AND unharmed IS NULL"
    ) & ~is_non_reversal_adjustment(rules)
    impact_counts = (
        lookup(affected_entries, exempt_orders, "order_id")
        .groupBy(*_KEY_COLUMNS)
        .agg(count("*").alias("ledger_rows"), count_if(is_dropped).alias("lost_orders"))
    )
    return duplicate_keys.join(impact_counts, _KEY_COLUMNS, "left").fillna(0)


def count_orphan_keys(tables: Tables) -> DataFrame:
    """Count null and orphan foreign keys for each of the six lookups."""
    reference_counts = _count_key_references(
        filter_live_rewards(tables.rewards), *_LEDGER_LOOKUPS
    ).unionByName(_count_key_references(tables.referrers, _SIGNUP_LOOKUP))
    known_keys = (
        _union_lookup_tables(tables)
        .select(*_KEY_COLUMNS)
        .distinct()
        .withColumn("found", lit(True))
    )
    checked_references = reference_counts.join(
        known_keys, _KEY_COLUMNS, "left"
    ).selectExpr(
        "lookup_name",
        "count",
        "lookup_key IS NULL AS is_null",
        "lookup_key IS NOT NULL AND found IS NULL AS is_orphan",
    )
    lookup_names = [name for name, _, _ in (*_LEDGER_LOOKUPS, _SIGNUP_LOOKUP)]
    all_lookups = reference_counts.sparkSession.range(1).select(
        explode(lit(lookup_names)).alias("lookup_name")
    )
    return (
        union_by_name(checked_references, all_lookups)
        .groupBy("lookup_name")
        .agg(
            expr("sum(count) AS checked_rows"),
            expr("sum(count) FILTER (WHERE is_null) AS null_keys"),
            expr("sum(count) FILTER (WHERE is_orphan) AS orphan_rows"),
            expr("count_if(is_orphan) AS orphan_keys"),
        )
        .fillna(0)
    )


def _union_lookup_tables(tables: Tables) -> DataFrame:
    """Union the three lookup tables, prepending table name and key columns and dropping null keys."""
    keyed_dfs = (
        df.selectExpr(
            f"'{name}' AS source_table", f"string({key}) AS lookup_key", "*"
        ).drop(key)
        for name, df, key in (
            ("users", tables.users, "openid"),
            ("referrers", tables.referrers, "openid"),
            ("cities", tables.cities, "id"),
        )
    )
    return union_by_name(*keyed_dfs).where("lookup_key IS NOT NULL")


def _count_key_references(df: DataFrame, *lookups: tuple[str, str, str]) -> DataFrame:
    """Count the references to each key per lookup."""
    stack_args = ", ".join(
        f"'{name}', '{table}', string({column})" for name, column, table in lookups
    )
    references = df.selectExpr(f"stack({len(lookups)}, {stack_args})").toDF(
        "lookup_name", *_KEY_COLUMNS
    )
    return references.groupBy(*references.columns).count()


def _get_referenced_keys(
    entries: DataFrame, tables: Tables, duplicate_keys: DataFrame
) -> DataFrame:
    """Return one row per entry and referenced key, including home city keys only if duplicated."""
    direct_references = entries.selectExpr(
        "*",
        """stack(5,
            'users', invitee_id,
            'users', nullif(referrer_id, invitee_id),
            'users', nullif(nullif(manager_id, invitee_id), referrer_id),
            'referrers', referrer_id,
            'cities', string(reward_city_id)
        ) AS (source_table, lookup_key)""",
    )
    home_city_keys = tables.referrers.selectExpr(
        "openid AS referrer_id",
        "'cities' AS source_table",
        "string(city_id) AS lookup_key",
    )
    duplicate_home_city_keys = lookup(
        home_city_keys, duplicate_keys, _KEY_COLUMNS, "left_semi"
    ).distinct()
    signup_references = lookup(
        entries, duplicate_home_city_keys, "referrer_id", "inner"
    )
    return direct_references.unionByName(
        signup_references.where("NOT lookup_key <=> string(reward_city_id)")
    )
