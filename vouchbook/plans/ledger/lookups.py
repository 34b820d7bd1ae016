"""Account and city lookups for enriching ledger entries.

Each entry is joined to five lookup roles: invitee account, cost city, referrer account, referrer
sign-up and manager account. Lookup keys are not guaranteed to be unique, so an entry fans out to
one row per combination of matches. This fan-out affects which rows reconciliation keeps, so no
lookup can be skipped, even when none of its columns is needed.

For reconciliation, duplicate rows are counted rather than materialised. A role whose columns are
not needed can then be reduced to its few duplicate keys.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from vouchbook.functions.nulls import all_not_null
from vouchbook.operators.joins import among, lookup, apply_bloom_filter
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import ScratchFolder, checkpoint

ENRICHED_COLUMNS = (
    "order_id",
    "referrer_id",
    "invitee_id",
    "invitee_name",
    "invitee_phone",
    "referrer_name",
    "referrer_phone",
    "referrer_city",
    "referrer_created_at",
    "manager_id",
    "manager_name",
    "cost_city",
    "order_amount",
    "reward_amount",
    "ordered_at",
    "order_type",
    "billing_type",
    "channel_tier",
    "record_kind",
    "status",
    "adjust_reason",
    "reward_id",
)

LOOKUP_KEYS = ("invitee_id", "reward_city_id", "referrer_id", "manager_id")

# Role -> (join key in the entries, {output column: source column}).
_LOOKUP_ROLES = {
    "invitee": (
        "invitee_id",
        {"invitee_name": "nick_name", "invitee_phone": "phone_num"},
    ),
    "cost": ("reward_city_id", {"cost_city": "city_name"}),
    "referrer": (
        "referrer_id",
        {"referrer_name": "nick_name", "referrer_phone": "phone_num"},
    ),
    "signup": (
        "referrer_id",
        {"referrer_city": "city_name", "referrer_created_at": "create_time"},
    ),
    "manager": ("manager_id", {"manager_name": "nick_name"}),
}
_COUNT_COLUMNS = ("variant_copies", "key_copies", "variant_no")

# Maximum number of rows that a single row is exploded into at once.
MAX_COPIES_PER_CHUNK = 1 << 16
# Broadcast the manager lookup if it has at most this many rows.
_MANAGER_COUNT_THRESHOLD = 100_000


def enrich(entries: DataFrame, tables: Tables) -> DataFrame:
    """Add names, phones, sign-up time and both cities, with one row per combination of matches."""
    for role, lookup_df in _build_role_tables(tables, ENRICHED_COLUMNS).items():
        entries = lookup(entries, lookup_df, _LOOKUP_ROLES[role][0])
    return entries.fillna({"cost_city": ""})


def get_referenced_accounts(entries: DataFrame) -> DataFrame:
    """Return the distinct ``openid`` values referenced by decoded entries in any role."""
    account_ids = entries.selectExpr(
        "explode(array(invitee_id, referrer_id, manager_id)) AS openid"
    )
    return account_ids.distinct()


def prune_lookups_for_batch(
    batch: DataFrame, tables: Tables, scratch: ScratchFolder
) -> Tables:
    """Filter accounts and sign-ups to those referenced by the batch, scanning each table once."""
    accounts = scratch.stage(get_referenced_accounts(batch)).rows
    pruned_tables = {
        name: scratch.stage(among(tables[name], accounts)).rows
        for name in ("users", "referrers")
    }
    return tables.replacing(**pruned_tables)


def build_counted_lookups(
    tables: Tables, columns: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Build a deduplicated lookup table for each join key, with one row per key and variant.

    A variant is a distinct combination of the values in ``columns``. ``variant_copies`` is the
    number of rows the variant produces per entry, and ``key_copies`` is the total across the key's
    variants. ``variant_no`` is 1 for the first variant in ascending order, nulls first.
    """
    return _count_role_variants(_build_role_tables(tables, columns))


def build_pruned_lookups(
    entries: DataFrame, tables: Tables, columns: Collection[str]
) -> dict[str, DataFrame]:
    """Build counted lookups valid only for these decoded entries, which are scanned for their keys.

    Few accounts are referrers and fewer are managers, so Bloom filters prune those lookups before
    the shuffle. The manager lookup is materialised eagerly and is usually small enough to
    broadcast, which avoids a shuffle of the entries.
    """
    role_tables = _build_role_tables(tables, columns)
    for role in ("referrer", "manager"):
        role_tables[role] = apply_bloom_filter(
            role_tables[role], entries.select(_LOOKUP_ROLES[role][0])
        )
    lookups = _count_role_variants(role_tables)
    managers = checkpoint(lookups["manager_id"])
    lookups["manager_id"] = (
        broadcast(managers)
        if managers.count() <= _MANAGER_COUNT_THRESHOLD
        else managers
    )
    return lookups


def add_copy_counts(entries: DataFrame, tables: Tables) -> DataFrame:
    """Add ``copies``, the number of rows each decoded entry fans out to when enriched."""
    return join_lookups(entries, build_counted_lookups(tables))


def join_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    multiplier_sql: str = "variant_copies",
) -> DataFrame:
    """Left-join counted lookups, multiplying ``copies`` by ``multiplier_sql`` on each match."""
    if "copies" not in df.columns:
        df = df.withColumn("copies", F.expr("1L"))
    for key, lookup_df in lookups.items():
        updates = {"copies": F.expr(f"copies * coalesce({multiplier_sql}, 1)")}
        if "cost_city" in lookup_df.columns:
            updates["cost_city"] = F.expr("coalesce(cost_city, '')")
        df = lookup(df, lookup_df, key).withColumns(updates).drop(*_COUNT_COLUMNS)
    return df


def expand_copies(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column.

    To avoid skew, rows with very high counts are first split into chunks and repartitioned. If
    ``order_by`` is set, the sort distributes the chunks and the result is sorted by that column.
    """
    if order_by:
        chunks = _split_into_chunks(df).orderBy(order_by, "piece").drop("piece")
    else:
        is_large = col("copies") > MAX_COPIES_PER_CHUNK
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = (
            _split_into_chunks(df.where(is_large))
            .drop("piece")
            .repartition(num_partitions)
        )
        chunks = df.where(~is_large).union(repartitioned)
    copy_index = F.expr("explode(sequence(1L, copies, 1L))")
    return chunks.withColumn("copies", copy_index).drop("copies")


def _split_into_chunks(df: DataFrame) -> DataFrame:
    for chunk_size in (MAX_COPIES_PER_CHUNK**2, MAX_COPIES_PER_CHUNK):
        df = df.withColumn(
            "piece", F.expr(f"explode(sequence(0L, (copies - 1) div {chunk_size}))")
        )
        df = df.withColumn(
            "copies", F.expr(f"least(copies - piece * {chunk_size}, {chunk_size})")
        )
    return df


def map_to_cost_city(df: DataFrame, city_rules: DataFrame, column: str) -> DataFrame:
    """Map each city to the city charged for its costs (non-recursively), and null to ``''``."""
    city_mapping = city_rules.selectExpr(f"city_name AS {column}", "charge_to")
    cost_city = F.expr(f"coalesce(charge_to, {column}, '')")
    return (
        lookup(df, city_mapping, column).withColumn(column, cost_city).drop("charge_to")
    )


def _build_role_tables(
    tables: Tables, columns: Collection[str]
) -> dict[str, DataFrame]:
    """Build a table per role with its join key first, then the values needed for ``columns``."""
    users = tables.users
    cities = tables.cities.withColumnRenamed("id", "city_id")
    sources = {"signup": lookup(tables.referrers, cities, "city_id"), "cost": cities}
    if "cost_city" in columns:
        sources["cost"] = map_to_cost_city(cities, tables.city_rules, "city_name")
    role_tables = {}
    for role, (key, column_mapping) in _LOOKUP_ROLES.items():
        source_df, value_columns = sources.get(role, users), list(column_mapping)
        # Variants are sorted by the value columns in order, so only trailing ones can be pruned.
        while value_columns and value_columns[-1] not in columns:
            value_columns.pop()
        value_exprs = (f"{column_mapping[name]} AS {name}" for name in value_columns)
        role_tables[role] = source_df.selectExpr(
            f"{source_df.columns[0]} AS {key}", *value_exprs
        )
    return role_tables


def _count_role_variants(role_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    counted_lookups = {role: _count_variants(df) for role, df in role_tables.items()}
    # Referrer accounts and sign-ups share a join key, so combining them first saves a ledger join.
    signup_aliases = {name: f"signup_{name}" for name in _COUNT_COLUMNS}
    product_exprs = {
        name: f"coalesce({name}, 1L) * coalesce({signup_aliases[name]}, 1)"
        for name in _COUNT_COLUMNS
    }
    counted_lookups["referrer"] = (
        counted_lookups["referrer"]
        .join(
            counted_lookups.pop("signup").withColumnsRenamed(signup_aliases),
            "referrer_id",
            "full",
        )
        .withColumns({name: F.expr(expr) for name, expr in product_exprs.items()})
        .drop(*signup_aliases.values())
    )
    return {_LOOKUP_ROLES[role][0]: df for role, df in counted_lookups.items()}


def _count_variants(df: DataFrame) -> DataFrame:
    key, *value_columns = df.columns
    variants = df.where(all_not_null(key)).groupBy(key, *value_columns).count()
    if value_columns:
        window_spec = f"PARTITION BY {key} ORDER BY {', '.join(value_columns)}"
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        total_sql = f"sum(count) OVER ({window_spec} {full_frame})"
        rank_sql = f"row_number() OVER ({window_spec})"
    else:
        variants = variants.where("count > 1")
        total_sql = "count"
        rank_sql = "1"
    return variants.selectExpr(
        key,
        *value_columns,
        "count AS variant_copies",
        f"{total_sql} AS key_copies",
        f"{rank_sql} AS variant_no",
    )
