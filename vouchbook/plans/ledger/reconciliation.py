"""Order reconciliation: select which rows of each order to keep.

A row is kept for one of three reasons, recorded in the ``ground`` column:

* ``settled``: it is the latest row of an override (manually settled) order, regardless of kind.
* ``adjustment``: it adjusts a non-override order and has no reversal keyword.
* ``lone``: it is the only row of a non-override order, even if it is a cancellation.

Rows are counted after the lookup joins, so a duplicate account fans a single entry out to several
rows and causes it to be dropped. Reconciliation runs in two steps. The first selects each order's
candidates from the entries alone, using one aggregation instead of a window so that heavily skewed
order numbers are reduced map-side. The second joins the candidates to the lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from vouchbook.functions.text import contains_any
from vouchbook.operators.joins import lookup
from vouchbook.plans.ledger.entries import decode_entries
from vouchbook.plans.ledger.lookups import (
    ENRICHED_COLUMNS,
    LOOKUP_KEYS,
    build_counted_lookups,
    join_lookups,
    build_pruned_lookups,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables

DETAIL_COLUMNS = tuple(
    name
    for name in ENRICHED_COLUMNS
    if name not in ("order_type", "adjust_reason", "reward_id")
)

# Number of copies kept per lookup match. A 'settled' entry keeps one copy of its first variant in
# sort order, and a 'lone' entry is dropped if it fans out to multiple rows.
_KEPT_COPIES_SQL = """CASE ground
    WHEN 'settled' THEN int(variant_no = 1)
    WHEN 'lone' THEN int(key_copies = 1)
    WHEN 'adjustment' THEN variant_copies
END"""

PreAggregator = Callable[[DataFrame], DataFrame]


def build_counted_detail(
    tables: Tables,
    columns: Sequence[str] = DETAIL_COLUMNS,
    rules: Rules = DEFAULT_RULES,
    shrink: PreAggregator | None = None,
) -> DataFrame:
    """Build the reconciled detail for the full ledger. See ``reconcile`` for the output format."""
    return reconcile(
        decode_entries(tables.rewards, rules), tables, columns, rules, shrink
    )


def build_wide_detail(
    tables: Tables,
    columns: Sequence[str] = DETAIL_COLUMNS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``build_counted_detail``, but optimised for callers that keep every row.

    Shuffles cost more than scans in that case, so the ledger is first scanned for its referrer
    and manager keys; see ``build_pruned_lookups``.
    """
    entries = decode_entries(tables.rewards, rules)
    lookups = build_pruned_lookups(entries, tables, columns)
    return apply_lookups(
        select_candidates(entries, tables, columns, rules), lookups, columns
    )


def build_scoped_detail(
    tables: Tables,
    columns: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    shrink: PreAggregator | None = None,
) -> DataFrame:
    """Build the counted detail with ``referrer_city``, omitting referrers from excluded cities."""
    columns = _deduplicate(*columns, "referrer_city")
    return filter_in_scope(
        build_counted_detail(tables, columns, rules, shrink), tables.city_rules
    )


def reconcile(
    entries: DataFrame,
    tables: Tables,
    columns: Sequence[str] = DETAIL_COLUMNS,
    rules: Rules = DEFAULT_RULES,
    shrink: PreAggregator | None = None,
) -> DataFrame:
    """Reconcile decoded entries and return the requested detail columns plus ``copies``.

    Each row represents ``copies`` identical detail rows; use ``expand_copies`` to materialise them.
    If no lookup column is requested, every retained entry appears exactly once.

    Args:
        entries: All decoded entries of the orders to reconcile. Never pre-filter them by date or
            city, because a new entry can invalidate an old one.
        shrink: Optional pre-aggregation step, typically ``aggregate_measures``. It runs before
            the referrer and manager joins to reduce their input size, and must preserve any
            columns it does not recognise.
    """
    lookups = build_counted_lookups(tables, columns)
    return apply_lookups(
        select_candidates(entries, tables, columns, rules), lookups, columns, shrink
    )


def select_candidates(
    entries: DataFrame,
    tables: Tables,
    columns: Sequence[str],
    rules: Rules,
    within: Sequence[str] = (),
) -> DataFrame:
    """Select the entries to keep unless a lookup drops them, with the reason in ``ground``.

    ``within`` lists extra grouping columns that identify ledger versions to reconcile separately.
    """
    entries = entries.where("order_id IS NOT NULL")
    passthrough_columns = _deduplicate(
        *(name for name in columns if name in entries.columns), *LOOKUP_KEYS
    )
    orders = summarise_orders(
        entries, tables, [*within, "order_id"], passthrough_columns, rules
    )
    keep_latest_sql = "is_override OR (order_entries = 1 AND NOT is_plain_adjustment)"
    latest_entries = orders.where(keep_latest_sql).selectExpr(
        *passthrough_columns, "if(is_override, 'settled', 'lone') AS ground"
    )
    return latest_entries.unionByName(
        select_retained_adjustments(entries, tables, passthrough_columns, rules)
    )


def summarise_orders(
    entries: DataFrame,
    tables: Tables,
    keys: Sequence[str],
    passthrough_columns: Sequence[str],
    rules: Rules,
) -> DataFrame:
    """Return the latest entry for each order, with ``order_entries`` and ``is_override``.

    The latest entry has the highest ``ordered_at`` (nulls lowest), then the highest ``reward_id``.
    """
    fields = [
        name
        for name in _deduplicate("ordered_at", "reward_id", *passthrough_columns)
        if name not in keys
    ]
    entries = entries.withColumn(
        "is_plain_adjustment", is_non_reversal_adjustment(rules)
    )
    latest = F.max(struct(*fields, "is_plain_adjustment"))
    orders = entries.groupBy(*keys).agg(
        count("*").alias("order_entries"), latest.alias("latest")
    )
    return orders.join(get_override_orders(tables), "order_id", "left").selectExpr(
        *keys, "order_entries", "latest.*", "is_override IS NOT NULL AS is_override"
    )


def get_override_orders(tables: Tables) -> DataFrame:
    """Return each distinct override ``order_id``, with ``is_override`` set to true."""
    overrides = tables.override_orders.distinct()
    return overrides.selectExpr("order_num AS order_id", "true AS is_override")


def select_retained_adjustments(
    entries: DataFrame, tables: Tables, passthrough_columns: Sequence[str], rules: Rules
) -> DataFrame:
    """Select the non-reversal adjustments of non-override orders, which are always kept."""
    overrides = tables.override_orders.toDF("order_id")
    non_reversal_adjustments = entries.where(is_non_reversal_adjustment(rules))
    adjustments = lookup(non_reversal_adjustments, overrides, "order_id", "left_anti")
    return adjustments.selectExpr(*passthrough_columns, "'adjustment' AS ground")


def apply_lookups(
    candidates: DataFrame,
    lookups: Mapping[str, DataFrame],
    columns: Sequence[str],
    shrink: PreAggregator | None = None,
) -> DataFrame:
    """Join candidates to the counted lookups and compute the ``copies`` to keep for each row."""
    late_lookups = {key: lookups[key] for key in ("referrer_id", "manager_id")}
    early_lookups = {
        key: lookup_df for key, lookup_df in lookups.items() if key not in late_lookups
    }
    if shrink is None:
        # Join invitees first: they add less data than referrers, so the next shuffle is smaller.
        invitee_lookup = {"invitee_id": early_lookups["invitee_id"]}
        joined = join_lookups(
            candidates, invitee_lookup | late_lookups | early_lookups, _KEPT_COPIES_SQL
        )
    else:
        joined = join_lookups(candidates, early_lookups, _KEPT_COPIES_SQL).where(
            "copies > 0"
        )
        required_columns = (
            name
            for name in joined.columns
            if name in (*columns, *late_lookups, "ground", "copies")
        )
        joined = join_lookups(
            shrink(joined.select(*required_columns)), late_lookups, _KEPT_COPIES_SQL
        )
    return joined.where("copies > 0").select(*columns, "copies")


def has_reversal_keyword(rules: Rules) -> Column:
    """Whether a decoded row's adjustment reason contains a reversal keyword."""
    return contains_any(col("adjust_reason"), rules.reversal_keywords)


def is_non_reversal_adjustment(rules: Rules) -> Column:
    """Whether a decoded row is an adjustment with no reversal keyword."""
    return col("record_kind").eqNullSafe(
        rules.record_labels["adjustment"]
    ) & ~has_reversal_keyword(rules)


def excluded_cities(city_rules: DataFrame) -> DataFrame:
    """Return the home cities whose referrers are excluded from reports, as ``referrer_city``."""
    return city_rules.where("is_excluded").selectExpr("city_name AS referrer_city")


def filter_in_scope(detail: DataFrame, city_rules: DataFrame) -> DataFrame:
    """Drop rows whose referrer is from an excluded home city. Unknown home cities are kept."""
    return lookup(detail, excluded_cities(city_rules), "referrer_city", "left_anti")


def _deduplicate(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
