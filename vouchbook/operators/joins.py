"""Join and union helpers that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum Bloom filter size in 64-bit words (one per row), regardless of the number of keys.
_BLOOM_FILTER_CAPACITY = 1 << 19


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    No broadcast is forced. Spark broadcasts ``lookup_df`` if it is small enough, and otherwise
    shuffles both sides and splits skewed partitions across tasks.

    AQE skew join handling applies only when both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A plain join to a per-key aggregate, or one followed by
    a step on the same key, shares that step's partitioning, so skewed partitions are not split.
    To prevent this, the lookup and output keys are wrapped in expressions opaque to the optimizer.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    eq_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {eq_op} {_opaque_key_expr(key_aliases[key])}" for key in keys
        )
    )
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
    return joined.withColumns({key: expr(_opaque_key_expr(key)) for key in keys})


def among(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``df`` to ``keys_df`` on all columns of ``keys_df``, which is read twice.

    A plain semi join shuffles all rows once ``keys_df`` is too large to broadcast. Prefiltering
    with a Bloom filter limits the shuffle to the matching rows and a few false positives.
    """
    return lookup(
        apply_bloom_filter(df, keys_df), keys_df, keys_df.columns, "left_semi"
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows that may match ``keys_df`` without shuffling ``df``; ``left_anti`` keeps the rest.

    The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, but
    the false positive rate climbs beyond a few million keys.
    """
    keys_sql = ", ".join(f"`{name}`" for name in keys_df.columns)
    key_hash = f"xxhash64({keys_sql})"
    slot = f"{key_hash} & {_BLOOM_FILTER_CAPACITY - 1}"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    mask = " | ".join(bits)
    cast_keys = keys_df.to(df.select(*keys_df.columns).schema.toNullable())
    bloom = cast_keys.groupBy(expr(slot).alias("_slot")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return df.join(
        broadcast(bloom), expr(f"({slot}) = _slot AND ({mask}) & ~_bits = 0"), how
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _opaque_key_expr(key: str) -> str:
    """Return a SQL expression equal to ``key`` that the optimizer does not simplify away."""
    return f"greatest(`{key}`, NULL)"
