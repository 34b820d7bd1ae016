"""Grouping operators that use map-side aggregation to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)


def aggregate_measures(rows: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate the named measures, grouping by all other columns."""
    keys = [name for name in rows.columns if name not in measures]
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values (nulls sort lowest).

    Ties are broken by the remaining columns, so the result does not depend on row order.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("latest"))
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in rows.columns)
    )


def find_mismatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two DataFrames with the same columns.

    Only a 128-bit checksum per key is shuffled, as four sums that cannot overflow.
    """
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*left.columns, *map(isnull, left.columns)]
    hashes = [xxhash64(lit(salt), *hash_inputs) for salt in range(2)]
    hash_halves = (
        half for h in hashes for half in (shiftright(h, 32), h.bitwiseAND(2**32 - 1))
    )
    mismatch_flags = array(*(F.sum(col("_sign") * half) != 0 for half in hash_halves))
    return (
        signed.groupBy(key)
        .agg(array_max(mismatch_flags).alias("differs"))
        .where("differs")
        .select(key)
    )
