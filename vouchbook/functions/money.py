"""Exact money arithmetic. The ledger stores minor units; reports show major units."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MINOR_UNITS = 100
AMOUNT_TYPE = "decimal(22,2)"
TOTAL_TYPE = "decimal(32,2)"


def to_major_units(minor: Column) -> Column:
    """Convert minor units to a decimal with scale 2; dividing the integer would give a double."""
    return (minor.cast("decimal(19,0)") * lit(Decimal(1) / MINOR_UNITS)).cast(
        AMOUNT_TYPE
    )


def sum_money(amount: Column | str) -> Column:
    """Aggregate the non-null amounts to an exact sum, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
