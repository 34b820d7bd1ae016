"""Case normalisation to match a source database with a case-insensitive collation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

from vouchbook.functions.text import ascii_lower, recode
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables


def normalise_case(tables: Tables, rules: Rules = DEFAULT_RULES) -> Tables:
    """Normalise the case of order numbers, codes and the deleted status.

    Any batch job using the result ignores ASCII case when comparing these values. Order numbers
    are lowercased. Accounts, cities and names are unchanged.
    """

    def to_canonical_case(column: str, canonical_values: Iterable[str]) -> Column:
        return recode(
            col(column), {value: value for value in canonical_values}, ignore_case=True
        )

    order_num = ascii_lower(col("order_num"))
    rewards = tables.rewards.withColumns(
        {
            "order_num": order_num,
            "order_type": to_canonical_case("order_type", rules.billing_labels),
            "channel_level": to_canonical_case("channel_level", rules.tier_labels),
            "record_type": to_canonical_case("record_type", rules.record_labels),
            "status": to_canonical_case("status", ["deleted"]),
        }
    )
    overrides = tables.override_orders.withColumn("order_num", order_num)
    return tables.replacing(rewards=rewards, override_orders=overrides)
