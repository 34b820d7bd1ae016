"""Exact medians of groups of any size.

Spark's exact ``median`` holds all distinct values of a group in one task's memory. This
implementation ranks the distinct values in parallel and keeps only the middle one or two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from vouchbook.operators.ordered import OrderedGroups, group_sum, running_sum


def median_by_group(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute each group's ``median`` of non-null values as a double, plus any other aggregates.

    ``histogram`` has one row per group and value, with the value's frequency in ``weight_col``.
    The median is the mean of the middle two values for an even count, and null if there are no
    values. The other aggregates run over all histogram rows, including those with null values.
    """
    frequency = when(col(value_col).isNotNull(), col(weight_col)).otherwise(0)
    ranked = OrderedGroups.of(histogram, keys, [value_col]).with_values(
        _reached=running_sum(frequency), _total=group_sum(frequency)
    )
    cumulative = col("_reached")
    total = col("_total")
    is_middle = (2 * cumulative >= total) & (2 * (cumulative - frequency) <= total)
    median = avg(when(is_middle, col(value_col))).cast("double")
    return ranked.rows().groupBy(*keys).agg(median.alias("median"), *aggregates)
