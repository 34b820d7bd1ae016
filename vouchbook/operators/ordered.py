"""Skew-tolerant window functions: running totals, ranks and lag/lead over groups of any size.

A native window function sorts each group in one task. Here rows are first range-partitioned into
blocks by key and sort order, so a large group spans many blocks. Windows are evaluated within each
block, then combined with carry-over values from a table with one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from vouchbook.operators.joins import lookup
from vouchbook.storage.scratch import checkpoint

_BLOCK_COLUMN = "_block"
_DUMMY_GROUP_COLUMN = "_group"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be evaluated over a group spanning several blocks.

    Attributes:
        inside: Computes the value within the row's block, given a window over its ordered rows.
        summary: Aggregates a block to one value, given each row's sort key as a struct.
        outside: Computes the value from other blocks, given their summaries and a window over them.
        combine: Merges the inside and outside values; the latter may be null.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> BlockWindowFunction:
    """Sum a non-null column up to and including the current row."""
    return BlockWindowFunction(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda sort_key: F.sum(value),
        outside=lambda total, window: F.sum(total).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add_block_offset,
    )


def running_count() -> BlockWindowFunction:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> BlockWindowFunction:
    """Sum a non-null column over the whole group."""
    return BlockWindowFunction(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.sum(value),
        outside=lambda total, window: F.sum(total).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        - total,
        combine=_add_block_offset,
    )


def max_before(value: Column) -> BlockWindowFunction:
    """Compute the maximum over the preceding rows."""
    return _max_over_frame(value, _PRECEDING_FRAME)


def group_max(value: Column) -> BlockWindowFunction:
    """Compute the maximum over the whole group."""
    return _max_over_frame(value, _UNBOUNDED_FRAME)


def lag_non_null(value: Column) -> BlockWindowFunction:
    """Get the last non-null value from the preceding rows."""
    return BlockWindowFunction(
        inside=lambda window: F.last(value, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        outside=lambda last, window: F.last(last, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=coalesce,
    )


def lead_value(value: Column) -> BlockWindowFunction:
    """Get the next row's value. Values must be non-null, so wrap a nullable column in a struct."""
    return BlockWindowFunction(
        inside=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        outside=lambda first, window: lead(first).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by the ``order`` columns, ascending with nulls first."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df`` into blocks. Tied rows share a block, so make ``order`` unique.

        Partition boundaries come from a sample. The result is checkpointed eagerly so that all
        downstream steps, including retries, see the same boundaries.
        """
        blocked = df.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
        return cls(checkpoint(blocked), keys, order)

    def with_values(self, **window_funcs: BlockWindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        partition_cols = [*self.keys, _BLOCK_COLUMN]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        # Only a block's first and last groups can span blocks, so the broadcast is at most two
        # rows per block.
        carries = broadcast(self._carries(window_funcs))
        result_cols = {
            name: func.combine(func.inside(window), col(f"_outside_{name}"))
            for name, func in window_funcs.items()
        }
        blocked = (
            lookup(self.blocked, carries, partition_cols, nulls_match=True)
            .withColumns(result_cols)
            .drop(*(f"_outside_{name}" for name in window_funcs))
        )
        return replace(self, blocked=blocked)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows; subsequent window functions see only the remaining rows."""
        return replace(self, blocked=self.blocked.where(condition))

    def run_starts(
        self, state: Column, **window_funcs: BlockWindowFunction
    ) -> OrderedGroups:
        """Apply window functions, then keep the first row of each run with the same ``state``."""
        state = struct(state.alias("state"))
        with_prev_state = self.with_values(
            _state_before=lag_non_null(state), **window_funcs
        )
        starts = with_prev_state.blocked.where(~state.eqNullSafe(col("_state_before")))
        return replace(self, blocked=starts.drop("_state_before"))

    def rows(self) -> DataFrame:
        """Return the rows with the added columns, in no particular order."""
        return self.blocked.drop(_BLOCK_COLUMN)

    def _carries(self, window_funcs: dict[str, BlockWindowFunction]) -> DataFrame:
        """Compute each block's carry-over (``outside``) values for groups that span blocks."""
        sort_key = struct(*self.order)
        window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        summaries = self.blocked.groupBy(*self.keys, _BLOCK_COLUMN).agg(
            *(func.summary(sort_key).alias(name) for name, func in window_funcs.items())
        )
        carries = summaries.select(
            *self.keys,
            _BLOCK_COLUMN,
            count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias("_blocks"),
            *(
                func.outside(col(name), window).alias(f"_outside_{name}")
                for name, func in window_funcs.items()
            ),
        )
        return carries.where("_blocks > 1").drop("_blocks")


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` globally and prepend a consecutive, 1-based row number column.

    Each task numbers its own partition, offset by the row count of the preceding partitions. Ties
    in ``order`` are broken by all other columns. The result stays sorted, ready to be written.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order, *df.columns)
    indexed = checkpoint(
        sorted_df.withColumns(
            {
                _DUMMY_GROUP_COLUMN: lit(0),
                _BLOCK_COLUMN: spark_partition_id(),
                "_id": monotonically_increasing_id(),
            }
        )
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy(_DUMMY_GROUP_COLUMN).orderBy(_BLOCK_COLUMN)
    )
    # One row per partition, so the broadcast is bounded.
    offsets = (
        indexed.groupBy(_DUMMY_GROUP_COLUMN, _BLOCK_COLUMN)
        .agg(count("*").alias("size"), F.max("_id").alias("last_id"))
        .select(_BLOCK_COLUMN, (cumulative_size - col("last_id")).alias("_shift"))
    )
    row_number = (col("_id") + col("_shift")).alias(output_col)
    return indexed.join(broadcast(offsets), _BLOCK_COLUMN).select(
        row_number, *df.columns
    )


def _add_block_offset(inside: Column, outside: Column) -> Column:
    return inside + coalesce(outside, lit(0))


def _max_over_frame(value: Column, frame: tuple[int, int]) -> BlockWindowFunction:
    return BlockWindowFunction(
        inside=lambda window: F.max(value).over(window.rowsBetween(*frame)),
        summary=lambda sort_key: F.max(value),
        outside=lambda block_max, window: F.max(block_max).over(
            window.rowsBetween(*frame)
        ),
        combine=greatest,
    )
