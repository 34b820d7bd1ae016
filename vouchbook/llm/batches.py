"""Helpers for running vectorised code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchbook.llm.corpus import named, columns_except

Built = TypeVar("Built")

# Small enough that working arrays with a few numbers per input byte fit in the CPU cache.
SLICE_SIZE = 1 << 18


def iter_slices(
    batch: pa.RecordBatch, column_index: int, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``size`` bytes or items in the column, excluding the first row."""
    values = batch.column(column_index)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64) // size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its columns as arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), schema=arrow_schema
            )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``block_rows`` rows, never splitting a group.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters when most groups have
    two rows. ``key`` must be a long column, and the caller must bound the group size.
    """

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            merged = pa.concat_batches([*remainder, batch])
            group_starts = run_starts(merged[key].to_numpy())
            block_starts = group_starts[run_starts(group_starts // block_rows)].tolist()
            yield from (
                merged.slice(start, end - start)
                for start, end in pairwise(block_starts)
            )
            remainder = [merged.slice(offset) for offset in block_starts[-1:]]
        yield from remainder

    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned_df, lambda batches: map(func, iter_blocks(batches)), schema
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    drop: Sequence[str] = (),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` with one output row per input row.

    ``func`` receives one array per input column, sliced by the size of the first. Existing columns
    named in ``drop`` or ``schema`` are dropped; the rest pass through.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough_cols = columns_except(df, *drop, *added_schema.names)
    input_start = len(passthrough_cols)
    names = [*passthrough_cols, *added_schema.names]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, input_start, slice_size):
                computed = _cast_to_schema(
                    func(*batch_slice.columns[input_start:]), arrow_schema
                )
                yield pa.record_batch(
                    [*batch_slice.columns[:input_start], *computed], names=names
                )
        _release_memory()

    input_df = df.select(*map(named, passthrough_cols), *input_cols)
    input_df = input_df.toDF(*(f"c{index}" for index in range(len(input_df.columns))))
    return input_df.mapInArrow(
        process_partition,
        StructType([*(df.schema[name] for name in passthrough_cols), *added_schema]),
    )


class WorkerCache(Generic[Built]):
    """Lazily builds an object from broadcast data once per Python worker, reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Built], data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        """Return this worker's cached object, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _release_memory() -> None:
    """Release unused Arrow memory for other steps, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def _cast_to_schema(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
