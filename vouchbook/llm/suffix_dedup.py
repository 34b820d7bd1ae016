"""Byte-level substring deduplication using longest previous factor (LPF) arrays.

Among all earlier suffixes, the one with the longest common prefix (LCP) with a given suffix is its
nearest neighbour in suffix order, on either side, that has a smaller position (Crochemore and Ilie,
"Computing Longest Previous Factor in linear time and applications", 2008). No global suffix array
is built: ``recurrence`` partitions the suffixes so that any two with a long common prefix are in
the same block, and each block is sorted independently.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from vouchbook.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    with_computed_columns,
)
from vouchbook.llm.corpus import deduplicate_by_id, aggregate_by_document
from vouchbook.llm.hashing import byte_symbols
from vouchbook.llm.recurrence import (
    FRAGMENTS_PER_GROUP,
    WindowConfig,
    find_duplicate_spans,
    merge_spans,
    outside,
)


def dedup_byte_strings(
    docs: DataFrame,
    length: int = 100,
    anchor: int = 32,
    group_fragments: int = FRAGMENTS_PER_GROUP,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same
    document, where it may overlap. Duplicates are detected on the original input and never cross
    document boundaries. Returns the documents with:

    * ``removed_spans``: the maximal removed spans, as half-open ``start`` and ``end`` byte offsets.
    * ``kept_bytes``: the exact remaining bytes.
    * ``text``: the remaining bytes decoded, dropping partial characters at span boundaries. Nulls
      are preserved.

    ``anchor`` and ``group_fragments`` only affect performance; see ``recurrence``.
    """
    docs = deduplicate_by_id(docs)
    window_config = WindowConfig(length, min(anchor, length), of_words=False)
    duplicates = find_duplicate_spans(
        docs,
        window_config,
        partial(_has_earlier_occurrence, length),
        False,
        group_fragments,
    )
    span = expr(f"struct(start, start + windows + {length - 1} AS end)")
    spans = aggregate_by_document(duplicates, collect_list(span).alias("removed_spans"))
    return with_computed_columns(
        docs.drop("removed_spans").join(spans, "doc_id", "left"),
        [col("text").cast("binary"), expr("coalesce(removed_spans, array())")],
        _remove_byte_spans,
        "text string, kept_bytes binary, removed_spans array<struct<start: long, end: long>>",
        slice_size=1 << 21,
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. Returns their indices in suffix order and the
    LCP array: each suffix's common prefix length with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.int64)
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, floor: int = 1
) -> np.ndarray:
    """Return each suffix's maximum LCP with any earlier suffix, indexed by position.

    Takes the output of ``build_suffix_array``. Factors shorter than ``floor`` are reported as 0,
    which lets most searches stop after one step.
    """
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp, floor)
    right_lcp = _lcp_with_previous_smaller(
        suffix_array[::-1], np.roll(lcp[::-1], 1), floor
    )
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp[::-1])
    return factors


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Return each entry's LCP with the nearest entry to its left that has a smaller position.

    Uses vectorised pointer jumping: an entry that points to a larger position follows that entry's
    pointer, tracking the minimum LCP along the path.
    """
    pointers = np.arange(len(suffix_array)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= floor)
    while len(active := active[suffix_array[pointers[active]] > suffix_array[active]]):
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[min_lcp[active] >= floor]
    return np.where(min_lcp >= floor, min_lcp, 0)


def _has_earlier_occurrence(length: int, fragments: pa.RecordBatch) -> np.ndarray:
    data, offsets = byte_symbols(fragments["text"])
    starts = concat_ranges(offsets[:-1], fragments["windows"].to_numpy())
    return (
        longest_previous_factors(
            *build_suffix_array(data, starts, length), floor=length
        )
        >= length
    )


def _remove_byte_spans(texts: pa.Array, found: pa.Array) -> tuple[list, list, list]:
    spans = list(
        zip(*(bounds.to_numpy().tolist() for bounds in found.flatten().flatten()))
    )
    span_ranges = pairwise(
        lengths_to_offsets(found.value_lengths().to_numpy()).tolist()
    )
    decoded_texts = []
    kept_bytes = []
    removed_spans = []
    for text, (start, end) in zip(texts.to_pylist(), span_ranges):
        removed_spans.append(merge_spans(spans[start:end]))
        chunks = outside(text or b"", removed_spans[-1])
        kept_bytes.append(b"".join(chunks))
        decoded_texts.append(
            text and "".join(chunk.decode(errors="ignore") for chunk in chunks)
        )
    return decoded_texts, kept_bytes, removed_spans
