"""Co-locate identical windows of a corpus so that duplicates can be detected within a task.

A *window* is a fixed number of consecutive bytes or words. Its *anchor*, or minimizer, is the
n-gram inside it with the smallest hash (Schleimer et al., "Winnowing", 2003). Identical windows
share an anchor, as do most adjacent windows, so there are far fewer anchors than windows.

1. Shuffle only the anchors. If an anchor is unique, none of its windows can be a duplicate.
2. Extract the windows around each remaining anchor from their document as one *fragment*.
3. Group fragments by anchor and compare their content with the caller's duplicate detector. Hashes
   are only used for partitioning, so a collision costs time but never changes the result.

Hot anchors are salted across several groups. Windows that are not flagged there may still have a
duplicate in another group, so they are reprocessed in another pass, each as its own anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from vouchbook.llm.batches import (
    map_batches,
    map_groups,
    lengths_to_offsets,
    run_starts,
    iter_slices,
)
from vouchbook.llm.corpus import (
    aggregate_by_document,
    materialize,
    text_bytes,
    workspace,
)
from vouchbook.llm.hashing import (
    SymbolSequences,
    byte_symbols,
    hash_ngrams,
    word_symbols,
)
from vouchbook.operators.grouping import aggregate_measures
from vouchbook.operators.joins import lookup

# A detector receives fragments in corpus order, with ``doc_id``, ``text`` and a ``windows`` count.
# It returns one flag per window, in order: whether it duplicates an earlier window in the batch.
DuplicateDetector = Callable[[pa.RecordBatch], np.ndarray]

FRAGMENTS_PER_GROUP = 2048

_WINDOWS_PER_TILE = 1 << 15
_FRAGMENTS_PER_BLOCK = 512
_TEXT_BYTES_PER_BUCKET = 16 << 20
_SPAN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i2"),
        ("recurs", "?"),
    ]
)


@dataclass(frozen=True)
class WindowConfig:
    """The window size (``length``) and anchor size (``anchor``), in bytes or words.

    Longer anchors match by chance less often, but produce more anchors.
    """

    length: int
    anchor: int
    of_words: bool

    def __post_init__(self) -> None:
        if not 0 < self.anchor <= self.length < _WINDOWS_PER_TILE // 2:
            raise ValueError(
                f"need 0 < anchor length <= window length < {_WINDOWS_PER_TILE // 2}"
            )

    def symbols(self, texts: pa.Array) -> SymbolSequences:
        """Encode the texts as integers, one per byte or word."""
        return word_symbols(texts) if self.of_words else byte_symbols(texts)

    def cut(self, text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        """Extract the text of each (start, window count) span, joining words with single spaces."""
        units = text.split() if self.of_words else text
        overlap = self.length - 1
        fragments = [units[start : start + count + overlap] for start, count in spans]
        return list(map(b" ".join, fragments)) if self.of_words else fragments


def find_duplicate_spans(
    docs: DataFrame,
    windows: WindowConfig,
    judge: DuplicateDetector,
    merge_by_text: bool,
    fragments_per_group: int,
) -> DataFrame:
    """Return the spans of windows that ``judge`` would flag if it ran on the whole corpus at once.

    ``docs`` must have one row per id. Each result row has the ``doc_id``, the ``start`` of the
    first window and the number of ``windows``.

    Args:
        merge_by_text: Set if the detector gives the same result for identical windows within a
            document. A row may then represent several occurrences of its text, and is marked as
            ``merged``. Otherwise the detector must keep only one of each set of identical windows.
        fragments_per_group: Approximate limit on fragments per anchor in one detector call.
    """
    if fragments_per_group < 2:
        raise ValueError("a group must be able to hold two fragments")
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    texts_df = texts_df.where("doc_id IS NOT NULL")
    schema = "doc_id long, start int, windows int, text binary, is_copy boolean"
    detect_duplicates = partial(_detect_block_duplicates, windows, judge)
    duplicate_dfs = []
    with workspace(docs.sparkSession, "recurrence") as scratch:
        candidate_spans = scratch.stage(_find_candidate_spans(texts_df, windows))
        fragments_df = scratch.stage(
            _extract_fragments(texts_df, candidate_spans.rows, windows), candidate_spans
        ).rows
        while True:
            num_groups = ceil(F.count("*") / fragments_per_group).alias("groups")
            hot_anchors = scratch.stage(
                fragments_df.groupBy("anchor").agg(num_groups).where("groups > 1")
            )
            salt = f"pmod(xxhash64(doc_id, start, {len(duplicate_dfs)}), groups)"
            salted_df = lookup(fragments_df, hot_anchors.rows, "anchor").selectExpr(
                *("doc_id", "start", "windows", "text"),
                f"xxhash64(anchor, {salt}) AS group",
                "groups IS NOT NULL AS is_split",
            )
            flagged_df = materialize(
                map_groups(
                    salted_df, "group", detect_duplicates, schema, _FRAGMENTS_PER_BLOCK
                ),
                "copies",
            )
            is_merged = lit(merge_by_text and bool(duplicate_dfs)).alias("merged")
            duplicate_dfs.append(
                flagged_df.where("is_copy").select(
                    "doc_id", "start", "windows", is_merged
                )
            )
            if not hot_anchors.counts["rows"]:
                return reduce(DataFrame.union, duplicate_dfs)
            fragments_df = flagged_df.where("NOT is_copy").withColumn(
                "anchor", xxhash64("text")
            )
            if merge_by_text:
                fragments_df = aggregate_measures(fragments_df, start=F.min("start"))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def outside(text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after sorted, disjoint spans."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _find_candidate_spans(texts_df: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return the spans of windows whose anchor occurs more than once in the corpus.

    Spans are small and numerous, so they are shuffled as binary packets, bucketed by anchor, to
    avoid per-row overhead. The bucket count scales with the corpus to keep bucket sizes stable.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(2 * shuffle_partitions, total_bytes // _TEXT_BYTES_PER_BUCKET)
    pack_spans = partial(_pack_spans_by_bucket, windows, buckets)
    # Packets depend on row order, so sort to keep task retries deterministic.
    texts_df = texts_df.sortWithinPartitions("doc_id")
    packets_df = map_batches(
        texts_df, lambda batches: map(pack_spans, batches), "bucket long, packet binary"
    )
    schema = "anchor long, doc_id long, start int, windows short"
    return packets_df.groupBy("bucket").applyInArrow(_filter_recurring_spans, schema)


def _pack_spans_by_bucket(
    windows: WindowConfig, buckets: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, list]:
    """Pack a batch's spans by bucket, hash-partitioning only the first span of each anchor.

    The rest are already known to recur and are distributed round-robin to avoid hot-anchor skew.
    """
    tiles = (
        tile
        for batch_slice in iter_slices(batch, 1)
        for tile in _iter_anchor_spans(windows, *batch_slice.columns)
    )
    spans = np.concatenate([np.empty(0, _SPAN_DTYPE), *tiles])
    order = np.argsort(spans["anchor"])
    anchor_starts = run_starts(spans["anchor"][order])
    first_occurrences = np.minimum.reduceat(order, anchor_starts)
    is_recurring = np.ones(len(spans), bool)
    is_recurring[first_occurrences] = np.diff(anchor_starts, append=len(spans)) > 1
    spans["recurs"] |= is_recurring
    bucket_ids = np.arange(len(spans)) % buckets
    bucket_ids[first_occurrences] = spans["anchor"][first_occurrences] % buckets

    order = np.sort(bucket_ids << 32 | np.arange(len(spans))) & 0xFFFFFFFF
    bucket_ids, spans = bucket_ids[order], spans.take(order)
    bucket_starts = run_starts(bucket_ids)
    return bucket_ids[bucket_starts], [
        packet.tobytes() for packet in np.split(spans, bucket_starts)[1:]
    ]


def _iter_anchor_spans(
    windows: WindowConfig, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the spans of consecutive windows that share an anchor, one tile at a time."""
    symbols, offsets = windows.symbols(texts)
    ngrams_per_window = windows.length - windows.anchor + 1
    for tile_start in range(0, len(symbols) - windows.length + 1, _WINDOWS_PER_TILE):
        tile = symbols[tile_start : tile_start + _WINDOWS_PER_TILE + windows.length - 1]
        hashes = hash_ngrams(tile, windows.anchor)
        span_starts, positions = _find_minimizers(hashes, ngrams_per_window)
        anchors = hashes[positions].view(np.int64)
        rows = np.searchsorted(offsets, tile_start + positions, "right") - 1

        # Periodic text repeats an anchor every few positions. Merge those spans, up to a limit.
        is_start = np.zeros(len(span_starts), bool)
        for merge_key in (anchors, rows, span_starts // ngrams_per_window):
            is_start[run_starts(merge_key)] = True
        span_starts = span_starts[is_start]
        anchors = anchors[is_start]
        rows = rows[is_start]

        # Tiles cross document boundaries, so keep only the windows inside the anchor's document.
        starts = np.maximum(tile_start + span_starts, offsets[rows])
        ends = tile_start + np.append(
            span_starts[1:], len(hashes) - ngrams_per_window + 1
        )
        window_counts = (
            np.minimum(ends, offsets[rows + 1] - windows.length + 1) - starts
        )
        spans = np.empty(len(span_starts), _SPAN_DTYPE)
        spans["anchor"], spans["doc_id"] = anchors, doc_ids.to_numpy()[rows]
        spans["start"], spans["windows"] = starts - offsets[rows], window_counts
        spans["recurs"] = ~np.append(is_start[1:], True)[is_start]
        yield spans.compress(window_counts > 0)


def _find_minimizers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window and the position of each sliding-window minimum in a tile's hashes."""
    # Pack the position into the low bits so each minimum identifies the leftmost smallest hash.
    minima = hashes >> 16 << 16 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    span_starts = run_starts(minima)
    return span_starts, (minima[span_starts] & 0xFFFF).astype(np.int64)


def _filter_recurring_spans(packets: pa.Table) -> pa.Table:
    spans = np.frombuffer(b"".join(packets["packet"].to_pylist()), _SPAN_DTYPE)
    _, anchor_indices, counts = np.unique(
        spans["anchor"], return_inverse=True, return_counts=True
    )
    spans = spans.compress(spans["recurs"] | (counts[anchor_indices] > 1))
    return pa.table(
        {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names[:-1]}
    )


def _extract_fragments(
    texts_df: DataFrame, spans_df: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Join spans to their documents and add the text that each span covers."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(batch, 1, 1 << 21)
        ):
            span_counts = batch_slice["stretches"].value_lengths().to_numpy()
            anchors, starts, lengths = batch_slice["stretches"].flatten().flatten()
            spans = list(zip(starts.to_numpy().tolist(), lengths.to_numpy().tolist()))
            fragments = []
            for text, (start, end) in zip(
                batch_slice["text"].to_pylist(),
                pairwise(lengths_to_offsets(span_counts)),
            ):
                fragments += windows.cut(text, spans[start:end])
            yield anchors, np.repeat(
                batch_slice["doc_id"].to_numpy(), span_counts
            ), starts, lengths, fragments

    spans_agg = collect_list(struct("anchor", "start", "windows")).alias("stretches")
    joined_df = texts_df.join(aggregate_by_document(spans_df, spans_agg), "doc_id")
    return map_batches(
        joined_df,
        extract,
        "anchor long, doc_id long, start int, windows int, text binary",
    )


def _detect_block_duplicates(
    windows: WindowConfig, judge: DuplicateDetector, block: pa.RecordBatch
) -> tuple:
    """Return a block's duplicate spans, plus one row per window that needs another pass."""
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    window_counts = block["windows"].to_numpy()
    offsets = lengths_to_offsets(window_counts)
    is_duplicate = judge(block)
    is_unresolved = ~is_duplicate & np.repeat(
        block["is_split"].to_numpy(False), window_counts
    )

    is_start = is_unresolved.copy()
    is_start[run_starts(is_duplicate)] = is_start[offsets[:-1]] = True
    span_starts = np.flatnonzero(is_start)
    output_mask = (is_duplicate | is_unresolved)[span_starts]
    span_starts, lengths = (
        span_starts[output_mask],
        np.diff(span_starts, append=offsets[-1])[output_mask],
    )
    rows = np.searchsorted(offsets, span_starts, "right") - 1
    relative_starts = span_starts - offsets[rows]

    fragments = block["text"].to_numpy(False)
    texts = np.full(len(rows), None)
    needs_text = is_unresolved[span_starts]
    texts[needs_text] = fragments[rows[needs_text]]
    partial_rows = np.flatnonzero(needs_text & (lengths < window_counts[rows]))
    for span_indices in np.split(partial_rows, run_starts(rows[partial_rows]))[1:]:
        spans = zip(
            relative_starts[span_indices].tolist(), lengths[span_indices].tolist()
        )
        texts[span_indices] = np.array(
            windows.cut(fragments[rows[span_indices[0]]], spans), object
        )
    doc_ids = block["doc_id"].to_numpy()[rows]
    starts = block["start"].to_numpy()[rows] + relative_starts
    return doc_ids, starts, lengths, texts, is_duplicate[span_starts]
