"""Cross-document passage deduplication using Aho-Corasick automata.

Duplicate passages are first verified by exact word comparison; see ``recurrence``. The corpus is
then split into small shards. Each shard compiles its documents' verified passages into an automaton
and scans its documents to locate every occurrence. This keeps automata small and scans each
document only once, regardless of corpus size.

The duplicated fraction of each document grows with the corpus, so the cost per duplicate word must
stay low: adjacent spans are merged into one passage, and each word is encoded as two characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from vouchbook.llm.batches import concat_ranges, run_starts, with_computed_columns
from vouchbook.llm.corpus import (
    join_annotations,
    deduplicate_by_id,
    aggregate_by_document,
    unique_column_name,
)
from vouchbook.llm.hashing import SymbolSequences, byte_symbols, word_bounds
from vouchbook.llm.recurrence import (
    FRAGMENTS_PER_GROUP,
    WindowConfig,
    find_duplicate_spans,
    merge_spans,
    outside,
)

_SHARD_BYTES = 1 << 17
# A very long document can exceed this passage limit, in which case several automata scan it.
_AUTOMATON_PASSAGES = 1 << 14
# Approximate maximum number of windows merged into a passage, which bounds automaton depth.
_PASSAGE_WINDOWS = 64


def dedup_passages(
    docs: DataFrame,
    length: int = 13,
    anchor: int = 6,
    group_fragments: int = FRAGMENTS_PER_GROUP,
) -> DataFrame:
    """Remove every ``length``-word n-gram that also occurs in a document with a smaller id.

    Words are split on any ASCII whitespace and must match exactly. Duplicates are detected on the
    original input, and repeats within a single document are ignored. Returns the documents with:

    * ``text``: the text without those words and their trailing whitespace. Nulls are preserved.
    * ``n_words``: the word count before deduplication.
    * ``removed_spans``: the maximal removed spans, as half-open ``start`` and ``end`` word offsets.

    ``anchor`` and ``group_fragments`` only affect performance; see ``recurrence``.
    """
    docs = deduplicate_by_id(docs)
    window_config = WindowConfig(length, min(anchor, length), of_words=True)
    is_duplicate = partial(_in_earlier_document, length)
    duplicates = find_duplicate_spans(
        docs, window_config, is_duplicate, True, group_fragments
    )
    spans_col = unique_column_name(docs, "stretches")
    span = struct("start", "windows", "merged")
    return with_computed_columns(
        join_annotations(
            docs, aggregate_by_document(duplicates, collect_list(span).alias(spans_col))
        ),
        [col("text").cast("binary"), col("doc_id"), col(spans_col)],
        partial(_dedup_shard, length),
        "text string, n_words long, removed_spans array<struct<start: long, end: long>>",
        drop=[spans_col],
        slice_size=_SHARD_BYTES,
    )


def _in_earlier_document(length: int, fragments: pa.RecordBatch) -> np.ndarray:
    """Dictionary-encode words, then n-grams, and flag n-grams first seen in an earlier document."""
    words = pc.split_pattern(fragments["text"], b" ")
    counts = fragments["windows"].to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    ngrams = sliding_window_view(word_ids, length)[
        concat_ranges(words.offsets.to_numpy()[:-1], counts)
    ]
    keys = pa.Array.from_buffers(
        pa.binary(ngrams[0].nbytes), len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    ngram_ids = keys.dictionary_encode().indices.to_numpy()
    doc_ids = np.repeat(fragments["doc_id"].to_numpy(), counts)
    first_doc_ids = doc_ids[run_starts(np.maximum.accumulate(ngram_ids))]
    return first_doc_ids[ngram_ids] < doc_ids


def _dedup_shard(
    length: int, texts: pa.Array, ids: pa.Array, stretches: pa.Array
) -> tuple[list, np.ndarray, list]:
    shard, ids = byte_symbols(texts.fill_null(b"")), ids.to_pylist()
    starts, ends = word_bounds(shard)
    word_offsets = np.searchsorted(starts, shard.offsets)
    encoded = _encode_words_as_chars(shard, starts, ends)
    encoded_docs = [
        encoded[2 * start : 2 * end] for start, end in pairwise(word_offsets.tolist())
    ]

    # A passage that is a duplicate in one document is also a duplicate in any with a greater id.
    min_doc_ids = {}
    for row, start, end in _iter_passages(stretches, length):
        passage = encoded_docs[row][2 * start : 2 * end]
        min_doc_ids[passage] = min(ids[row], min_doc_ids.get(passage, ids[row]))

    patterns = list(min_doc_ids.items())
    matches = [[] for _ in ids]
    for batch_start in range(0, len(patterns), _AUTOMATON_PASSAGES):
        automaton = ahocorasick.Automaton()
        for passage, min_doc_id in patterns[
            batch_start : batch_start + _AUTOMATON_PASSAGES
        ]:
            automaton.add_word(passage, (len(passage) // 2, min_doc_id))
        automaton.make_automaton()
        for encoded_doc, doc_id, doc_matches in zip(encoded_docs, ids, matches):
            for end_index, (n_words, min_doc_id) in (
                automaton.iter(encoded_doc) if doc_id is not None else ()
            ):
                if doc_id >= min_doc_id:
                    doc_matches.append(
                        (end_index // 2 + 1 - n_words, end_index // 2 + 1)
                    )

    spans = list(map(merge_spans, matches))
    deduped_texts = []
    for text, doc_spans, offset, word_range in zip(
        texts.to_pylist(), spans, shard.offsets, pairwise(word_offsets)
    ):
        deduped_texts.append(
            _remove_word_spans(text, starts[slice(*word_range)] - offset, doc_spans)
        )
    return deduped_texts, np.diff(word_offsets), spans


def _encode_words_as_chars(
    shard: SymbolSequences, starts: np.ndarray, ends: np.ndarray
) -> str:
    """Encode the words as a string, with a unique two-character code per distinct word.

    The two characters use disjoint alphabets, so matches align with word boundaries. The first
    alphabet is small because the automaton searches a state's transitions linearly.
    """
    if not len(starts):
        return ""
    bounds = np.column_stack([starts, ends]).ravel()
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(shard.values)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    words = words_and_gaps.take(np.arange(0, len(bounds), 2))
    word_ids = words.dictionary_encode().indices.to_numpy()
    code_points = np.column_stack(
        [ord("0") + (word_ids & 31), 0x10000 + (word_ids >> 5)]
    )
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _iter_passages(stretches: pa.Array, length: int) -> Iterator[tuple[int, int, int]]:
    """Combine adjacent spans into passages and return each one's row index and word range.

    Spans flagged as ``merged`` stay separate so the automaton also finds their other occurrences.
    """
    rows = pc.list_parent_indices(stretches).to_numpy()
    starts, counts, merged = (
        field.to_numpy(False) for field in stretches.flatten().flatten()
    )
    order = np.lexsort((starts, rows))
    rows, starts, ends, merged = (
        rows[order],
        starts[order],
        (starts + counts)[order],
        merged[order],
    )

    is_start = merged | np.roll(merged, 1) | (starts != np.roll(ends, 1))
    for group_keys in (rows, starts // _PASSAGE_WINDOWS):
        is_start[run_starts(group_keys)] = True
    ends = ends[np.roll(is_start, -1)] + length - 1
    return zip(rows[is_start].tolist(), starts[is_start].tolist(), ends.tolist())


def _remove_word_spans(
    text: bytes | None, starts: np.ndarray, spans: list[tuple[int, int]]
) -> str | None:
    if spans:
        text = b"".join(
            outside(text, np.append(starts, len(text))[np.array(spans)].tolist())
        )
    return None if text is None else text.decode(errors="replace")
