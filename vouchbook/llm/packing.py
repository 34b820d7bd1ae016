"""Best-fit bin packing of tokenised documents into training sequences.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Chunks of equal length are interchangeable, so best-fit decreasing is planned on
the length histogram, whose size does not depend on the corpus. Chunks are then assigned to slots by
their rank among chunks of the same length. The result matches a single global best-fit pass.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from vouchbook.llm.batches import (
    WorkerCache,
    map_batches,
    lengths_to_offsets,
    iter_slices,
)
from vouchbook.llm.corpus import named, columns_except, sanitized_text, workspace
from vouchbook.llm.word_cache import MAX_SLICE_BYTES, WordEncodingCache
from vouchbook.operators.ordered import OrderedGroups, running_count

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 500


class SlotAllocation(NamedTuple):
    """Slots in consecutive sequences for ``pieces`` equal-length chunks, ``each`` per sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Empty or null text yields only ``end_id``.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file on the machine that submits the job.
        by_word: Tokenise each distinct word once, which is several times faster. Only correct for
            tokenizers that split on whitespace and discard it.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerCache(
        docs.sparkSession, _build_word_cache if by_word else _load_tokenizer, definition
    )
    eos = np.array([end_id], _TOKEN_ID_DTYPE).tobytes()
    bytes_per_chunk = capacity * _TOKEN_ID_DTYPE.itemsize

    def encode(texts: pa.Array) -> list[bytes]:
        if by_word:
            return encoder.get().encode(pc.ascii_split_whitespace(texts)).to_pylist()
        encode_text = partial(encoder.get().encode, add_special_tokens=False)
        return [
            np.array(encode_text(text).ids, _TOKEN_ID_DTYPE).tobytes()
            for text in texts.to_pylist()
        ]

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in (
            rows for batch in batches for rows in iter_slices(batch, 1, MAX_SLICE_BYTES)
        ):
            encoded_docs = (ids + eos for ids in encode(rows["text"]))
            chunks = [
                (doc_id, start // bytes_per_chunk, ids[start : start + bytes_per_chunk])
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded_docs)
                for start in range(0, len(ids), bytes_per_chunk)
            ]
            yield list(zip(*chunks))

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return map_batches(
        texts, chunk_documents, "doc_id long, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {_TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def pack(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset`` within that sequence.

    ``chunks`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Equal-length
    chunks are assigned in ``doc_id``, ``piece`` order; duplicate rows each get their own slot.
    """
    spark = chunks.sparkSession
    row = struct(*map(named, columns_except(chunks, "sequence_id", "offset"))).alias(
        "row"
    )
    with workspace(spark, "packing") as scratch:
        chunks = scratch.stage(chunks.select("length", "doc_id", "piece", row)).rows
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(chunks.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        by_length = OrderedGroups.of(chunks, keys=["length"], order=["doc_id", "piece"])

    # The plan's size is bounded by the capacity alone; see ``plan_slots``.
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots = broadcast(
        spark.createDataFrame(pa.table(list(plan.T), names=SlotAllocation._fields))
    )
    assigned = (
        by_length.with_values(number=running_count())
        .rows()
        .join(slots, "length")
        .withColumn("slot", expr("number - 1 - first_rank"))
        .where("slot >= 0 AND slot < pieces")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + slot div each AS sequence_id",
        "first_offset + slot % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and chunk ``lengths`` in order."""
    chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.length AS lengths",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit decreasing packing from a histogram of chunk lengths.

    Sequences with the same free space are handled as one run. Each length adds at most three runs,
    and filling a run at least halves its free space, so the plan has O(capacity * log(capacity))
    entries.
    """
    plan, n_sequences = [], 0
    runs: list[tuple[int, int, int]] = []
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_chunks:
            best_fit = bisect.bisect_left(runs, (length,))
            if best_fit < len(runs):
                free_space, run_start, run_size = runs.pop(best_fit)
            else:
                free_space = capacity
                run_start = n_sequences
                run_size = -((rank - n_chunks) // (capacity // length))
                n_sequences += run_size
            # Adding a chunk reduces a sequence's free space, so it stays the best fit while more fit.
            per_sequence = free_space // length
            n_assigned = min(n_chunks - rank, per_sequence * run_size)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    n_assigned,
                    run_start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_assigned

            n_filled, remainder = divmod(n_assigned, per_sequence)
            n_used = n_filled + (remainder > 0)
            for run in (
                (free_space - per_sequence * length, run_start, n_filled),
                (
                    free_space - remainder * length,
                    run_start + n_filled,
                    n_used - n_filled,
                ),
                (free_space, run_start + n_used, run_size - n_used),
            ):
                if run[0] and run[2]:
                    bisect.insort(runs, run)
    return plan


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_word_cache(definition: str) -> WordEncodingCache:
    return WordEncodingCache(partial(_encode_words, _load_tokenizer(definition)))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        ids, token_starts = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes(), [
            s for s, _ in encoding.offsets
        ]
        word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
        byte_offsets = (
            np.searchsorted(token_starts, word_starts) * _TOKEN_ID_DTYPE.itemsize
        )
        yield from (ids[start:end] for start, end in pairwise(byte_offsets.tolist()))
