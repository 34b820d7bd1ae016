"""Convert texts to flat arrays of bytes or word hashes, and hash their n-grams.

A word is a run of bytes other than ASCII whitespace, matching ``bytes.split``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vouchbook.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class SymbolSequences(NamedTuple):
    """Concatenated sequences; sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``length`` symbols, doubling the window each pass."""
    hashes = symbols.astype(np.uint64, copy=False)
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = hashes[:-step] * (_GOLDEN_GAMMA + 2 * window_size)
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return mix64(hashes)


def byte_symbols(texts: pa.Array) -> SymbolSequences:
    """Return a zero-copy view of the bytes of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return SymbolSequences(values, offsets - offsets[0])


def word_bounds(text: SymbolSequences) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in the concatenated texts."""
    in_word = (text.values != ord(" ")) & (
        text.values - ord("\t") > ord("\r") - ord("\t")
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_symbols(texts: pa.Array) -> SymbolSequences:
    """Return a 64-bit hash of each whole word in non-null texts, computed in 8-byte chunks."""
    text = byte_symbols(texts)
    starts, ends = word_bounds(text)
    padded = np.concatenate([text.values, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(text.values), "<u8", padded, strides=1)

    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets_in_word = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + offsets_in_word
    excess_bits = 8 * np.maximum(chunk_starts + 8 - np.repeat(ends, chunk_counts), 0)
    values = uint64_windows[chunk_starts] << excess_bits.view(np.uint64)
    prefix_sums = np.cumsum(
        mix64(values + offsets_in_word.view(np.uint64) * _GOLDEN_GAMMA)
    )[lengths_to_offsets(chunk_counts)[1:] - 1]
    hashes = np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.view(np.uint64)
    return SymbolSequences(mix64(hashes), np.searchsorted(starts, text.offsets))
