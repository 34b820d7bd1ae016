"""A word-level encoding cache that avoids tokenising the same word repeatedly."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Larger slices of text have a lower proportion of distinct words.
MAX_SLICE_BYTES = 1 << 22


class WordEncodingCache:
    """Encodes texts word by word, caching the encodings of up to ``capacity`` words.

    Entries are stored in two flat arrays, which use a quarter of the memory of a dictionary.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        capacity: int = 1_000_000,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._encodings = pa.array([], pa.large_binary())

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Return the concatenated word encodings for each text, given as a list of words."""
        words = texts.values.dictionary_encode()
        encodings = self._encodings_of(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, encodings), separator
        )

    def _encodings_of(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        new_encodings = pa.array(
            self._encode_words(misses.to_numpy(False).tolist()), pa.large_binary()
        )
        words = pa.concat_arrays([self._words, misses])
        encodings = pa.concat_arrays([self._encodings, new_encodings])
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        n_retained = (
            len(words) if len(words) <= self._capacity else self._capacity * 3 // 4
        )
        self._words, self._encodings = words[:n_retained], encodings[:n_retained]
        return encodings.take(cache_indices)
