"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored together, one bit per language in each cell, so a single lookup returns a
bitmask of all languages that contain an n-gram. A text's hits are counted per bit. Fuller filters
produce more false positives, so the counts are corrected for each filter's false positive rate.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vouchbook.llm.batches import (
    WorkerCache,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    with_computed_columns,
)
from vouchbook.llm.corpus import sanitized_text, workspace
from vouchbook.llm.hashing import hash_ngrams
from vouchbook.operators.joins import lookup

UNDETERMINED = "und"

_NGRAMS_PER_TILE = 1 << 16
_COUNT_BATCH_BYTES = 1 << 21
# Each 32-bit half of an n-gram's hash indexes one cell.
_PROBES = 2


@dataclass(frozen=True)
class LanguageFilters:
    """A trained language identification model.

    Attributes:
        languages: Language labels, in descending order of training text size.
        orders: The n-gram lengths.
        cells: One row of cells for every eight languages; language ``n`` is bit ``n % 8``.
        false_positives: The false positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positives: np.ndarray


def train_language_filters(
    docs: DataFrame,
    orders: tuple[int, ...] = (1, 3, 5),
    cell_bits: int = 21,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Count the n-grams of all rows with a non-null ``lang``, and build the Bloom filters.

    Given enough text, every n-gram appears in every language. An n-gram is therefore added to a
    filter only if its relative frequency in that language is at least ``min_frequency``, which also
    bounds the number of entries, and at least ``min_ratio`` times its frequency in any other
    language. The model uses ``2 ** cell_bits`` bits per language, regardless of corpus size.
    """
    if not 3 <= cell_bits <= 32 or min_frequency <= 0:
        raise ValueError("cell_bits must be from 3 to 32, and min_frequency positive")
    spark = docs.sparkSession
    labelled = docs.where("lang IS NOT NULL").select(
        sanitized_text().alias("text"), "lang"
    )
    count_ngrams = partial(
        _count_ngrams, WorkerCache(spark, _build_letter_table, None), orders
    )
    with workspace(spark, "languages") as scratch:
        partial_counts = map_batches(
            labelled, count_ngrams, "lang string, gram long, n long"
        )
        counts = scratch.stage(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.rows.groupBy("lang").agg(F.sum("n").alias("total"))
        frequency = col("n") / col("total")
        selected_ngrams = (
            lookup(counts.rows, totals, "lang", "inner")
            .where(frequency >= min_frequency)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
            .where(frequency >= min_ratio * col("highest"))
            .select("lang", "total", "gram")
        )
        filters = selected_ngrams.groupBy("lang").applyInArrow(
            lambda ngrams: _build_bloom_filter(ngrams, cell_bits),
            "lang string, total long, bits binary",
        )
        rows = sorted(filters.collect(), key=lambda row: (-row.total, row.lang))

    cells = np.zeros((-(-len(rows) // 8), 1 << cell_bits), np.uint8)
    fill_ratios = []
    for lang_index, row in enumerate(rows):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        cells[lang_index // 8] |= bits << lang_index % 8
        fill_ratios.append(bits.mean())
    if 1.0 in fill_ratios:
        raise ValueError("a filter is full; raise cell_bits or min_frequency")
    languages = tuple(row.lang for row in rows)
    return LanguageFilters(languages, orders, cells, np.array(fill_ratios) ** _PROBES)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Replace ``text`` with ``lang_pred`` and ``score``, the fraction of n-grams in that language.

    Predicts ``und`` with a score of 0 if the text has no letters or the model has no languages.
    Ties go to the language with more training text.
    """
    letters = WorkerCache(docs.sparkSession, _build_letter_table, None)
    model = WorkerCache(
        docs.sparkSession, lambda fields: LanguageFilters(**fields), vars(filters)
    )
    return with_computed_columns(
        docs,
        [sanitized_text()],
        lambda texts: _predict_language(model.get(), letters.get(), texts),
        "lang_pred string, score double",
        drop=["text"],
    )


def _predict_language(
    filters: LanguageFilters, letters: np.ndarray, texts: pa.Array
) -> tuple:
    if not filters.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    strings = texts.to_pylist()
    # Per-text histograms of the 8-bit masks, for each row of cells.
    histograms = np.zeros((len(filters.cells), len(texts) * 256), np.int64)
    for hashes, row_indices in _iter_ngram_hashes(letters, strings, filters.orders):
        first_probe, second_probe = _bloom_indices(hashes, filters.cells.shape[1])
        for cells, histogram in zip(filters.cells, histograms):
            masks = cells.take(first_probe) & cells.take(second_probe)
            histogram += np.bincount(
                row_indices * 256 + masks, minlength=len(histogram)
            )
    histograms = histograms.reshape(-1, len(texts), 256)
    mask_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    hits = np.hstack(list(histograms @ mask_bits))[:, : len(filters.languages)]

    ngram_counts = np.maximum(histograms[0].sum(axis=1, keepdims=True), 1)
    corrected_misses = (ngram_counts - hits) / (1 - filters.false_positives)
    scores = np.clip(1 - corrected_misses / ngram_counts, 0, 1)
    has_letter = np.array([any(map(str.isalpha, text)) for text in strings])
    predictions = np.array(filters.languages, object)[scores.argmax(axis=1)]
    return (
        np.where(has_letter, predictions, UNDETERMINED),
        scores.max(axis=1) * has_letter,
    )


def _build_letter_table(_: None) -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase, and the rest to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for code_point, character in enumerate(map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[code_point] = ord(character.lower()[0])
    return table


def _iter_ngram_hashes(
    letters: np.ndarray, texts: list[str], orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tiles of n-gram hashes and their row indices, with words delimited by single spaces."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    code_points = letters[code_points]
    starts = lengths_to_offsets([len(text) + 2 for text in texts])[:-1]
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)
    code_points = code_points[keep_mask]
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    for tile_start in range(0, len(code_points), _NGRAMS_PER_TILE):
        for order in orders:
            tile = slice(tile_start, tile_start + _NGRAMS_PER_TILE + order - 1)
            hashes = hash_ngrams(code_points[tile], order)
            end_rows = row_indices[tile][order - 1 :]
            within_text = row_indices[tile][: len(hashes)] == end_rows
            yield hashes[within_text], end_rows[within_text]


def _bloom_indices(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    signed = hashes.view(np.int64)
    return signed & (size - 1), signed >> 32 & (size - 1)


def _count_ngrams(
    letters: WorkerCache[np.ndarray],
    orders: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield per-language n-gram counts for each batch."""
    for batch in batches:
        counts_by_lang = defaultdict(
            lambda: (np.empty(0, np.uint64), np.empty(0, np.int64))
        )
        for batch_slice in iter_slices(batch, 0, _COUNT_BATCH_BYTES):
            for lang in batch_slice["lang"].unique().to_pylist():
                texts = (
                    batch_slice["text"]
                    .filter(pc.equal(batch_slice["lang"], lang))
                    .to_pylist()
                )
                tiles = (
                    hashes
                    for hashes, _ in _iter_ngram_hashes(letters.get(), texts, orders)
                )
                tile_counts = (
                    np.unique(hashes, return_counts=True) for hashes in tiles
                )
                ngrams, counts = map(
                    np.concatenate, zip(counts_by_lang[lang], *tile_counts)
                )
                ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
                counts_by_lang[lang] = ngrams, np.bincount(
                    inverse_indices, counts
                ).astype(np.int64)
        for lang, (ngrams, counts) in counts_by_lang.items():
            yield pa.repeat(lang, len(ngrams)), ngrams.view(np.int64), counts


def _build_bloom_filter(ngrams: pa.Table, cell_bits: int) -> pa.Table:
    bits = np.zeros(1 << cell_bits, bool)
    for indices in _bloom_indices(ngrams["gram"].to_numpy(), len(bits)):
        bits[indices] = True
    packed = pa.array([np.packbits(bits).tobytes()])
    return ngrams.select(["lang", "total"]).slice(0, 1).append_column("bits", packed)
