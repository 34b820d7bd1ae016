"""Near-duplicate document detection using MinHash LSH with banding.

Documents whose signatures match in an entire band are candidates. Candidates are verified against
their signatures and then their full shingle sets, so there are no false positives. With the
defaults, the false negative rate is about three per million for pairs exactly at the threshold, and
lower for more similar pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vouchbook.llm.batches import (
    map_groups,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    iter_slices,
    with_computed_columns,
)
from vouchbook.llm.buckets import linked_components, drop_singleton_buckets
from vouchbook.llm.corpus import deduplicate_by_id, materialize, text_bytes, workspace
from vouchbook.llm.hashing import byte_symbols, hash_ngrams, mix64, word_symbols
from vouchbook.operators.joins import lookup

# Approximate number of documents on each side of a tile. Long documents count as several.
_TILE_SIDE = 1024
_SHINGLES_PER_WEIGHT = 1000
# Pairs whose signature agreement is up to this many standard deviations below the threshold pass.
_SIGNATURE_SLACK = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and signature parameters for near-duplicate detection.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z
    lower-cased. A shorter document is a single shingle, and one without words has an empty set. Two
    non-empty sets are linked if their Jaccard similarity is at least ``min_percent`` percent.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def minima(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def min_agreement(self) -> float:
        """The number of signature positions that must match before the full sets are compared."""
        threshold = self.min_percent / 100
        return self.minima * threshold - _SIGNATURE_SLACK * math.sqrt(
            self.minima * threshold * (1 - threshold)
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set of a text."""
        words = text.lower().split()
        length = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(length)))))

    def hashed_shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's full shingle set as sorted 64-bit hashes."""
        words = word_symbols(
            pa.array([text.lower() for text in texts.to_pylist()], pa.binary())
        )
        ngrams = hash_ngrams(words.values, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                hashes = np.sort(ngrams[start : end - self.shingle_words + 1])
                shingle_sets.append(hashes[run_starts(hashes)])
            else:
                shingle_sets.append(hash_ngrams(words.values[start:end], end - start))
        return shingle_sets

    def suffices(
        self, overlap: ArrayLike, left_size: ArrayLike, right_size: ArrayLike
    ) -> ArrayLike:
        """Check whether non-empty sets with these sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Check two texts' exact shingle sets against the threshold. Both must contain words."""
        left = self.shingles(left_text)
        right = self.shingles(right_text)
        return self.suffices(len(left & right), len(left), len(right))


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. A document without words forms its own component. Rows with a null id are kept and belong
    to no component.
    """
    return _compute_duplicate_groups(deduplicate_by_id(docs), minhash)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _compute_duplicate_groups(docs, minhash).where("NOT kept").select("doc_id")
    )
    return docs.join(
        materialize(duplicate_ids, "near-duplicates"), "doc_id", "left_anti"
    )


def _compute_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_bytes().alias("text")
    )
    schema = "n_shingles long, digest binary, signature binary"
    with workspace(docs.sparkSession, "minhash") as scratch:
        staged_sketches = scratch.stage(
            with_computed_columns(
                texts,
                [col("text")],
                partial(_compute_signatures, minhash),
                schema,
                drop=["text"],
            )
        )
        sketches = scratch.stage(
            _mark_exact_duplicates(staged_sketches.rows), staged_sketches
        ).rows
        originals = sketches.where("id = original AND n_shingles > 0")
        members = scratch.stage(_band_buckets(originals, minhash)).rows
        bucketed = originals.join(members.select("id").distinct(), "id", "left_semi")
        candidates = scratch.stage(
            bucketed.select("id", "signature").join(texts, "id")
        ).rows

        verify = partial(_verify_candidates, minhash, candidates)
        components = linked_components(members, verify, scratch, _TILE_SIDE)
        groups = lookup(
            sketches, components.toDF("original", "component"), "original"
        ).selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(component, original) AS component_id",
            "id <=> coalesce(component, original) AS kept",
        )
        return materialize(groups, "minhash-groups")


def _compute_signatures(
    minhash: MinHash, texts: pa.Array
) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """Compute each text's shingle count, digest and MinHash signature (16 bits per minimum)."""
    shingle_sets = minhash.hashed_shingles(texts)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    keys = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]

    # Multiply-add hash family: x -> (a * x + b) mod 2^32, with a odd.
    coefficients = (
        mix64(np.arange(1, minhash.minima + 1, dtype=np.uint64))
        .view("<u4")
        .reshape(-1, 2)
    )
    minima = np.empty((minhash.minima, len(starts)), np.uint32)
    hashed = np.empty_like(keys)
    for (multiplier, increment), row in zip(coefficients, minima):
        np.multiply(keys, multiplier | 1, out=hashed)
        hashed += increment
        np.minimum.reduceat(hashed, starts, out=row)
    signatures = np.zeros((len(texts), minhash.minima), "<u2")
    signatures[sizes > 0] = minima.T
    digests = [hashlib.sha256(text).digest() for text in texts.to_pylist()]
    return sizes, digests, [signature.tobytes() for signature in signatures]


def _mark_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Add the smallest id with identical text as ``original``; only originals are searched."""
    min_ids = sketches.groupBy("digest").agg(F.min("id").alias("first"))
    return lookup(sketches, min_ids, "digest").selectExpr(
        "id",
        "n_shingles",
        "signature",
        "if(n_shingles > 0 AND first < id, first, id) AS original",
    )


def _band_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign documents to LSH buckets by signature band, dropping singleton buckets.

    Near duplicates match in many bands, so their buckets largely overlap. Buckets with the same
    smallest member are merged to avoid processing the group once per band.
    """
    band_bytes = 2 * minhash.band_rows
    bands = sketches.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    members = bands.selectExpr(
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "id",
        f"1 + n_shingles div {_SHINGLES_PER_WEIGHT} AS weight",
    )
    return drop_singleton_buckets(members).withColumn("bucket", col("pivot")).distinct()


def _verify_candidates(
    minhash: MinHash, candidates: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return the tiles' verified edges. Text is joined only for pairs whose signatures agree."""
    signature_matches = map_groups(
        lookup(tiles, candidates.drop("text"), "id", "inner"),
        "tile",
        partial(_verify_signatures, minhash),
        "tile long, id long, rank long, partners array<long>",
        block_rows=4096,
    )
    return map_groups(
        lookup(signature_matches, candidates.drop("signature"), "id", "inner"),
        "tile",
        partial(_compare_sets, minhash),
        "a long, b long",
        block_rows=256,
    )


def _verify_signatures(minhash: MinHash, block: pa.RecordBatch) -> list:
    """Return rows in pairs that pass the signature filter; left rows list their right matches."""
    ids = block["id"].to_numpy()
    ranks = block["rank"].to_numpy()
    is_left = block["is_left"].to_numpy(False)
    partners = {}
    signatures = (
        byte_symbols(block["signature"]).values.view("<u2").reshape(len(block), -1)
    )
    for rows in _iter_tile_indices(block):
        right_rows = rows[~is_left[rows]]
        for left in rows[is_left[rows]].tolist():
            right = right_rows[ranks[right_rows] > ranks[left]]
            agreement = (signatures[right] == signatures[left]).sum(
                axis=1, dtype=np.int32
            )
            is_candidate = agreement >= minhash.min_agreement
            if is_candidate.any():
                partners[left] = ids[right[is_candidate]]
                partners.update(dict.fromkeys(right[is_candidate].tolist(), ids[:0]))
    matched = block.take(pa.array(list(partners), pa.int64()))
    return [matched["tile"], matched["id"], matched["rank"], list(partners.values())]


def _compare_sets(minhash: MinHash, block: pa.RecordBatch) -> np.ndarray:
    """Return the edges of a spanning forest over each tile's similar pairs.

    Each row is compared with all its candidates at once, using dictionary-encoded shingle hashes.
    Only edges that would merge two components are then checked against the exact shingles.
    """
    ids = block["id"].to_pylist()
    ranks = block["rank"].to_pylist()
    texts = block["text"]
    chunks = iter_slices(block.select(["text"]), 0)
    shingle_sets = [
        hashes for chunk in chunks for hashes in minhash.hashed_shingles(chunk["text"])
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    codes = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    offsets = lengths_to_offsets(sizes)
    row_by_code = np.full(len(codes), -1, np.int32)
    edges = []
    for rows in _iter_tile_indices(block):
        row_by_id, parents = {ids[row]: row for row in rows.tolist()}, {}
        for row in rows.tolist():
            partners = [
                row_by_id[partner]
                for partner in block["partners"][row].values.to_numpy().tolist()
            ]
            if not partners:
                continue
            row_by_code[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                row_by_code[codes[concat_ranges(offsets[partners], sizes[partners])]]
                == row
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
            )
            for partner in compress(
                partners, minhash.suffices(overlap, sizes[row], sizes[partners])
            ):
                left_root = _root(parents, ranks[row])
                right_root = _root(parents, ranks[partner])
                if left_root != right_root and minhash.links(
                    texts[row].as_py(), texts[partner].as_py()
                ):
                    parents[min(left_root, right_root)] = max(left_root, right_root)
                    edges.append((ids[row], ids[partner]))
    return np.array(edges, np.int64).reshape(-1, 2).T


def _iter_tile_indices(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    starts = run_starts(block["tile"].to_numpy()).tolist()
    return (np.arange(start, end) for start, end in pairwise([*starts, len(block)]))


def _root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        node = parents[node]
    return node
