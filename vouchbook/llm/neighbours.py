"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

Each vector is stored in the partition that a router ranks highest; see ``routing``. A query probes
several of its top partitions, whose vectors are reranked by exact cosine similarity. The number of
probes needed depends on the data and is tuned against a brute-force search.

Inputs need a long ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if
its id is null, or its vector is null, empty or zero or has a null or non-finite component.
Duplicate ids resolve to the greatest vector. Shorter vectors are treated as zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from vouchbook.llm.batches import (
    map_batches,
    lengths_to_offsets,
    iter_slices,
    with_computed_columns,
)
from vouchbook.llm.corpus import deduplicate_by_id, materialize
from vouchbook.llm.routing import Router, train_router

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_PER_PARTITION = 32
# Matrix products only select candidates; this margin far exceeds their rounding error in a cosine.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """All valid ``rows`` with their ``part``, the router that assigned it, and partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


@dataclass(frozen=True)
class ProbeSelection:
    """The number of partitions to probe per query, and the recall measured on sampled queries."""

    probes: int
    recall: float


def build_index(
    vectors: DataFrame, partitions: int | None = None, sample_size: int = 16_384
) -> VectorIndex:
    """Train a router on at most ``sample_size`` rows, sampled by id hash, and index every row.

    By default the partition count grows with the square root of the row count, up to what the
    sample can support. Increase ``sample_size`` for tables with more than a few million rows.
    """
    vectors = _filter_valid_vectors(vectors)
    row_count = vectors.count()
    sample = _l2_normalize(
        _to_scaled_matrix(_sample_vectors(vectors, sample_size, row_count)["embedding"])
    )
    if partitions is None:
        partitions = min(
            math.isqrt(row_count) // 4, len(sample) // _SAMPLE_PER_PARTITION
        )
    router = train_router(sample, max(1, min(partitions, len(sample))))
    assigned = with_computed_columns(
        vectors,
        [col("embedding")],
        lambda batch: [_rank_partitions(router, batch, 1)[:, 0]],
        "part int",
    )
    rows = materialize(assigned, "vector-index")
    sizes = np.zeros(len(router.bias), np.int64)
    for partition_id, size in rows.groupBy("part").count().collect():
        sizes[partition_id] = size
    return VectorIndex(rows, router, sizes)


def choose_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.96,
    max_queries: int = 256,
) -> ProbeSelection:
    """Find the fewest probes that reach ``target_recall`` on up to ``max_queries`` sampled queries.

    The ground-truth ``k`` nearest neighbours are computed by brute force in one scan of all rows.
    """
    queries = _filter_valid_vectors(queries)
    sample = _sample_vectors(queries, max_queries, queries.count())
    broadcast_sample = index.rows.sparkSession.sparkContext.broadcast(sample)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch, 1)):
            yield _find_nearest(broadcast_sample.value, pa.table(chunk), k)

    ground_truth = _top_k_matches(
        map_batches(index.rows, scan_batches, _MATCH_SCHEMA), k
    )
    # Collects at most ``max_queries * k`` rows to the driver.
    neighbours = (
        index.rows.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "part")
        .collect()
    )
    if not neighbours:
        return ProbeSelection(1, 1.0)
    routes = _rank_partitions(
        index.router, sample["embedding"], len(index.sizes)
    ).tolist()
    route_by_query = dict(zip(sample["vec_id"].to_pylist(), routes))
    required_probes = np.array(
        [route_by_query[query_id].index(part) + 1 for query_id, part in neighbours]
    )
    probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
    return ProbeSelection(probes, float(np.mean(required_probes <= probes)))


def search(
    index: VectorIndex,
    queries: DataFrame,
    probes: int,
    k: int = 5,
    block_rows: int = 2048,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in ``probes`` partitions, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the cosine similarity as ``score``;
    ties go to the smaller ``vec_id``. More partitions are probed if these hold too few rows. To
    mitigate skew, each partition's vectors and queries are split into blocks of about
    ``block_rows`` rows, so a large or hot partition is spread over many tasks.
    """
    route = partial(_route_queries, index.router, index.sizes, probes, k)
    routes = with_computed_columns(
        _filter_valid_vectors(queries), [col("embedding")], route, "parts array<int>"
    )
    query_probes = (
        materialize(routes, "vector-routes")
        .withColumn("part", explode("parts"))
        .drop("parts")
    )

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(expr(f"sequence(0L, {count_col} - 1)"))

    # Collects one row per probed partition to the driver.
    grid = (
        query_probes.groupBy("part")
        .agg(ceil(count("*") / block_rows).alias("down"))
        .toArrow()
    )
    n_vector_blocks = index.sizes[grid["part"].to_numpy()] // block_rows + 1
    grid = broadcast(
        queries.sparkSession.createDataFrame(
            grid.append_column("across", [n_vector_blocks])
        )
    )

    def assign_tiles(
        df: DataFrame, query_block: Column, vector_block: Column
    ) -> DataFrame:
        tile_key = (
            col("part").cast("long").alias("tile"),
            query_block.alias("i"),
            vector_block.alias("j"),
        )
        return df.join(grid, "part").select("vec_id", "embedding", *tile_key)

    def rerank(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return pa.table(
            _find_nearest(tile_queries, tile_vectors, k),
            names=["query_id", "vec_id", "score"],
        )

    query_tiles = assign_tiles(
        query_probes, hash_to_block("down"), explode_blocks("across")
    ).groupBy("tile", "i", "j")
    vector_tiles = assign_tiles(
        index.rows, explode_blocks("down"), hash_to_block("across")
    ).groupBy("tile", "i", "j")
    return _top_k_matches(
        query_tiles.cogroup(vector_tiles).applyInArrow(rerank, _MATCH_SCHEMA), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_id(valid_df, "vec_id", "embedding")


def _sample_vectors(vectors: DataFrame, max_rows: int, row_count: int) -> pa.Table:
    """Sample at most ``max_rows`` rows by id hash. Pre-filtering keeps the final merge small."""
    sample_key = pmod(xxhash64("vec_id"), lit(max(row_count, 1)))
    return (
        vectors.where(sample_key < 2 * max_rows + 64)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _route_queries(
    router: Router, sizes: np.ndarray, probes: int, k: int, queries: pa.Array
) -> list:
    """Return the partitions to probe for each query, most probable first."""
    partition_ids = _rank_partitions(router, queries, len(sizes))
    rows_before = np.cumsum(sizes[partition_ids], axis=1) - sizes[partition_ids]
    is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
    return [
        pa.ListArray.from_arrays(
            lengths_to_offsets(is_probed.sum(axis=1)), partition_ids[is_probed]
        )
    ]


def _rank_partitions(
    router: Router, embeddings: pa.Array | pa.ChunkedArray, top_n: int
) -> np.ndarray:
    dim = len(router.weights)
    return router.ranked(
        _l2_normalize(_to_scaled_matrix(embeddings, dim))[:, :dim], top_n
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def _find_nearest(queries: pa.Table, vectors: pa.Table, k: int) -> list[np.ndarray]:
    """Return each query's ``k`` nearest vectors as the columns of ``_MATCH_SCHEMA``.

    Candidates are rescored row by row so that equal vectors get identical scores in any block.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    matches = [(query_ids[:0], ids[:0], np.empty(0))]
    if len(ids) and len(query_ids):
        query_matrix = _to_scaled_matrix(queries["embedding"])
        index_matrix = _to_scaled_matrix(vectors["embedding"], query_matrix.shape[1])
        query_matrix = np.pad(
            query_matrix, ((0, 0), (0, index_matrix.shape[1] - query_matrix.shape[1]))
        )
        approx_scores = _l2_normalize(query_matrix) @ _l2_normalize(index_matrix).T
        norms = np.linalg.norm(index_matrix, axis=1)
        n_candidates = min(k + 1, len(ids))
        for query_id, query, cosines in zip(query_ids, query_matrix, approx_scores):
            threshold = (
                np.partition(cosines, -n_candidates)[-n_candidates]
                - _ROUNDING_TOLERANCE
            )
            candidates = np.flatnonzero((cosines >= threshold) & (ids != query_id))
            scores = (index_matrix[candidates] * query).sum(axis=1) / (
                norms[candidates] * math.hypot(*query)
            )
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return [np.concatenate(column) for column in zip(*matches)]


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, min_dim: int = 1
) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with at least ``min_dim`` columns.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    and underflow in its sum of squares.
    """
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
