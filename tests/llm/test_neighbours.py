"""Tests for learned partitioning and nearest neighbour search, checked against brute force."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import write_source
from tests.support import collect_tuples
from vouchbook.llm.neighbours import build_index, choose_probes, search
from vouchbook.llm.queries import nearest_neighbours
from vouchbook.llm.routing import balanced_partition, build_knn_graph


def create_embeddings_table(rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    return pa.table({"vec_id": ids, "embedding": vectors, "score": ids, "part": ids})


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(16, 24))[np.arange(count) % 16] + 0.3 * rng.normal(
        size=(count, 24)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def find_exact_neighbours(vectors, query_ids):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbour_scores = {}
    for query_id in query_ids:
        similarities = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            i for i in np.argsort(-similarities, kind="stable")[:6] if i != query_id
        ]
        neighbour_scores |= {
            (query_id, vec_id): similarities[vec_id] for vec_id in ranked_ids[:5]
        }
    return neighbour_scores


def recall(rows, ground_truth):
    return len(
        ground_truth.keys() & {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
    ) / len(ground_truth)


def test_partitions_are_balanced_with_low_edge_cut():
    vectors = generate_clustered_vectors(960)
    neighbours = build_knn_graph(vectors, 10)
    labels = balanced_partition(vectors, neighbours, 8)
    assert np.bincount(labels).tolist() == [120] * 8
    assert np.mean(labels[neighbours] != labels[:, None]) < 0.05


def test_clustered_vectors_need_few_probes_on_held_out_queries(spark):
    vectors = generate_clustered_vectors(4000)
    df = spark.createDataFrame(create_embeddings_table(list(enumerate(vectors))))
    index = build_index(df, partitions=16, sample_size=1000)
    tuning = choose_probes(index, df.where("vec_id % 25 = 1"))
    assert index.rows.count() == 4000 and tuning.probes <= 4 and tuning.recall >= 0.96
    actual = collect_tuples(search(index, df.where("vec_id % 25 = 0"), tuning.probes))
    assert recall(actual, find_exact_neighbours(vectors, range(0, 4000, 25))) >= 0.9


def test_blockwise_search_breaks_ties_exactly_for_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(create_embeddings_table(list(enumerate(vectors))))
    result_df = search(
        build_index(df), df.where("vec_id % 10 = 0"), probes=99, block_rows=16
    )
    assert (
        recall(
            collect_tuples(result_df), find_exact_neighbours(vectors, range(0, 600, 10))
        )
        == 1
    )


def test_probes_more_partitions_when_partition_is_too_small(spark):
    df = spark.createDataFrame(
        create_embeddings_table(list(enumerate(generate_clustered_vectors(48))))
    )
    result_df = search(build_index(df, partitions=16), df, probes=1)
    assert sorted(collect_tuples(result_df["query_id", "rank"])) == list(
        product(range(48), range(1, 6))
    )


def test_recall_and_scores_on_sample_data(spark, sample_tables):
    source = sample_tables("sf0.1")
    embeddings = pq.read_table(f"{source}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    ground_truth = find_exact_neighbours(
        np.array(embeddings.to_pylist()), range(0, len(embeddings), 50)
    )
    actual = collect_tuples(nearest_neighbours(spark, source))
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.9
    assert all(
        abs(ground_truth.get((query_id, vec_id), score) - score) < 1e-12
        for query_id, _, vec_id, score in actual
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    rows += [
        (0, [1, 0]),
        (0, [1, 0]),
        (None, [1, 0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200]),
    ]
    result_df = nearest_neighbours(
        spark, write_source(tmp_path, embeddings=create_embeddings_table(rows))
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 2, pytest.approx(0.6)),
        (0, 2, 3, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark, tmp_path):
    assert not collect_tuples(
        nearest_neighbours(
            spark, write_source(tmp_path, embeddings=create_embeddings_table([]))
        )
    )
