"""Learn a partitioning of a vector space from a bounded sample of unit vectors.

See Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020). The sample's
k-NN graph is split into balanced partitions with a small edge cut. A small classifier is then
trained to assign any vector to a partition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 10
_GRAPH_BLOCK = 512
_SMOOTHING_STEPS = 12
_REFINING_STEPS = 6
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def ranked(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the ``top_k`` partitions for each vector, by descending probability."""
        logits = vectors @ self.weights + self.bias
        if top_k == 1:
            return logits.argmax(axis=1, keepdims=True)
        return np.argsort(-logits, axis=1, kind="stable")[:, :top_k]


def train_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Partition the sample's k-NN graph and train a router on the result."""
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    sample = sample.astype(np.float32)
    neighbours = build_knn_graph(sample, min(_GRAPH_DEGREE, len(sample) - 1))
    labels = balanced_partition(sample, neighbours, num_partitions)
    # Use soft labels that include the neighbours' partitions, since a query needs to probe those.
    targets = np.zeros((len(sample), num_partitions), np.float32)
    for partition_ids in (labels, *labels[neighbours].T):
        targets[np.arange(len(sample)), partition_ids] += 1 / (neighbours.shape[1] + 1)
    return _fit_softmax(sample, targets)


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each unit vector's ``k`` nearest neighbours, excluding itself."""
    blocks = []
    for start in range(0, len(vectors), _GRAPH_BLOCK):
        similarities = vectors[start : start + _GRAPH_BLOCK] @ vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(np.argpartition(similarities, -k, axis=1)[:, -k:].copy())
    return np.vstack(blocks)


def balanced_partition(
    vectors: np.ndarray, neighbours: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign nodes to partitions by recursive bisection. Partition sizes differ only by rounding."""
    sources = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    targets = neighbours.ravel()
    edges = np.hstack([[sources, targets], [targets, sources]])
    return _partition(vectors, edges, num_partitions)


def _partition(
    vectors: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    labels = np.zeros(len(vectors), np.int64)
    if num_partitions > 1:
        num_left = num_partitions // 2
        is_left = _bisect(vectors, edges, len(vectors) * num_left // num_partitions)
        for mask, label_offset, count in (
            (is_left, 0, num_left),
            (~is_left, num_left, num_partitions - num_left),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = label_offset + _partition(
                vectors[mask], subgraph_edges, count
            )
    return labels


def _bisect(vectors: np.ndarray, edges: np.ndarray, size: int) -> np.ndarray:
    """Return a mask selecting ``size`` nodes with few edges to the rest of the graph.

    Averaging values along edges smooths them within well-connected regions, as in spectral
    bisection. Starting from the first principal component favours a cut that a router can learn.
    The cut is then refined by swapping nodes whose neighbours are mostly on the other side.
    """
    degrees = np.bincount(edges[0], minlength=len(vectors))

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return (values + np.bincount(edges[0], values[edges[1]], len(values))) / (
            1 + degrees
        )

    def select_smallest(*keys: np.ndarray) -> np.ndarray:
        return np.bincount(np.lexsort(keys[::-1])[:size], minlength=len(vectors)) > 0

    centred = vectors - vectors.mean(axis=0)
    values = centred @ centred[0]
    for _ in range(_SMOOTHING_STEPS):
        values = centred @ (values @ centred) / (np.linalg.norm(values) or 1)
    for _ in range(_SMOOTHING_STEPS):
        values = average_neighbours(values)
    is_selected = select_smallest(values)
    for _ in range(_REFINING_STEPS):
        is_selected = select_smallest(average_neighbours(1.0 - is_selected), values)
    return is_selected


def _fit_softmax(vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Fit a softmax classifier on standardised vectors, minimising cross-entropy with Adam."""
    mean = vectors.mean(axis=0)
    scale = float(np.linalg.norm(vectors - mean, axis=1).mean()) or 1.0
    inputs = np.hstack(
        [(vectors - mean) / scale, np.ones((len(vectors), 1), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(inputs)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    coefficients = weights[:-1].astype(np.float64) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
