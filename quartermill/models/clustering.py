"""Deterministic k-means that is independent of row order and partitioning.

Spark's built-in k-means samples its initial centroids per partition. This version samples from all
rows by hash and accumulates integers in each iteration, so reruns produce identical clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.models.shapes import SHAPE_LENGTH, index_shapes
from quartermill.operators.matrices import sum_batch_summaries, to_matrix
from quartermill.workspace import materialize

# Each initialisation round samples CANDIDATES_PER_CLUSTER rows per cluster from the full dataset.
INIT_ROUNDS = 3
CANDIDATES_PER_CLUSTER = 4
INIT_RESTARTS = 8
INIT_MAX_ITERATIONS = 25
# Stop iterating once less than this fraction of rows would be reassigned.
CONVERGENCE_TOLERANCE = 0.01
# Coordinates lie in [-1, 1] and are summed as integer multiples of this step.
QUANTIZATION_STEP = 2.0**-38

_SCHEMA = "id string, cluster_id int, distance double"


def cluster_shapes(
    observations: DataFrame, catalog: DataFrame, n_clusters: int = 8
) -> DataFrame:
    """Cluster the index series by shape.

    `distance` is the squared distance to the cluster mean, with shapes scaled to unit variance.
    """
    return k_means(index_shapes(observations, catalog), n_clusters).select(
        F.col("id").alias("series_id"),
        "cluster_id",
        (F.col("distance") * (SHAPE_LENGTH - 1)).alias("distance"),
    )


def k_means(vectors: DataFrame, n_clusters: int, max_passes: int = 300) -> DataFrame:
    """Assign each unit-norm `id, vector` row a `cluster_id` and squared `distance` to its centroid.

    Raises RuntimeError if the clusters have not converged after `max_passes` iterations.
    """
    vectors = materialize(vectors)
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], _SCHEMA)

    centroids = _init_centroids(
        *_sample_candidates(vectors, CANDIDATES_PER_CLUSTER * n_clusters), n_clusters
    )
    means, _ = _cluster_means(vectors, centroids, centroids)
    for _ in range(max_passes):
        next_means, reassigned_fraction = _cluster_means(vectors, means, centroids)
        if reassigned_fraction < CONVERGENCE_TOLERANCE:
            break
        centroids, means = means, next_means
    else:
        raise RuntimeError(f"The clusters have not settled after {max_passes} passes")

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_matrix(batch["vector"])
            labels = _nearest_centroid(rows, centroids).astype(np.int32)
            distance = ((rows - means[labels]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {"id": batch["id"], "cluster_id": labels, "distance": distance}
            )

    return vectors.mapInArrow(assign_clusters, _SCHEMA)


def _cluster_means(
    vectors: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster means and the fraction of rows reassigned since `previous_centroids`."""

    def summarise_batch(rows: np.ndarray) -> np.ndarray:
        labels = _nearest_centroid(rows, centroids)
        is_reassigned = labels != _nearest_centroid(rows, previous_centroids)
        terms = np.column_stack(
            [np.rint(rows / QUANTIZATION_STEP), np.ones(len(rows)), is_reassigned]
        )
        return np.eye(len(centroids))[labels].T @ terms

    shape = (len(centroids), centroids.shape[1] + 2)
    totals = sum_batch_summaries(
        vectors, "vector", summarise_batch, shape, whole_numbers=True
    )
    sums = totals[:, :-2] * QUANTIZATION_STEP
    counts = totals[:, -2:-1]
    reassignments = totals[:, -1]
    return (
        np.divide(sums, counts, out=centroids.copy(), where=counts > 0),
        reassignments.sum() / counts.sum(),
    )


def _sample_candidates(
    vectors: DataFrame, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate centroids and their cluster sizes (Bahmani et al., "Scalable K-Means++").

    Each round samples `sample_size` rows with probability proportional to their squared distance
    from the nearest candidate, so small, distant clusters are found regardless of dataset size.
    """
    candidates = []

    def apply_distance_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = (
                _min_squared_distances(to_matrix(batch["vector"]), np.array(candidates))
                if candidates
                else 1
            )
            yield batch.set_column(2, "lot", pa.array(batch["lot"].to_numpy() * weight))

    for round_index in range(INIT_ROUNDS):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("id", F.lit(round_index)), 12) + 0.5
        ) / 2**52
        scored = vectors.select("id", "vector", (-1 / F.log(uniform)).alias("lot"))
        scored = scored.mapInArrow(
            apply_distance_weights, scored.schema.toNullable()
        ).filter("lot > 0")
        candidates += [
            row["vector"]
            for row in scored.orderBy(F.desc("lot"), "id").take(sample_size)
        ]
    unique_candidates = np.unique(candidates, axis=0)

    def count_assignments(rows: np.ndarray) -> np.ndarray:
        return np.bincount(
            _nearest_centroid(rows, unique_candidates), minlength=len(unique_candidates)
        )

    counts = sum_batch_summaries(
        vectors,
        "vector",
        count_assignments,
        (len(unique_candidates),),
        whole_numbers=True,
    )
    return unique_candidates[counts > 0], counts[counts > 0]


def _init_centroids(
    candidates: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on weighted candidates."""
    rng = np.random.default_rng(0)

    def fit_centroids() -> np.ndarray:
        centroids = rng.choice(candidates, 1, p=weights / weights.sum())
        while (
            len(centroids) < n_clusters
            and (cost := weights * _min_squared_distances(candidates, centroids)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(candidates, p=cost / cost.sum())]
            )
        for _ in range(INIT_MAX_ITERATIONS):
            labels = _nearest_centroid(candidates, centroids)
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            centroids = (
                member_weights @ candidates / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    centroid_sets = [fit_centroids() for _ in range(INIT_RESTARTS)]
    return min(
        centroid_sets,
        key=lambda centroids: weights @ _min_squared_distances(candidates, centroids),
    )


def _min_squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((rows - centroids[_nearest_centroid(rows, centroids)]) ** 2).sum(axis=1)


def _nearest_centroid(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * rows @ centroids.T).argmin(axis=1)
