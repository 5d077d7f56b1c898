"""Deterministic k-means over unit vectors.

Centroids are initialized from a small hash-based sample of distinct vectors, so they are unaffected
by row order or duplicates. Lloyd iterations then run over all vectors until the measured fraction
that would still change clusters is small.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.vectors import to_unit_matrix
from hearthbook.operators.batches import derive_columns, distributed_sum
from hearthbook.sources.catalog import CENTROID_FIELDS
from hearthbook.sources.literals import create_local_df

# Target size of the initialization sample, clamped to the (min, max) number of vectors per cluster.
SAMPLE_SIZE, SAMPLE_PER_GROUP = 32_768, (2, 64)
CONVERGENCE_THRESHOLD = 0.99
_SAMPLE_ITERATIONS = 10
_ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Vectors are assigned to the nearest of the ``anchors``; ``centres`` are the cluster means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def _nearest_centroid_indices(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = (
        vectors[start : start + _ROWS_PER_BLOCK]
        for start in range(0, len(vectors), _ROWS_PER_BLOCK)
    )
    return np.concatenate(
        [
            np.argmax(block @ centroids.T - half_squared_norms, axis=1)
            for block in blocks
        ]
    )


def _compute_centroids(
    sums: np.ndarray, sizes: np.ndarray, previous_centroids: np.ndarray
) -> np.ndarray:
    """Compute cluster means, rounded to mask summation-order noise. An empty cluster keeps its previous centroid."""
    return np.where(
        sizes[:, None] > 0,
        np.round(sums / np.maximum(sizes, 1)[:, None], 9),
        previous_centroids,
    )


def _init_centroids(vectors: DataFrame, num_clusters: int) -> np.ndarray | None:
    """Run k-means++ (Arthur and Vassilvitskii, 2007) on one vector from each of a fixed number of hash buckets."""
    embedding_hash = F.xxhash64("embedding")
    num_buckets = num_clusters * int(
        np.clip(SAMPLE_SIZE // num_clusters, *SAMPLE_PER_GROUP)
    )
    buckets = vectors.groupBy(
        F.pmod(embedding_hash, F.lit(num_buckets)).alias("bucket")
    )
    sample_table = (
        buckets.agg(F.min_by("embedding", embedding_hash).alias("embedding"))
        .toArrow()
        .sort_by("bucket")
    )
    if not len(sample_table):
        return None
    sample = to_unit_matrix(sample_table["embedding"])
    rng = np.random.default_rng(0)
    seeds = [sample[0]]
    squared_distances = np.full(len(sample), np.inf)
    while len(seeds) < num_clusters:
        squared_distances = np.minimum(
            squared_distances, np.round(2 - 2 * sample @ seeds[-1], 14).clip(0)
        )
        if not squared_distances.any():
            break
        seeds.append(
            sample[
                rng.choice(len(sample), p=squared_distances / squared_distances.sum())
            ]
        )

    centroids = np.array(seeds)
    for _ in range(_SAMPLE_ITERATIONS):
        assignments = _nearest_centroid_indices(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        centroids = _compute_centroids(
            sums, np.bincount(assignments, minlength=len(centroids)), centroids
        )
    return centroids


def _run_lloyd_iteration(
    vectors: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray
) -> tuple[Clustering, float]:
    """Assign vectors to ``anchors`` and return the clustering and the fraction of assignments that are unchanged."""

    def accumulate(totals: np.ndarray, embeddings: pa.Array) -> None:
        unit_vectors = to_unit_matrix(embeddings)
        assignments = _nearest_centroid_indices(unit_vectors, anchors)
        is_unchanged = assignments == _nearest_centroid_indices(
            unit_vectors, previous_anchors
        )
        np.add.at(
            totals,
            assignments,
            np.column_stack([unit_vectors, np.ones(len(unit_vectors)), is_unchanged]),
        )

    totals = distributed_sum(
        vectors, "embedding", (len(anchors), anchors.shape[1] + 2), accumulate
    )
    sums = totals[:, :-2]
    sizes = totals[:, -2]
    unchanged_counts = totals[:, -1]
    return (
        Clustering(
            anchors, _compute_centroids(sums, sizes, anchors), sizes.astype(np.int64)
        ),
        unchanged_counts.sum() / sizes.sum(),
    )


def fit_kmeans(
    vectors: DataFrame,
    num_clusters: int,
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
) -> Clustering | None:
    """Fit up to ``num_clusters`` clusters to valid embeddings of equal dimension; return ``None`` for empty input."""
    initial_centroids = _init_centroids(vectors, num_clusters)
    if initial_centroids is None:
        return None
    clustering, _ = _run_lloyd_iteration(vectors, initial_centroids, initial_centroids)
    while True:
        next_clustering, unchanged_fraction = _run_lloyd_iteration(
            vectors, clustering.centres, clustering.anchors
        )
        if unchanged_fraction >= convergence_threshold:
            return clustering
        clustering = next_clustering


def assign_clusters(vectors: DataFrame, clustering: Clustering | None) -> DataFrame:
    """Add each vector's ``group_id`` and its Euclidean ``distance`` from that cluster's centroid."""

    def assign_batch(embeddings: pa.Array) -> list[np.ndarray]:
        unit_vectors = to_unit_matrix(embeddings)
        assignments = _nearest_centroid_indices(unit_vectors, clustering.anchors)
        return [
            assignments.astype(np.int32),
            np.linalg.norm(unit_vectors - clustering.centres[assignments], axis=1),
        ]

    return derive_columns(
        vectors,
        "embedding",
        "group_id int, distance double",
        assign_batch,
        keep_source=True,
    )


def build_centroids_table(
    spark: SparkSession, clustering: Clustering | None
) -> DataFrame:
    """Return the id, size and centroid of each non-empty cluster."""
    clusters = (
        enumerate(zip(clustering.sizes.tolist(), clustering.centres.tolist()))
        if clustering
        else ()
    )
    rows = [
        (group_id, size, centroid) for group_id, (size, centroid) in clusters if size
    ]
    return create_local_df(spark, rows, CENTROID_FIELDS)
