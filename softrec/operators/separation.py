"""Cluster separation metrics: the Davies-Bouldin index and silhouette scores, using Euclidean distance.

``points`` is a materialized DataFrame with a unique ID as its first column, plus ``features`` and ``primary_cluster``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.functions.arrow import to_matrix
from softrec.functions.columns import nested_literal
from softrec.operators.sampling import uniform_draw, uniform_sample
from softrec.runtime import materialize, task_count

_POINT_BATCH_SIZE = 128
# Squared distances below this fraction of the squared norm are treated as rounding error between equal vectors.
_ROUNDING_TOLERANCE = 1e-14


class Cluster(NamedTuple):
    """Statistics for a non-empty cluster: point count, centroid and spread (mean distance to the centroid)."""

    size: int
    centroid: np.ndarray
    spread: float


@dataclass(frozen=True)
class SampledSilhouette:
    """The mean silhouette score of a sample, with the sampled IDs in ascending order."""

    score: float
    sample_ids: list[str]


def describe_clusters(points: DataFrame) -> dict[int, Cluster]:
    """Compute the size, centroid and spread of each non-empty cluster in two scans."""
    exploded = points.select(
        "primary_cluster", F.posexplode("features").alias("slot", "value")
    )
    centroids: dict[int, list[float]] = {}
    for label, _, mean in sorted(
        exploded.groupBy("primary_cluster", "slot").avg("value").collect()
    ):
        centroids.setdefault(label, []).append(mean)
    centroid = nested_literal(centroids, "map<string, array<double>>")[
        F.col("primary_cluster").cast("string")
    ]
    squared_diffs = F.zip_with(
        "features", centroid, lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    rows = (
        points.groupBy("primary_cluster").agg(F.count("*"), F.avg(distance)).collect()
    )
    return {
        label: Cluster(size, np.array(centroids[label]), spread)
        for label, size, spread in sorted(rows)
    }


def davies_bouldin(clusters: Mapping[int, Cluster]) -> float:
    """Compute the Davies-Bouldin index, or return infinity if there are fewer than two clusters."""
    if len(clusters) < 2:
        return math.inf
    _, centroids, spreads = map(np.array, zip(*clusters.values(), strict=True))
    distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    return float(
        ((spreads[:, None] + spreads) / np.where(distances > 0, distances, np.inf))
        .max(axis=1)
        .mean()
    )


def sampled_silhouette(
    points: DataFrame, limit: int, seed: int = 42
) -> SampledSilhouette:
    """Compute the exact mean silhouette score on a deterministic sample of at most ``limit`` points.

    The score is -1 if the sample has fewer than two clusters.
    """
    sample = materialize(uniform_sample(points, points.columns[0], limit, seed))
    table = sample.select(points.columns[0], "features", "primary_cluster").toArrow()
    landmarks = {
        label: (len(vectors), vectors, 0.0)
        for label, vectors in _group_vectors_by_cluster(table).items()
    }
    (score,) = _silhouettes(sample, landmarks).agg(F.avg("silhouette")).first()
    return SampledSilhouette(
        -1.0 if score is None else score, sorted(table[0].to_pylist())
    )


def cluster_silhouettes(
    points: DataFrame, tolerance: float = 0.02, seed: int = 42
) -> DataFrame:
    """Return each cluster's size and estimated mean silhouette score over all points, in linear time.

    A point's mean distance to a cluster is estimated from landmarks: a random sample of the cluster, or all of
    it if it is small. The estimate is corrected by adding the difference between the cluster's and the sample's
    mean distance to the centroid, which accounts for distant outliers even if they are not sampled. The residual
    per landmark is bounded by the point's distance to the centroid, which is at most its mean distance to the cluster.
    With n landmarks, a score's standard error is therefore at most ``sqrt(2 / n)``, and n is chosen so that
    this bound is half the ``tolerance``.
    """
    landmarks_per_cluster = 2 / (tolerance / 2) ** 2
    clusters = describe_clusters(points)
    fractions = {
        label: landmarks_per_cluster / cluster.size
        for label, cluster in clusters.items()
    }
    fraction = nested_literal(fractions, "map<string, double>")[
        F.col("primary_cluster").cast("string")
    ]
    sample = points.filter(uniform_draw(points.columns[0], seed) <= fraction).select(
        "features", "primary_cluster"
    )
    landmarks = {}
    for label, vectors in _group_vectors_by_cluster(sample.toArrow()).items():
        size, centroid, spread = clusters[label]
        correction = (
            spread - np.linalg.norm(vectors - centroid, axis=1).mean()
            if len(vectors) < size
            else 0.0
        )
        landmarks[label] = (size, vectors, correction)
    return (
        _silhouettes(points, landmarks)
        .groupBy(F.col("primary_cluster").alias("cluster_id"))
        .agg(F.count("*").alias("size"), F.avg("silhouette").alias("mean_silhouette"))
    )


def _group_vectors_by_cluster(table: pa.Table) -> dict[int, np.ndarray]:
    vectors = to_matrix(table["features"])
    labels = table["primary_cluster"].to_numpy()
    return {int(label): vectors[labels == label] for label in np.unique(labels)}


def _silhouettes(
    points: DataFrame, landmarks: Mapping[int, tuple[int, np.ndarray, float]]
) -> DataFrame:
    """Compute each point's ``silhouette`` from per-cluster (size, landmark vectors, distance correction) tuples."""
    if len(landmarks) < 2:
        return points.withColumn("silhouette", F.lit(-1.0))
    spark = points.sparkSession
    landmarks_bc = spark.sparkContext.broadcast(landmarks)

    @F.arrow_udf("double")
    def silhouette(features: pa.Array, labels: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        clusters = landmarks_bc.value
        means = np.column_stack(
            [
                _mean_distances(vectors, sample) + correction
                for _, sample, correction in clusters.values()
            ]
        )
        is_member = labels.to_numpy()[:, None] == list(clusters)
        size = is_member @ [size for size, _, _ in clusters.values()]
        intra_dist = np.maximum(means[is_member], 0) * size / np.maximum(size - 1, 1)
        inter_dist = np.maximum(np.where(is_member, np.inf, means).min(axis=1), 0)
        max_dist = np.maximum(intra_dist, inter_dist)
        return pa.array(
            (inter_dist - intra_dist)
            / np.where((size > 1) & (max_dist > 0), max_dist, np.inf)
        )

    repartitioned = points.select("features", "primary_cluster").repartition(
        task_count(spark)
    )
    return repartitioned.withColumn(
        "silhouette", silhouette("features", "primary_cluster")
    )


def _mean_distances(vectors: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    origin = landmarks[0]
    vectors = vectors - origin
    landmarks = landmarks - origin
    sq_norms = np.square(vectors).sum(axis=1, keepdims=True)
    landmark_sq_norms = np.square(landmarks).sum(axis=1)
    left = np.hstack([-2 * vectors, sq_norms, np.ones_like(sq_norms)])
    right = np.vstack([landmarks.T, np.ones_like(landmark_sq_norms), landmark_sq_norms])
    means = np.empty(len(vectors))
    for start in range(0, len(vectors), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        sq_distances = left[batch] @ right
        sq_distances[sq_distances < _ROUNDING_TOLERANCE * sq_norms[batch]] = 0
        means[batch] = np.sqrt(sq_distances, out=sq_distances).mean(axis=1)
    return means
