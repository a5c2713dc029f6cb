"""Distributed k-means that updates multiple initializations in a single pass per iteration."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np

from softrec.operators.mixture.points import Key, Points

_SAMPLING_PASSES = 2


@dataclass(frozen=True)
class KMeansResult:
    """Result of a k-means run: each cluster's centre, size and sum of squared distances, and the iteration count."""

    centers: np.ndarray
    sizes: np.ndarray
    inertia: np.ndarray
    n_iter: int


@dataclass(frozen=True)
class Coreset:
    """Weighted vectors that summarise the full dataset, used to select and cheaply refine initial centres."""

    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, points: Points, sizes: Mapping[tuple[int, ...], int]
    ) -> dict[tuple[int, ...], Coreset]:
        """Build one coreset per seed with k-means|| (Bahmani et al., 2012), sharing a few passes over the data.

        Each pass samples ``sizes[seed]`` more points per coreset, weighted by squared distance to earlier samples, so
        even isolated outliers are found. A final pass computes the count and mean of the points nearest each sample.
        """
        samples: dict[tuple[int, ...], list[np.ndarray]] = {seed: [] for seed in sizes}
        for pass_idx in range(_SAMPLING_PASSES):
            samplers = {
                seed: partial(
                    _weighted_reservoir_sample, samples[seed], size, [*seed, pass_idx]
                )
                for seed, size in sizes.items()
            }
            for seed, reservoir in points.sum(samplers, _merge_reservoirs).items():
                samples[seed].append(reservoir[np.isfinite(reservoir[:, 0]), 1:])
        candidates = {seed: np.vstack(vectors) for seed, vectors in samples.items()}
        coresets = {}
        for seed, stats in points.sum(
            {seed: partial(_cluster_sums, candidates[seed], None) for seed in sizes}
        ).items():
            nonempty = stats[:, 1] > 0
            coresets[seed] = cls(
                candidates[seed][nonempty] + stats[nonempty, 3:] / stats[nonempty, 1:2],
                stats[nonempty, 1],
            )
        return coresets

    def sum(
        self, statistics: Mapping[Key, Callable[..., np.ndarray]]
    ) -> dict[Key, np.ndarray]:
        """Approximate ``Points.sum`` using the weighted coreset vectors."""
        block = np.ascontiguousarray(self.vectors.T)
        return {
            key: statistic(block, self.weights) for key, statistic in statistics.items()
        }

    def centers(self, n_clusters: int, rng: np.random.Generator) -> np.ndarray:
        """Select centres with greedy k-means++.

        Each step samples a few candidates by squared distance and keeps the one that gives the lowest inertia.
        """
        sq_norms = np.square(self.vectors).sum(axis=1)
        min_sq_distances = np.full(len(sq_norms), np.inf)
        sampling_weights = self.weights
        n_candidates = 1
        center_indices = []
        for _ in range(n_clusters):
            candidates = rng.choice(
                len(sampling_weights),
                n_candidates,
                p=sampling_weights / sampling_weights.sum(),
            )
            sq_distances = (
                sq_norms[candidates, None]
                + sq_norms
                - 2 * self.vectors[candidates] @ self.vectors.T
            )
            trial_sq_distances = np.clip(sq_distances, 0, min_sq_distances)
            best = (trial_sq_distances @ self.weights).argmin()
            center_indices.append(candidates[best])
            min_sq_distances = trial_sq_distances[best]
            sampling_weights = (
                self.weights * min_sq_distances
                if min_sq_distances.any()
                else self.weights
            )
            n_candidates = 2 + int(math.log(n_clusters))
        return self.vectors[center_indices]


def k_means(
    points: Points | Coreset,
    initial_centers: Mapping[Key, np.ndarray],
    max_iter: int = 300,
    tolerance: float | None = None,
) -> dict[Key, KMeansResult]:
    """Run Lloyd's algorithm from each set of initial centres (K, d).

    A run stops when no point is reassigned, or when the relative decrease in inertia falls below ``tolerance``,
    if given. Ties go to the lowest cluster index, and empty clusters keep their centres.
    """
    results: dict[Key, KMeansResult] = {}
    active = {
        key: partial(_cluster_sums, centers, None)
        for key, centers in initial_centers.items()
    }
    centers = dict(initial_centers)
    for iteration in range(1, max_iter + 1):
        sums, active = points.sum(active), {}
        for key, stats in sums.items():
            n_reassigned, sizes, inertia = stats[:, :3].T
            shifts = stats[:, 3:] / np.maximum(sizes, 1)[:, None]
            reduction = sizes * np.square(shifts).sum(axis=1)
            previous, centers[key] = centers[key], centers[key] + shifts
            results[key] = KMeansResult(
                centers[key],
                sizes.astype(int),
                np.maximum(inertia - reduction, 0),
                iteration,
            )
            if n_reassigned.any() and (
                tolerance is None or reduction.sum() > tolerance * inertia.sum()
            ):
                active[key] = partial(_cluster_sums, centers[key], previous)
        if not active:
            break
    return results


def _weighted_reservoir_sample(
    drawn: list[np.ndarray], size: int, seed: list[int], points: np.ndarray
) -> np.ndarray:
    """Return a weighted reservoir of ``size`` rows, each an exponential sort key and a point, in ascending key order.

    Each point's random value is a hash of its coordinates, so the sample is independent of partitioning. If ``drawn``
    is empty, distances are measured from the origin, where standardised features are centred.
    """
    if drawn:
        centers = np.vstack(drawn)
        weights = np.square(
            points - centers[_nearest_center_indices(centers, points)].T
        ).sum(axis=0)
    else:
        weights = len(points) + np.square(points).sum(axis=0)
    *factors, mixer = (
        np.random.default_rng(seed).integers(
            2**63, size=len(points) + 1, dtype=np.uint64
        )
        * 2
        + 1
    )
    hashes = (
        np.array(factors) @ np.rint(points * 2**12).astype(np.int64).view(np.uint64)
        + mixer
    )
    uniform_draws = (((hashes ^ hashes >> 32) * mixer >> 11) + 1) / 2**53
    with np.errstate(divide="ignore"):
        candidates = np.column_stack([-np.log(uniform_draws) / weights, points.T])
    return _merge_reservoirs(np.full((size, candidates.shape[1]), np.inf), candidates)


def _merge_reservoirs(leaders: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Merge two reservoirs, deduplicate by sort key, and keep the ``len(leaders)`` rows with the smallest keys."""
    candidates = np.vstack([leaders, others])
    selected = candidates[
        np.unique(candidates[:, 0], return_index=True)[1][: len(leaders)]
    ]
    return np.vstack([selected, np.full_like(leaders[len(selected) :], np.inf)])


def _nearest_center_indices(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (points.T @ centers.T - np.square(centers).sum(axis=1) / 2).argmax(axis=1)


def _cluster_sums(
    centers: np.ndarray,
    previous: np.ndarray | None,
    points: np.ndarray,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return per-cluster weighted counts of reassigned and all points, and sums of squared distances and offsets."""
    labels = _nearest_center_indices(centers, points)
    is_reassigned = labels != (
        -1 if previous is None else _nearest_center_indices(previous, points)
    )
    memberships = (labels == np.arange(len(centers))[:, None]).astype(float)
    offsets = points - centers.T @ memberships
    point_stats = np.column_stack(
        [is_reassigned, np.ones(len(labels)), np.einsum("dn,dn->n", offsets, offsets)]
    )
    memberships *= weights
    return np.hstack([memberships @ point_stats, memberships @ offsets.T])
