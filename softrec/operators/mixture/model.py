"""Gaussian mixture parameters and the computations each task runs on a block of points."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

import numpy as np

from softrec.config import COVARIANCE_TYPES

# Added to every variance. One-hot features sum to 1, so dense covariances would otherwise be singular.
REGULARISATION = 1e-6

# Flush memberships below exp(-690), about 1e-300, to 0 because subnormal numbers slow down multiplication.
_MIN_LOG_PROB = -690.0
_CACHE_BLOCK_POINTS = 256
# OpenBLAS uses threads to invert larger matrices, which can hang in forked processes such as Spark's.
_MAX_DIRECT_INVERSE_DIM = 64


@dataclass(eq=False)
class Mixture:
    """A Gaussian mixture model with K components and d features.

    ``covariances`` has shape (K, d*d) for full, (1, d*d) for tied, (K, d) for diag and (K, 1) for spherical
    covariance. Raises ``ValueError`` if the parameters do not define a valid distribution.
    """

    covariance_type: str
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    converged: bool = False
    n_iter: int = 0
    _whiteners: np.ndarray = field(init=False, repr=False)
    log_scales: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        if self.covariance_type not in COVARIANCE_TYPES:
            raise ValueError(f"unknown covariance type {self.covariance_type!r}")
        with np.errstate(divide="ignore", invalid="ignore"):
            if self.is_dense:
                cholesky_factors = np.linalg.cholesky(
                    self.covariances.reshape(-1, self.width, self.width)
                )
                std_devs = cholesky_factors.diagonal(axis1=1, axis2=2)
                self._whiteners = _invert_lower_triangular(cholesky_factors)
            else:
                std_devs = np.sqrt(np.broadcast_to(self.covariances, self.means.shape))
                self._whiteners = 1 / std_devs[:, :, None]
            log_normalisers = (
                np.log(std_devs).sum(axis=1) + self.width * math.log(2 * math.pi) / 2
            )
            self.log_scales = np.log(self.weights) - log_normalisers
        if not (np.isfinite(log_normalisers).all() and np.isfinite(self.means).all()):
            raise ValueError("means must be finite and covariances positive definite")

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Mixture:
        """Deserialize a mixture from the output of ``to_row``."""
        parameters = (
            np.array(row[name], dtype=float)
            for name in ("weights", "means", "covariances")
        )
        return cls(row["covariance_type"], *parameters, row["converged"], row["n_iter"])

    @classmethod
    def around(cls, centers: np.ndarray, covariance_type: str) -> Mixture:
        """Create a mixture with near-zero variance that hard-assigns each point to its nearest centre."""
        k, width = centers.shape
        weights = np.full(k, 1 / k)
        scatter = np.zeros(
            (k, width * width if covariance_type in ("full", "tied") else width)
        )
        return cls(
            covariance_type,
            weights,
            centers,
            _covariances(covariance_type, weights, scatter),
        )

    def to_row(self) -> dict[str, Any]:
        """Serialize the parameters to plain Python values for a table row or JSON document."""
        return {
            "covariance_type": self.covariance_type,
            "n_components": self.n_components,
            "converged": self.converged,
            "n_iter": self.n_iter,
            "weights": self.weights.tolist(),
            "means": self.means.tolist(),
            "covariances": self.covariances.tolist(),
        }

    def cluster_rows(self) -> list[dict[str, Any]]:
        """Return each cluster's weight, mean and covariance. A tied covariance is repeated in every row."""
        covariances = np.broadcast_to(
            self.covariances, (self.n_components, self.covariances.shape[1])
        )
        clusters = zip(
            self.weights.tolist(),
            self.means.tolist(),
            covariances.tolist(),
            strict=True,
        )
        return [
            {
                "cluster_id": cluster_id,
                "weight": weight,
                "mean": mean,
                "covariance": covariance,
            }
            for cluster_id, (weight, mean, covariance) in enumerate(clusters)
        ]

    @property
    def n_components(self) -> int:
        return len(self.weights)

    @property
    def width(self) -> int:
        return self.means.shape[1]

    @property
    def is_dense(self) -> bool:
        return self.covariance_type in ("full", "tied")

    @property
    def n_parameters(self) -> int:
        """The number of free parameters, used in the BIC and AIC penalty terms."""
        k, width = self.means.shape
        params_per_covariance = (
            width * (width + 1) // 2 if self.is_dense else self.covariances.shape[1]
        )
        return k - 1 + k * width + len(self.covariances) * params_per_covariance

    def precisions(self) -> np.ndarray:
        """Return the inverse covariances: matrices (K, d, d) for dense types, otherwise diagonals (K, d)."""
        if not self.is_dense:
            return np.square(self._whiteners[:, :, 0])
        inverses = self._whiteners.swapaxes(1, 2) @ self._whiteners
        return np.broadcast_to(inverses, (self.n_components, self.width, self.width))

    def posterior(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the membership probabilities (K, n) and log densities (n,) for points (d, n)."""
        probs = np.empty((self.n_components, points.shape[1]))
        for start in range(0, points.shape[1], _CACHE_BLOCK_POINTS):
            chunk = slice(start, start + _CACHE_BLOCK_POINTS)
            offsets = points[:, chunk] - self.means[:, :, None]
            whitened = (
                self._whiteners @ offsets
                if self.is_dense
                else self._whiteners * offsets
            )
            probs[:, chunk] = (
                self.log_scales[:, None]
                - np.einsum("kdn,kdn->kn", whitened, whitened) / 2
            )
        return probs, normalise(probs)

    def moments(
        self, points: np.ndarray, memberships: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the E-step on points (d, n), returning per-cluster sufficient statistics that are additive across blocks.

        Each row holds the membership-weighted sums of the log density, 1, the offsets from the cluster mean, and the
        products of those offsets. ``memberships`` (K, n) defaults to this mixture's posterior probabilities.
        """
        posterior_probs, log_density = self.posterior(points)
        probs = posterior_probs if memberships is None else memberships
        offsets = points - self.means[:, :, None]
        if self.is_dense:
            products = (offsets * probs[:, None, :]) @ offsets.swapaxes(1, 2)
        else:
            products = np.square(offsets) @ probs[:, :, None]
        sums = (
            probs @ log_density,
            probs.sum(axis=1),
            offsets @ probs[:, :, None],
            products,
        )
        return np.concatenate(
            [stat.reshape(self.n_components, -1) for stat in sums], axis=1
        )

    def maximise(self, moments: np.ndarray) -> Mixture:
        """Run the M-step on the summed ``moments``. Clusters with zero mass keep their mean and covariance."""
        mass = masses(moments)
        has_mass = mass[:, None] > 0
        averages = moments[:, 2:] / np.where(has_mass, mass[:, None], 1.0)
        shifts = averages[:, : self.width]
        products = averages[:, self.width :]
        shift_products = (
            shifts[:, :, None] * shifts[:, None, :]
            if self.is_dense
            else np.square(shifts)
        )
        weights = mass / mass.sum()
        covariances = _covariances(
            self.covariance_type,
            weights,
            products - shift_products.reshape(products.shape),
        )
        if self.covariance_type != "tied":
            covariances = np.where(has_mass, covariances, self.covariances)
        return Mixture(self.covariance_type, weights, self.means + shifts, covariances)


def normalise(log_terms: np.ndarray) -> np.ndarray:
    """Convert log(weight * density) values (..., K, n) to memberships in place and return the log densities."""
    max_log_term = log_terms.max(axis=-2, keepdims=True)
    log_terms -= max_log_term
    above_cutoff = log_terms > _MIN_LOG_PROB
    terms = np.exp(np.maximum(log_terms, _MIN_LOG_PROB, out=log_terms), out=log_terms)
    terms *= above_cutoff
    total = terms.sum(axis=-2, keepdims=True)
    terms /= total
    return (max_log_term + np.log(total))[..., 0, :]


def masses(moments: np.ndarray) -> np.ndarray:
    """Return the sum of membership probabilities for each cluster."""
    return moments[:, 1]


def mean_log_density(moments: np.ndarray) -> float:
    """Return the mean log density of the points aggregated in ``moments``."""
    return float(moments[:, 0].sum() / masses(moments).sum())


def _covariances(
    covariance_type: str, weights: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    """Compute regularised covariances from each cluster's scatter matrix or its diagonal."""
    if covariance_type == "diag":
        return np.maximum(scatter, 0) + REGULARISATION
    if covariance_type == "spherical":
        return np.maximum(scatter, 0).mean(axis=1, keepdims=True) + REGULARISATION
    width = math.isqrt(scatter.shape[1])
    matrices = (weights @ scatter if covariance_type == "tied" else scatter).reshape(
        -1, width, width
    )
    symmetric = (matrices + matrices.swapaxes(1, 2)) / 2
    return (symmetric + REGULARISATION * np.eye(width)).reshape(-1, width * width)


def _invert_lower_triangular(lower: np.ndarray) -> np.ndarray:
    """Invert a stack of lower triangular matrices using recursive block inversion."""
    if lower.shape[1] <= _MAX_DIRECT_INVERSE_DIM:
        return np.linalg.inv(lower)
    half = lower.shape[1] // 2
    inverse = np.zeros_like(lower)
    inverse[:, :half, :half] = top = _invert_lower_triangular(lower[:, :half, :half])
    inverse[:, half:, half:] = bottom = _invert_lower_triangular(lower[:, half:, half:])
    inverse[:, half:, :half] = -bottom @ lower[:, half:, :half] @ top
    return inverse
