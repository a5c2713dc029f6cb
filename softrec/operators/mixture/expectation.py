"""Batched E-step for multiple mixtures over one partition, using two matrix multiplications per block.

A Gaussian's log density is linear in the monomials 1, x and x * x, and its moments are weighted sums of the same
monomials. These are computed once per block and shared by all mixtures. Extreme outliers fall back to
``Mixture.moments``, because the rounding error from squaring them would exceed the regularisation term.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from softrec.operators.mixture.model import Mixture, normalise

_OUTLIER_THRESHOLD = 32.0
_OUTLIER_BATCH_SIZE = 512


def summed_moments(
    mixtures: Sequence[Mixture], blocks: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Sum each mixture's ``moments`` over blocks of points with shape (d, n)."""
    groups: dict[tuple[bool, int], list[Mixture]] = {}
    for mixture in mixtures:
        groups.setdefault((mixture.is_dense, mixture.n_components), []).append(mixture)
    coefficients = {
        shape: np.vstack([_coefficients(mixture) for mixture in group])
        for shape, group in groups.items()
    }
    raw_moments = {
        shape: np.zeros_like(matrix) for shape, matrix in coefficients.items()
    }
    log_densities = dict.fromkeys(groups, 0.0)

    outlier_blocks = []
    for block in blocks:
        is_outlier = np.abs(block).max(axis=0) > _OUTLIER_THRESHOLD
        outlier_blocks.append(block.compress(is_outlier, axis=1))
        inliers = block.compress(~is_outlier, axis=1)
        expansions = {
            is_dense: _monomials(inliers, is_dense)
            for is_dense in {is_dense for is_dense, _ in groups}
        }
        for shape, group in groups.items():
            columns, monomials = expansions[shape[0]]
            probs = coefficients[shape][:, columns] @ monomials
            log_densities[shape] += normalise(
                probs.reshape(len(group), shape[1], inliers.shape[1])
            ).sum(axis=1)
            raw_moments[shape][:, columns] += probs @ monomials.T
    if not outlier_blocks:
        return []

    outliers = np.hstack(outlier_blocks)
    totals = {}
    for shape, group in groups.items():
        for mixture, sums, log_density in zip(
            group, np.split(raw_moments[shape], len(group)), log_densities[shape]
        ):
            totals[mixture] = _to_centered_moments(mixture, sums, log_density)
            for start in range(0, outliers.shape[1], _OUTLIER_BATCH_SIZE):
                totals[mixture] += mixture.moments(
                    outliers[:, start : start + _OUTLIER_BATCH_SIZE]
                )
    return [totals[mixture] for mixture in mixtures]


def _monomials(points: np.ndarray, is_dense: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of a block's monomials, skipping all-zero features (most indicators)."""
    width = len(points)
    nonzero = np.flatnonzero(points.any(axis=1))
    left, right = (
        (nonzero[indices] for indices in np.triu_indices(len(nonzero)))
        if is_dense
        else (nonzero, nonzero)
    )
    columns = np.concatenate(
        [[0], 1 + nonzero, 1 + width + (left * width + right if is_dense else nonzero)]
    )
    return columns, np.vstack(
        [np.ones(points.shape[1]), points[nonzero], points[left] * points[right]]
    )


def _coefficients(mixture: Mixture) -> np.ndarray:
    """Return the monomial coefficients of log(weight * density) for each cluster."""
    precisions = mixture.precisions()
    means = mixture.means
    if mixture.is_dense:
        linear = (precisions @ means[:, :, None])[:, :, 0]
        quadratic = precisions * (np.eye(mixture.width) / 2 - np.tri(mixture.width).T)
    else:
        linear = precisions * means
        quadratic = precisions / -2
    constant = np.maximum(mixture.log_scales, -1e300) - (linear * means).sum(axis=1) / 2
    return np.column_stack([constant, linear, quadratic.reshape(len(means), -1)])


def _to_centered_moments(
    mixture: Mixture, sums: np.ndarray, log_density: float
) -> np.ndarray:
    """Convert weighted monomial sums to the centred format returned by ``Mixture.moments``."""
    means, (k, width) = mixture.means, mixture.means.shape
    mass, first_moments, second_moments = np.split(sums, [1, 1 + width], axis=1)
    offsets = first_moments - mass * means
    if mixture.is_dense:
        upper = second_moments.reshape(k, width, width)
        products = upper + upper.swapaxes(1, 2) * (1 - np.eye(width))
        products -= (
            means[:, :, None] * first_moments[:, None, :]
            + offsets[:, :, None] * means[:, None, :]
        )
    else:
        products = second_moments - means * (first_moments + offsets)
    return np.column_stack(
        [np.full(k, log_density / k), mass, offsets, products.reshape(k, -1)]
    )
