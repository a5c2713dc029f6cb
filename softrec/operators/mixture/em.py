"""Batched expectation-maximisation (EM) for Gaussian mixtures.

Each pass over the points updates all active mixtures, so a grid of hundreds of fits takes
as many Spark jobs as its slowest fit has iterations.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any

import numpy as np

from softrec.config import DEFAULTS, TrainingConfig
from softrec.functions.numbers import round_scalar
from softrec.operators.mixture.expectation import summed_moments
from softrec.operators.mixture.kmeans import Coreset, k_means
from softrec.operators.mixture.model import Mixture, masses, mean_log_density
from softrec.operators.mixture.points import Key, Points

logger = logging.getLogger(__name__)

# Stop k-means initialization once the relative improvement in inertia falls below this threshold.
_INIT_TOLERANCE = 3e-3
_MOMENTS_PER_PASS = 2_000_000
_LIKELIHOOD_TIE_TOLERANCE = 1e-9
# Each seeding pass samples a multiple of this many points, and at least four per cluster.
_DRAWS_PER_PASS = 96

MixtureSpec = tuple[str, int]


@dataclass(frozen=True)
class StepResult:
    """The updated mixture from one EM step, with the log-likelihood and cluster masses before the update."""

    mixture: Mixture
    log_likelihood: float
    masses: np.ndarray


@dataclass(frozen=True)
class FitResult:
    """An evaluated mixture with its mean log-likelihood and hard-assignment cluster sizes."""

    mixture: Mixture
    log_likelihood: float
    sizes: tuple[int, ...]

    @property
    def n_points(self) -> int:
        return sum(self.sizes)

    @property
    def bic(self) -> float:
        return (
            -2 * self.n_points * self.log_likelihood
            + self.mixture.n_parameters * math.log(self.n_points)
        )

    @property
    def aic(self) -> float:
        return -2 * self.n_points * self.log_likelihood + 2 * self.mixture.n_parameters

    def reported(self) -> dict[str, float]:
        """Return the metrics rounded to the precision used by reports and the promotion gate."""
        digits = {"bic": 2, "aic": 2, "log_likelihood": 6}
        return {
            name: round_scalar(getattr(self, name), digits[name]) for name in digits
        }

    def to_row(self) -> dict[str, Any]:
        """Return the model parameters and metrics as plain values."""
        return {
            **self.mixture.to_row(),
            "log_likelihood": self.log_likelihood,
            "bic": self.bic,
            "aic": self.aic,
        }

    def cluster_rows(self) -> list[dict[str, Any]]:
        """Return one row per cluster, each including the overall fit summary."""
        mixture = self.mixture
        summary = {
            "log_likelihood": self.log_likelihood,
            "converged": mixture.converged,
            "n_iter": mixture.n_iter,
        }
        return [
            {**row, "size": self.sizes[row["cluster_id"]], **summary}
            for row in mixture.cluster_rows()
        ]


def evaluate_mixtures(
    points: Points, mixtures: Mapping[Key, Mixture]
) -> dict[Key, FitResult]:
    """Evaluate mixtures in a single pass without updating them."""
    sums = points.sum(
        {
            key: partial(_log_likelihood_and_sizes, mixture)
            for key, mixture in mixtures.items()
        }
    )
    return {
        key: FitResult(
            mixtures[key], float(total[0] / total[1:].sum()), tuple(map(int, total[1:]))
        )
        for key, total in sums.items()
    }


def run_em_step(
    points: Points, mixtures: Mapping[Key, Mixture]
) -> dict[Key, StepResult]:
    """Run one EM iteration for each mixture. Degenerate mixtures are logged and dropped."""
    steps = {}
    for batch in _batch_mixtures_by_memory(mixtures):
        for key, moments in points.sum_partitions(
            list(batch), partial(summed_moments, list(batch.values()))
        ).items():
            try:
                steps[key] = StepResult(
                    mixtures[key].maximise(moments),
                    mean_log_density(moments),
                    masses(moments),
                )
            except ValueError as error:
                logger.error("fit %s failed: %s", key, error)
    return steps


def trace_em_iterations(
    points: Points, mixtures: Mapping[Key, Mixture], n_iter: int
) -> Iterator[tuple[Key, int, Mixture, float]]:
    """Yield each mixture and its mean log-likelihood at iterations 0 to ``n_iter``, without early stopping."""
    for iteration in range(n_iter + 1):
        steps = run_em_step(points, mixtures)
        for key, step in steps.items():
            yield key, iteration, mixtures[key], step.log_likelihood
        mixtures = {key: step.mixture for key, step in steps.items()}


def fit_until_converged(
    points: Points,
    initial_mixtures: Mapping[Key, Mixture],
    config: TrainingConfig = DEFAULTS.training,
) -> dict[Key, FitResult]:
    """Run EM until each mixture's mean log-likelihood changes by less than the tolerance, up to ``max_iter`` steps."""
    active, finished = dict(initial_mixtures), {}
    log_likelihoods = dict.fromkeys(initial_mixtures, -math.inf)
    for iteration in range(1, config.max_iter + 1):
        steps, active = run_em_step(points, active), {}
        for key, step in steps.items():
            converged = (
                abs(step.log_likelihood - log_likelihoods[key]) < config.tolerance
            )
            log_likelihoods[key] = step.log_likelihood
            if converged or iteration == config.max_iter:
                finished[key] = replace(
                    step.mixture, converged=converged, n_iter=iteration
                )
            else:
                active[key] = step.mixture
        if not active:
            break
    for key, mixture in finished.items():
        if not mixture.converged:
            logger.warning(
                "fit %s did not converge in %d iterations", key, config.max_iter
            )
    return evaluate_mixtures(
        points, {key: finished[key] for key in initial_mixtures if key in finished}
    )


def fit_initializations(
    points: Points,
    specs: Sequence[MixtureSpec],
    config: TrainingConfig = DEFAULTS.training,
) -> dict[MixtureSpec, dict[int, FitResult]]:
    """Fit each (covariance type, component count) from ``n_init`` k-means initializations, with IDs starting at 1.

    An initialization depends only on the seed, its ID and the component count, so all covariance types share
    the same k-means results, and each fit is independent of the rest of the grid. Failed initializations are omitted.
    """
    init_ids = range(1, config.n_init + 1)
    initial_centers = _sample_initial_centres(
        points,
        sorted({count for _, count in specs if count <= points.count}),
        init_ids,
        config.seed,
    )
    kmeans_results = k_means(points, initial_centers, tolerance=_INIT_TOLERANCE)
    hard_mixtures = {
        (covariance_type, count, init_id): Mixture.around(
            kmeans_results[count, init_id].centers, covariance_type
        )
        for covariance_type, count in specs
        if count <= points.count
        and _is_within_width_limit(
            covariance_type, initial_centers[count, 1].shape[1], config
        )
        for init_id in init_ids
    }
    initial_mixtures = {
        key: step.mixture for key, step in run_em_step(points, hard_mixtures).items()
    }
    fits: dict[MixtureSpec, dict[int, FitResult]] = {spec: {} for spec in specs}
    for (covariance_type, count, init_id), fit in fit_until_converged(
        points, initial_mixtures, config
    ).items():
        spec_fits = fits[covariance_type, count]
        spec_fits[init_id] = _snap_tied_likelihood(fit, spec_fits.values())
    return fits


def select_best_initialization(fits: Mapping[int, FitResult]) -> int:
    """Return the ID of the initialization with the highest log-likelihood, breaking ties by lowest ID."""
    return min(fits, key=lambda init_id: (-fits[init_id].log_likelihood, init_id))


def fit_mixture(
    points: Points,
    covariance_type: str,
    n_components: int,
    config: TrainingConfig = DEFAULTS.training,
) -> FitResult:
    """Fit one mixture from ``n_init`` initializations and return the best result."""
    (fits,) = fit_initializations(
        points, [(covariance_type, n_components)], config
    ).values()
    if not fits:
        raise RuntimeError(
            f"{n_components} {covariance_type} clusters could not be fitted to {points.count} points"
        )
    return fits[select_best_initialization(fits)]


def _sample_initial_centres(
    points: Points, counts: Sequence[int], init_ids: range, seed: int
) -> dict[tuple[int, int], np.ndarray]:
    """Estimate centres per component count and initialization.

    Each initialization samples its own coreset from all points.
    """
    sample_sizes = {
        count: _DRAWS_PER_PASS * math.ceil(4 * count / _DRAWS_PER_PASS)
        for count in counts
    }
    coresets = Coreset.draw(
        points,
        {
            (seed, init_id, size): size
            for init_id in init_ids
            for size in sample_sizes.values()
        },
    )
    centers = {}
    for count, init_id in product(counts, init_ids):
        coreset = coresets[seed, init_id, sample_sizes[count]]
        initial_centers = {
            init_id: coreset.centers(
                count, np.random.default_rng([seed, count, init_id])
            )
        }
        centers[count, init_id] = k_means(
            coreset, initial_centers, tolerance=_INIT_TOLERANCE / 10
        )[init_id].centers
    return centers


def _is_within_width_limit(
    covariance_type: str, width: int, config: TrainingConfig
) -> bool:
    too_wide = covariance_type in ("full", "tied") and width > config.max_dense_width
    if too_wide:
        logger.error(
            "%s covariances of %d features exceed the setting max_dense_width",
            covariance_type,
            width,
        )
    return not too_wide


def _snap_tied_likelihood(fit: FitResult, other_fits: Iterable[FitResult]) -> FitResult:
    """Give fits at the same optimum the same log-likelihood, so floating-point error cannot affect model selection."""
    for other in other_fits:
        if abs(other.log_likelihood - fit.log_likelihood) < _LIKELIHOOD_TIE_TOLERANCE:
            return replace(fit, log_likelihood=other.log_likelihood)
    return fit


def _batch_mixtures_by_memory(
    mixtures: Mapping[Key, Mixture],
) -> list[dict[Key, Mixture]]:
    """Group mixtures into batches, splitting only when their combined moments would not fit in a task's memory."""
    batches: dict[int, dict[Key, Mixture]] = {}
    n_moments = 0
    for key, mixture in mixtures.items():
        n_moments += mixture.means.size * (mixture.width if mixture.is_dense else 2)
        batches.setdefault(n_moments // _MOMENTS_PER_PASS, {})[key] = mixture
    return list(batches.values())


def _log_likelihood_and_sizes(mixture: Mixture, points: np.ndarray) -> np.ndarray:
    memberships, log_density = mixture.posterior(points)
    return np.append(
        log_density.sum(),
        np.bincount(memberships.argmax(axis=0), minlength=mixture.n_components),
    )
