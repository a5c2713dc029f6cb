"""Mixture model selection by BIC or AIC, from a grid search or previously saved models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from softrec.config import DEFAULTS, TrainingConfig
from softrec.operators.mixture.em import (
    FitResult,
    select_best_initialization,
    fit_initializations,
)
from softrec.operators.mixture.points import Points
from softrec.runtime import local_table

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "run int, covariance_type string, n_components int, log_likelihood double, bic double, aic double, "
    "converged boolean, n_iter int, selected boolean, "
    "weights array<double>, means array<array<double>>, covariances array<array<double>>"
)
_SUMMARY_FIELDS = (
    "n_components",
    "covariance_type",
    "bic",
    "aic",
    "log_likelihood",
    "converged",
    "n_iter",
)


@dataclass(frozen=True)
class Candidate:
    """An evaluated mixture model with its name and search run number."""

    model_name: str
    run: int
    fit: FitResult

    def score(self, metric: str) -> float:
        """Return the model's ``bic`` or ``aic``; lower is better."""
        return getattr(self.fit, metric)

    def to_row(self) -> dict[str, Any]:
        """Return the model name, run number, parameters and metrics as plain Python values."""
        return {"model_name": self.model_name, "run": self.run, **self.fit.to_row()}

    def summary(self) -> dict[str, Any]:
        """Return the fields of ``to_row`` without the fitted parameters."""
        row = self.to_row()
        return {name: row[name] for name in ("model_name", "run", *_SUMMARY_FIELDS)}


@dataclass(frozen=True)
class Selection:
    """Candidate models and the metric used to rank them."""

    candidates: Sequence[Candidate]
    metric: str

    @property
    def ranking(self) -> list[Candidate]:
        """The candidates sorted from best to worst, with ties broken by earliest run."""
        return sorted(
            self.candidates,
            key=lambda candidate: (candidate.score(self.metric), candidate.run),
        )

    @property
    def best(self) -> Candidate:
        return self.ranking[0]

    def best_params(self) -> dict[str, Any]:
        """Return the best model's summary and score, plus the runner-up and score margin if there is one."""
        best, *others = self.ranking
        score = best.score(self.metric)
        runner_up = (
            {
                "runner_up": others[0].model_name,
                "margin": others[0].score(self.metric) - score,
            }
            if others
            else {}
        )
        return {
            **best.summary(),
            "selection_metric": self.metric,
            "selection_score": score,
            **runner_up,
        }

    def to_document(self) -> dict[str, Any]:
        """Return the best parameters and all results as a JSON-serializable dict."""
        return {
            "best_params": self.best_params(),
            "all_results": [model.summary() for model in self.candidates],
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per candidate, flagging the best as ``selected``."""
        best = self.best
        rows = [
            {**candidate.to_row(), "selected": candidate is best}
            for candidate in self.candidates
        ]
        return local_table(spark, rows, _RESULT_SCHEMA)


def grid_search(
    points: Points, config: TrainingConfig = DEFAULTS.training
) -> Selection:
    """Fit a mixture model for each grid entry. Log and skip failed fits; raise ``RuntimeError`` if all fail."""
    fits_by_params = fit_initializations(points, config.grid, config)
    candidates = []
    for run, (covariance_type, n_components) in enumerate(config.grid, start=1):
        fits = fits_by_params[covariance_type, n_components]
        if fits:
            candidates.append(
                Candidate(
                    f"{covariance_type}_{n_components}",
                    run,
                    fits[select_best_initialization(fits)],
                )
            )
        else:
            logger.error(
                "run %d skipped: %d %s clusters could not be fitted",
                run,
                n_components,
                covariance_type,
            )
    if not candidates:
        raise RuntimeError("no mixture of the grid could be fitted")
    return Selection(candidates, config.selection_metric)
