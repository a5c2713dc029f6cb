"""Configuration and defaults for all jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from itertools import pairwise
from pathlib import Path
from typing import Any, NamedTuple, TypeVar

from softrec.sources.schemas import SCHEMAS

COVARIANCE_TYPES = ("full", "tied", "diag", "spherical")
SELECTION_METRICS = ("bic", "aic")

Section = TypeVar("Section")


class Weights(NamedTuple):
    """Weights of the six score components in a strategy."""

    cluster_probability_score: float = 0.0
    price_similarity_score: float = 0.0
    popularity_score: float = 0.0
    rating_score: float = 0.0
    discount_score: float = 0.0
    diversity_score: float = 0.0


COMPONENTS = Weights._fields

# Built-in strategies for recommendation requests.
STRATEGIES = {
    "balanced": Weights(0.30, 0.15, 0.20, 0.20, 0.10, 0.05),
    "popular": Weights(0.20, 0.10, 0.35, 0.25, 0.05, 0.05),
    "value": Weights(0.20, 0.20, 0.10, 0.15, 0.30, 0.05),
    "new": Weights(0.20, 0.15, 0.10, 0.15, 0.10, 0.30),
    "diverse": Weights(0.15, 0.10, 0.10, 0.15, 0.10, 0.40),
}

# Strategies for the all-users batch export, which has no diversity score.
BATCH_STRATEGIES = {
    "balanced": Weights(0.30, 0.15, 0.20, 0.20, 0.15),
    "popular": Weights(0.20, 0.10, 0.35, 0.25, 0.10),
    "value": Weights(0.20, 0.20, 0.10, 0.15, 0.35),
    "diverse": Weights(0.15, 0.10, 0.10, 0.15, 0.10),
}


@dataclass(frozen=True)
class InputConfig:
    """Per-table overrides of the schema's required columns, also applied to uploaded files."""

    required_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.required_columns) - set(SCHEMAS))
        if unknown:
            raise ValueError(f"required_columns names unknown tables: {unknown}")

    def required(self, table: str) -> list[str]:
        """Return a table's required columns in sorted order."""
        return sorted(
            set(_as_tuple(self.required_columns.get(table, SCHEMAS[table].required)))
        )


@dataclass(frozen=True)
class FeatureConfig:
    """Product feature columns and price buckets."""

    numeric_features: Sequence[str] = (
        "price",
        "rating",
        "popularity",
        "discount_pct",
        "value_score",
        "popularity_weighted_rating",
        "normalized_price",
    )
    categorical_features: Sequence[str] = ("category", "price_bucket")
    price_bins: Sequence[float] = (0, 50, 150, 300, 500, 99999)
    price_labels: Sequence[str] = ("budget", "economy", "mid", "premium", "luxury")

    def __post_init__(self) -> None:
        for name in ("numeric_features", "categorical_features", "price_labels"):
            object.__setattr__(self, name, _as_tuple(getattr(self, name)))
        object.__setattr__(
            self, "price_bins", tuple(map(float, _as_tuple(self.price_bins)))
        )
        if len(self.price_bins) != len(self.price_labels) + 1:
            raise ValueError("price_bins needs one more entry than price_labels")
        if any(low >= high for low, high in pairwise(self.price_bins)):
            raise ValueError("price_bins must rise")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameter grid, stopping criteria and model selection metric for Gaussian mixtures.

    Full and tied covariances grow quadratically with the feature count, so they are fitted only up to
    ``max_dense_width`` features.
    """

    n_components_min: int = 3
    n_components_max: int = 7
    covariance_types: Sequence[str] = COVARIANCE_TYPES
    max_iter: int = 300
    n_init: int = 10
    seed: int = 42
    selection_metric: str = "bic"
    tolerance: float = 1e-3
    max_dense_width: int = 2048

    def __post_init__(self) -> None:
        object.__setattr__(self, "covariance_types", _as_tuple(self.covariance_types))
        if not self.covariance_types or set(self.covariance_types) - set(
            COVARIANCE_TYPES
        ):
            raise ValueError(
                f"covariance_types must be among {COVARIANCE_TYPES}, got {self.covariance_types}"
            )
        if self.selection_metric not in SELECTION_METRICS:
            raise ValueError(
                f"selection_metric must be bic or aic, got {self.selection_metric!r}"
            )
        if not 1 <= self.n_components_min <= self.n_components_max:
            raise ValueError(
                "the component range must start at 1 or more and must not be empty"
            )
        if self.max_iter < 1 or self.n_init < 1:
            raise ValueError("max_iter and n_init must be at least 1")

    @property
    def grid(self) -> list[tuple[str, int]]:
        """All (covariance type, component count) pairs, ordered by run number."""
        counts = range(self.n_components_min, self.n_components_max + 1)
        return [
            (covariance_type, count)
            for covariance_type in self.covariance_types
            for count in counts
        ]


@dataclass(frozen=True)
class ReasonThresholds:
    """Score thresholds that a recommendation must exceed to receive each reason label."""

    highly_rated: float = 0.70
    price_match: float = 0.70
    cluster_match: float = 0.60
    top_seller: float = 0.75
    great_discount: float = 0.70
    new_arrival: float = 0.60
    best_value: float = 0.50


@dataclass(frozen=True)
class RecommendationConfig:
    """Request defaults, strategies and reason thresholds.

    A run with more than ``max_plain_responses`` JSON responses writes them with gzip.
    """

    default_strategy: str = "balanced"
    default_top_n: int = 10
    default_diversity_weight: float = 0.3
    default_price_min: float = 0.0
    default_price_max: float = 1_000_000.0
    max_top_n: int = 50
    reason_thresholds: ReasonThresholds = ReasonThresholds()
    strategies: Mapping[str, Weights] = field(default_factory=STRATEGIES.copy)
    max_plain_responses: int = 10_000

    def __post_init__(self) -> None:
        if self.default_strategy not in self.strategies:
            raise ValueError(
                f"default_strategy {self.default_strategy!r} is not a strategy"
            )


@dataclass(frozen=True)
class BatchConfig:
    """Settings for the all-users batch export: list length, selected strategy and available strategies."""

    top_n: int = 10
    min_n: int = 3
    strategy: str = "balanced"
    strategies: Mapping[str, Weights] = field(default_factory=BATCH_STRATEGIES.copy)

    @property
    def list_length(self) -> int:
        return max(self.top_n, self.min_n)


@dataclass(frozen=True)
class EvaluationConfig:
    """Silhouette score sample size and the maximum BIC allowed for model registration."""

    silhouette_sample_limit: int = 5000
    baseline_bic: float = 1_000_000_000.0


@dataclass(frozen=True)
class Config:
    """Top-level configuration for all jobs."""

    inputs: InputConfig = field(default_factory=InputConfig)
    features: FeatureConfig = field(default_factory=FeatureConfig)
    training: TrainingConfig = field(default_factory=TrainingConfig)
    segments: TrainingConfig = field(
        default_factory=lambda: TrainingConfig(covariance_types=("full",), max_iter=200)
    )
    recommendation: RecommendationConfig = field(default_factory=RecommendationConfig)
    batch: BatchConfig = field(default_factory=BatchConfig)
    evaluation: EvaluationConfig = field(default_factory=EvaluationConfig)

    def load(self, path: str) -> Config:
        """Return a copy with overrides from a YAML or JSON file whose sections and keys match the field names."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return override(self, **json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "reading YAML settings needs PyYAML; JSON settings work without it"
            ) from error
        return override(self, **(yaml.safe_load(text) or {}))


def override(section: Section, **overrides: Any) -> Section:
    """Return a copy of a config section with overrides applied.

    None values are ignored, nested sections are overridden recursively, and strategies are merged by name.
    """
    unknown = sorted(
        set(overrides) - {config_field.name for config_field in fields(section)}
    )
    if unknown:
        raise ValueError(f"unknown settings for {type(section).__name__}: {unknown}")
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if value is None:
            continue
        if is_dataclass(current):
            changes[name] = override(current, **value)
        elif name == "strategies":
            changes[name] = {
                **current,
                **{strategy: Weights(**weights) for strategy, weights in value.items()},
            }
        else:
            changes[name] = value
    return replace(section, **changes)


def _as_tuple(values: str | Sequence) -> tuple:
    """Convert a sequence or a comma-separated string to a tuple."""
    if isinstance(values, str):
        return tuple(entry.strip() for entry in values.split(",") if entry.strip())
    return tuple(values)


DEFAULTS = Config()
