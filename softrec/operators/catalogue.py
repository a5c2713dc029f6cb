"""The clustered catalogue: products with their cluster memberships and user-independent scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, FeatureConfig
from softrec.functions.columns import alias_columns, estimate_size_bytes
from softrec.functions.dates import strict_timestamp
from softrec.functions.numbers import min_max_scale
from softrec.operators.encoding import Encoder
from softrec.operators.features import engineer_features
from softrec.operators.joins import KeySet, lookup
from softrec.operators.mixture.memberships import with_memberships
from softrec.operators.mixture.model import Mixture
from softrec.runtime import materialize_observed

BASE_SCORES = ("popularity_score", "rating_score", "discount_score", "newness")

_SCORE_SOURCE_COLUMNS = dict(
    zip(BASE_SCORES, ("popularity", "rating", "discount_pct", "created"), strict=True)
)
_CATALOGUE_COLUMNS = (
    "product_id",
    "category",
    "price",
    "probs",
    "primary_cluster",
    *_SCORE_SOURCE_COLUMNS.values(),
)


@dataclass(frozen=True)
class ProductModel:
    """Pipeline that maps products to cluster memberships: feature config, encoder and mixture model."""

    name: str
    encoder: Encoder
    mixture: Mixture
    features: FeatureConfig = DEFAULTS.features

    def __post_init__(self) -> None:
        if self.encoder.width != self.mixture.width:
            raise ValueError(
                f"the encoder has {self.encoder.width} slots, but {self.name} needs {self.mixture.width}"
            )

    def assign(self, engineered: DataFrame) -> DataFrame:
        """Add ``features`` and the membership columns to products with engineered features."""
        return with_memberships(self.encoder.encode(engineered), self.mixture)

    def cluster(self, products: DataFrame) -> DataFrame:
        """Clean raw products, engineer their features and assign cluster memberships."""
        return self.assign(engineer_features(products, self.features))


@dataclass(frozen=True)
class Catalogue:
    """Clustered products with their base scores, materialized once for reuse across jobs."""

    products: DataFrame
    size: int
    n_clusters: int
    n_bytes: int | None = None

    @classmethod
    def of(
        cls, clustered: DataFrame, n_clusters: int, keep: Sequence[str] = ()
    ) -> Catalogue:
        """Build a catalogue, materializing the columns required for scoring plus those in ``keep``."""
        projected = _with_creation_time(clustered).select(
            *dict.fromkeys([*_CATALOGUE_COLUMNS, *keep])
        )
        metrics = {
            "size": F.count("*"),
            "n_bytes": estimate_size_bytes(projected),
            **_range_aggregates(),
        }
        materialized, observed = materialize_observed(projected, **metrics)
        return cls(
            materialized.withColumns(_base_scores(observed)),
            observed["size"],
            n_clusters,
            observed["n_bytes"],
        )

    def narrowed(self, product_ids: KeySet) -> Catalogue:
        """Prefilter the catalogue for joins on ``product_ids`` only, to avoid shuffling other products."""
        return replace(self, products=product_ids.narrow(self.products, "product_id"))

    def attach(
        self,
        facts: DataFrame,
        columns: Sequence[str | Column],
        how: str = "inner",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join catalogue columns to ``facts`` on ``product_id``; see ``joins.lookup``."""
        dimension = self.products.select("product_id", *columns)
        return lookup(
            facts, dimension, "product_id", self.size, how, like, self.n_bytes
        )


def with_base_scores(products: DataFrame) -> DataFrame:
    """Add popularity, rating, discount and newness scores, min-max scaled to [0, 1] over the given cleaned products."""
    timestamped = _with_creation_time(products)
    ranges = timestamped.agg(*alias_columns(_range_aggregates())).first().asDict()
    return timestamped.withColumns(_base_scores(ranges)).drop("created")


def _with_creation_time(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "created", F.unix_seconds(strict_timestamp(F.col("created_at"))).cast("double")
    )


def _range_aggregates() -> dict[str, Column]:
    return {
        f"{bound}_{column}": aggregate(column)
        for column in _SCORE_SOURCE_COLUMNS.values()
        for bound, aggregate in (("min", F.min), ("max", F.max))
    }


def _base_scores(ranges: Mapping[str, Any]) -> dict[str, Column]:
    """Build min-max scaled scores. Nulls (e.g. invalid dates) count as the minimum; an all-null column scores 0."""
    scores = {}
    for score, column in _SCORE_SOURCE_COLUMNS.items():
        low = ranges[f"min_{column}"]
        high = ranges[f"max_{column}"]
        scores[score] = (
            F.lit(0.0)
            if low is None
            else min_max_scale(F.coalesce(column, F.lit(low)), low, high)
        )
    return scores
