"""The six component scores for a user-product pair, and their weighted sum decomposed for the search index.

=========================  ==========================================================================
cluster_probability_score  dot(memberships, user vector), normalized by the user's maximum
price_similarity_score     Gaussian similarity to the user's mean price; 0.5 without price history
popularity_score           popularity, scaled to 0..1
rating_score               rating, scaled to 0..1
discount_score             discount, scaled to 0..1
diversity_score            blend of cluster novelty and newness, normalized by the user's maximum
=========================  ==========================================================================

Both maximums are computed over the whole catalogue, so filters and exclusions never change a score.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from softrec.config import Weights
from softrec.functions.numbers import EPSILON
from softrec.functions.vectors import dot, array_to_columns
from softrec.operators.catalogue import BASE_SCORES, Catalogue
from softrec.operators.search.scores import GaussianTerm

# Catalogue columns required by ``components``.
SCORING_COLUMNS = ("price", "probs", "primary_cluster", *BASE_SCORES)

NEUTRAL_PRICE_SCORE = 0.5


@dataclass(frozen=True)
class CustomScore(ABC):
    """A user-defined score component.

    ``weight`` is either one number for all strategies or a mapping by strategy, where missing strategies default
    to 0. ``product`` is an expression over catalogue columns and ``request`` is an expression over request columns.
    Keeping them separate allows the search to prune products.
    """

    name: str
    weight: float | Mapping[str, float]
    product: Column
    request: Column

    def weight_in(self, strategy: str) -> float:
        """Return this score's weight for the given strategy."""
        return float(
            self.weight.get(strategy, 0)
            if isinstance(self.weight, Mapping)
            else self.weight
        )

    @abstractmethod
    def value(self, product_value: Column) -> Column:
        """Compute the score for a request, given the evaluated ``product`` expression."""


class FactorScore(CustomScore):
    """Multiplies the product and request values, such as a margin and a per-segment multiplier. Nulls count as 0."""

    def value(self, product_value: Column) -> Column:
        return F.coalesce(self.request * product_value, F.lit(0)).cast("double")


class MatchScore(CustomScore):
    """Scores 1 if the product and request values match, such as a brand and a favourite brand, and 0 otherwise."""

    def value(self, product_value: Column) -> Column:
        return F.when(
            self.request.cast("string") == product_value.cast("string"), 1.0
        ).otherwise(0.0)


def max_diversity(catalogue: Catalogue) -> Column:
    """Return a user's maximum raw diversity over the catalogue.

    Diversity is linear in newness within a cluster, so only each cluster's oldest and newest products need checking.
    """
    ranges = (
        catalogue.products.groupBy("primary_cluster")
        .agg(F.min("newness"), F.max("newness"))
        .collect()
    )
    prefers_new = F.col("diversity_weight") >= 0
    maxima = [
        _raw_diversity(cluster, F.when(prefers_new, high).otherwise(low))
        for cluster, low, high in sorted(ranges)
    ]
    return F.array_max(F.array(*maxima).cast("array<double>"))


def components(product: Column, n_clusters: int) -> dict[str, Column]:
    """Compute the six component scores from a struct of ``SCORING_COLUMNS`` and the row's user profile columns."""
    z_score = (product["price"] - F.col("mean_price")) / F.col("std_price")
    diversity = _raw_diversity(product["primary_cluster"], product["newness"])
    return {
        "cluster_probability_score": dot(product["probs"], "user_vec", n_clusters)
        / (F.col("max_affinity") + EPSILON),
        "price_similarity_score": F.coalesce(
            F.exp(-0.5 * z_score * z_score), F.lit(NEUTRAL_PRICE_SCORE)
        ),
        "popularity_score": product["popularity_score"],
        "rating_score": product["rating_score"],
        "discount_score": product["discount_score"],
        "diversity_score": F.try_divide(diversity, F.col("max_diversity") + EPSILON),
    }


def static_score(weights: Weights) -> Column:
    """Return the user-independent part of a product's final score."""
    return (
        weights.popularity_score * F.col("popularity_score")
        + weights.rating_score * F.col("rating_score")
        + weights.discount_score * F.col("discount_score")
    )


@dataclass(frozen=True)
class UserCoefficients:
    """The user-dependent part of the final score, expressed as coefficients on product features.

    final score = static score + base + dot(membership, probs) + cluster[primary_cluster]
                  + newness * product newness + Gaussian price term
    """

    base: Column
    membership: Sequence[Column]
    cluster: Sequence[Column]
    newness: Column
    price: GaussianTerm

    @classmethod
    def of(
        cls, weights: Column | Mapping[str, float], n_clusters: int
    ) -> UserCoefficients:
        """Build coefficients from the row's user profile columns and ``weights`` keyed by component name."""
        affinity_scale = weights["cluster_probability_score"] / (
            F.col("max_affinity") + EPSILON
        )
        diversity_scale = F.try_divide(
            F.lit(weights["diversity_score"]), F.col("max_diversity") + EPSILON
        )
        novelty_scale = diversity_scale * (1 - F.col("diversity_weight"))
        has_prices = F.col("mean_price").isNotNull()
        price_weight = weights["price_similarity_score"]
        affinities = array_to_columns("user_vec", n_clusters)
        return cls(
            base=F.when(has_prices, 0.0).otherwise(price_weight * NEUTRAL_PRICE_SCORE),
            membership=[affinity_scale * affinity for affinity in affinities],
            cluster=[novelty_scale * (1 - affinity) for affinity in affinities],
            newness=diversity_scale * F.col("diversity_weight"),
            price=GaussianTerm(
                center=F.coalesce("mean_price", F.lit(0.0)),
                width=F.coalesce("std_price", F.lit(1.0)),
                gain=F.when(has_prices, price_weight).otherwise(0.0),
            ),
        )


def primary_cluster_indicators(n_clusters: int) -> list[Column]:
    """One-hot encode the product's primary cluster as one column per cluster."""
    return [
        (F.col("primary_cluster") == cluster).cast("double")
        for cluster in range(n_clusters)
    ]


def _raw_diversity(cluster: Column | int, newness: Column) -> Column:
    weight = F.col("diversity_weight")
    return (1 - weight) * (1 - F.col("user_vec")[cluster]) + weight * newness
