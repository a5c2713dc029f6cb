"""Build a search index over the catalogue and translate recommendation requests into queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.config import COMPONENTS, STRATEGIES, Weights
from softrec.functions.columns import nested_literal
from softrec.functions.vectors import array_to_columns
from softrec.operators import scoring
from softrec.operators.catalogue import Catalogue
from softrec.operators.joins import HotKeys
from softrec.operators.profiles import membership_totals, purchase_lines
from softrec.operators.scoring import (
    CustomScore,
    FactorScore,
    MatchScore,
    UserCoefficients,
)
from softrec.operators.search import scores
from softrec.operators.search.index import Exclusions, SearchIndex
from softrec.operators.search.scores import GaussianTerm, KeyRule
from softrec.operators.search.tree import DEFAULT_LIMITS, IndexLimits
from softrec.runtime import run_concurrently, materialize

# Scale up affinities in the max-affinity search so the tie tolerance is on the order of rounding error.
_AFFINITY_SCALE = 256.0
_TYPICAL_DIVERSITY_WEIGHT = 0.3
# Approximate score change per unit increase in membership probability and in log price, respectively.
_MEMBERSHIP_SLOPE = 0.7
_PRICE_SLOPE = 0.6


class ProductIndex:
    """A search index for ranking products by strategy. ``details`` lists the columns to include in each hit."""

    def __init__(
        self,
        catalogue: Catalogue,
        strategies: Mapping[str, Weights] = STRATEGIES,
        details: Sequence[str] = (),
        custom_scores: Sequence[CustomScore] = (),
        limits: IndexLimits = DEFAULT_LIMITS,
    ) -> None:
        self.catalogue = catalogue
        self.strategies = dict(strategies)
        self._limits = limits
        self._factors = [
            score for score in custom_scores if isinstance(score, FactorScore)
        ]
        self._matches = [
            score for score in custom_scores if isinstance(score, MatchScore)
        ]

        custom_cols = [score.product.alias(score.name) for score in custom_scores]
        items = catalogue.products.select(
            "product_id", *details, *custom_cols, self._item()
        )
        self._index, self.max_diversity, self._request = run_concurrently(
            items.sparkSession,
            lambda: SearchIndex(items, catalogue.size, limits),
            lambda: scoring.max_diversity(catalogue),
            self._search,
        )

    @property
    def sample_size(self) -> int:
        """The number of requests sampled to decide what to broadcast, or 0 if the whole index is broadcast."""
        return 0 if self._index.is_broadcast else self._limits.sample_searches

    def holdings(self, invoices: DataFrame) -> DataFrame:
        """Return each ``owner``'s purchases as bitmaps per index block, with cluster membership totals."""
        purchases = purchase_lines(invoices).withColumnRenamed("user_id", "owner")
        memberships = self.catalogue.products.select("product_id", "probs")
        return self._index.pack(
            purchases, memberships, membership_totals(self.catalogue.n_clusters)
        )

    def with_max_affinity(self, users: DataFrame) -> DataFrame:
        """Add each ``user_vec``'s maximum affinity to any product, using a top-1 search."""
        n_clusters = self.catalogue.n_clusters
        offset, terms = _center_coefficients(
            [
                affinity * _AFFINITY_SCALE
                for affinity in array_to_columns("user_vec", n_clusters)
            ]
        )
        if self._index.is_broadcast:
            index = self._index
            noop_rules = [KeyRule(F.lit(None))] * (1 + len(self._matches))
            terms += [F.lit(0.0)] * (
                n_clusters + 1 + len(self.strategies) + len(self._factors)
            )
        else:
            index, noop_rules = self._memberships, []
        if not index.is_broadcast:
            # Searching a large index scans the users twice, so materialize them to avoid repeating upstream shuffles.
            users = materialize(users)
        # Only the score is needed, so a tiny slack avoids searching tied products for the smallest id.
        results = index.search(
            users.select(
                "*", scores.search(terms, 1, offset, rules=noop_rules, slack=1e-15)
            )
        )
        return results.select(
            *users.columns,
            (F.get("hits", 0)["score"] / _AFFINITY_SCALE).alias("max_affinity"),
        )

    def with_hits(
        self,
        requests: DataFrame,
        purchase_bitmaps: DataFrame | None,
        hot_users: HotKeys,
        slack: float,
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``hits`` to requests enriched with user profile columns. Passing a request ``sample`` saves a scan."""
        custom_scores = self._factors + self._matches
        fields = ", ".join(
            f"`{name}`: double"
            for name in (*COMPONENTS, *(score.name for score in custom_scores))
        )
        weights_by_strategy = {
            name: weights._asdict()
            | {score.name: score.weight_in(name) for score in custom_scores}
            for name, weights in self.strategies.items()
        }
        weights_map = nested_literal(
            weights_by_strategy, f"map<string, struct<{fields}>>"
        )

        def build_queries(df: DataFrame) -> DataFrame:
            weighted_df = df.withColumns(
                {"weights": weights_map[F.col("strategy")], "slack": F.lit(slack)}
            )
            return weighted_df.select(
                *df.columns, F.col("user_id").alias("owner"), self._request
            )

        query_sample = None if sample is None else build_queries(sample)
        return self._index.search(
            build_queries(requests),
            Exclusions(purchase_bitmaps, hot_users),
            query_sample,
        ).drop("owner")

    def components(self, product: Column) -> dict[str, Column]:
        """Return the six component scores and any custom scores for a hit that includes ``SCORING_COLUMNS``."""
        custom_cols = {
            score.name: score.value(product[score.name])
            for score in self._factors + self._matches
        }
        return {**scoring.components(product, self.catalogue.n_clusters), **custom_cols}

    @cached_property
    def _memberships(self) -> SearchIndex:
        """A membership-only index. Its blocks are small and their bounding boxes give tight affinity bounds."""
        memberships = array_to_columns("probs", self.catalogue.n_clusters)
        items = self.catalogue.products.select(
            "product_id", scores.item(memberships, layout=memberships)
        )
        return SearchIndex(items, self.catalogue.size, self._limits)

    def _item(self) -> Column:
        """Build the product-side terms of the final score.

        Each strategy's static score and a typical newness contribution are combined into one term, because a
        bounding box gives a much tighter bound on a precomputed sum than on its separate terms.
        """
        newness = F.col("newness")
        static_scores = [
            scoring.static_score(weights)
            + weights.diversity_score * _TYPICAL_DIVERSITY_WEIGHT * newness
            for weights in self.strategies.values()
        ]
        probs = array_to_columns("probs", self.catalogue.n_clusters)
        one_hot = scoring.primary_cluster_indicators(self.catalogue.n_clusters)
        factors = [F.coalesce(score.product, F.lit(0)) for score in self._factors]
        max_weights = [
            max(abs(score.weight_in(name)) for name in self.strategies)
            for score in self._factors
        ]
        mean_weights = Weights(
            *(
                fmean(map(abs, values))
                for values in zip(*self.strategies.values(), strict=True)
            )
        )
        return scores.item(
            terms=[*probs, *one_hot, newness, *static_scores, *factors],
            layout=[
                *static_scores,
                *(
                    factor * weight
                    for factor, weight in zip(factors, max_weights, strict=True)
                ),
                *one_hot,
                *(
                    prob * (mean_weights.cluster_probability_score * _MEMBERSHIP_SLOPE)
                    for prob in probs
                ),
                F.log1p("price") * (mean_weights.price_similarity_score * _PRICE_SLOPE),
            ],
            bell=GaussianTerm(center=F.col("price")),
            keys=[F.lower("category"), *(score.product for score in self._matches)],
        )

    def _search(self) -> Column:
        """Build the request-side coefficients and filters, in the same term order as ``_item``."""
        weights = F.col("weights")
        coefficients = UserCoefficients.of(weights, self.catalogue.n_clusters)
        membership_offset, membership_terms = _center_coefficients(
            coefficients.membership
        )
        cluster_offset = F.array_max(F.array(*coefficients.cluster))
        return scores.search(
            terms=[
                *membership_terms,
                *(term - cluster_offset for term in coefficients.cluster),
                coefficients.newness
                - weights["diversity_score"] * _TYPICAL_DIVERSITY_WEIGHT,
                *(
                    (F.col("strategy") == name).cast("double")
                    for name in self.strategies
                ),
                *(
                    F.coalesce(score.request, F.lit(0)) * weights[score.name]
                    for score in self._factors
                ),
            ],
            size=F.col("top_n"),
            offset=coefficients.base + membership_offset + cluster_offset,
            bell=coefficients.price,
            rules=[
                KeyRule.only(F.col("category_filter")),
                *(
                    KeyRule(score.request, on_match=weights[score.name])
                    for score in self._matches
                ),
            ],
            center_range=(F.col("price_min"), F.col("price_max")),
            slack=F.col("slack"),
        )


def _center_coefficients(coefficients: Sequence[Column]) -> tuple[Column, list[Column]]:
    """Return the second-largest membership coefficient as an offset, and each coefficient minus that offset.

    Memberships sum to 1, so the score is unchanged. The upper bound is tighter because a bounding box no longer
    assumes that a product has the maximum membership in every cluster at once.
    """
    offset = F.sort_array(F.array(*coefficients), asc=False)[
        min(1, len(coefficients) - 1)
    ]
    return offset, [coefficient - offset for coefficient in coefficients]
