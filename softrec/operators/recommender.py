"""Generate ranked product recommendations, excluding products the user has already purchased."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, RecommendationConfig
from softrec.functions.columns import alias_columns
from softrec.operators.joins import NO_HOT_KEYS, HotKeys, KeySet
from softrec.operators.product_index import ProductIndex
from softrec.operators.profiles import (
    price_statistics,
    distinct_purchases,
    uniform_vector,
    vector_aggregates,
)
from softrec.operators.scoring import SCORING_COLUMNS, components
from softrec.runtime import run_concurrently, materialize, store, task_count

BUYERS_PER_SHARD = 100_000
_MAX_SHARDS = 4096


@dataclass(frozen=True)
class Recommender:
    """Generates recommendations for batches of requests from a product index and purchase history.

    Requests need the columns ``user_id``, ``top_n``, ``strategy``, ``diversity_weight``, ``category_filter``,
    ``price_min`` and ``price_max``, as produced by ``requests.validate`` or ``with_request_defaults``. Any other
    columns are passed through.
    """

    index: ProductIndex
    invoices: DataFrame
    holdings: DataFrame
    prices: DataFrame
    vectors: DataFrame

    @classmethod
    def of(
        cls,
        index: ProductIndex,
        invoices: DataFrame,
        price_stats: DataFrame | None = None,
    ) -> Recommender:
        """Build a recommender by aggregating invoices into per-user purchases, price statistics and cluster vectors.

        Price statistics are independent of the index, so recommenders built on the same invoices can share the
        result of ``materialize_price_stats``.
        """
        purchase_bitmaps, price_stats = run_concurrently(
            invoices.sparkSession,
            lambda: index.holdings(invoices),
            lambda: (
                materialize_price_stats(invoices)
                if price_stats is None
                else price_stats
            ),
        )
        purchases_by_user = purchase_bitmaps.groupBy(F.col("owner").alias("user_id"))
        vectors = purchases_by_user.agg(
            *vector_aggregates(index.catalogue.n_clusters)
        ).drop("n_products")
        vectors = index.with_max_affinity(vectors)
        return cls(
            index,
            invoices,
            purchase_bitmaps,
            price_stats,
            materialize(vectors) if index.sample_size else vectors,
        )

    def with_profiles(
        self, df: DataFrame, hot_users: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        """Repartition ``df`` and add the profile columns for scoring. Requires ``user_id`` and ``diversity_weight``."""
        df = hot_users.spread(df, "user_id")
        for profile_df in (self.prices, self.vectors):
            df = hot_users.join(df, profile_df, ["user_id"], "left")
        return _complete_profiles(self.index, df)

    def lists(
        self, requests: DataFrame, hot_users: HotKeys = NO_HOT_KEYS, slack: float = 0.0
    ) -> DataFrame:
        """Return one row per request, with user profile columns and ``hits`` sorted by descending score.

        Scores within 1e-12 are treated as ties and ordered by ascending product id. See ``scores.search`` for
        ``slack``.
        """
        enriched_df = self.with_profiles(requests, hot_users)
        sample = self._profiled_sample(requests)
        return self.index.with_hits(
            enriched_df, self.holdings, hot_users, slack, sample
        ).drop("lane")

    def recommend(
        self, requests: DataFrame, hot_users: HotKeys = NO_HOT_KEYS, slack: float = 0.0
    ) -> DataFrame:
        """Return one row per hit from ``lists``, with ``rank``, ``product_id``, ``final_score`` and a ``product`` struct."""
        return _explode_hits(self.lists(requests, hot_users, slack))

    def purchase_scores(self, diversity_weight: float) -> DataFrame:
        """Compute the six component scores for every catalogue product each user purchased."""
        catalogue = self.index.catalogue
        product = F.struct(*SCORING_COLUMNS).alias("product")
        purchases = catalogue.attach(
            distinct_purchases(self.invoices), [product], like=self.invoices
        )
        enriched_df = self.with_profiles(
            purchases.withColumn("diversity_weight", F.lit(diversity_weight)),
            HotKeys.find(self.invoices, "user_id"),
        )
        return enriched_df.select(
            "user_id",
            "product_id",
            *alias_columns(components(F.col("product"), catalogue.n_clusters)),
        )

    def _profiled_sample(self, requests: DataFrame) -> DataFrame | None:
        """Sample and enrich requests for broadcast planning, if needed. Only sampled users' profiles are shuffled."""
        if not self.index.sample_size:
            return None
        sample, user_keys = KeySet.store(
            requests.orderBy(F.rand(0)).limit(self.index.sample_size), "user_id"
        )
        price_stats, vectors = (
            user_keys.narrow(profile_df, "user_id")
            for profile_df in (self.prices, self.vectors)
        )
        return replace(self, prices=price_stats, vectors=vectors).with_profiles(sample)


class StoredHistory:
    """A recommender's profiles and purchase bitmaps, stored in shards by user to serve many small request batches.

    Each batch reads only the shards containing its users and filters out other users before any shuffle.
    """

    def __init__(self, recommender: Recommender) -> None:
        self._recommender = recommender
        self._n_shards = min(
            math.ceil((recommender.prices.count() + 1) / BUYERS_PER_SHARD), _MAX_SHARDS
        )

        def write_shards(df: DataFrame) -> DataFrame:
            return store(
                df.withColumn("shard", self._shard(df)).repartition("shard"), "shard"
            )

        dfs = recommender.holdings, recommender.prices, recommender.vectors
        self._tables = run_concurrently(
            recommender.prices.sparkSession, *(partial(write_shards, df) for df in dfs)
        )

    def recommender_for(self, user_keys: KeySet) -> Recommender:
        """Return a recommender whose history covers at least the given users."""
        shards = [
            shard
            for (shard,) in user_keys.keys.select(self._shard(user_keys.keys))
            .distinct()
            .collect()
        ]
        purchase_bitmaps, price_stats, vectors = (
            user_keys.narrow(
                df.filter(F.col("shard").isin(shards)).drop("shard"), df.columns[0]
            )
            for df in self._tables
        )
        return replace(
            self._recommender,
            holdings=purchase_bitmaps,
            prices=price_stats,
            vectors=vectors,
        )

    def _shard(self, df: DataFrame) -> Column:
        """Compute the shard id by hashing the first column, which must be the user id."""
        return F.pmod(F.xxhash64(df.columns[0]), F.lit(self._n_shards))


def materialize_price_stats(invoices: DataFrame) -> DataFrame:
    """Materialize each buyer's ``mean_price`` and ``std_price`` for reuse."""
    return materialize(price_statistics(invoices).drop("n_prices"))


def recommend_without_history(index: ProductIndex, requests: DataFrame) -> DataFrame:
    """Return ``Recommender.recommend`` results for a cold-start user. Requires no ``user_id`` and performs no joins."""
    null_col_types = {"user_id": "string", "user_vec": "array<double>"}
    null_col_types |= dict.fromkeys(
        ("mean_price", "std_price", "max_affinity"), "double"
    )
    partitioned_df = requests.repartition(task_count(requests.sparkSession))
    enriched_df = partitioned_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in null_col_types.items()}
    )
    return _explode_hits(
        index.with_hits(_complete_profiles(index, enriched_df), None, NO_HOT_KEYS, 0.0)
    )


def with_request_defaults(
    users: DataFrame,
    config: RecommendationConfig = DEFAULTS.recommendation,
    **overrides: Column | Any,
) -> DataFrame:
    """Add defaults for missing request columns, then apply ``overrides``. Filters are disabled by default."""
    defaults = {
        "top_n": config.default_top_n,
        "strategy": config.default_strategy,
        "diversity_weight": config.default_diversity_weight,
        "category_filter": F.lit(None).cast("string"),
        "price_min": float("-inf"),
        "price_max": float("inf"),
    }
    new_cols = {
        **{
            name: value for name, value in defaults.items() if name not in users.columns
        },
        **overrides,
    }
    return users.withColumns({name: F.lit(value) for name, value in new_cols.items()})


def explode_strategies(users: DataFrame, strategies: Collection[str]) -> DataFrame:
    """Explode each row into one row per ``strategy``."""
    return users.withColumn("strategy", F.explode(F.lit(list(strategies))))


def _complete_profiles(index: ProductIndex, df: DataFrame) -> DataFrame:
    """Fill in uniform defaults for cold-start users and add ``max_diversity`` to every row."""
    n_clusters = index.catalogue.n_clusters
    cold_start_defaults = {
        "user_vec": F.coalesce("user_vec", uniform_vector(n_clusters)),
        "max_affinity": F.coalesce("max_affinity", F.lit(1 / n_clusters)),
    }
    return df.withColumns(cold_start_defaults).withColumn(
        "max_diversity", index.max_diversity
    )


def _explode_hits(df: DataFrame) -> DataFrame:
    hits = df.select("*", F.posexplode("hits").alias("place", "product"))
    rank = (F.col("place") + 1).alias("rank")
    score = F.col("product.score").alias("final_score")
    return hits.select("*", rank, "product.product_id", score).drop("hits", "place")
