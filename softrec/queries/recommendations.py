"""Queries that generate recommendations for all users with the production model."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, STRATEGIES, Weights, override
from softrec.operators.audiences import top_users
from softrec.operators.best_sellers import recommend_best_sellers
from softrec.operators.product_index import ProductIndex
from softrec.operators.profiles import user_ids
from softrec.operators.reasons import request_reasons
from softrec.operators.recommender import (
    Recommender,
    recommend_without_history,
    explode_strategies,
    with_request_defaults,
)
from softrec.operators.requests import preferred_categories
from softrec.operators.scoring import SCORING_COLUMNS, MatchScore
from softrec.operators.strategies import resolve_strategies
from softrec.plans.artifacts import Clustering
from softrec.plans.recommend import StoredLists, recommend_all_users
from softrec.runtime import run_concurrently, new_folder
from softrec.sources.inputs import Inputs

BALANCED = {"balanced": STRATEGIES["balanced"]}
PRICE_BAND_EDGES = (0, 50, 150, 300, 500, 1_000_000)
LAST_REFRESH = datetime(2025, 12, 29, tzinfo=UTC)

_RECOMMENDATION_COLUMNS = ("rank", "product_id", "final_score")


def load_index(
    inputs: Inputs, strategies: Mapping[str, Weights] | None = None, **options: Any
) -> ProductIndex:
    """Build a product index from the production model. Defaults to all built-in and custom strategies."""
    catalogue, weights = run_concurrently(
        inputs.spark,
        lambda: Clustering.from_saved(inputs).catalogue(),
        lambda: strategies
        or resolve_strategies(inputs.read_optional("custom_strategies")),
    )
    return ProductIndex(catalogue, weights, **options)


def load_recommender(
    inputs: Inputs, strategies: Mapping[str, Weights] | None = None, **options: Any
) -> Recommender:
    """Build a recommender from ``load_index`` and the full invoice history."""
    return Recommender.of(
        load_index(inputs, strategies, **options), inputs.read("invoices")
    )


def pair_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six score components for every user-product pair in the purchase history."""
    recommender = load_recommender(Inputs(spark, data_dir), BALANCED)
    return recommender.purchase_scores(DEFAULTS.recommendation.default_diversity_weight)


def recommend_balanced(
    spark: SparkSession, data_dir: str, slack: float = 0.0
) -> DataFrame:
    """Return each user's top ten unpurchased products under the default strategy."""
    inputs = Inputs(spark, data_dir)
    requests = with_request_defaults(user_ids(inputs.read("users")))
    return (
        load_recommender(inputs, BALANCED)
        .recommend(requests, slack=slack)
        .select("user_id", *_RECOMMENDATION_COLUMNS)
    )


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten using a faster, approximate search.

    Lists are full length and scores are exact. No omitted product outscores a list's last item by more than 2%.
    """
    return recommend_balanced(spark, data_dir, slack=0.02)


def recommend_all_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products, with reasons, under every built-in and custom strategy."""
    inputs = Inputs(spark, data_dir)
    recommender = load_recommender(inputs, details=SCORING_COLUMNS)
    requests = with_request_defaults(
        explode_strategies(user_ids(inputs.read("users")), recommender.index.strategies)
    )
    scores = recommender.index.components(F.col("product"))
    reasons = request_reasons(
        scores, F.col("strategy"), DEFAULTS.recommendation.reason_thresholds
    )
    return recommender.recommend(requests).select(
        "user_id", "strategy", *_RECOMMENDATION_COLUMNS, reasons.alias("reasons")
    )


def recommend_batch_strategies(
    spark: SparkSession, data_dir: str, top_n: int = 2, min_n: int = 3
) -> DataFrame:
    """Return each user's recommendations under every batch export strategy. ``min_n`` overrides a smaller ``top_n``."""
    inputs = Inputs(spark, data_dir)
    batch = override(DEFAULTS.batch, top_n=top_n, min_n=min_n)
    user_strategies = explode_strategies(
        user_ids(inputs.read("users")), batch.strategies
    )
    requests = with_request_defaults(user_strategies, top_n=batch.list_length)
    return (
        load_recommender(inputs, batch.strategies)
        .recommend(requests)
        .select("user_id", "strategy", *_RECOMMENDATION_COLUMNS)
    )


def recommend_preferred_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products in their stated preferred category, or unfiltered if they have none."""
    inputs = Inputs(spark, data_dir)
    users = preferred_categories(inputs.read("users")).withColumnRenamed(
        "preferred_category", "category_filter"
    )
    recs = load_recommender(inputs, BALANCED, details=["category"]).recommend(
        with_request_defaults(users)
    )
    return recs.select(
        "user_id",
        "rank",
        "category_filter",
        "product_id",
        "product.category",
        "final_score",
    )


def recommend_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three unpurchased products in each of five price bands. Both bounds are inclusive."""
    inputs = Inputs(spark, data_dir)
    bands = [
        F.struct(F.lit(low).alias("price_min"), F.lit(high).alias("price_max"))
        for low, high in pairwise(PRICE_BAND_EDGES)
    ]
    user_bands = user_ids(inputs.read("users")).select(
        "user_id", F.inline(F.array(*bands))
    )
    recs = load_recommender(inputs, BALANCED, details=["price"]).recommend(
        with_request_defaults(user_bands, top_n=3)
    )
    return recs.select(
        "user_id",
        "price_min",
        "rank",
        "price_max",
        "product_id",
        "product.price",
        "final_score",
    )


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products for a user with no purchase history, per strategy, overall and in each category."""
    index = load_index(Inputs(spark, data_dir))
    filter_column = F.explode(F.array(F.lit(None), F.lower("category"))).alias(
        "category_filter"
    )
    category_filters = index.catalogue.products.select(filter_column).distinct()
    requests = with_request_defaults(
        explode_strategies(category_filters, index.strategies),
        top_n=DEFAULTS.recommendation.max_top_n,
    )
    return recommend_without_history(index, requests).select(
        "strategy", "category_filter", *_RECOMMENDATION_COLUMNS
    )


def recommend_with_custom_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products with a seventh score component that boosts their preferred category."""
    inputs = Inputs(spark, data_dir)
    boost = MatchScore(
        "category_match_score",
        0.10,
        product=F.lower("category"),
        request=F.col("preferred_category"),
    )
    recommender = load_recommender(inputs, BALANCED, custom_scores=[boost])
    recs = recommender.recommend(
        with_request_defaults(preferred_categories(inputs.read("users")))
    )
    match_score = boost.value(F.col("product")[boost.name])
    base_score = (F.col("final_score") - boost.weight * match_score).alias("base_score")
    return recs.select(
        "user_id",
        "rank",
        "product_id",
        base_score,
        match_score.alias(boost.name),
        "final_score",
    )


def product_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a marketing audience for each product: the ten highest-scoring users who have not purchased it."""
    inputs = Inputs(spark, data_dir)
    return top_users(load_recommender(inputs, BALANCED), user_ids(inputs.read("users")))


def recommend_cluster_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unpurchased products from their most likely cluster, ranked by buyer count."""
    inputs = Inputs(spark, data_dir)
    users, invoices = inputs.read_all("users", "invoices")
    return recommend_best_sellers(
        Clustering.from_saved(inputs).catalogue(), invoices, user_ids(users)
    )


def recommend_all_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch export for all users, and return its rows as read back from the CSV."""
    inputs = Inputs(spark, data_dir)
    return recommend_all_users(
        inputs, Clustering.from_saved(inputs), new_folder(spark, "export")
    ).rows


def refresh_recommendations(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REFRESH
) -> DataFrame:
    """Store recommendations as of ``since``, then incrementally rescore the users with invoices received since then."""
    inputs = Inputs(spark, data_dir)
    return StoredLists(
        inputs, Clustering.from_saved(inputs).catalogue(), new_folder(spark, "lists")
    ).refresh(since)
