"""User profile queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.functions.columns import alias_columns
from softrec.operators import behaviour, profiles
from softrec.operators.cleaning import clean
from softrec.plans.artifacts import Clustering
from softrec.runtime import run_concurrently
from softrec.sources.inputs import Inputs


def user_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and purchased product. These are excluded from the user's recommendations."""
    products, invoices = Inputs(spark, data_dir).read_all("products", "invoices")
    return profiles.purchase_history(
        invoices, *run_concurrently(spark, lambda: clean(products), products.count)
    )


def user_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's typical purchase price and its spread, used for the price-similarity score."""
    return profiles.price_statistics(
        *Inputs(spark, data_dir).read_all("invoices", "users")
    )


def user_cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cluster memberships of each user's purchased products. Cold-start users get a uniform vector."""
    inputs = Inputs(spark, data_dir)
    users, invoices = inputs.read_all("users", "invoices")
    catalogue = Clustering.from_saved(inputs).catalogue()
    return profiles.cluster_vectors(
        profiles.user_ids(users, invoices), invoices, catalogue
    )


def user_preferred_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters by affinity for each user and identify the preferred cluster."""
    user_vector = F.col("user_vec")
    return user_cluster_vectors(spark, data_dir).select(
        "user_id",
        *alias_columns(profiles.cluster_preferences(user_vector)),
        profiles.preferred_cluster(user_vector).alias("preferred_cluster"),
    )


def segment_cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product cluster affinities and the number of cold-start users for each customer segment."""
    inputs = Inputs(spark, data_dir)
    return profiles.segment_affinity(
        *inputs.read_all("users", "invoices"), Clustering.from_saved(inputs).catalogue()
    )


def user_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's purchase frequency, recency, total spend and spend by category."""
    products, users, invoices = Inputs(spark, data_dir).read_all(
        "products", "users", "invoices"
    )
    activity, catalogue, n_products = run_concurrently(
        spark,
        lambda: behaviour.compute_user_activity(users, invoices),
        lambda: clean(products),
        products.count,
    )
    return behaviour.with_category_spend(activity, invoices, catalogue, n_products)
