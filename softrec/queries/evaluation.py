"""Queries for the production model's cluster quality metrics and cluster profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.config import DEFAULTS
from softrec.operators import cluster_profiles, separation
from softrec.operators.best_sellers import top_products
from softrec.plans.artifacts import Clustering
from softrec.plans.evaluate import evaluate
from softrec.runtime import local_table, materialize, materialize_counted, new_folder
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import write_csv, write_lines


def evaluate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job, and return the report's metrics as a single row."""
    report = evaluate(
        Clustering.from_saved(Inputs(spark, data_dir)), new_folder(spark, "evaluation")
    )
    sizes = [cluster["size"] for cluster in report["cluster_statistics"]]
    row = {
        **report["model"],
        **report["metrics"],
        **report["metrics"]["cluster_entropy"],
        "cluster_sizes": sizes,
    }
    schema = (
        "n_components int, covariance_type string, converged boolean, n_iter int, bic double, aic double, "
        "log_likelihood double, silhouette_score double, davies_bouldin_index double, mean_entropy double, "
        "median_entropy double, std_entropy double, max_possible double, cluster_sizes array<bigint>"
    )
    return local_table(spark, [row], schema)


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and mean silhouette, computed over all its products."""
    return separation.cluster_silhouettes(materialize(_points(spark, data_dir)))


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation report's silhouette score and the deterministic sample used to compute it."""
    points, n_products = materialize_counted(_points(spark, data_dir))
    silhouette = separation.sampled_silhouette(
        points, DEFAULTS.evaluation.silhouette_sample_limit
    )
    row = {
        "n_products": n_products,
        "n_sampled": len(silhouette.sample_ids),
        "sample_ids": silhouette.sample_ids,
        "silhouette_score": silhouette.score,
    }
    schema = "n_products bigint, n_sampled int, sample_ids array<string>, silhouette_score double"
    return local_table(spark, [row], schema)


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index over the non-empty clusters. Lower values mean better separation."""
    clusters = separation.describe_clusters(materialize(_points(spark, data_dir)))
    row = {
        "n_clusters": len(clusters),
        "davies_bouldin_index": separation.davies_bouldin(clusters),
    }
    return local_table(spark, [row], "n_clusters int, davies_bouldin_index double")


def membership_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the entropy of the products' cluster membership probabilities."""
    clustering = Clustering.from_saved(Inputs(spark, data_dir))
    memberships = materialize(clustering.products.select("probs"))
    return cluster_profiles.summarize_entropy(
        memberships, clustering.model.mixture.n_components
    )


def cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cluster's size, share and means to CSV, and return the written rows."""
    summary = cluster_profiles.summarize_clusters(
        Clustering.from_saved(Inputs(spark, data_dir)).products
    )
    return write_csv(
        summary.coalesce(1).sortWithinPartitions("cluster_id"),
        new_folder(spark, "cluster-summary"),
    )


def cluster_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common categories in each cluster."""
    return cluster_profiles.top_categories(
        Clustering.from_saved(Inputs(spark, data_dir)).products
    )


def cluster_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten products by buyer count, and write them as one JSON line per cluster."""
    inputs = Inputs(spark, data_dir)
    ranked_products = materialize(
        top_products(Clustering.from_saved(inputs).catalogue(), inputs.read("invoices"))
    )
    entries = F.sort_array(
        F.collect_list(F.struct(*ranked_products.drop("cluster_id").columns))
    )
    profiles = ranked_products.groupBy("cluster_id").agg(entries.alias("top_products"))
    write_lines(
        profiles.select(F.to_json(F.struct("*"))), new_folder(spark, "cluster-profiles")
    )
    return ranked_products


def approx_cluster_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers for each cluster, per month and overall."""
    inputs = Inputs(spark, data_dir)
    return cluster_profiles.estimate_buyer_reach(
        Clustering.from_saved(inputs).catalogue(), inputs.read("invoices")
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return Clustering.from_saved(Inputs(spark, data_dir)).products.select(
        "product_id", "features", "primary_cluster"
    )
