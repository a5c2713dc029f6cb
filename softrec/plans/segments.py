"""Customer segmentation jobs: training, assignment, profiling and segment-based recommendations.

Customers are users with at least one dated purchase. They are clustered by recency, frequency and spend (RFM).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, FeatureConfig, TrainingConfig
from softrec.functions.columns import nested_literal
from softrec.functions.vectors import argmax
from softrec.operators import behaviour, best_sellers
from softrec.operators.behaviour import SEGMENT_FEATURES, build_segment_features
from softrec.operators.cleaning import clean
from softrec.operators.encoding import Encoder
from softrec.operators.mixture.memberships import with_memberships
from softrec.operators.mixture.model import Mixture
from softrec.operators.mixture.points import Points
from softrec.operators.mixture.selection import Selection, grid_search
from softrec.operators.separation import cluster_silhouettes
from softrec.plans.artifacts import Artifacts
from softrec.runtime import (
    run_concurrently,
    local_table,
    materialize,
    materialize_counted,
)
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import write_csv, write_lines, write_table

_FEATURES = FeatureConfig(numeric_features=SEGMENT_FEATURES, categorical_features=())
_SUMMARY_COLUMNS = (
    "cluster_id",
    "size",
    "share",
    "mean_recency_days",
    "mean_invoices",
    "mean_spend",
)


@dataclass(frozen=True)
class SegmentModel:
    """A scaler for the behaviour features and the mixture model fitted to them."""

    scaling: Encoder
    mixture: Mixture

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SegmentModel:
        """Load a model saved by ``train_segments``. If the scaler or the model is missing, the error says which."""
        saved_model = Artifacts(spark, model_dir).load_model()
        if saved_model.features != _FEATURES:
            raise ValueError(f"{model_dir} holds a model of products, not of customers")
        return cls(saved_model.encoder, saved_model.mixture)

    def assign(self, user_activity: DataFrame) -> DataFrame:
        """Return each customer's scaled ``features``, most likely ``cluster_id``, its ``probability`` and ``probs``."""
        assigned = with_memberships(
            self.scaling.encode(build_segment_features(user_activity)), self.mixture
        )
        return assigned.selectExpr(
            "user_id",
            "features",
            "primary_cluster AS cluster_id",
            "cluster_prob AS probability",
            "probs",
        )


def train_segments(
    inputs: Inputs, output: str, config: TrainingConfig = DEFAULTS.segments
) -> Selection:
    """Run a grid search over customer mixture models. Save the best model with its scaler, and all results as JSON."""
    customers, n_customers = materialize_counted(
        build_segment_features(_load_activity(inputs))
    )
    scaler = Encoder.fit(customers, SEGMENT_FEATURES)
    with Points(scaler.encode(customers), "user_id", n_customers) as points:
        selection = grid_search(points, config)
    artifacts = Artifacts(inputs.spark, output)
    artifacts.save(
        scaler, {selection.best.model_name: selection.best.fit.mixture}, _FEATURES
    )
    artifacts.save_selection(selection)
    return selection


def assign_segments(inputs: Inputs, model: SegmentModel, output: str) -> DataFrame:
    """Assign current customers with a saved model, without refitting. Write and return the ``segments`` table."""
    return write_table(model.assign(_load_activity(inputs)), f"{output}/segments")


def segment_users(
    inputs: Inputs,
    output: str,
    n_segments: int = 5,
    config: TrainingConfig = DEFAULTS.segments,
) -> DataFrame:
    """Train a model with a fixed number of segments, and write the model and customer assignments to ``output``."""
    train_segments(
        inputs,
        output,
        replace(config, n_components_min=n_segments, n_components_max=n_segments),
    )
    return assign_segments(inputs, SegmentModel.load(inputs.spark, output), output)


def profile_segments(
    inputs: Inputs, model: SegmentModel, output: str, n_top_products: int = 10
) -> DataFrame:
    """Return each segment's size, averages, spend by category, top products and silhouette, including empty segments.

    Writes the full rows as JSON lines to ``profiles``, and the counts and averages as CSV to ``summary``.
    """
    spark = inputs.spark
    invoices = inputs.read("invoices")
    user_activity, (catalogue, n_products) = run_concurrently(
        spark,
        lambda: materialize(_load_activity(inputs)),
        lambda: _load_catalogue(inputs),
    )
    members, n_members = materialize_counted(
        model.assign(user_activity).join(user_activity, "user_id")
    )
    points = members.selectExpr("user_id", "features", "cluster_id AS primary_cluster")
    summary, support, silhouettes = run_concurrently(
        spark,
        lambda: behaviour.summarize_segments(
            behaviour.with_category_spend(members, invoices, catalogue, n_products)
        ),
        lambda: best_sellers.compute_segment_support(members, n_members, invoices),
        lambda: cluster_silhouettes(points).drop("size"),
    )
    top_products = best_sellers.collect_top_products(
        support.join(catalogue, "product_id", "left_semi"), n_top_products
    )

    schema = (
        "cluster_id int, weight double, mean array<double>, covariance array<double>"
    )
    profiles = local_table(spark, model.mixture.cluster_rows(), schema)
    for segment_stats in (summary, top_products, silhouettes):
        profiles = profiles.join(segment_stats, "cluster_id", "left")
    profiles = profiles.fillna(0, ["size"]).withColumn(
        "share", F.col("size") / max(n_members, 1)
    )
    profiles = profiles.selectExpr(
        *_SUMMARY_COLUMNS,
        "coalesce(category_spend, map()) AS category_spend",
        "coalesce(top_products, array()) AS top_products",
        "coalesce(top_buyers, array()) AS top_buyers",
        "mean_silhouette",
        "weight",
        "mean",
        "covariance",
    )
    profiles = materialize(profiles.repartition(1).sortWithinPartitions("cluster_id"))
    write_lines(profiles.select(F.to_json(F.struct("*"))), f"{output}/profiles")
    write_csv(profiles.select(*_SUMMARY_COLUMNS), f"{output}/summary")
    return profiles


def recommend_by_segment(
    inputs: Inputs, model: SegmentModel, output: str, top_n: int = 10
) -> DataFrame:
    """Recommend the products with the most buyers in each user's segment, excluding those the user already bought.

    Users with no dated purchase are flagged ``cold_start``: their memberships default to the mixture weights, and
    their purchases do not count towards product support. The lists are written as CSV to ``recommendations``.
    """
    user_activity, (catalogue, n_products) = run_concurrently(
        inputs.spark,
        lambda: materialize(_load_activity(inputs)),
        lambda: _load_catalogue(inputs),
    )
    weights = nested_literal(model.mixture.weights.tolist(), "array<double>")
    customers = model.assign(user_activity).select(
        "user_id", F.lit(False).alias("cold_start"), "probs"
    )
    all_users = customers.union(
        user_activity.filter("recency_days IS NULL").select(
            "user_id", F.lit(True), weights
        )
    )
    assignment_columns = argmax(F.col("probs")).alias("cluster_id"), F.array_max(
        "probs"
    ).alias("probability")
    users, n_users = materialize_counted(
        all_users.select("user_id", "cold_start", *assignment_columns, "probs")
    )

    invoices = inputs.read("invoices")
    support = best_sellers.compute_segment_support(
        users.filter("NOT cold_start"), n_users, invoices
    )
    recs = best_sellers.recommend_by_support(
        catalogue,
        n_products,
        support,
        users,
        invoices,
        model.mixture.n_components,
        top_n,
    )
    recs = materialize(recs)
    product_list = F.array_join("recommended_products", ", ")
    export = recs.select("user_id", "cluster_id", "probability", product_list)
    write_csv(
        export.toDF("customer_id", "cluster", "probability", "recommended_products"),
        f"{output}/recommendations",
    )
    return recs


def _load_activity(inputs: Inputs) -> DataFrame:
    return behaviour.compute_user_activity(*inputs.read_all("users", "invoices"))


def _load_catalogue(inputs: Inputs) -> tuple[DataFrame, int]:
    return materialize_counted(
        clean(inputs.read("products")).select("product_id", "category")
    )
