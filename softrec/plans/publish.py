"""Propagate catalogue changes to the stored recommendations and publish diffs for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, RecommendationConfig
from softrec.operators.catalogue import Catalogue, ProductModel
from softrec.operators.joins import KeySet, lookup
from softrec.operators.product_index import ProductIndex
from softrec.operators.profiles import user_ids
from softrec.operators.recommender import Recommender, with_request_defaults
from softrec.plans.artifacts import Artifacts, Clustering
from softrec.plans.ingest import merge_changes
from softrec.runtime import run_concurrently, materialize_counted
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import VersionedTable


def publish_changes(
    inputs: Inputs,
    model: ProductModel,
    output: str,
    config: RecommendationConfig = DEFAULTS.recommendation,
) -> DataFrame:
    """Merge catalogue changes, recluster the products with a saved model, rescore all users and return the diff.

    Writes ``products``, the ``catalogue`` artifact directory and the next version of ``recommendations``, whose initial
    version is built from the original products. Version N of ``differences`` compares recommendation versions N - 1
    and N. If a run fails between writing the recommendations and their diff, the next run writes only the missing
    diff, so downstream systems never miss a version.
    """
    spark = inputs.spark
    recs_table, diff_table = (
        VersionedTable(spark, f"{output}/{name}")
        for name in ("recommendations", "differences")
    )
    artifacts = Artifacts(spark, f"{output}/catalogue")

    def publish_recommendations(catalogue: Catalogue) -> None:
        index = ProductIndex(
            catalogue,
            {config.default_strategy: config.strategies[config.default_strategy]},
        )
        requests = with_request_defaults(user_ids(inputs.read("users")), config)
        recs = Recommender.of(index, inputs.read("invoices")).recommend(requests)
        recs_table.publish(
            recs.select("user_id", "rank", "product_id", "final_score").write.format(
                "parquet"
            )
        )

    def ensure_initial_recommendations() -> None:
        if not recs_table.versions():
            publish_recommendations(
                Clustering(model, model.cluster(inputs.read("products"))).catalogue()
            )

    def recluster() -> None:
        artifacts.save_clustering(
            Clustering(model, model.cluster(merge_changes(inputs, output)))
        )

    is_resumed = recs_table.next_version() > max(diff_table.next_version(), 1)
    if not is_resumed:
        run_concurrently(spark, ensure_initial_recommendations, recluster)
    catalogue = artifacts.load_clustering().catalogue()
    if not is_resumed:
        publish_recommendations(catalogue)
    version = recs_table.next_version() - 1
    diff_table.write_batch(
        _differences(
            recs_table.read([version - 1]), recs_table.read([version]), catalogue
        ),
        version,
    )
    return diff_table.read([version])


def _differences(old: DataFrame, new: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Diff two recommendation snapshots, returning one row per user-product pair in either.

    The status is ``kept``, ``added``, ``displaced`` (no longer recommended) or ``withdrawn`` (not in the catalogue).
    """
    old_products, old_ids = KeySet.store(
        old.select("product_id").distinct(), "product_id"
    )
    withdrawn, n_withdrawn = materialize_counted(
        old_products.join(
            catalogue.narrowed(old_ids).products, "product_id", "left_anti"
        )
    )
    old_ranks = old.selectExpr("user_id", "product_id", "rank AS old_rank")
    old_ranks = lookup(
        old_ranks,
        withdrawn.withColumn("is_gone", F.lit(True)),
        "product_id",
        n_withdrawn,
        "left",
    )
    status = (
        F.when(F.col("old_rank").isNull(), "added")
        .when(F.col("new_rank").isNotNull(), "kept")
        .when(F.col("is_gone"), "withdrawn")
        .otherwise("displaced")
    )
    joined = old_ranks.join(
        new.withColumnRenamed("rank", "new_rank"), ["user_id", "product_id"], "full"
    )
    return joined.select(
        "user_id",
        "product_id",
        status.alias("status"),
        "old_rank",
        "new_rank",
        "final_score",
    )
