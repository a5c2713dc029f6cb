"""Workflows that chain multiple jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.config import InputConfig
from softrec.operators.joins import lookup
from softrec.operators.responses import ranked_rows
from softrec.plans.artifacts import PRODUCTION_MODEL, Artifacts, Clustering, SavedModels
from softrec.plans.end_to_end import run_end_to_end
from softrec.plans.ingest import load_all_uploads, with_uploads
from softrec.plans.publish import publish_changes
from softrec.plans.recommend import recommend_all_users
from softrec.plans.release import release
from softrec.runtime import local_table, new_folder
from softrec.sources.inputs import Inputs
from softrec.sources.schemas import SCHEMAS

FIRST_LOAD = datetime(2026, 3, 5, tzinfo=UTC)


def train_evaluate_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a model, then use it to score queued requests. Return one row per request and rank."""
    result = run_end_to_end(Inputs(spark, data_dir), new_folder(spark, "run"))
    mixture = result.model.mixture
    return (
        ranked_rows(result.answers, ["request_id"])
        .drop("reasons")
        .withColumns(
            {
                "n_components": F.lit(mixture.n_components),
                "covariance_type": F.lit(mixture.covariance_type),
            }
        )
    )


def rerun_from_artifacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the production model's artifacts, then evaluate and recommend from them without retraining."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_folder(spark, "rerun")
    Artifacts(spark, f"{output_dir}/artifacts").save_clustering(
        Clustering.from_saved(inputs)
    )
    result = run_end_to_end(inputs, output_dir, skip_training=True)
    return result.answers.select(
        "request_id",
        "user_id",
        F.col("recommendations.product_id").alias("product_ids"),
        F.get("recommendations.final_score", 0).alias("top_score"),
        F.lit(result.report["metrics"]["bic"]).alias("bic"),
    )


def gated_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release and return one row with the selected model, quality gate decision and export totals."""
    result = release(Inputs(spark, data_dir), new_folder(spark, "release"))
    row = {
        **result.decision.to_row(),
        "n_products": result.n_products,
        "n_features": result.decision.model.encoder.width,
        "registered": result.decision.accepted,
        "total_rows": result.total_rows,
        "n_users": result.n_users,
    }
    schema = (
        "n_products bigint, n_features int, n_components int, covariance_type string, bic double, baseline_bic double, "
        "registered boolean, approval_status string, total_rows bigint, n_users bigint, "
        "weights array<double>, means array<array<double>>, covariances array<array<double>>"
    )
    return local_table(spark, [row], schema)


def recommend_from_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate scheduled upload ingestion, then run the all-users export on the base tables plus valid records.

    Product files must also have ``created_at``. The first load covers files uploaded before ``FIRST_LOAD``, the
    second covers all files, and the third is a no-op. ``uploaded`` flags product rows that came from an upload.
    """
    strict_config = InputConfig(
        {"products": [*SCHEMAS["products"].required, "created_at"]}
    )
    uploads = Inputs(spark, data_dir, strict_config)
    output_dir = new_folder(spark, "from-uploads")
    initial = uploads.with_tables(
        upload_files=uploads.read("upload_files").filter(
            F.col("uploaded_at") < FIRST_LOAD
        )
    )
    for load_inputs in (initial, uploads, uploads):
        load_all_uploads(load_inputs, f"{output_dir}/uploads")
    inputs = with_uploads(Inputs(spark, data_dir), f"{output_dir}/uploads")
    recommendations = recommend_all_users(
        inputs, Clustering.from_saved(inputs), output_dir
    ).rows
    upload_flags = inputs.read("products").select("product_id", "uploaded")
    columns = "user_id rank product_id category price final_score cluster_id preferred_cluster reasons uploaded"
    return lookup(
        recommendations, upload_flags, "product_id", upload_flags.count()
    ).select(columns.split())


def publish_catalogue_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate catalogue changes to all users' stored recommendations and return the changes to each list."""
    inputs = Inputs(spark, data_dir)
    model = SavedModels.load(inputs, [PRODUCTION_MODEL]).model(PRODUCTION_MODEL)
    return publish_changes(inputs, model, new_folder(spark, "publish"))
