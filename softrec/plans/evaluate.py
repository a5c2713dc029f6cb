"""Evaluation job: measure model fit and cluster quality on the catalogue."""

from __future__ import annotations

from typing import Any

from pyspark.sql import functions as F

from softrec.config import DEFAULTS
from softrec.functions.numbers import round_scalar
from softrec.operators.cleaning import NUMERIC_COLUMNS
from softrec.operators.cluster_profiles import (
    summarize_clusters,
    summarize_entropy,
    top_categories,
)
from softrec.operators.mixture.em import FitResult
from softrec.operators.mixture.memberships import MEMBERSHIP_COLUMNS
from softrec.operators.separation import (
    davies_bouldin,
    describe_clusters,
    sampled_silhouette,
)
from softrec.plans.artifacts import Clustering
from softrec.runtime import run_concurrently, materialize_observed
from softrec.sources import files

REPORT_FILE = "evaluation.json"


def evaluate(
    clustering: Clustering,
    output: str,
    sample_limit: int = DEFAULTS.evaluation.silhouette_sample_limit,
) -> dict[str, Any]:
    """Write and return an evaluation report with ``model``, ``metrics`` and ``cluster_statistics`` sections.

    All metrics cover the full catalogue except the silhouette score, which samples at most ``sample_limit`` products.
    """
    spark = clustering.products.sparkSession
    mixture = clustering.model.mixture
    assigned = clustering.model.assign(clustering.products)
    points, observed = materialize_observed(
        assigned.select(
            "product_id", "category", *NUMERIC_COLUMNS, "features", *MEMBERSHIP_COLUMNS
        ),
        log_likelihood=F.avg("log_density"),
    )
    if observed["log_likelihood"] is None:
        raise ValueError("the catalogue is empty, so there is nothing to evaluate")
    summary, categories, entropy, silhouette, clusters = run_concurrently(
        spark,
        lambda: sorted(summarize_clusters(points).collect()),
        lambda: sorted(top_categories(points).collect()),
        lambda: summarize_entropy(points, mixture.n_components).first(),
        lambda: sampled_silhouette(points, sample_limit),
        lambda: describe_clusters(points),
    )

    statistics = [row.asDict() for row in summary]
    for row in categories:
        statistics[row.cluster_id].setdefault("top_categories", {})[
            row.category
        ] = row.n_products
    fit = FitResult(
        mixture, observed["log_likelihood"], tuple(row.size for row in summary)
    )
    report = {
        "model": {
            name: getattr(mixture, name)
            for name in ("n_components", "covariance_type", "converged", "n_iter")
        },
        "metrics": {
            **fit.reported(),
            "silhouette_score": round_scalar(silhouette.score, 4),
            "davies_bouldin_index": round_scalar(davies_bouldin(clusters), 4),
            "cluster_entropy": entropy.asDict(),
        },
        "cluster_statistics": statistics,
    }
    files.write_json(spark, f"{output}/{REPORT_FILE}", report)
    return report
