import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from softrec.functions.arrow import from_matrix
from softrec.operators import separation
from softrec.operators.catalogue import Catalogue
from softrec.operators.cluster_profiles import (
    estimate_buyer_reach,
    summarize_clusters,
    summarize_entropy,
)
from softrec.plans.artifacts import Clustering
from softrec.plans.evaluate import evaluate
from softrec.queries import evaluation
from softrec.queries.sql import load_statement
from tests import textbook
from tests.comparison import assert_same_rows, run_sql


def create_labelled_df(spark, points, labels):
    product_ids = [f"p{i:05d}" for i in range(len(points))]
    columns = {
        "product_id": product_ids,
        "features": from_matrix(np.array(points, float)),
        "primary_cluster": np.int32(labels),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def clouds():
    """Generate overlapping clusters, including one with a few extreme outliers, one of duplicates and a singleton."""
    rng = np.random.default_rng(5)
    clusters = [
        rng.normal(0, 1, (3000, 4)),
        rng.normal(2, 1, (2000, 4)),
        np.full((300, 4), -3.1),
        [[9.0] * 4],
    ]
    clusters[0][:3] = 700
    return np.vstack(clusters), np.repeat(
        [0, 1, 3, 4], [len(cluster) for cluster in clusters]
    )


def test_cluster_silhouettes_include_outliers_not_sampled_as_landmarks(spark, clouds):
    points, labels = clouds
    expected = textbook.silhouette_scores(points, labels)
    for n_landmarks, tolerance in [(5000, 1e-9), (500, 0.02)]:
        rows = separation.cluster_silhouettes(
            create_labelled_df(spark, points, labels), math.sqrt(8 / n_landmarks)
        ).collect()
        assert sorted(row[:2] for row in rows) == [
            (0, 3000),
            (1, 2000),
            (3, 300),
            (4, 1),
        ]
        for row in rows:
            assert row.mean_silhouette == pytest.approx(
                expected[labels == row.cluster_id].mean(), abs=tolerance
            )


def test_sampled_silhouette_is_exact_for_its_sample_and_ignores_row_order(
    spark, clouds
):
    points, labels = clouds
    result = separation.sampled_silhouette(
        create_labelled_df(spark, points, labels), 400
    )
    sample_indices = [int(product_id[1:]) for product_id in result.sample_ids]
    assert len(set(sample_indices)) == 400
    assert result.score == pytest.approx(
        textbook.silhouette_scores(
            points[sample_indices], labels[sample_indices]
        ).mean(),
        abs=1e-10,
    )
    shuffled_df = create_labelled_df(spark, points, labels).repartition(5)
    assert (
        separation.sampled_silhouette(shuffled_df, 400).sample_ids == result.sample_ids
    )


def test_single_cluster_gets_worst_scores(spark):
    points_df = create_labelled_df(spark, [[0, 1], [2, 3]], [2, 2])
    assert separation.sampled_silhouette(points_df, 10).score == -1
    assert separation.cluster_silhouettes(points_df).collect() == [(2, 2, -1.0)]
    assert (
        separation.davies_bouldin(separation.describe_clusters(points_df)) == math.inf
    )


def test_identical_centroids_do_not_cause_division_by_zero(spark):
    points_df = create_labelled_df(spark, [[1, 1]] * 4, [0, 0, 1, 1])
    assert separation.davies_bouldin(separation.describe_clusters(points_df)) == 0
    assert separation.sampled_silhouette(points_df, 10).score == 0


def test_uniform_memberships_have_max_entropy_and_leave_clusters_empty(spark):
    products_df = spark.range(3).selectExpr(
        "array_repeat(0.25D, 4) probs",
        "0 primary_cluster",
        "id price",
        "id rating",
        "id popularity",
        "id discount_pct",
    )
    assert summarize_entropy(products_df, 4).first() == (1.3863, 1.3863, 0.0, 1.3863)
    assert sorted(summarize_clusters(products_df).collect())[:2] == [
        (0, 3, 100.0, 0.25, 1.0, 1.0, 1.0, 1.0),
        (1, 0, 0.0, 0.25, None, None, None, None),
    ]


def test_report_matches_independently_computed_metrics(
    spark, inputs, shop_dir, tmp_path
):
    def run_reference_sql(name):
        return run_sql(load_statement(name), shop_dir).to_pylist()

    clustering = Clustering.from_saved(inputs)
    report = evaluate(clustering, str(tmp_path))
    assert json.loads((tmp_path / "evaluation.json").read_text()) == report

    points, labels = map(
        np.array,
        zip(*clustering.products.select("features", "primary_cluster").collect()),
    )
    silhouettes = textbook.silhouette_scores(points, labels)
    (criteria,) = (
        row
        for row in run_reference_sql("information_criteria")
        if row["model_name"] == "full_5"
    )
    assert report["metrics"] == {
        "bic": pytest.approx(criteria["bic"], rel=1e-10, abs=0.005),
        "aic": pytest.approx(criteria["aic"], rel=1e-10, abs=0.005),
        "log_likelihood": pytest.approx(
            criteria["log_likelihood"], rel=1e-10, abs=5e-7
        ),
        "silhouette_score": round(silhouettes.mean(), 4),
        "davies_bouldin_index": round(
            run_reference_sql("davies_bouldin_index")[0]["davies_bouldin_index"], 4
        ),
        "cluster_entropy": run_reference_sql("membership_entropy")[0],
    }
    categories = [
        {
            "cluster_id": cluster["cluster_id"],
            "rank": rank,
            "category": category,
            "n_products": count,
        }
        for cluster in report["cluster_statistics"]
        for rank, (category, count) in enumerate(
            cluster.pop("top_categories", {}).items(), 1
        )
    ]
    assert_same_rows(categories, run_reference_sql("cluster_top_categories"))
    assert_same_rows(
        report["cluster_statistics"], run_reference_sql("cluster_statistics")
    )

    row = evaluation.evaluate_model_job(spark, shop_dir).first().asDict()
    entropy = report["metrics"].pop("cluster_entropy")
    cluster_sizes = np.bincount(labels, minlength=5).tolist()
    assert row == {
        **report["model"],
        **report["metrics"],
        **entropy,
        "cluster_sizes": cluster_sizes,
    }
    assert evaluation.silhouette_sampled(
        spark, shop_dir
    ).first().silhouette_score == pytest.approx(silhouettes.mean())
    for cluster, _, mean_silhouette in evaluation.silhouette_by_cluster(
        spark, shop_dir
    ).collect():
        assert mean_silhouette == pytest.approx(silhouettes[labels == cluster].mean())


def test_reach_estimate_is_close_to_exact_distinct_counts(spark, shop_dir):
    exact_counts_sql = f"""
        SELECT primary_cluster, coalesce(month, 'all'), count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(purchase_day, '%Y-%m') AS month FROM ({load_statement("dated_invoices")}))
        JOIN ({load_statement("product_memberships")}) USING (product_id)
        WHERE user_id IS NOT NULL AND month IS NOT NULL
        GROUP BY primary_cluster, ROLLUP (month)"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_counts_sql, shop_dir).to_pylist()
    )
    assert sorted(evaluation.approx_cluster_reach(spark, shop_dir).collect()) == [
        (*row[:3], pytest.approx(row[3], abs=2)) for row in expected
    ]


def test_high_cardinality_reach_estimate_ignores_duplicates_and_row_order(spark):
    catalogue = Catalogue(spark.sql("SELECT 'p' product_id, 0 primary_cluster"), 1, 1)
    buyers_df = spark.range(200_000, numPartitions=1)
    line_items_df = buyers_df.selectExpr(
        "string(id) user_id", "'p' product_id", "'2025-01-01' purchase_date"
    )
    with_duplicates_df = line_items_df.union(
        line_items_df.filter("user_id LIKE '%7'")
    ).orderBy(F.hash("user_id"))
    (estimate,) = {
        row.buyers_estimate
        for df in (line_items_df, with_duplicates_df)
        for row in estimate_buyer_reach(catalogue, df).collect()
    }
    assert estimate == pytest.approx(200_000, rel=0.02)
